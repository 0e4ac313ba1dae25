"""Nearest neighbours against brute force, the URL filter, and format-preserving pseudonyms."""

import os
import re

import numpy as np
from pyspark.sql import functions as F

from jobleads.llm import neighbours, pseudonyms, url_filter


def test_recall_against_brute_force(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    settings = neighbours.ForestSettings(block_rows=1_000, candidates=500)  # half of each block at least
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), settings=settings).collect()
    rows = vectors.orderBy("vec_id").collect()
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits, scores = 0, {}
    for r in got:
        scores.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    asked = ids[ids % 20 == 0]
    assert sorted(scores) == asked.tolist()
    for q in asked:
        products = matrix @ matrix[ids == q][0]
        order = [i for i in np.lexsort((ids, -products)) if ids[i] != q][:20]
        hits += len(set(ids[order]) & {v for _, v, _ in scores[q]})
        assert [n for n, _, _ in sorted(scores[q])] == list(range(1, 21))
        assert all(abs(products[ids == v][0] - s) < 1e-12 for _, v, s in scores[q])
    assert hits / (20 * len(asked)) >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (5, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [-1.0, 0.0]), (6, None), (7, []), (8, [0.0, 0.0]),
            (9, [nan, 1.0]), (10, [inf, 1.0]), (11, [None, 1.0]), (None, [1.0, 1.0]), (12, [1.0, 0.0, 0.0]), (3, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.where("vec_id = 0 or vec_id = 8"), k=20).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, 1, 3, 1.0), (0, 2, 5, 1.0), (0, 3, 4, -1.0)]
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_url_rules_and_vocabulary(spark):
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("allow", "example.org/en/1"), ("block", "com/de/"))
    cases = {
        "https://WWW.Example.org/es/1?x=/en": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://casino.example.org/en/12#a": ("casino.example.org", "/en/12", "example.org/en/1", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de": ("a.com", "/de", None, "allow"),
        "http://a.com?b://c/de/": ("a.com", "", None, "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://casino-win.example.net/en/": ("casino-win.example.net", "/en/", None, "block"),
        "http://casinos.example.net/free": ("casinos.example.net", "/free", None, "allow"),
        "http://free-bets.example.net/": ("free-bets.example.net", "/", None, "block"),
        "http://free-free.example.net/": ("free-free.example.net", "/", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.filter_urls(pages, policy=url_filter.UrlPolicy(rules=rules)).collect()}
    assert got == dict(enumerate(cases.values()))


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


# All values are made up for the test; the card number is the public example of its kind.
PERSONAL = {
    "4111111111111111": r"\d{16}", "4111-1111-1111-1111": r"\d{4}-\d{4}-\d{4}-\d{4}", "+1 (788) 555-2942": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "192.168.7.23": r"\d{1,3}(\.\d{1,3}){3}", "2021-02-28": r"\d{4}-\d\d-\d\d", "28.02.2021": r"\d\d\.\d\d\.\d{4}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}", "ann.99@mail.example.org": r"u[0-9a-f]{16}@example\.com",
}
HARMLESS = ["4111111111111112", "300.1.2.3", "2021-02-30", "version 2.0", "1.2.3.4.5", "no@where", "a1234567890123456", ""]


def test_pseudonyms_keep_format_and_link_documents(spark):
    texts = [f"Of {v} the.{s}" for v in PERSONAL for s in ("", f" Again {v}*** and\n{v}!!")] + [f"x {h} y" for h in HARMLESS]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "k").collect()}
    for i, (value, shape) in enumerate(PERSONAL.items()):
        one, many = got[2 * i].text, got[2 * i + 1].text
        new = one[3:-5]
        assert re.fullmatch(shape, new) and new != value, (value, one)
        assert many == f"Of {new} the. Again {new}*** and\n{new}!!" and got[2 * i + 1].n_replaced == 3
    assert luhn(got[0].text[3:-5]) and luhn(re.sub(r"\D", "", got[2].text))
    for i, text in enumerate(texts[2 * len(PERSONAL):], 2 * len(PERSONAL)):
        assert got[i].text == text and got[i].n_replaced == 0
    assert got[99].text is None and got[99].n_replaced == 0


def test_telephone_numbers_end_before_the_next_number(spark):
    """Both values get the pseudonyms that they have alone (all made up)."""
    phones = ["+1 (826) 555-4081", "+44 20 7946 0958", "+49 1234567", "+49 30 12 34 56"]
    others = ["190.137.223.204", "2021-02-28", "28.02.2021", "4111 1111 1111 1111", "4111111111111111", "123-45-6789", "12:30", "10.5", "apples"]
    texts = phones + others + [f"{p} {o}" for p in phones for o in others]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id]: r.text for r in pseudonyms.pseudonymise(docs, "k").collect()}
    assert all(got[p] != p for p in phones)
    assert {f"{p} {o}": got[f"{p} {o}"] for p in phones for o in others} == {f"{p} {o}": f"{got[p]} {got[o]}" for p in phones for o in others}


def test_card_numbers_are_found_between_other_numbers(spark):
    """Public example numbers of three card kinds; what stands around them is made up and stays."""
    cards = ["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"]
    around = ["{} 12/27", "{} 123", "{} 1234", "12 {}", "2024 {} 12/27", "no 7 {}", "{} 12/27 123", "{} 826", "({})"]
    texts = cards + [a.format(c) for c in cards for a in around] + [f"{c} {d}" for c in cards for d in cards]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id]: r.text for r in pseudonyms.pseudonymise(docs, "k").collect()}
    assert all(got[c] != c and luhn(re.sub(r"\D", "", got[c])) for c in cards)
    assert {a.format(c): got[a.format(c)] for c in cards for a in around} == {a.format(c): a.format(got[c]) for c in cards for a in around}
    assert all(got[f"{c} {d}"] == f"{got[c]} {got[d]}" for c in cards for d in cards)


def test_one_telephone_number_has_one_pseudonym(spark):
    """Three notations of a made-up number."""
    forms = ["+1 (826) 555-4081", "(826) 555-4081", "826-555-4081", "826.555.4081", "+1 826 555 4081"]
    docs = spark.createDataFrame([(i, f"Call {t} now") for i, t in enumerate(forms)], "doc_id long, text string")
    got = [re.sub(r"\D", "", r.text)[-10:] for r in pseudonyms.pseudonymise(docs, "k").collect()]
    assert len(set(got)) == 1 and got[0] != "8265554081"


def test_rare_dates_and_numbers_never_issued(spark):
    texts = ["1850-03-01", "2150-12-31", "31.12.1899", "9999-12-31", "0001-01-01", "2100-05-31", "000-12-3456", "666-12-3456", "123-00-3456", "123-45-0000", "999-99-9999", "001-01-0001"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id]: r.text for r in pseudonyms.pseudonymise(docs, "k").collect()}
    never = {"000-12-3456", "666-12-3456", "123-00-3456", "123-45-0000"}
    assert {t for t in texts if got[t] == t} == never
    assert all(re.fullmatch(re.sub(r"\d", r"\\d", t.replace(".", r"\.")), got[t]) for t in texts)
    assert pseudonyms.pseudonymise(docs.limit(0), "k").collect() == []


def test_pseudonyms_are_a_permutation(spark):
    """No two values of a format share a pseudonym, and another key gives other ones."""
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "concat(date_add(date'1990-01-01', cast(id as int)), ' 10.0.', id div 256, '.', id % 256) as text")
    got = [r.text for r in pseudonyms.pseudonymise(docs, "k").collect()]
    assert len({t.split()[0] for t in got}) == len({t.split()[1] for t in got}) == 3000
    assert got[:9] != [r.text for r in pseudonyms.pseudonymise(docs.where("doc_id < 9"), "other").orderBy("doc_id").collect()]


def test_quick_search_finds_what_each_shape_finds(spark):
    """Values made up for the test, alone, joined in odd ways, and missing."""
    values = ["jo.doe@mail.example", "7+a@b.example", "10.20.30.40", "2024-02-29", "31/12/1999", "+49 (30) 1234 567", "(555) 010-9999",
              "555-010-9999", "123-45-6789", "4111 1111 1111 1111", "v1.2.3.4", "@", "+", "(", "é", ""]
    texts = values + [a + joint + b for a in values for b in values for joint in ("", " ", "(", ".")] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    shapes = "|".join((pseudonyms.MAIL, pseudonyms.ADDRESS, pseudonyms.DATE, pseudonyms.PHONE, pseudonyms.SOCIAL, pseudonyms.CARD))
    found = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    both = docs.select("text", found(shapes).alias("want"), found(pseudonyms.CANDIDATE).alias("got"), found(pseudonyms.NUMBER).alias("numbers")).collect()
    assert all(r.got == r.want and ("@" in (r.text or "") or r.numbers == r.want) for r in both)
    assert sum(bool(r.got) for r in both) > 500
    kept = {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.pseudonymise(docs, "k").collect()}
    assert len(kept) == len(texts) and kept[len(texts) - 1] == (None, 0) and kept[texts.index("")] == ("", 0)
