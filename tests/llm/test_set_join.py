"""The similarity join against a brute-force version."""

import random

import pytest

from jobleads.llm.set_join import JoinSettings, keep_one, link_documents


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def brute_force(rows):
    """Smallest reachable id, set size and number of direct links of each document."""
    sets = {i: shingles(t) for i, t in rows}
    links = {i: {j for j in sets if j != i and sets[i] and sets[j] and
                 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])} for i in sets}
    label = {i: i for i in sets}
    for i in sorted(sets):
        todo = [i] if label[i] == i else []
        while todo:
            for j in links[todo.pop()]:
                if label[j] > i:
                    label[j] = i
                    todo.append(j)
    return {i: (len(sets[i]), label[i], len(links[i])) for i in sets}


def corpus(seed):
    """Texts made up for the test: families of near copies, shared passages, short texts and odd white space."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdE") for _ in range(rng.randrange(1, 5)))
    passage, texts = [word() for _ in range(30)], [None, "", " \n ", "one", "One", "one two", "a\x1cb c d", "é É x y", "É É x y"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([5, 8, 20, 60, 200, 700]))]
        if rng.random() < 0.5:
            base[3:3] = passage
        for _ in range(rng.choice([1, 2, 4, 12])):
            copy = base[:]
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  ", "\t"]).join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("settings", [
    JoinSettings(),
    # Small bounds: nearly all shingles are frequent, lists become stars and groups are cut into many units.
    JoinSettings(frequent=2, unit_sets=4, unit_shingles=2_000, list_block=2, table_bits=1 << 10),
])
def test_components_equal_brute_force(spark, settings):
    rows = corpus(4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in link_documents(docs, settings=settings).collect()}
    assert got == brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    rows = corpus(9)
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in rows] + [(None, "one", 5)], "doc_id long, text string, size int")
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    want = {i for i, (_, label, _) in brute_force(rows).items() if label == i}
    assert {r.doc_id for r in kept.collect()} == want | {None}
    assert keep_one(docs.limit(0)).count() == 0
