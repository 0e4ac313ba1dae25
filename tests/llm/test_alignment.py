"""Token alignment against a model that compares all tokens of a text with each other."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from jobleads.llm import alignment
from jobleads.llm.queries import aligned_documents
from jobleads.sources.tables import read_table

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def sides():
    """Both vocabularies as their own libraries read them: text to (id, bytes) pairs."""
    json_file = Tokenizer.from_file(PATHS[0])
    json_file.encode_special_tokens = True
    letters = alignment._byte_letters()
    model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])

    def a(text):
        found = json_file.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(letters[c] for c in json_file.id_to_token(i))) for i in found.ids]

    def b(text):
        piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        return [(i, piece(i)) for i in model.encode(text)]

    return a, b


def spans(tokens):
    at, out = 0, []
    for i, piece in tokens:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def expected(texts, sides):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum, groups."""
    rows, docs = [], Counter()
    for text in texts:
        both = [side(text) if text else [] for side in sides]
        if any(b"".join(p for _, p in own) != (" " + (text or "")).encode() for own in both):
            both = [[], []]
        a, b = map(spans, both)
        links = [(i, k) for i, s, e in a for k, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join(
            "|".join(",".join(str(i) for i, s, e in own if lo <= s and e <= hi) for own in (a, b)) for lo, hi in zip([0, *cuts], cuts))
        docs.update(set(links))
        rows.append((len(a), len(b), len(cuts), links, groups))
    best = defaultdict(int)
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    return [(na, nb, ng, len(links), sum(docs[x] == best[x[0]] for x in links), sum(docs[x] for x in links), groups)
            for na, nb, ng, links, groups in rows]


TEXTS = [
    "The quick brown fox, it's 2,000 years old.", "The quick brown fox, it's 2,000 years old.", None, "", " ", "  two  spaces \n\n and\ttabs ",
    "Größe naïve café 東京タワー 😀👩‍👩‍👧 ½", "a ▁ marked space", "<s> and </s> and <|endoftext|> are text", "<0x41>", "x" * 3000, "\x00\x01", "  thin",
]


@pytest.mark.parametrize("lot", [1, 60, 2_000_000])
def test_links_and_groups_equal_the_model(spark, sides, lot):
    docs = spark.createDataFrame([(i, t, 0, [1]) for i, t in enumerate(TEXTS)], "doc_id long, text string, lot int, codes array<int>").repartition(3)
    found = alignment.count_links(alignment.align(docs, *alignment.read_vocabularies(*PATHS), lot=lot)).collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert {r.doc_id: tuple(r[n] for n in names) for r in found} == dict(enumerate(expected(TEXTS, sides)))
    assert len(found) == len(TEXTS)


def test_long_text_and_no_rows(spark):
    sides = alignment.read_vocabularies(*PATHS)
    long = spark.createDataFrame([(1, "many words of one text " * 60_000)], "doc_id long, text string")
    (row,) = alignment.count_links(alignment.align(long, *sides)).collect()
    assert row.n_a == row.n_links == 300_001 and row.n_best == row.n_links == row.count_sum
    assert alignment.count_links(alignment.align(long.limit(0), *sides)).collect() == []


def test_documents(spark, small_folder, sides):
    rows = [r for r in read_table(spark, small_folder, "documents").collect()]
    found = {r.doc_id: r for r in aligned_documents(spark, small_folder).collect()}
    assert len(found) == len(rows)
    short = [r for r in rows if len(r.text or "") < 2000][:40]
    for r, (n_a, n_b, n_groups, n_links, *_) in zip(short, expected([r.text for r in short], sides)):
        own = found[r.doc_id]
        assert (own.n_a, own.n_b, own.n_groups, own.n_links) == (n_a, n_b, n_groups, n_links)
        assert own.n_best <= own.n_links <= own.count_sum
