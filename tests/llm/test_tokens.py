"""Token counts, byte-level BPE and packing against the public tokenizer libraries and exact round trips."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from jobleads.llm import byte_bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
# Texts made up for the test, with the edges of the split pattern and of UTF-8.
TEXTS = [
    None, "", " ", "a", "\n", "  two  spaces ", "It's we'll don'ts 'tis", "ünïcödé 漢字 🙂🙂 é", "1234 5,678.90!!  \t\n\n x",
    " lead", "▁marked ▁ text", "<|endoftext|>", "line\nline\r\nline", "aaaa" * 400, " " * 700 + "x", "1 2 3 " * 300,
    "a\x1cb\x85c \x1f d\xa0\xa0e \u2003f", "½²x ªº ßſ ǅ Ƿ 5½", "ɐ ɐ漢½ \x1c\x1c",
]


def mixed_texts(count, size, seed):
    """Random texts over an alphabet that produces every kind of pre-token, some longer than an overlap."""
    rng = random.Random(seed)
    parts = ["the", " and", "'s", "'", " ", "  ", "\n", "12", "7", "!?", "é", "漢", "🙂", "x" * 90, " " * 70, "'ll", "-"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(size))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe._parse_ranks(ranks), special_tokens={})


def test_encoding_equals_the_library_and_decodes(spark, ranks, library):
    texts = TEXTS + mixed_texts(60, 400, 1)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    # Small chunks so that most texts are cut, stitched and now and then read on past an overlap.
    settings = byte_bpe.ChunkSettings(chunk=120, overlap=24, remembered=50)
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks, settings=settings), ranks).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        text = texts[r.doc_id] or ""
        want = library.encode_ordinary(text)
        assert np.frombuffer(r.ids, "<u4").tolist() == want, repr(text)
        assert r.n_tokens == len(want) and bytes(r.decoded) == text.encode()
    at_once = byte_bpe.encode(docs, ranks, settings=settings, decoded=True)
    assert sorted(map(tuple, at_once.select("doc_id", "ids", "decoded").collect())) == sorted((r.doc_id, r.ids, r.decoded) for r in got)


def test_repeated_rows_keep_their_rows(spark, ranks, library):
    word, other = "word " * 100, "other " * 100
    docs = spark.createDataFrame([(1, word)] * 3 + [(1, other), (None, word)], "doc_id long, text string")
    got = byte_bpe.encode(docs, ranks, settings=byte_bpe.ChunkSettings(chunk=100, overlap=20)).collect()
    size = {t: len(library.encode_ordinary(t)) for t in (word, other)}
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == sorted([(0, size[word]), (1, size[other])] + [(1, size[word])] * 3)
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_counts_equal_a_unigram_tokenizer(spark):
    vocabulary = token_counts.read_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    spare = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    library = Tokenizer(models.Unigram(spare + vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = TEXTS + mixed_texts(200, 300, 2)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        assert got[i] == len(library.encode(text or "").ids), repr(text)


def test_ties_go_to_the_piece_that_starts_first():
    # "▁abc" splits into ▁|ab|c or ▁|a|b|c with equal scores; the longer last piece wins at each character.
    vocabulary = [("▁", -1.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("bc", -2.0)]
    assert token_counts.PieceCounter(vocabulary).count("abc") == 3
    assert token_counts.PieceCounter(vocabulary).count("ab") == 2


def test_packing_loses_no_token(spark):
    rng = np.random.default_rng(3)
    tokens = {i: rng.integers(0, 50_000, n).astype("<u4") for i, n in enumerate([0, 1, 64, 65, 1000, 7, 7, 7, 63, 20, 44, 30])}
    rows = [(i, t.tobytes()) for i, t in tokens.items()] + [(99, None)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), length=64, pad_id=50_256).collect()
    found = {}
    for r in got:
        assert len(r.token_ids) == len(r.position_ids) == 64 and r.segment_ends[0] == 0
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.segment_ends, r.segment_ends[1:]):
            assert r.position_ids[a:b] == list(range(b - a))
            found.setdefault(doc, {})[offset] = r.token_ids[a:b]
        assert set(r.token_ids[r.segment_ends[-1]:]) <= {50_256}
    for i, t in tokens.items():
        assert sum((found.get(i, {})[k] for k in sorted(found.get(i, {}))), []) == t.tolist()
    total = sum(map(len, tokens.values()))
    assert len(got) <= total // 64 + 2


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 101, 300)
    packed = packing.best_fit_decreasing(sizes, 100)
    free = []
    for i in np.argsort(-sizes, kind="stable"):  # the same rule by looking at every open sequence
        fits = [f for f in free if f >= sizes[i]]
        if fits:
            free.remove(min(fits))
            free.append(min(fits) - sizes[i])
        else:
            free.append(100 - sizes[i])
    assert sorted(100 - sum(sizes[m]) for m in packed) == sorted(free)
    assert sorted(i for m in packed for i in m) == list(range(300))


def test_digest_of_ids_is_over_little_endian_words(ranks, library):
    encoder = byte_bpe.Encoder(byte_bpe._parse_ranks(ranks), 10)
    want = b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary("Hello there world"))
    assert hashlib.sha256(encoder.encode("Hello there world")).hexdigest() == hashlib.sha256(want).hexdigest()
