"""Language identification: held-out accuracy, whole texts, odd rows, and prediction against the plain network."""

import numpy as np
import pytest

from jobleads.llm import language_id
from jobleads.llm.queries import documents_by_language
from jobleads.sources.tables import read_table

# Sentences made up for these tests.
WORDS = {
    "en": "the house stands by the old river where children often play with their friends in the evening".split(),
    "de": "das haus steht am alten fluss wo die kinder abends oft mit ihren freunden spielen und lachen".split(),
    "fr": "la maison se trouve près de la vieille rivière où les enfants jouent souvent avec leurs amis".split(),
}
SCHEMA = "doc_id long, text string, lang string, score string, source string"


def sentence(lang, seed, words=40):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], words))


@pytest.fixture(scope="module")
def network(spark):
    rows = [(i, sentence(lang, i), lang, "x", "web") for lang in WORDS for i in range(60)]
    rows += [(900, None, "en", "x", "web"), (901, "", "it", "x", "web"), (902, "no language", None, "x", "web")]
    return language_id.train(spark.createDataFrame(rows + rows[:50], SCHEMA))


def test_odd_rows(spark, network):
    assert network.languages == ["de", "en", "fr"]  # Italian has no text to learn from
    texts = [None, "", " \n", "123 456 !?", "½ ²", sentence("fr", 5000), sentence("de", 5001).upper(), "東京タワー", "a"]
    docs = spark.createDataFrame([(i, t, "nonsense", "clash", None) for i, t in enumerate(texts * 2)], SCHEMA)
    found = language_id.identify(docs, network)
    assert set(found.columns) == {*docs.columns, "lang_pred"}  # the caller's own score is replaced
    rows = sorted(found.collect(), key=lambda r: texts.index(r.text))
    assert [(r.lang_pred, r.score) for r in rows[:10]] == [("und", 0.0)] * 10
    assert rows[10].lang_pred == "fr" and all(r.lang_pred in WORDS and 1 / 3 <= r.score <= 1 for r in rows[10:])
    by_text = {(r.text, r.lang_pred, round(r.score, 5)) for r in rows}
    assert len(by_text) == len(texts)


def test_whole_texts_are_read(spark, network):
    """A short opening in one language doesn't decide on a long text in another."""
    text = sentence("en", 1, 60) + " " + sentence("fr", 2, 200_000)
    (row,) = language_id.identify(spark.createDataFrame([(text,)], "text string"), network).collect()
    assert row.lang_pred == "fr" and row.score > 0.9


def test_no_rows_and_nothing_learnt(spark, network):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_id.identify(empty, network).collect() == []
    (row,) = language_id.identify(spark.createDataFrame([("words",)], "text string"), language_id.train(empty)).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_pair_tables_give_what_the_filters_give(network):
    text = sentence("de", 77, 300).encode()
    table, kernel, bias, out, shift = network.weights
    length = network.settings.window
    logits, letters = [], []
    for start in range(0, len(text) + language_id.REACH - 1, length):
        codes = np.frombuffer(text[start : start + length + 3].ljust(length + 3, b"\0"), np.uint8)
        patches = np.stack([table[codes[i : i + 4]].ravel() for i in range(length)])
        logits.append(np.maximum((patches @ kernel).max(axis=0) + bias, 0) @ out + shift)
        letters.append(sum(chr(c).isalpha() or c > 127 for c in codes))
    mean = np.average(logits, axis=0, weights=letters)
    expected = np.exp(mean - mean.max()) / np.exp(mean - mean.max()).sum()
    np.testing.assert_allclose(network.scores([b"1", text, b"x"], network.pair_tables())[1], expected, atol=1e-4)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    held = [r for r in documents_by_language(spark, folder).collect() if r.held_out and r.lang_pred != "und"]
    assert len(held) > 150 and np.mean([known[r.doc_id] == r.lang_pred for r in held]) >= 0.97
