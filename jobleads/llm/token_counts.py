"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer splits a word into the pieces with the highest total
score.  To count them, an Aho-Corasick automaton lists every vocabulary piece
that ends at each character, and dynamic programming carries two numbers per
position: the best score and how many pieces it took.  No ids or strings are
built.

Counts equal those of a tokenizer that marks word starts with ``▁``, splits at
them and falls back to bytes.  Equal scores are settled as it settles them:
among candidates that end at one character, the one that starts first wins.
Characters without a piece of their own score ten below the worst piece and
count as their UTF-8 bytes.

Words repeat, so each task remembers the counts of a bounded number of them.
The job is one pass over the table without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Scores are multiples of this, so their sums are exact and ties are true ties in any order of addition.
SCORE_STEP = 2.0**-20


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file at a local path.

    Scores of a unigram model are log-probabilities and are used as they are.  A
    merge model only ranks its pieces; they then get the log-probability that
    Zipf's law gives to their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    kept = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    scores = [model.get_score(i) for i in kept]
    if scores == [float(-k) for k in range(len(kept))]:
        total = math.log(sum(1 / (k + 1) for k in range(len(kept))))
        scores = [-math.log(k + 1) - total for k in range(len(kept))]
    return [(model.id_to_piece(i), round(s / SCORE_STEP) * SCORE_STEP) for i, s in zip(kept, scores)]


# Longer words are rare and not remembered.
LONGEST = 32


class PieceCounter(dict):
    """Maps a word (without its mark) to the number of its pieces, within a bound.

    A key that starts with a line feed continues a word, so it has no mark."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]], remembered: int = 200_000):
        super().__init__()
        self.remembered = remembered
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        # No piece spans a line feed in the usual vocabularies; then words can be cut there.
        self.cut_lines = not any("\n" in piece for piece, _ in vocabulary)

    def __missing__(self, word: str) -> int:
        n = self.best_split(word if word[:1] == "\n" and self.cut_lines else MARK + word)
        if len(word) <= LONGEST:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = n
        return n

    def best_split(self, word: str) -> int:
        """Pieces of the best-scoring split of ``word``."""
        size = len(word)
        best, count = [0.0] + [-math.inf] * size, [0] * (size + 1)
        strange = [i for i, c in enumerate(word) if c not in self.single]
        for end, (length, score) in self.pieces.iter(word):
            # A lone unknown character starts last of all that end with it, so it is tried after them.
            while strange and strange[0] < end:
                self._step(word, strange.pop(0), best, count)
            start, end = end + 1 - length, end + 1
            score += best[start]
            if score > best[end]:
                best[end], count[end] = score, count[start] + 1
        for i in strange:
            self._step(word, i, best, count)
        return count[size]

    def _step(self, word: str, i: int, best: list[float], count: list[int]) -> None:
        if best[i] + self.unknown > best[i + 1]:
            best[i + 1], count[i + 1] = best[i] + self.unknown, count[i] + len(word[i].encode())

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(MARK, " ")
        if text[0] == " ":  # the mark of the first word is already there
            text = text[1:]
        if self.cut_lines:
            text = text.replace("\n", " \n")
        return sum(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    """A worker process builds its counter once; tasks empty what it remembers when they end."""
    return PieceCounter(vocabulary)


def count_tokens(
    docs: DataFrame, vocabulary: Sequence[tuple[str, float]], text_column: str = "text", count_column: str = "n_tokens"
) -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    Null and empty texts have 0 tokens.  A column named ``count_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for batch in batches:
            yield pd.Series([counter.count(text) for text in batch], dtype="int64")
        counter.clear()

    return docs.withColumn(count_column, counts(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))))
