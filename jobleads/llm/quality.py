"""Quality filter by importance resampling.

Two generative models of hashed words and word pairs are fitted: one on documents
known to be good (the target) and one on all documents (raw text).  Both say how
likely a document is to hold a word or a pair of neighbouring words, and to hold a
word often.  The log-ratio of their probabilities is a document's importance weight.
What differs no more than chance explains weighs nothing, or else the noise of
thousands of rare words would drown the few that tell toxic text from clean text.

There are far more pairs than buckets, and a long document meets many buckets that
a foreign pair has spoilt.  So every pair is counted in two tables by independent
hashes, and weighs only what both say.  Documents are then drawn
without replacement in proportion to their weights: Gumbel noise is added to
each log-weight and the k largest are kept.

``k`` is what the labelled documents call for: a held-out half of them tells
which share of all documents must be drawn to keep nearly all good ones.

The raw model counts every document.  Counts are summed per bucket before they
leave a task, the model has a fixed number of buckets, and only the labelled
sample, whose size is a setting, is broadcast.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobleads.operators.rank import ordered_rank
from jobleads.session import cut_lineage

WORDS = re.compile(r"\w+|[^\w\s]+")
# A word counts once for being there and once more for each of these numbers of occurrences it reaches.
OFTEN = (4, 16, 64)
# Shares of words that only repeat one of the two before them; each share that a text reaches counts like a word.
REPETITIVE = (0.1, 0.2, 0.4)


@dataclass(frozen=True)
class ResamplingSettings:
    """``labelled`` bounds the sample of labelled documents, ``keep`` is the
    share of good documents to keep, ``smoothing`` counts are added per bucket, and
    a difference counts from ``certainty`` standard deviations, that of a pair from
    ``pair_certainty``.  Each of the three tables has ``buckets`` places."""

    buckets: int = 1 << 18
    labelled: int = 40_000
    smoothing: float = 0.5
    certainty: float = 3.0
    pair_certainty: float = 4.0
    keep: float = 0.98
    seed: int = 5


@dataclass(frozen=True)
class ImportanceModel:
    """Log-ratio per bucket (words, then both tables of pairs), and the share of all documents to draw."""

    ratios: np.ndarray
    share: float


class Buckets(dict):
    """Maps a word to its bucket and remembers it, within a bound."""

    def __init__(self, count: int, remembered: int = 400_000):
        super().__init__()
        self.count, self.remembered = count, remembered

    def __missing__(self, word: str) -> int:
        if len(self) >= self.remembered:
            self.clear()
        bucket = self[word] = zlib.crc32(word.encode()) % self.count
        return bucket

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct buckets for the words that the text holds, and how often, and two buckets for each distinct pair."""
        words = WORDS.findall(text.lower())
        if not words:
            return np.zeros(0, np.int64), np.zeros((2, 0), np.int64)
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        repeats = ((found[2:] == found[1:-1]) | (found[2:] == found[:-2])).sum() / len(found)
        values, counts = np.unique(found, return_counts=True)
        often = [(values[counts >= n] * 48_271 + n * 7_919) % self.count for n in OFTEN]
        repetitive = [self[f"\0{share}"] for share in REPETITIVE if repeats >= share]
        return np.unique(np.concatenate([values, *often, np.array(repetitive, np.int64)])), self._pairs(found)

    def _pairs(self, found: np.ndarray) -> np.ndarray:
        """Places of all distinct pairs of neighbours in the second and the third table."""
        mixed = np.unique(found[:-1] * self.count + found[1:]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = np.stack([mixed >> np.uint64(40), (mixed >> np.uint64(16)) & np.uint64(0xFFFFFF)]).astype(np.int64)
        return hashes % self.count + [[self.count], [2 * self.count]]


def log_weight(ratios: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> float:
    """Sum over a document's buckets; a pair weighs the smaller of its two ratios, and nothing if they disagree."""
    one, other = ratios[pairs]
    agreed = np.where(np.abs(one) < np.abs(other), one, other)[one * other > 0]
    return float(ratios[words].sum(dtype=np.float64) + agreed.sum(dtype=np.float64))


def log_ratios(raw: np.ndarray, good: np.ndarray, share: float, settings: ResamplingSettings) -> np.ndarray:
    """Log-ratio per bucket of ``good`` documents to those expected if they were a random ``share`` of ``raw``."""
    expected = raw * share
    surprise = np.where(good > 0, good * np.log(np.maximum(good, 1) / np.maximum(expected, 1e-9)), 0) - (good - expected)
    ratios = np.log((good + settings.smoothing) / (expected + settings.smoothing))
    return np.where(2 * surprise >= settings.certainty**2, ratios, 0).astype(np.float32)


def _labelled_sample(labelled: DataFrame, settings: ResamplingSettings) -> DataFrame:
    """At most ``settings.labelled`` rows (id, good, held): those with the smallest hashes; half are held out."""
    order = F.xxhash64("id", F.lit(settings.seed))
    return (
        labelled.where("id is not null and good is not null").groupBy("id").agg(F.min("good").alias("good"))
        .orderBy(order, "id").limit(settings.labelled).withColumn("held", F.pmod(order, F.lit(2)) == 1)
    )


def fit(
    docs: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: ResamplingSettings = ResamplingSettings(),
) -> ImportanceModel:
    """Fit both models to ``docs``; ``labelled`` has an ``id`` and a boolean ``good``.

    Without labelled documents on both sides of the split every ratio is even and all documents are drawn.
    """
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    sample = F.broadcast(_labelled_sample(labelled, settings))  # bounded by settings.labelled
    joined = source.join(sample, "id", "left")
    target = F.coalesce(F.col("good") & ~F.col("held"), F.lit(False)).alias("target")
    documents, targets = joined.agg(F.count("*"), F.count_if(target)).first()
    ratios = np.zeros(3 * settings.buckets, np.float32)
    if not targets:
        return ImportanceModel(ratios, 1.0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, (raw, good) = Buckets(settings.buckets), np.zeros((2, 3 * settings.buckets), np.int64)
        for batch in batches:
            for text, is_target in zip(batch["text"], batch["target"]):
                words, pairs = buckets.of(text)
                found = np.concatenate([words, pairs.ravel()])
                raw[found] += 1
                if is_target:
                    good[found] += 1
        used = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": used, "raw": raw[used], "good": good[used]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_pairs = replace(settings, certainty=settings.pair_certainty)
        for batch in batches:
            raw, good = batch["raw"].to_numpy(float), batch["good"].to_numpy(float)
            words, pairs = (log_ratios(raw, good, targets / documents, chosen) for chosen in (settings, of_pairs))
            batch["ratio"] = np.where(batch["bucket"] < settings.buckets, words, pairs)
            yield batch.loc[batch["ratio"] != 0, ["bucket", "ratio"]]

    # Only buckets beyond chance come to the driver; there can't be more than the tables have places.
    telling = (
        joined.select("text", target).mapInPandas(count, "bucket int, raw long, good long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
        .mapInPandas(compare, "bucket int, ratio float").toPandas()
    )
    ratios[telling["bucket"]] = telling["ratio"]

    held = weigh(source.join(sample.where("held"), "id"), ImportanceModel(ratios, 1.0), "text")
    scores = held.select("good", _drawn("id", settings).alias("score")).toPandas()
    wanted = scores.loc[scores["good"], "score"]
    share = float((scores["score"] >= wanted.quantile(1 - settings.keep)).mean()) if len(wanted) else 1.0
    return ImportanceModel(ratios, share)


def weigh(docs: DataFrame, model: ImportanceModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``log_weight``: the log-ratio of the two models for the whole text (0 for null or empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)

    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ratios = shared.value
        buckets = Buckets(len(ratios) // 3)
        for batch in batches:
            yield pd.Series([log_weight(ratios, *buckets.of(text)) for text in batch], dtype="float64")

    return docs.withColumn("log_weight", weight(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))))


def _drawn(id_column: str, settings: ResamplingSettings) -> Column:
    """Log-weight plus Gumbel noise that depends on the document's id alone, so a repeated task draws the same."""
    hashed = F.pmod(F.xxhash64(F.col(f"`{id_column}`"), F.lit(settings.seed + 1)), F.lit(1 << 52))
    uniform = (hashed + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.col("log_weight") - F.log(-F.log(uniform))


def draw(
    docs: DataFrame,
    model: ImportanceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """The ``model.share`` of ``docs`` with the largest draws: id, log_weight, draw and ``draw_rank`` from 1.

    Equal draws go by id.  Texts are read once; only ids and numbers are ordered."""
    # Ordering reads its input twice, so what it reads is stored first.
    scored = cut_lineage(weigh(docs, model, text_column).select(
        F.col(f"`{id_column}`"), "log_weight", _drawn(id_column, settings).alias("draw")))
    ranked = ordered_rank(scored, [F.desc("draw"), F.asc(id_column)], "draw_rank")
    return ranked.where(F.col("draw_rank") <= round(model.share * scored.count()))


def resample(
    docs: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """The rows of ``docs`` that are drawn, with their own columns.

    Only the last draw that still counts is looked up; documents are compared with it where they are read."""
    model = fit(docs, labelled, id_column, text_column, settings)
    last = draw(docs, model, id_column, text_column, settings).agg(F.min("draw").alias("draw")).first()["draw"]
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if last is None:
        return docs.select(*columns).limit(0)
    kept = weigh(docs.select(F.struct(*columns).alias("doc"), F.col(f"`{id_column}`").alias("__id"),
                             F.col(f"`{text_column}`").alias("__text")), model, "__text")
    return kept.where(_drawn("__id", settings) >= last).select("doc.*")
