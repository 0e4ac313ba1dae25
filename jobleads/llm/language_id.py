"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a text.  Each window of
fixed length keeps the strongest response of every filter, and a softmax layer
turns these into one score per language.  A text of any length is read whole,
window by window; its windows count by how many letters they hold.

The network is trained in numpy on passages of a bounded sample of labelled
documents, the same number for each language, so that rare ones are learnt too.
It sees bytes only, never where a text comes from.  For prediction its
embedding and filters are multiplied out into two tables over pairs of bytes;
a filter's response is then the sum of two entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
REACH = 4  # bytes that the widest filter reads


@dataclass(frozen=True)
class NetworkSettings:
    """``per_language`` bounds the documents that training sees of each language, ``passages`` what it takes from each.

    ``widths`` are bytes that a filter reads, ``REACH`` at most; there are ``filters`` of each."""

    per_language: int = 1_500
    passages: int = 2
    window: int = 256
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    embedding: int = 8
    steps: int = 1_000
    batch: int = 64
    seed: int = 17


def _windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in rows of ``length`` plus what filters read beyond, and how many rows each text fills."""
    rows = np.array([(len(t) + REACH - 2) // length + 1 for t in texts])
    joined = b"".join(t.ljust(int(n) * length, b"\0") for t, n in zip(texts, rows)) + bytes(REACH - 1)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), length + REACH - 1)[::length].copy()
    windows[np.cumsum(rows) - 1, length:] = 0  # there the next text begins
    return windows, rows


class ByteNetwork:
    """Embedding, filters of several widths, maximum over a window, softmax over ``languages``."""

    def __init__(self, languages: list[str], settings: NetworkSettings):
        s, rng = settings, np.random.default_rng(settings.seed)
        self.languages, self.settings = languages, s
        filters = s.filters * len(s.widths)
        # A narrow filter has no weight on the bytes beyond its width.
        width = np.repeat(s.widths, s.filters)
        self.used = (np.repeat(np.arange(REACH), s.embedding)[:, None] < width).astype(np.float32)
        self.weights = [w.astype(np.float32) for w in (
            rng.normal(0, 0.5, (256, s.embedding)),
            rng.normal(0, 1, (REACH * s.embedding, filters)) * self.used / np.sqrt(width * s.embedding),
            np.zeros(filters),
            rng.normal(0, filters**-0.5, (filters, len(languages))),
            np.zeros(len(languages)),
        )]

    def fit(self, codes: np.ndarray, language: np.ndarray) -> None:
        """Train on windows of bytes and the number of each one's language."""
        s, rng = self.settings, np.random.default_rng(self.settings.seed)
        state = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        # As many rounds over the windows as the steps take, so that few windows are learnt as well as many.
        rounds = np.concatenate([rng.permutation(len(codes)) for _ in range(-(-s.steps * s.batch // len(codes)))])
        for step in range(1, s.steps + 1):
            batch = rounds[(step - 1) * s.batch : step * s.batch]
            rate = 0.01 * (1 - step / (s.steps + 1))
            for w, g, (m, v) in zip(self.weights, self._gradients(codes[batch], language[batch]), state):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def _gradients(self, codes: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        table, kernel, bias, out, shift = self.weights
        rows = np.lib.stride_tricks.sliding_window_view(codes, REACH, axis=1)
        patches = table[rows].reshape(*rows.shape[:2], -1)
        response = patches @ kernel
        top = response.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(response, top[:, None], 1)[:, 0] + bias, 0)
        error = _softmax(pooled @ out + shift)
        error[np.arange(len(codes)), language] -= 1
        error /= len(codes)
        through = (error @ out.T) * (pooled > 0)
        each = np.arange(len(codes))[:, None]
        to_kernel = np.einsum("nfk,nf->kf", patches[each, top], through) * self.used
        to_table = np.zeros_like(table)
        np.add.at(to_table, rows[each, top], (through[..., None] * kernel.T).reshape(*top.shape, REACH, -1))
        return [to_table, to_kernel, through.sum(axis=0), pooled.T @ error, error.sum(axis=0)]

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to the first and to the last two bytes that a filter reads, for each pair of bytes."""
        table, kernel, *_ = self.weights
        one = [table @ k for k in np.split(kernel, REACH)]
        return tuple((one[i][:, None] + one[i + 1]).reshape(1 << 16, -1) for i in (0, 2))

    def scores(self, texts: list[bytes], tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probability of each language for each text; texts without letters have even ones."""
        _, _, bias, out, shift = self.weights
        windows, rows = _windows(texts, self.settings.window)
        logits = np.empty((len(windows), len(self.languages)), np.float32)
        letters = np.empty(len(windows), np.float32)
        for i in range(0, len(windows), 16):  # few enough for the processor's cache
            codes = windows[i : i + 16]
            pairs = codes[:, :-1].astype(np.uint16) << 8 | codes[:, 1:]
            response = tables[0].take(pairs[:, :-2], axis=0)
            response += tables[1].take(pairs[:, 2:], axis=0)
            logits[i : i + 16] = np.maximum(response.max(axis=1) + bias, 0) @ out + shift
            letters[i : i + 16] = ((codes | 32) - np.uint8(97) < 26).sum(axis=1) + (codes > 127).sum(axis=1)
        first = np.cumsum(rows) - rows
        return _softmax(
            np.add.reduceat(logits * letters[:, None], first) / np.maximum(np.add.reduceat(letters, first), 1)[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", settings: NetworkSettings = NetworkSettings()
) -> ByteNetwork:
    """A network for the languages of ``labelled``.

    Rows without a language or without text teach nothing.  Of each language the
    texts with the smallest hashes are taken, equal texts once, so the sample
    doesn't depend on how rows lie in partitions.
    """
    s = settings
    hashed = labelled.select(F.col(f"`{language_column}`").alias("lang"), F.col(f"`{text_column}`").alias("text")).where(
        "lang is not null and length(text) > 0").withColumn("hash", F.xxhash64("text"))
    start = f"1 + pmod(xxhash64(hash, i), greatest(length(text) - {s.window} + 1, 1))"
    passages = F.expr(f"transform(sequence(1, {s.passages}), i -> substring(text, cast({start} as int), {s.window}))")
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = hashed.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= s.per_language)
    # At most ``per_language`` rows of each language are sent to all tasks.
    found = hashed.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", passages.alias("passages"))
    sample = found.dropDuplicates(["lang", "hash"]).orderBy("lang", "hash").toPandas()
    languages = sorted(sample["lang"].unique())
    network = ByteNetwork(languages, s)
    if languages:
        texts = [(p.encode(), languages.index(lang)) for lang, own in zip(sample["lang"], sample["passages"]) for p in dict.fromkeys(own)]
        codes = np.stack([np.frombuffer(t[: s.window + REACH - 1].ljust(s.window + REACH - 1, b"\0"), np.uint8) for t, _ in texts])
        network.fit(codes, np.array([lang for _, lang in texts]))
    return network


def identify(docs: DataFrame, network: ByteNetwork, text_column: str = "text", block: int = 1 << 20) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Null texts and those without a letter are ``und`` with a score of 0, as is
    every text if the network has learnt no language.  ``block`` bounds the bytes
    scored at once, apart from a single longer text.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[bytes]]]:
        at, held, size = [], [], 0
        for i, text in enumerate(texts):
            if text is not None and any(map(str.isalpha, text)):
                at.append(i)
                held.append(text.encode())
                size += len(held[-1])
            if size >= block:
                yield at, held
                at, held, size = [], [], 0
        if held:
            yield at, held

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        tables = model.pair_tables()
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            for at, held in blocks(texts) if model.languages else ():
                scores = model.scores(held, tables)
                best[at], score[at] = scores.argmax(axis=1), scores.max(axis=1)
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return docs.withColumn("__found", predict(F.col(f"`{text_column}`"))).withColumns(
        {"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")
