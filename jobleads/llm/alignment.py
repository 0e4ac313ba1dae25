"""Alignment of two tokenizers over the same texts.

A byte-level vocabulary (side A) and one of sentence pieces (side B) cut a text
at different places.  This module says which tokens cover the same bytes, which
teacher and student models with different vocabularies need:

* a *link* is a token of A and a token of B whose bytes overlap;
* a *group* is the smallest run of tokens of both sides that covers the same bytes.

Documents are aligned in lots.  Positions count the bytes of the lot, and a
pandas ``merge_asof`` keyed by document finds for each token's start the token
of the other side that covers it.  Of two overlapping tokens one starts within
the other, so both directions together give all links.  Where a token and its
counterpart start together, the tokens before them ended together: a group
begins.

How telling a link is depends on the corpus: `count_links` counts the documents
that hold each pair of ids linked.  A lot lists its distinct pairs once and its
documents refer to that list, so only the lists are joined with the counts, and
each lot gets the counts of its own pairs back.  Nothing is broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobleads.llm.byte_bpe import SPLIT_PATTERN
from jobleads.session import stored


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary, from the content of its ``tokenizer.json``."""

    content: str

    @cached_property
    def entries(self) -> list[bytes]:
        """Bytes of each id."""
        read = json.loads(self.content)
        special = {t["content"] for t in read["added_tokens"]}
        letters = _byte_letters()
        ids = {i: bytes(map(letters.__getitem__, t)) for t, i in read["model"]["vocab"].items() if t not in special}
        return [ids.get(i, b"") for i in range(max(ids) + 1)]

    @cached_property
    def _merges(self) -> tiktoken.Encoding:
        # Ids of this kind of vocabulary grow in the order of its merges, so they serve as ranks.
        ranks = {entry: i for i, entry in enumerate(self.entries) if entry}
        return tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text with a space before it."""
        return [self._merges.encode_ordinary(" " + text) for text in texts]


@dataclass(frozen=True)
class PieceVocabulary:
    """A sentence-piece vocabulary that puts a space before the text, from the content of its model file."""

    content: bytes

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def entries(self) -> list[bytes]:
        model = self._model
        return [
            bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(len(model))))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def read_vocabularies(byte_path: str, piece_path: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    """Both sides from local files."""
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        return ByteVocabulary(a.read()), PieceVocabulary(b.read())


class Aligner:
    """Aligns lots of texts; made once for each task."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary):
        self.sides = (a, b)
        self.lengths = [np.array(list(map(len, side.entries))) for side in self.sides]
        # How a token is written: within a group ids are joined by commas; a bar leads to side B, a semicolon to the next group.
        self.written = [sep + str(i) for side, first in zip(self.sides, ";|") for i in range(len(side.entries)) for sep in (first, ",")]
        self.pairs = len(a.entries) * len(b.entries)

    def encode(self, texts: list[str | None]) -> list[list[list[int]]]:
        """Ids of each side; none on both sides where a text is empty or a side doesn't give its bytes back."""
        given = [text or "" for text in texts]
        both = [side.encode(given) for side in self.sides]
        for i, text in enumerate(given):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(side.entries.__getitem__, ids[i])) != whole for side, ids in zip(self.sides, both)):
                both[0][i] = both[1][i] = []
        return both

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """One row per text, see `align`; the first one also has the lot's list of distinct pairs."""
        both = self.encode(texts)
        n = [np.fromiter(map(len, ids), np.int64, len(texts)) for ids in both]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, count.sum()) for side, count in zip(both, n)]
        docs = [np.repeat(np.arange(len(texts)), count) for count in n]
        starts = [np.cumsum(lengths[own]) - lengths[own] for lengths, own in zip(self.lengths, ids)]
        frames = [
            pd.DataFrame({"doc": doc, "start": start, "met": start, "token": np.arange(len(start))})
            for doc, start in zip(docs, starts)
        ]
        covering = [
            pd.merge_asof(frames[side][["doc", "start"]], frames[1 - side], on="start", by="doc") for side in (0, 1)
        ]
        token = [c["token"].to_numpy() for c in covering]
        begins = [c["met"].to_numpy() == start for c, start in zip(covering, starts)]

        # Links: where both tokens start together, both directions found the same one.
        inner = ~begins[1]
        link_a = np.concatenate([ids[0], ids[0][token[1][inner]]])
        link_b = np.concatenate([ids[1][token[0]], ids[1][inner]])
        link_doc = np.concatenate([docs[0], docs[1][inner]])
        held, times = np.unique(link_doc * self.pairs + link_a * len(self.sides[1].entries) + link_b, return_counts=True)
        pairs, codes, in_docs = np.unique(held % self.pairs, return_inverse=True, return_counts=True)
        ends = np.searchsorted(held, np.arange(len(texts) + 1) * self.pairs).astype(np.int32)
        count = lambda doc: np.bincount(doc, minlength=len(texts))
        a, b = np.divmod(pairs, len(self.sides[1].entries))
        once = lambda values, kind: pa.array([values] + [None] * (len(texts) - 1), pa.list_(kind))
        return {
            "n_a": pa.array(n[0]), "n_b": pa.array(n[1]), "n_groups": pa.array(count(docs[0][begins[0]])),
            "n_links": pa.array(count(link_doc)), "groups": pa.array(self._groups(ids, begins, n), pa.string()),
            "codes": pa.ListArray.from_arrays(ends, codes.astype(np.int32)),
            "times": pa.ListArray.from_arrays(ends, times.astype(np.int32)),
            "pairs": once(a << 32 | b, pa.int64()), "in_docs": once(in_docs, pa.int64()),
        }

    def _groups(self, ids: list[np.ndarray], begins: list[np.ndarray], n: list[np.ndarray]) -> Iterable[str]:
        """Each document's groups in order: A's ids, a bar, B's ids; groups are parted by semicolons."""
        first = [np.flatnonzero(b) for b in begins]
        group = [np.cumsum(b) - 1 for b in begins]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        # Before a token of A stand B's tokens of earlier groups; before one of B, A's tokens up to its own group.
        order[np.arange(len(ids[0])) + first[1][group[0]]] = 2 * ids[0] + ~begins[0]
        order[np.arange(len(ids[1])) + np.append(first[0][1:], len(ids[0]))[group[1]]] = (
            2 * (len(self.sides[0].entries) + ids[1]) + ~begins[1])
        ends = np.cumsum(n[0] + n[1])
        return ("".join(map(self.written.__getitem__, order[a:b].tolist()))[1:] for a, b in zip([0, *ends], ends))


def align(
    docs: DataFrame,
    a: ByteVocabulary,
    b: PieceVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    lot: int = 2_000_000,
) -> DataFrame:
    """One row per document: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` and ``groups``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` with ids in order.  Texts that are
    null or empty, or that a side can't give back byte for byte, have no tokens,
    zeros and ``''``.  Repeated rows each keep their row.  ``lot`` is the number of
    characters aligned at once; a longer text is a lot of its own.  The columns
    ``lot``, ``codes``, ``times``, ``pairs`` and ``in_docs`` are for `count_links`.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a, b))
    source = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def lots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Scalar], list[str | None]]]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids.append(key)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= lot:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(*shared.value), TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(lots(batches), number):
            yield pa.RecordBatch.from_pydict(
                {"lot": pa.array([number] * len(ids), pa.int64()), "id": pa.array(ids, ids[0].type), **aligner.align(texts)})

    return source.mapInArrow(
        run, f"lot long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "codes array<int>, times array<int>, pairs array<long>, in_docs array<long>").withColumnRenamed("id", id_column)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (from `align`) with how its links fare in the whole corpus, without the columns for that.

    A pair's count is the number of documents that hold its two ids linked.
    ``n_best`` is how many links of a document have the highest count that their
    id of side A reaches with any partner, ties included; ``count_sum`` is the sum
    of the counts of its links.
    """
    aligned = stored(aligned)
    of_a = F.shiftright("pair", 32)
    listed = aligned.where("pairs is not null").select("lot", F.posexplode(F.arrays_zip("pairs", "in_docs")).alias("code", "found")).select(
        "lot", "code", F.col("found.pairs").alias("pair"), F.col("found.in_docs").alias("docs"))
    corpus = listed.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy(of_a)))
    known = listed.join(corpus, "pair").select(F.col("lot").alias("in_lot"), "code", "count", "best")
    kept = aligned.drop("lot", "codes", "times", "pairs", "in_docs")
    names = kept.columns

    def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        code = counts["code"].to_numpy()
        count, best = np.zeros((2, len(code)), np.int64)
        count[code], best[code] = counts["count"].to_numpy(), counts["best"].to_numpy()
        codes, times = (docs[c].combine_chunks() for c in ("codes", "times"))
        ends = np.append(0, np.cumsum(codes.value_lengths().to_numpy(zero_copy_only=False)))
        each, often = codes.flatten().to_numpy(), times.flatten().to_numpy()
        total = lambda weight: pa.array(np.diff(np.append(0, np.cumsum(weight[each] * often))[ends]))
        return docs.select(names).append_column("n_best", total(best)).append_column("count_sum", total(count))

    schema = T.StructType([*kept.schema.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return aligned.groupBy("lot").cogroup(known.groupBy("in_lot")).applyInArrow(look_up, schema)
