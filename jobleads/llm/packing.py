"""Packing of encoded documents into training sequences of one length.

Documents longer than a sequence are split; no token is lost.  The pieces are
then packed best-fit-decreasing: longest first, each into the open sequence
that it fills best.  A segment tree over free capacities finds that sequence
in logarithmic time.

Packing needs no global order.  Each task packs the documents it reads in
windows of a bounded number of tokens, so there is no shuffle, memory is
bounded, and only the last sequences of a window can have room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CapacityTree:
    """Open sequences by free capacity; finds the smallest capacity that is enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, sequence: int, free: int) -> None:
        self.open[free].append(sequence)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (sequence, free) with the least free capacity >= ``needed``."""
        node = needed + self.leaves
        if not self.count[node]:
            # Up until a right neighbour holds something, then down its left edge.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.count[node]:
                    node += 1
        free = node - self.leaves
        self._change(free, -1)
        return self.open[free].pop(), free


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Positions in ``sizes`` (each from 1 to ``length``) per packed sequence."""
    tree, packed = CapacityTree(length), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if found is None:
            packed.append([i])
            sequence, free = len(packed) - 1, length - size
        else:
            sequence, free = found[0], found[1] - size
            packed[sequence].append(i)
        if free:
            tree.add(sequence, free)
    return packed


def _pack_window(ids: list[int], tokens: list[np.ndarray], length: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    """Packed rows of one window, in batches of bounded size."""
    doc = np.concatenate([np.full(max(1, -(-len(t) // length)), d) for d, t in enumerate(tokens)])
    first = np.concatenate([np.arange(0, max(1, len(t)), length) for t in tokens])
    ends = np.array([len(t) for t in tokens])[doc]
    sizes = np.minimum(ends - first, length)
    doc, first, sizes = doc[sizes > 0], first[sizes > 0], sizes[sizes > 0]
    packed = best_fit_decreasing(sizes, length)
    for k in range(0, len(packed), 128):
        part = packed[k : k + 128]
        matrix = np.full((len(part), length), pad_id, np.int32)
        places = np.zeros((len(part), length), np.int32)
        for row, members in enumerate(part):
            at = 0
            for m in members:
                n = sizes[m]
                matrix[row, at : at + n] = tokens[doc[m]][first[m] : first[m] + n]
                places[row, at : at + n] = np.arange(n)
                at += n
        rows = lambda m: pa.ListArray.from_arrays(np.arange(0, m.size + 1, length, dtype=np.int32), m.ravel())
        yield pa.RecordBatch.from_pydict({
            "doc_ids": pa.array([[ids[doc[m]] for m in members] for members in part], pa.list_(pa.int64())),
            "doc_offsets": pa.array([first[members] for members in part], pa.list_(pa.int64())),
            "segment_ends": pa.array([np.append(0, np.cumsum(sizes[members])) for members in part], pa.list_(pa.int32())),
            "token_ids": rows(matrix),
            "position_ids": rows(places),
        })


def pack(
    encoded: DataFrame,
    length: int = 2_048,
    pad_id: int = 50_256,
    window_tokens: int = 4_000_000,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Sequences of ``length`` tokens from ``encoded`` (ids as little-endian unsigned 32-bit integers).

    Each row has ``token_ids`` and ``position_ids`` (arrays of ``length``; positions
    restart at 0 with each segment), ``segment_ends`` (cumulative segment lengths
    from 0, for attention that must not cross documents), and for each segment its
    document in ``doc_ids`` and the token it starts at in ``doc_offsets``.  What
    follows the last segment end is ``pad_id`` at position 0.  Documents without
    tokens (null or empty ids) fill nothing and appear in no row.
    """
    source = encoded.where(F.octet_length(f"`{ids_column}`") > 0).select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{ids_column}`").alias("ids")
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens, held = [], [], 0
        for batch in batches:
            for key, value in zip(batch["id"].to_pylist(), batch["ids"]):
                ids.append(key)
                tokens.append(np.frombuffer(value.as_py(), "<u4"))
                held += len(tokens[-1])
                if held >= window_tokens:
                    yield from _pack_window(ids, tokens, length, pad_id)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from _pack_window(ids, tokens, length, pad_id)

    return source.mapInArrow(
        packed,
        "doc_ids array<long>, doc_offsets array<long>, segment_ends array<int>, token_ids array<int>, position_ids array<int>",
    )
