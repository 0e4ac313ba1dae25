"""Approximate nearest neighbours by largest inner product, with a hash-prefix forest.

Every vector gets one long hash string per tree (a bit per random hyperplane).
A tree is simply the sorted array of those strings: vectors that agree on a
prefix lie side by side.  A query descends every tree to its longest matching
prefix, then all trees ascend together, one bit at a time, until the union of
their prefix ranges holds enough candidates.  Candidates are then ranked by
the exact inner product in double precision.

Spark deals the vectors into blocks by a hash of their id, and each block is
one forest of bounded size.  Every query visits every block, in groups of
bounded size, and the best of all blocks are merged.  The share of a block
that a query examines is the same however many blocks there are, so recall
does not depend on the size of the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForestSettings:
    """``candidates`` is how many vectors of a block a query examines at least
    (all of a smaller block)."""

    trees: int = 96
    bits: int = 20
    block_rows: int = 8_192
    query_rows: int = 2_048
    candidates: int = 4_096
    seed: int = 7


def usable(vector: str) -> str:
    """SQL condition: a vector with finite components that are not all zero."""
    v = f"`{vector}`"
    return (
        f"size({v}) > 0 and exists({v}, x -> x <> 0) and "
        f"forall({v}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )


class Forest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings):
        self.vectors, self.settings = vectors, settings
        planes = np.random.default_rng(settings.seed).standard_normal((vectors.shape[1], settings.trees * settings.bits))
        self.planes = planes.astype(np.float32)
        codes = self._hash(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as integers, one row per tree; the first hyperplane is the highest bit."""
        s = self.settings
        above = (vectors.astype(np.float32) @ self.planes) > 0
        weights = (1 << np.arange(s.bits - 1, -1, -1)).astype(np.int64)
        return (above.reshape(len(vectors), s.trees, s.bits) @ weights).T

    def _ranges(self, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the range of the sorted array that shares the first ``length`` bits."""
        shift = self.settings.bits - length
        prefixes, wanted = self.sorted >> shift, codes >> shift
        find = lambda side: np.stack([np.searchsorted(p, w, side) for p, w in zip(prefixes, wanted)])
        return find("left"), find("right")

    def candidates(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each query, the positions of its candidates in the block."""
        s, n = self.settings, len(self.vectors)
        found = [np.arange(n)] * len(queries)
        if n <= s.candidates:
            return found
        codes, open_ = self._hash(queries), np.arange(len(queries))
        # Prefixes much longer than the block can tell apart hold next to nothing; the ascent starts just above.
        for length in range(min(s.bits, math.ceil(math.log2(n)) + 2), 0, -1):
            low, high = self._ranges(codes[:, open_], length)
            enough = np.zeros(len(open_), bool)
            for i in np.flatnonzero((high - low).sum(axis=0) >= s.candidates):
                seen = np.zeros(n, bool)
                for order, a, b in zip(self.order, low[:, i].tolist(), high[:, i].tolist()):
                    seen[order[a:b]] = True
                near = np.flatnonzero(seen)
                if len(near) >= s.candidates:
                    found[open_[i]], enough[i] = near, True
            open_ = open_[~enough]
            if not len(open_):
                break
        return found


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, settings: ForestSettings
) -> pd.DataFrame:
    """The k nearest candidates of each query within one block."""
    found = []
    for query_id, query, near in zip(query_ids, queries, Forest(vectors, settings).candidates(queries)):
        near = near[ids[near] != query_id]
        rough = vectors[near] @ query
        if len(near) > k:
            # Keep everything that may tie with the k-th; the exact sums below settle the order.
            near = near[rough >= np.partition(rough, len(near) - k)[len(near) - k] - 1e-9]
        score = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of ``queries``: query_id, rank, vec_id, score.

    Both tables hold an integer id and an array of numbers.  A query's own id is
    never its neighbour.  Equal scores go to the smaller id; a repeated id counts
    once, with its best score.  Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do rows without an id; vectors of
    different lengths are not compared.
    """
    def rows(table: DataFrame) -> DataFrame:
        return table.where(usable(vector_column)).where(F.col(f"`{id_column}`").isNotNull()).select(
            F.col(f"`{id_column}`").cast("long").alias("id"),
            F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
            F.size(f"`{vector_column}`").alias("dims"),
        )

    data, asked = rows(vectors), rows(queries)
    blocks = max(1, math.ceil(data.count() / settings.block_rows))
    groups = max(1, math.ceil(asked.count() / settings.query_rows))
    dealt = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = data.withColumn("block", dealt(blocks, 1)).withColumn("part", every(groups))
    asked = asked.withColumn("part", dealt(groups, 2)).withColumn("block", every(blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left, right = left.sort_values("id"), right.sort_values("id")
        return best_in_block(
            left["id"].to_numpy(), np.stack(left["vector"]), right["id"].to_numpy(), np.stack(right["vector"]), k, settings
        )

    key = ["dims", "part", "block"]
    found = asked.groupBy(key).cogroup(data.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
