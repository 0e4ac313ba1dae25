"""Exact similarity join of documents by Jaccard similarity of word shingles.

Documents with equal shingle sets are one *set* from the start.  Different sets
are joined in three steps:

1. *Index lists.*  Shingles have one global order, frequent ones last.  Two
   similar sets must share some of their first shingles, so only those are
   listed.  A list is sorted by set size and cut into blocks; pairs of blocks
   whose sizes and positions cannot lead to enough overlap are skipped whole.
   What remains proposes pairs, and a long list, which only groups of near
   copies have, proposes a star instead of all its pairs.
2. *Groups.*  Connected proposals form groups, and each set travels once, to
   its group.  Large groups are cut into blocks, and every pair of blocks is one
   unit of work of bounded size.
3. *Answers from answers.*  Within a unit, the overlaps of a set with all others
   follow from those of the set before it: only the shingles in which the two
   differ are looked up.  Near copies differ in few.  Links that join nothing
   new are counted but not written.

The result is exact: the order of shingles only decides how much work there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobleads.operators.components import connected_components
from jobleads.session import cut_lineage


# One more common shingle than needed is asked of a pair for so many shingles of the smaller set.
SPARE = 40


@dataclass(frozen=True)
class JoinSettings:
    """``percent`` is the least similarity.  Shingles in more than ``frequent`` documents come
    last in the order; ``table_bits`` bounds what is sent to the tasks about them.
    ``unit_sets`` and ``unit_shingles`` bound the blocks of a unit of work."""

    words: int = 4
    percent: int = 85
    frequent: int = 48
    table_bits: int = 1 << 24
    list_block: int = 16
    unit_sets: int = 512
    unit_shingles: int = 1_000_000


class Shingler(dict):
    """Hashes of a text's distinct word shingles; remembers the hashes of a bounded number of words."""

    def __init__(self, words: int, remembered: int = 400_000):
        super().__init__()
        self.words, self.remembered = words, remembered
        self.factors = np.random.default_rng(1).integers(1, 1 << 62, words, np.uint64) * np.uint64(2) + np.uint64(1)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted 64-bit hashes; a text of fewer words is one shingle, one without words has none."""
        words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
        if not words:
            return np.zeros(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.words, len(words))
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            mixed += hashes[k : len(words) - size + 1 + k] * self.factors[k]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return np.unique(mixed)


def least_overlap(size, percent: int):
    """Shingles that a set of ``size`` shares at least with any similar set."""
    return -(-percent * size // 100)


def spare(size):
    """How many common shingles beyond the first are asked of a pair; chance meetings of large sets have fewer."""
    return size // SPARE


def frequent_shingles(texts: DataFrame, settings: JoinSettings) -> np.ndarray:
    """Bit table of the shingles in many documents.

    Only shingles with small hashes can come early in the order, so only those are counted, in all documents."""
    low = np.uint64((1 << 64) // 3)

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(settings.words)
        for batch in batches:
            found = [shingler.shingles(t.as_py()) for t in batch["text"]]
            found = np.concatenate([f[: np.searchsorted(f, low)] for f in found] or [np.zeros(0, np.uint64)])
            values, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts.astype(np.int32))], ["shingle", "n"])

    counted = texts.mapInArrow(early, "shingle long, n int").groupBy("shingle").agg(F.sum("n").alias("n"))
    place = F.pmod("shingle", F.lit(settings.table_bits))
    longs = counted.where(F.col("n") > settings.frequent).groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(pmod(shingle, {settings.table_bits}) & 63 as int)))").alias("bits")).toPandas()
    table = np.zeros(settings.table_bits // 64, np.int64)
    table[longs["at"].to_numpy(np.int64)] = longs["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little")


def read_sets(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """(id, size, digest, first): per document its set's size and digest, and its first shingles in the global order."""
    frequent = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent_shingles(docs.select("text"), settings)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, last = Shingler(settings.words), np.unpackbits(frequent.value).astype(bool)
        for batch in batches:
            sizes, digests, first = [], [], []
            for text in batch["text"]:
                found = shingler.shingles(text.as_py())
                size = len(found)
                sizes.append(size)
                digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                late = last[found.view(np.int64) % settings.table_bits]
                wanted = size - least_overlap(size, settings.percent) + 1 + spare(size) if size else 0
                first.append(np.concatenate([found[~late], found[late]])[:wanted].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(first, pa.list_(pa.int64()))],
                ["id", "size", "digest", "first"])

    return docs.select("id", "text").mapInArrow(sets, "id long, size int, digest binary, first array<long>")


def pairs_of_list(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray, settings: JoinSettings) -> Iterator[tuple]:
    """Pairs of one index list (sorted by size) whose sizes and positions allow enough overlap."""
    block, left = settings.list_block, sizes - places
    for b in range(0, len(ids), block):
        for a in range(0, b + block, block):
            one, two = slice(a, a + block), slice(b, b + block)
            # The whole pair of blocks is skipped if its most favourable members fail.
            if sizes[one].max() * 100 < sizes[two].min() * settings.percent:
                continue
            best = min(left[one].max(), left[two].max()) + spare(sizes[one].max())
            if best * 100 < sizes[two].min() * settings.percent:
                continue
            small, large = sizes[one][:, None], sizes[two][None, :]
            # What follows in both sets, and the common shingles that may precede without being asked for.
            overlap = np.minimum(left[one][:, None], left[two][None, :]) + spare(small)
            enough = overlap * (100 + settings.percent) >= settings.percent * (small + large)
            fits = enough & (small * 100 >= large * settings.percent)
            if a == b:
                fits &= np.tri(*fits.shape, -1, dtype=bool).T
            i, j = np.nonzero(fits)
            if len(i):
                yield ids[one][i], ids[two][j], np.minimum(sizes[one][i], sizes[two][j])


def propose(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """(src, dst): pairs of sets that share enough of their first shingles, or a star of a long list."""
    # Sets of fewer shingles are similar to equal ones only.
    least = -(-100 // (100 - settings.percent))
    listed = sets.where(F.col("size") >= least - 1).select("id", "size", F.posexplode("first").alias("place", "shingle"))
    names = ["src", "dst", "size", "long"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch[c].to_numpy() for c in ("shingle", "size", "id", "place")]
            rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            held = [x[last:] for x in rows]  # the last list may go on in the next batch
            yield from lists(*[x[:last] for x in rows])
        if held is not None:
            yield from lists(*held)

    def lists(shingles, sizes, ids, places) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])) if len(shingles) else np.zeros(0, int)
        ends = np.append(starts[1:], len(shingles))
        found = []
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            if b - a > settings.frequent * 2:
                low = ids[a:b].min()
                found.append((np.full(b - a, low), ids[a:b], np.full(b - a, -1)))
            else:
                found += pairs_of_list(ids[a:b], sizes[a:b].astype(np.int64), places[a:b], settings)
        if found:
            one, two, size = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two)), pa.array(size.astype(np.int32)), pa.array(size < 0)], names)

    found = listed.repartition("shingle").sortWithinPartitions("shingle", "size", "id").select("shingle", "size", "id", "place")
    counted = found.mapInArrow(pairs, "src long, dst long, size int, long boolean").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"), F.max("size").alias("size"), F.max("long").alias("long"))
    return counted.where(F.col("long") | (F.col("n") > F.floor(F.col("size") / SPARE))).select("src", "dst")


def links_of_unit(ids, copies, sets, left, right, percent: int) -> tuple[list, np.ndarray]:
    """Exact links between the sets at ``left`` and those at ``right`` (positions; equal lists mean all pairs within).

    Returns links that join something new, and for each set the documents it is linked to."""
    within = left is right
    sizes, linked = np.array([len(s) for s in sets]), np.zeros(len(sets), np.int64)
    every, local = np.unique(np.concatenate([sets[i] for i in right]), return_inverse=True)
    owner = np.repeat(np.arange(len(right)), sizes[right])
    by_shingle = np.argsort(local, kind="stable")
    bounds = np.append(0, np.cumsum(np.bincount(local, minlength=len(every))))
    owner = owner[by_shingle]

    def count(shingles: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each set at ``right`` has."""
        at = np.searchsorted(every, shingles)
        at = at[at < len(every)][every[at[at < len(every)]] == shingles[at < len(every)]]
        start, length = bounds[at], bounds[at + 1] - bounds[at]
        take = np.repeat(start - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
        return np.bincount(owner[take], minlength=len(right))

    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links, before, overlap = [], np.zeros(0, np.uint64), np.zeros(len(right), np.int64)
    for place, i in enumerate(left):
        new, gone = np.setdiff1d(sets[i], before, True), np.setdiff1d(before, sets[i], True)
        overlap = overlap + count(new) - count(gone) if len(new) + len(gone) < sizes[i] else count(sets[i])
        before = sets[i]
        union = sizes[i] + sizes[right] - overlap
        similar = overlap * 100 >= percent * union
        if within:
            similar[place] = False
        partners = right[similar]
        linked[i] += copies[partners].sum()
        if not within:
            linked[partners] += copies[i]
        for j in partners.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                links.append((ids[i], ids[j]))
    return links, linked


def join_groups(docs: DataFrame, sets: DataFrame, groups: DataFrame, settings: JoinSettings) -> DataFrame:
    """(src, dst, links): links between sets that join something new, and per set (src = dst) its linked documents."""
    members = sets.join(groups, "id").select("id", "size", "copies", "digest", "group")
    total = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("n") / settings.unit_sets, F.col("shingles") / settings.unit_shingles)).cast("int")
    members = cut_lineage(members.join(total.select("group", blocks.alias("blocks")), "group"))

    # Most documents have no similar one.  A bit table of fixed size keeps their texts out of the shuffle.
    place = f"pmod(xxhash64(id), {settings.table_bits})"
    longs = members.groupBy(F.expr(f"shiftright({place}, 6)").alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({place} & 63 as int)))").alias("bits")).toPandas()
    table = np.zeros(settings.table_bits // 64, np.int64)
    table[longs["at"].to_numpy(np.int64)] = longs["bits"]
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(settings.words)
        for batch in batches:
            at = batch["place"].to_numpy()
            chosen = np.flatnonzero((wanted.value[at >> 6] >> (at & 63)) & 1)
            if len(chosen):
                found = [shingler.shingles(batch["text"][int(i)].as_py()).tobytes() for i in chosen]
                digests = [blake2b(f, digest_size=16).digest() for f in found]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(chosen)), pa.array(digests, pa.binary()), pa.array(found, pa.binary())], ["id", "digest", "shingles"])

    texts = docs.select("id", "text", F.expr(place).alias("place")).mapInArrow(read, "id long, digest binary, shingles binary")
    block = F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int")
    # Block b meets every block, itself included; a unit is named by both, the smaller first.
    units = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (
        texts.join(members, ["id", "digest"]).dropDuplicates(["id", "digest"])
        .withColumn("block", block).select("*", units)
        .select("group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "id", "copies", "shingles")
    )

    def unit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["shingles", "id"])  # near copies often begin alike
        ids, copies, block = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        left = np.flatnonzero(block == rows["a"].iloc[0])
        right = left if rows["a"].iloc[0] == rows["b"].iloc[0] else np.flatnonzero(block == rows["b"].iloc[0])
        links, linked = links_of_unit(ids, copies, sets, left, right, settings.percent) if len(left) and len(right) else ([], [])
        out = [(int(a), int(b), 0) for a, b in links] + [(int(i), int(i), int(n)) for i, n in zip(ids, linked) if n]
        return pd.DataFrame(out, columns=["src", "dst", "links"])

    return dealt.groupBy("group", "a", "b").applyInPandas(unit, "src long, dst long, links long")


def link_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id that links lead to, its own included;
    ``n_links`` counts the other documents it is directly linked to.  Texts that
    are null, empty or without words have no shingles and no links.  Rows that
    share an id count as one document in links; rows without an id are left out.
    """
    source = docs.where(f"`{id_column}` is not null").select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    found = cut_lineage(read_sets(source, settings))
    # One set stands for all documents that have it, under their smallest id.
    sets = cut_lineage(found.where("size > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("first").alias("first")))
    near = connected_components(propose(sets, settings))
    groups = near.select(F.col("node").alias("id"), F.col("component").alias("group")).unionByName(
        near.select(F.col("component").alias("id"), F.col("component").alias("group")).distinct())
    links = cut_lineage(join_groups(source, sets, groups, settings))
    classes = connected_components(links.where("links = 0").select("src", "dst"))
    direct = links.where("links > 0").groupBy(F.col("src").alias("rep")).agg(F.sum("links").alias("links"))
    named = (
        sets.select("digest", F.col("id").alias("rep"), "copies")
        .join(classes.select(F.col("node").alias("rep"), "component"), "rep", "left").join(direct, "rep", "left")
    )
    return found.select("id", "size", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_column),
        F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "rep", "id").alias("component_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", settings: JoinSettings = JoinSettings()) -> DataFrame:
    """``docs`` with one document of each linked group, that with the smallest id; rows without an id stay."""
    linked = link_documents(docs, id_column, text_column, settings)
    others = linked.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct()
    return docs.join(others, id_column, "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
