"""Merkle manifest: one digest that stands for a whole dataset, and a proof for every row.

Each row is a leaf.  The leaves of a group (a language, a source) are ordered by
key, and runs of ``fan_out`` neighbours are hashed together, level by level,
until one digest stands for the group.  The groups' digests are hashed in the
same way to the root.  A row's proof holds the other digests of each run on its
way up; with them anyone can work out the root from the row alone.

A tree over many rows has about a seventh as many nodes above its leaves as it
has leaves, and proofs repeat them many times over.  So only every ``stride``-th
level is stored (*checkpoints*).  The nodes between two stored levels form
aligned subtrees of bounded size.  Whoever needs a proof works out the missing
nodes of a subtree again from the stored ones below it, takes the siblings and
drops the nodes (*recompute*).

A subtree is one row and belongs to one task, whatever share of the rows its
group holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobleads.session import cut_lineage


@dataclass(frozen=True)
class TreeSettings:
    """``fan_out`` neighbours share a parent; one level in ``stride`` is stored."""

    fan_out: int = 8
    stride: int = 3

    @property
    def subtree(self) -> int:
        """Nodes of a stored level below one node of the next."""
        return self.fan_out**self.stride


@dataclass(frozen=True)
class Manifest:
    """The stored levels of every group, lowest first, and those of the tree over the groups.

    A level has a row for each aligned subtree: ``grp``, ``block`` (its place in the group), ``total`` (nodes of the
    group on that level) and ``nodes`` (place, digest and, for leaves, the caller's own ``row``)."""

    groups: list[DataFrame]
    tree: list[DataFrame]
    settings: TreeSettings


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as UTF-8 length, colon, text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place`` (from 0, by key, then digest) within the group and the group's ``total``.

    Leaves are dealt by ranges of group and key.  What lies before a partition's part of a group is summed over
    partitions, so no task sees a whole group."""
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("grp").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    dealt = leaves.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    numbered = cut_lineage(dealt.withColumn("number", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("part", F.shiftright("number", 33))
    earlier = Window.partitionBy("of").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        numbered.groupBy(F.col("part").alias("in_part"), F.col("grp").alias("of"))
        .agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("total", F.sum("n").over(Window.partitionBy("of")))
    )
    return numbered.join(parts, (F.col("part") == F.col("in_part")) & F.col("grp").eqNullSafe(F.col("of"))).select(
        "grp", (F.col("number") - F.col("first") + F.col("before")).alias("place"), "total", "digest", "row")


def _with_levels(blocks: DataFrame, settings: TreeSettings) -> DataFrame:
    """``blocks`` with the digests of each level of the subtree: ``level0`` (stored) to ``level<stride>`` (its top)."""
    out = blocks.withColumn("level0", F.col("nodes.digest"))
    for i in range(settings.stride):
        parents = (
            f"transform(sequence(0, (size(level{i}) - 1) div {settings.fan_out}), "
            f"run -> sha2(array_join(slice(level{i}, run * {settings.fan_out} + 1, {settings.fan_out}), ''), 256))"
        )
        # A group that has come down to one node is done, even within a subtree.
        out = out.withColumn(f"level{i + 1}", F.expr(f"if(total > {settings.fan_out**i}, {parents}, level{i})"))
    return out


def _stored_levels(nodes: DataFrame, settings: TreeSettings) -> list[DataFrame]:
    """Levels from the leaves up to the one where every group is a single subtree."""
    levels = []
    while True:
        blocks = cut_lineage(
            nodes.groupBy("grp", F.expr(f"place div {settings.subtree}").alias("block"))
            .agg(F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
        )
        levels.append(blocks)
        if (blocks.agg(F.max("total")).first()[0] or 0) <= settings.subtree:
            return levels
        nodes = _with_levels(blocks, settings).select(
            "grp", F.col("block").alias("place"), F.expr(f"(total - 1) div {settings.subtree} + 1").alias("total"),
            F.col(f"level{settings.stride}")[0].alias("digest"), F.lit(None).cast("int").alias("row"))


def build(leaves: DataFrame, settings: TreeSettings = TreeSettings()) -> Manifest:
    """The manifest of ``leaves``: ``grp`` (string), ``key``, ``digest`` (lowercase hex) and ``row`` (an orderable struct to get back).

    Null groups and keys come first.  Leaves with the same key go by digest, so
    the root doesn't depend on how rows lie in partitions.  Without leaves the
    levels are empty.
    """
    groups = _stored_levels(_placed(cut_lineage(leaves.select("grp", "key", "digest", "row"))), settings)
    tops = _with_levels(groups[-1], settings).select(
        F.lit("").alias("grp"), F.col("grp").alias("key"), F.col(f"level{settings.stride}")[0].alias("digest"),
        F.struct(F.col("grp").alias("of")).alias("row"))
    return Manifest(groups, _stored_levels(_placed(tops), settings), settings)


def _steps(settings: TreeSettings) -> str:
    """SQL for the steps from node number ``i`` of a subtree to its top: digests left and right of it in each run."""
    steps = []
    for level in range(settings.stride):
        at, fan = f"cast(i div {settings.fan_out**level} as int)", settings.fan_out
        left = f"array_join(slice(level{level}, {at} - {at} % {fan} + 1, {at} % {fan}), '')"
        right = f"array_join(slice(level{level}, {at} + 2, {fan - 1} - {at} % {fan}), '')"
        steps.append(f"if(total > {fan**level}, array(struct({left} as left, {right} as right)), array())")
    return f"concat({', '.join(steps)})"


def _descend(levels: list[DataFrame], above: DataFrame, settings: TreeSettings) -> DataFrame:
    """Leaves with their way up: from the highest stored level down, one aligned subtree at a time.

    ``above`` has for each group (``of``) the steps from its top to the root (``onward``) and what else its leaves are told (``told``)."""
    above = above.withColumn("under", F.lit(0).cast("long"))
    for level in reversed(levels):
        met = level.join(above, (F.col("block") == F.col("under")) & F.col("grp").eqNullSafe(F.col("of")))
        nodes = _with_levels(met, settings).select("grp", "told", F.expr(
            f"inline(transform(nodes, (n, i) -> struct(n.place as place, n.digest as digest, n.row as row, concat({_steps(settings)}, onward) as steps)))"))
        above = nodes.select(F.col("grp").alias("of"), F.col("place").alias("under"), F.col("steps").alias("onward"), "told")
    return nodes


def prove(manifest: Manifest) -> DataFrame:
    """Every leaf's ``row`` and ``digest``, its group's ``subroot``, the ``root``, and its proof.

    The proof, ``steps``, has for each level the digests to the left and to the
    right of the way up, each joined to one text; both are empty where a node has
    no siblings.  A dataset of one row has no steps.
    """
    settings = manifest.settings
    start = F.from_json(F.lit("[]"), "array<struct<left: string, right: string>>")
    root = _with_levels(manifest.tree[-1], settings).select(
        F.col("grp").alias("of"), start.alias("onward"), F.col(f"level{settings.stride}")[0].alias("told"))
    tops = _descend(manifest.tree, root, settings).select(
        "row.of", F.col("steps").alias("onward"), F.struct(F.col("digest").alias("subroot"), F.col("told").alias("root")).alias("told"))
    return _descend(manifest.groups, tops, settings).select("row", "digest", "told.subroot", "told.root", "steps")


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
