"""Global ordering with a 1-based rank, without a single-partition window.

Rows are range-partitioned and sorted on the order keys, each row gets its
position within its partition, and a prefix sum over the (few) per-partition
counts turns that into a global position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobleads.session import cut_lineage

_ID = "__row_id"


def ordered_rank(df: DataFrame, order: list, rank_col: str, partitions: int | None = None) -> DataFrame:
    """``df`` in ``order`` (a total order) with ``rank_col`` = 1-based position."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    with_id = cut_lineage(sorted_.withColumn(_ID, F.monotonically_increasing_id()))
    pid = F.shiftright(F.col(_ID), 33)
    counts = with_id.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the prefix sum runs over a table whose size is the partition count.
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")).alias(
            "__offset"
        ),
    )
    ranked = with_id.join(F.broadcast(offsets), pid == F.col("__pid"))
    local = F.col(_ID) - F.shiftleft(F.col("__pid"), 33)
    return ranked.withColumn(rank_col, (F.col("__offset") + local + 1).cast("long")).drop(_ID, "__pid", "__offset")


def final_order(arrival=("source_seq", "request_seq", "item_seq")) -> list:
    """Lead order: tier ascending, score descending, date string descending
    (undated last), then the dedup priority."""
    return [
        F.col("quality_tier").asc(),
        F.col("icp_score").desc(),
        F.col("posted_date").desc(),
        F.col("company").asc(),
        *[F.col(c).asc() for c in arrival],
    ]
