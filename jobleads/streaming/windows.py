"""Postings landed per source and hour, counted as they arrive.

The stream's state remembers every posting it has counted, without a time
limit, so replays never count and rows that land days later still do.  Each
micro-batch adds its counts; a window's total is their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads.functions import dates as D
from jobleads.sources import versions as V
from jobleads.streaming.landed import landed_stream, run_batches, stream_folder

WINDOW = ("source_seq", "window_start")


def count_landed(spark: SparkSession, folder: str, target: str, files_per_batch: int = 100) -> None:
    """Count the postings that landed since the last call into the table under ``target``."""
    landed = landed_stream(spark, folder, "job_postings", files_per_batch)
    new = landed.select("item_seq", "source_seq", "landed_at", "run_date").dropDuplicates(["item_seq"])

    def results(batch: DataFrame, number: int) -> dict[str, DataFrame]:
        hour = F.window("landed_at", "1 hour")["start"].alias("window_start")
        late = F.col("run_date") < D.utc_day(F.col("landed_at"))
        return {"counts": batch.groupBy("source_seq", hour).agg(F.count(F.lit(1)).alias("postings"), F.count_if(late).alias("late"))}

    run_batches(new, target, results)


def window_counts(spark: SparkSession, target: str) -> DataFrame:
    """Totals of every window so far."""
    counts = V.read_current(spark, target, "counts", "source_seq long, window_start timestamp, postings long, late long, batch int", "batch")
    return counts.groupBy(*WINDOW).agg(F.sum("postings").alias("postings"), F.sum("late").alias("late"))


def landing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over everything landed so far: per source and hour, distinct postings and how many were late."""
    target = stream_folder(spark, "landing_windows")
    count_landed(spark, folder, target)
    return window_counts(spark, target)
