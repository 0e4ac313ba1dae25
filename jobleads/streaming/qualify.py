"""Qualifying postings continuously as they land.

``job_postings`` is read as a file stream.  Each micro-batch is qualified
with the batch operators (``as_of`` is fixed, so a posting's verdict never
changes after it lands) and upserted into a Parquet table keyed by
``item_seq``: rows whose key is already present are skipped.  Replays inside
a batch collapse there; replays in later batches, and a batch re-run after a
restart, find their key already written.  Progress lives in the stream's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobleads.operators import qualify as Q
from jobleads.plans import leads as L
from jobleads.sources import tables as TB
from jobleads.sources.versions import exists as _table_exists
from jobleads.streaming.landed import landed_stream, stream_folder

AS_OF = Q.DEFAULT_AS_OF
STREAM_COLUMNS = (
    "item_seq", "quality_tier", "icp_score", "company_domain", "job_title", "role_family", "job_url",
    "url_key", "company_key", "title_key", "score_reasons",
)


def upsert_new_keys(batch: DataFrame, target: str, key: str = "item_seq") -> None:
    """Append the rows of ``batch`` whose ``key`` is not yet in the table at ``target``."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key])
    if _table_exists(spark, target):
        fresh = fresh.join(spark.read.parquet(target).select(key), key, "left_anti")
    fresh.write.mode("append").parquet(target)


def start_qualified_stream(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    as_of: str = AS_OF,
    trigger: dict | None = None,
    files_per_batch: int = 100,
):
    """Start the stream; returns the running query."""
    source = landed_stream(spark, folder, "job_postings", files_per_batch)
    suffixes = TB.domain_suffixes(spark, folder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        q = L.qualified_from(batch, suffixes, as_of).select(*STREAM_COLUMNS)
        upsert_new_keys(q, target)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def qualified_leads_stream(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Run the stream over everything landed so far and return the table it maintains.

    ``jobleads.stream.dir`` names the folder of its table and progress; a later
    call with the same folder goes on where this one ended.  Without it each call starts anew."""
    base = stream_folder(spark, "qualified_leads")
    target, checkpoint = f"{base}/table", f"{base}/checkpoint"
    query = start_qualified_stream(spark, folder, target, checkpoint, as_of)
    query.awaitTermination()
    if not _table_exists(spark, target):
        return spark.createDataFrame([], L.qualified(spark, folder, as_of).select(*STREAM_COLUMNS).schema)
    return spark.read.parquet(target)
