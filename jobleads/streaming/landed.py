"""What all streams share: landed tables as streams, and batches written so that each counts once.

A stream's results are parts of a versioned table (see `jobleads.sources.versions`),
one part for each micro-batch.  A batch that runs again after a stop writes a new
version of its part, which takes the place of the first one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads.session import ensure_checkpoint_dir
from jobleads.sources import tables as TB
from jobleads.sources import versions as V


def landed_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 100) -> DataFrame:
    """Files of a landed table as they arrive, oldest first."""
    schema = TB.read_table(spark, folder, table).schema
    # A pattern, because a stream takes a plain path for a folder and the table may be one file.
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{table}.parque[t]")
    )


def stream_folder(spark: SparkSession, name: str) -> str:
    """Where a stream keeps its tables and progress: ``name`` in ``jobleads.stream.dir``, to go on from there.

    Without that setting every call starts anew in a folder beside the checkpoints."""
    base = spark.conf.get("jobleads.stream.dir", None)
    return f"{base.rstrip('/')}/{name}" if base else f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}_{uuid.uuid4().hex}"


def run_batches(source: DataFrame, folder: str, results: Callable[[DataFrame, int], dict[str, DataFrame]]) -> None:
    """Process all that has landed and not yet been read; write the tables that ``results`` gives for each batch."""

    def each_batch(batch: DataFrame, number: int) -> None:
        version = V.new_version()
        tables = {name: df.withColumn("batch", F.lit(number)) for name, df in results(batch, number).items()}
        V.write_part_tables(folder, version, tables, "batch")
        V.commit(batch.sparkSession, folder, version, batch.sparkSession.range(1).select(F.lit(number)))

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{folder}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()
