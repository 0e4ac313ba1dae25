"""Tables whose parts are replaced by writing them anew.

A table consists of parts: run dates, or the batches of a stream.  Every write
makes a new *version* that holds some parts in full, and then names them in the
table's list of versions.  The newest version named for a part is its current
content, also when it has no rows.  So a rerun replaces exactly the parts it
worked on, a write that breaks off changes nothing, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIST_SCHEMA = "part string, version string"


def new_version() -> str:
    """A name that sorts after all earlier ones."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def write_part_tables(folder: str, version: str, tables: dict[str, DataFrame], by: str) -> dict[str, str]:
    """Write ``tables`` (by name) as ``version``, each partitioned by the column ``by`` of parts; returns their paths."""
    paths = {name: f"{folder.rstrip('/')}/{name}/version={version}" for name in tables}
    for name, df in tables.items():
        df.write.partitionBy(by).parquet(paths[name])
    return paths


def commit(spark: SparkSession, folder: str, version: str, parts: DataFrame) -> None:
    """Make ``version`` the current one of ``parts`` (one column)."""
    listed = parts.select(F.col(parts.columns[0]).cast("string").alias("part")).distinct().withColumn("version", F.lit(version))
    listed.coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/versions")


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current ``version`` of each ``part``."""
    path = f"{folder.rstrip('/')}/versions"
    if not exists(spark, path):
        return spark.createDataFrame([], LIST_SCHEMA)
    return spark.read.schema(LIST_SCHEMA).parquet(path).groupBy("part").agg(F.max("version").alias("version"))


def read_current(spark: SparkSession, folder: str, name: str, schema: str, by: str) -> DataFrame:
    """Table ``name`` with the current content of every part."""
    path = f"{folder.rstrip('/')}/{name}"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(f"{schema}, version string").parquet(path)
    current = current_versions(spark, folder).withColumnRenamed("version", "current_version")
    # One row for each run date or batch.
    kept = table.join(F.broadcast(current), (F.col("version") == F.col("current_version")) & (F.col(by).cast("string") == F.col("part")), "left_semi")
    return kept.drop("version")
