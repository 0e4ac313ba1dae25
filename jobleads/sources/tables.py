"""Reading the landed tables of a run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("feed_sources", "feed_payloads", "job_postings", "domain_suffixes")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt into ``jobleads.scan.partitions`` partitions if that is set.

    Meant for tables that lie in a single row group, which one task would have
    to read and search alone.  Large tables have many partitions; leave it unset for them."""
    partitions = df.sparkSession.conf.get("jobleads.scan.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def feed_sources(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_sources")


def feed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "feed_payloads"))


def job_postings(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "job_postings"))


def domain_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "domain_suffixes")


def catalog_facts(sources: DataFrame) -> DataFrame:
    """Per source_seq the facts stamped on its postings: name, label (else type), trust (else 0)."""
    return sources.select(
        "source_seq",
        "name",
        F.coalesce(F.col("source_type_label"), F.col("type")).alias("label"),
        F.coalesce(F.col("trust_score"), F.lit(0)).alias("trust"),
    )
