"""What became of jobs and sources over successive runs.

A job is one URL key within one source.  Wide columns stay out of the history
itself: it is worked out on keys and digests, and each resulting row then
fetches its texts by ``item_seq``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobleads.functions import text as T
from jobleads.plans.ingest import parsed_once, postings_from
from jobleads.session import ensure_checkpoint_dir
from jobleads.sources import tables as TB
from jobleads.sources import versions as V

JOB = ("source_seq", "url_key")
CONTENT = ("company", "title", "location", "description")


def _with_texts(rows: DataFrame, postings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``columns`` of the posting that each ``item_seq`` names; replays of it count once."""
    wanted = postings.join(rows.select("item_seq"), "item_seq", "left_semi")
    return rows.join(wanted.select("item_seq", *columns).dropDuplicates(["item_seq"]), "item_seq")


def jobs_by_run(postings: DataFrame) -> DataFrame:
    """Per job and run date, its newest posting (``newest``: landed_at, item_seq) and how many it had.

    This is what each run adds to the current table.  A date is complete in
    itself, so dates can be computed in any order and again."""
    keyed = postings.where(F.col("url") != "").select("source_seq", T.url_key(F.col("url")).alias("url_key"), "run_date", "landed_at", "item_seq")
    return keyed.distinct().groupBy(*JOB, "run_date").agg(
        F.max(F.struct("landed_at", "item_seq")).alias("newest"), F.count(F.lit(1)).alias("postings"))


JOBS_BY_RUN = "source_seq long, url_key string, run_date date, newest struct<landed_at: timestamp, item_seq: long>, postings long"


def merge_landed(postings: DataFrame, folder: str) -> DataFrame:
    """Put the run dates of ``postings`` into the stored table of jobs under ``folder``, in place of earlier results for them.

    Returns the whole table.  Only the dates in ``postings`` are worked out; they must be complete."""
    spark, version = postings.sparkSession, V.new_version()
    V.write_part_tables(folder, version, {"jobs": jobs_by_run(postings)}, "run_date")
    V.commit(spark, folder, version, postings.select("run_date"))
    return V.read_current(spark, folder, "jobs", JOBS_BY_RUN, "run_date")


def merge_runs(current: DataFrame, landed: DataFrame) -> DataFrame:
    """``current`` with the run dates of ``landed`` (both from :func:`jobs_by_run`) put in place of any earlier result for them."""
    return current.join(landed.select("run_date").distinct(), "run_date", "left_anti").unionByName(landed)


def latest_from(runs: DataFrame, postings: DataFrame) -> DataFrame:
    """The latest version of each job in ``runs``, with its texts from ``postings``."""
    latest = runs.groupBy(*JOB).agg(
        F.max(F.struct("run_date", "newest")).alias("latest"),
        F.min("run_date").alias("first_run_date"),
        F.sum("postings").alias("versions"),
    ).select(*JOB, F.col("latest.newest.item_seq").alias("item_seq"), F.col("latest.run_date").alias("run_date"), "first_run_date", "versions")
    columns = ("company", "title", "location", "url", "posted", "description")
    return _with_texts(latest, postings, columns).select(
        *JOB, "item_seq", "run_date", "first_run_date", "versions", *columns)


def latest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each job per source, when it was first seen and how many versions landed.

    All landed run dates are merged into a table of jobs, kept in
    ``jobleads.jobs.dir`` or else made anew; a daily job calls `merge_landed` with the new date."""
    postings = TB.job_postings(spark, folder)
    table = spark.conf.get("jobleads.jobs.dir", None) or f"{ensure_checkpoint_dir(spark).rstrip('/')}/jobs_{uuid.uuid4().hex}"
    return latest_from(merge_landed(postings, table), postings)


def _numbered_runs(runs: DataFrame) -> DataFrame:
    """Each source's run dates with their number ``run`` and the date of the next one (null for the latest)."""
    order = Window.partitionBy("source_seq").orderBy("run_date")  # as long as there are run dates
    return runs.select("source_seq", "run_date").distinct().select(
        "*", F.row_number().over(order).alias("run"), F.lead("run_date").over(order).alias("next_run"))


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every job: since when and until when it had the same content, and how each version ended."""
    postings = TB.job_postings(spark, folder)
    # Null and empty texts differ in JSON: nulls are left out.
    digest = F.sha2(F.to_json(F.struct(*CONTENT)), 256)
    url_key = F.when(F.col("url") != "", T.url_key(F.col("url")))
    narrow = postings.select("source_seq", url_key.alias("url_key"), "run_date", "landed_at", "item_seq", digest.alias("content"))
    newest = narrow.where("url_key is not null").groupBy(*JOB, "run_date").agg(
        F.max(F.struct("landed_at", "item_seq", "content")).alias("newest"))
    held = newest.join(_numbered_runs(postings), ["source_seq", "run_date"])

    order = Window.partitionBy(*JOB).orderBy("run")
    last_run, last_content = F.lag("run").over(order), F.lag("newest.content").over(order)
    new = F.coalesce((last_run != F.col("run") - 1) | (last_content != F.col("newest.content")), F.lit(True))
    versions = (
        held.select("*", new.cast("int").alias("new"), F.coalesce(F.lead("run").over(order) == F.col("run") + 1, F.lit(False)).alias("stays"))
        .select("*", F.sum("new").over(order).cast("int").alias("version"))
        .groupBy(*JOB, "version")
        .agg(F.min("run_date").alias("valid_from"), F.min_by("newest.item_seq", "run").alias("item_seq"),
             F.max_by(F.struct("next_run", "stays"), "run").alias("end"))
    )
    reason = F.when(F.col("end.next_run").isNull(), "open").when(F.col("end.stays"), "changed").otherwise("gone")
    ended = versions.select(*JOB, "version", "valid_from", F.col("end.next_run").alias("valid_to"), reason.alias("end_reason"), "item_seq")
    return _with_texts(ended, postings, CONTENT).select(*ended.columns, *CONTENT)


def outages_from(responses: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stretches of successive runs without postings.

    ``responses`` has source_seq, run_date and reason; ``delivered`` the
    (source_seq, run_date) that yielded postings."""
    runs = responses.groupBy("source_seq", "run_date").agg(F.collect_set("reason").alias("reasons"))
    runs = runs.join(_numbered_runs(responses), ["source_seq", "run_date"])
    failed = runs.join(delivered.distinct(), ["source_seq", "run_date"], "left_anti")
    # Within a stretch, run numbers and ranks among failed runs grow together.
    stretch = F.col("run") - F.row_number().over(Window.partitionBy("source_seq").orderBy("run"))
    return failed.withColumn("stretch", stretch).groupBy("source_seq", "stretch").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count(F.lit(1)).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
        F.bool_or(F.col("next_run").isNull()).alias("ongoing"),
    ).drop("stretch")


def source_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When enabled sources delivered nothing for one or more runs in a row, and why."""
    payloads, sources = TB.feed_payloads(spark, folder), TB.feed_sources(spark, folder)
    responses = parsed_once(payloads, sources)
    delivered = postings_from(responses, sources).select("source_seq", "run_date")
    return outages_from(responses.select("source_seq", "run_date", "reason"), delivered)
