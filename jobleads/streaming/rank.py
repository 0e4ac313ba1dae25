"""Keeping the ranked lead list up to date as postings land.

A new lead can push out one that was kept, which brings back others that it had
suppressed, and so on.  All of that stays among leads that are connected by
shared URL keys or by a common company and role family.  So only the leads
connected with a batch's new ones are deduplicated again; all other kept leads
stay.  After each batch the full list is ranked and published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads.operators import dedup as DD
from jobleads.operators import qualify as Q
from jobleads.plans import leads as L
from jobleads.session import cut_lineage
from jobleads.sources import tables as TB
from jobleads.sources import versions as V
from jobleads.streaming.landed import landed_stream, run_batches, stream_folder

LEADS = (
    "item_seq long, source_seq long, request_seq long, quality_tier string, icp_score int, company string, company_domain string, "
    "job_title string, job_url string, posted_date string, url_key string, company_key string, role_family string, title_key string"
)
LEAD_FIELDS = [field.split()[0] for field in LEADS.split(", ")]
PUBLISHED = ("lead_rank", "item_seq", "quality_tier", "icp_score", "company_domain", "job_title", "job_url", "posted_date")


def connected(new: DataFrame, leads: DataFrame) -> DataFrame:
    """``new`` and all of ``leads`` that it is connected with, directly or through others."""
    reached = edge = new
    while True:
        met = leads.join(edge.select("url_key").distinct(), "url_key", "left_semi").unionByName(
            leads.join(edge.select(*DD.BLOCK).distinct(), list(DD.BLOCK), "left_semi"))
        edge = cut_lineage(met.join(reached.select("item_seq"), "item_seq", "left_anti").dropDuplicates(["item_seq"]))
        if edge.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(edge))


def published_list(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The list that the last batch published, or the last one before batch number ``before``."""
    lists = V.read_current(spark, target, "ranked", f"lead_rank int, {LEADS}, batch int", "batch")
    done = V.current_versions(spark, target).select(F.col("part").cast("int").alias("batch"))
    last = (done.where(F.col("batch") < before) if before is not None else done).agg(F.max("batch")).first()[0]
    return lists.where(F.col("batch") == (-1 if last is None else last)).drop("batch")


def rank_landed(spark: SparkSession, folder: str, target: str, as_of: str = Q.DEFAULT_AS_OF, files_per_batch: int = 100) -> None:
    """Bring the list under ``target`` up to date with the postings that landed since the last call."""
    suffixes = TB.domain_suffixes(spark, folder)

    def results(batch: DataFrame, number: int) -> dict[str, DataFrame]:
        known = V.read_current(spark, target, "leads", f"{LEADS}, batch int", "batch").where(F.col("batch") < number).drop("batch")
        found = L.qualified_from(batch, suffixes, as_of).select(*LEAD_FIELDS)
        new = cut_lineage(found.join(known.select("item_seq"), "item_seq", "left_anti"))
        affected = connected(new, known)
        unchanged = published_list(spark, target, number).drop("lead_rank").join(affected.select("item_seq"), "item_seq", "left_anti")
        kept = unchanged.unionByName(DD.greedy_dedup(affected))
        return {"leads": new, "ranked": L.ranked_from(kept)}

    run_batches(landed_stream(spark, folder, "job_postings", files_per_batch), target, results)


def ranked_leads_stream(spark: SparkSession, folder: str, as_of: str = Q.DEFAULT_AS_OF) -> DataFrame:
    """Run the stream over everything landed so far and return the list it publishes."""
    target = stream_folder(spark, "ranked_leads")
    rank_landed(spark, folder, target, as_of)
    return published_list(spark, target).select(*PUBLISHED)
