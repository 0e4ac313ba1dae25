"""The whole daily run: landed responses of one run date to the delivered lead list.

Steps: enabled catalog -> highest attempt per request -> nine adapters ->
canonical postings -> source company facts -> ten gates -> greedy dedup ->
final order.  The run writes the single CSV, the per-source statistics and
the one-row summary with its warnings, and returns the ranked leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobleads.functions import dates as D
from jobleads.operators import dedup as DD
from jobleads.operators import identity as I
from jobleads.operators import qualify as Q
from jobleads.operators import rank as RK
from jobleads.plans import ingest as IG
from jobleads.plans import leads as L
from jobleads.plans import report as RP
from jobleads.session import cut_lineage, output_folder
from jobleads.sources import feeds as FD
from jobleads.sources import tables as TB

AS_OF = Q.DEFAULT_AS_OF
DEFAULT_RUN_DATE = "2024-01-31"


def run_postings(payloads: DataFrame, sources: DataFrame, request: tuple[str, ...] = FD.REQUEST, once: bool = False) -> DataFrame:
    """Canonical postings of a run with their source's company facts; for ``once`` see `ingest.ingest_from`.

    ``item_seq`` is the item's position within its response, so arrival order
    is (source_seq, request_seq, item_seq) as in the catalog and request order."""
    return with_company_facts(IG.ingest_from(payloads, sources, request, once), sources)


def with_company_facts(postings: DataFrame, sources: DataFrame) -> DataFrame:
    """``postings`` with ``company_meta``, the facts that the catalog has of their source."""
    meta = I.merged_meta_struct(IG.enabled(sources))
    return postings.join(meta, "source_seq", "left").withColumnRenamed("item_pos", "item_seq")


def run_leads(payloads: DataFrame, sources: DataFrame, suffixes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Ranked leads of a run: lead_rank plus the 22 lead columns."""
    return ranked_leads_of(cut_lineage(Q.qualified_leads(run_postings(payloads, sources), suffixes, as_of, keep=DD.ARRIVAL)))


def ranked_leads_of(q: DataFrame) -> DataFrame:
    """``q``, the qualified leads of a run, without duplicates and in final order."""
    ranked = L.ranked_from(DD.greedy_dedup(q))
    return ranked.select(F.col("lead_rank").cast("int").alias("lead_rank"), *Q.LEAD_COLUMNS)


def lead_run_to(
    spark: SparkSession,
    folder: str,
    out_folder: str,
    run_date: str = DEFAULT_RUN_DATE,
    as_of: str = AS_OF,
) -> DataFrame:
    """Run one date and write its deliverables under ``out_folder``:
    ``leads_<date>.csv``, ``source_stats/run_date=<date>`` and
    ``run_summary/run_date=<date>``.  A rerun of the date replaces them."""
    sources = TB.feed_sources(spark, folder)
    suffixes = TB.domain_suffixes(spark, folder)
    payloads = TB.feed_payloads(spark, folder).where(F.col("run_date") == F.lit(run_date).cast("date"))
    # Responses are parsed once; the list, the statistics and the report all come from what that gave.
    parsed = IG.parsed_once(payloads, sources)
    postings = with_company_facts(IG.postings_from(parsed, sources), sources)
    q = cut_lineage(Q.qualified_leads(postings, suffixes, as_of, keep=DD.ARRIVAL))
    ranked = cut_lineage(ranked_leads_of(q))
    RP.export_leads(ranked, out_folder, run_date)

    stats = IG.stats_of(parsed, sources, q.groupBy("source_seq").agg(F.count(F.lit(1)).alias("qualified")))
    stats.coalesce(1).write.mode("overwrite").parquet(f"{out_folder}/source_stats/run_date={run_date}")

    postings = postings.select(F.struct(*DD.ARRIVAL).alias("item_seq"), "source_seq")
    summary = RP.summary_from(postings, ranked)
    report = summary.crossJoin(RP.warnings_from(summary))
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_folder}/run_summary/run_date={run_date}")
    return ranked


def lead_run(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The default run date, writing to the configured output folder."""
    return lead_run_to(spark, folder, output_folder(spark), DEFAULT_RUN_DATE, as_of)


# Arrival order over several runs: unique across them, and the usual order within each.
ARRIVAL_BY_RUN = ("run_date", *DD.ARRIVAL)
FIRST_SEEN = ("new_company", "last_listed", "new_job")


def leads_by_run(payloads: DataFrame, sources: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The ranked leads of every run date: run_date, lead_rank, the 22 lead columns and what `with_first_seen` adds.

    All dates are worked out together.  Ages count to each date's midnight UTC.
    Duplicates conflict within a date only: dates become part of the keys that leads are compared by."""
    postings = run_postings(payloads, sources, ("run_date", *FD.REQUEST), once=True)
    q = Q.qualified_leads(postings, suffixes, D.start_of_day(F.col("run_date")), keep=ARRIVAL_BY_RUN)
    of_run = lambda key: F.concat_ws(" ", F.col("run_date").cast("string"), key)
    q = q.withColumns({"own_url_key": F.col("url_key"), "url_key": of_run("url_key"), "company_key": of_run("company_key")})
    q = cut_lineage(q.withColumn("lead", F.monotonically_increasing_id()))
    # Leads are compared, ordered and looked up by their keys alone; their texts are shuffled once, to join the result.
    order = [F.col("run_date").asc(), *RK.final_order(DD.ARRIVAL)]
    keys = q.select("lead", *ARRIVAL_BY_RUN, "quality_tier", "icp_score", "posted_date", "company", "company_domain", "own_url_key", "url_key", *DD.GROUP)
    ranked = RK.ordered_rank(DD.greedy_dedup(keys, ARRIVAL_BY_RUN), order, "overall_rank")
    before = ranked.groupBy("run_date").agg((F.min("overall_rank") - 1).alias("before"))  # one row per calendar day of operation
    listed = ranked.join(F.broadcast(before), "run_date").select(
        "lead", "run_date", (F.col("overall_rank") - F.col("before")).cast("int").alias("lead_rank"), "company_domain",
        F.col("own_url_key").alias("url_key"))
    seen = with_first_seen(listed).drop("company_domain", "url_key")
    return q.select("lead", *Q.LEAD_COLUMNS).join(seen, "lead").select("run_date", "lead_rank", *Q.LEAD_COLUMNS, *FIRST_SEEN)


def with_first_seen(listed: DataFrame) -> DataFrame:
    """``listed`` leads (with run_date, company_domain and url_key) and what earlier lists held.

    ``last_listed`` is the latest earlier date with a lead of the company, ``new_company`` tells that there is none,
    and ``new_job`` that no earlier list held the job's URL key."""
    earlier = Window.partitionBy("company_domain").orderBy("run_date")  # as long as there are run dates
    companies = listed.select("company_domain", "run_date").distinct().withColumn("last_listed", F.lag("run_date").over(earlier))
    jobs = listed.groupBy("url_key").agg(F.min("run_date").alias("first_date"))
    return listed.join(companies, ["company_domain", "run_date"]).join(jobs, "url_key").select(
        *listed.columns, F.col("last_listed").isNull().alias("new_company"), "last_listed",
        (F.col("first_date") == F.col("run_date")).alias("new_job"))


def lead_history_to(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Backfill the lead list of every landed run date, write each as ``leads_<date>.csv``, and return them all.

    A date whose responses give no lead gets a file with the header alone."""
    payloads = TB.feed_payloads(spark, folder)
    listed = cut_lineage(leads_by_run(payloads, TB.feed_sources(spark, folder), TB.domain_suffixes(spark, folder)))
    # One row per calendar day of operation.
    dates = [str(r[0]) for r in payloads.where("run_date is not null").select("run_date").distinct().collect()]
    RP.export_leads_by_date(listed, out_folder, dates)
    return listed


def lead_history(spark: SparkSession, folder: str) -> DataFrame:
    """The lists of all run dates, written to the configured output folder, with what is new in each."""
    return lead_history_to(spark, folder, output_folder(spark))
