"""Queries over landed canonical postings.

Every function takes ``(spark, folder)`` — the folder holding the landed
tables — and returns a DataFrame.  Replayed landings are exact copies sharing
``item_seq``; per-posting results are computed on the wide rows (a narrow,
shuffle-free stage) and collapsed to one row per ``item_seq`` only after
projecting to the few output columns, so the shuffle never carries whole
descriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads import rules as R
from jobleads.functions import dates as D
from jobleads.functions import text as T
from jobleads.operators import classify as C
from jobleads.operators import identity as I
from jobleads.operators import qualify as Q
from jobleads.sources import tables as TB

AS_OF = Q.DEFAULT_AS_OF


def _postings(spark: SparkSession, folder: str) -> DataFrame:
    return TB.job_postings(spark, folder)


def _one_per_item(df: DataFrame, *columns) -> DataFrame:
    """Project to ``item_seq`` and ``columns``, then keep one row per item_seq."""
    return df.select("item_seq", *columns).dropDuplicates(["item_seq"])


def features(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Every posting row with all classifier, score and gate columns."""
    return Q.featurize(_postings(spark, folder), as_of)


# --- replays and canonical rows -------------------------------------------------


def replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item_seq with its landing columns and how many copies landed."""
    p = _postings(spark, folder)
    cols = ("source_seq", "request_seq", "run_date", "landed_at", "url", "title")
    return p.groupBy("item_seq").agg(*[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies"))


def canonical_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings re-cleaned and stamped with their catalog entry's name, label and trust."""
    p = _postings(spark, folder)
    src = TB.catalog_facts(TB.feed_sources(spark, folder))
    cleaned = p.select(
        "item_seq",
        "source_seq",
        *[T.clean_text(F.col(c)).alias(c) for c in ("company", "title", "location", "url")],
        "posted",
        "posted_day",
        T.clean_text(F.col("description")).alias("description"),
        T.clean_text(F.col("job_type")).alias("job_type"),
        F.coalesce(F.col("ats_job_id"), F.lit("")).alias("ats_job_id"),
    ).dropDuplicates(["item_seq"])
    joined = cleaned.join(src, "source_seq", "left")
    return joined.select(
        "item_seq",
        "source_seq",
        F.col("name").alias("source"),
        F.col("label").alias("source_type"),
        F.coalesce(F.col("trust"), F.lit(0)).alias("trust_score"),
        "company",
        "title",
        "location",
        "url",
        "posted",
        "posted_day",
        "description",
        "job_type",
        "ats_job_id",
    )


# --- column jobs ---------------------------------------------------------------


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned description per posting."""
    p = _postings(spark, folder)
    return _one_per_item(p, T.clean_text(F.col("description")).alias("clean_description"))


def match_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased cleaned title, location and description prefix per posting."""
    p = _postings(spark, folder)
    return _one_per_item(
        p,
        T.match_text(F.col("title")).alias("match_title"),
        T.match_text(F.col("location")).alias("match_location"),
        T.match_text(F.coalesce(F.col("description"), F.lit("")), R.RESTRICTION_BUDGET).alias("match_description"),
    )


def posted_date(spark: SparkSession, folder: str) -> DataFrame:
    return _one_per_item(_postings(spark, folder), D.posted_date(F.col("posted_day")).alias("posted_date"))


def posting_age(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _one_per_item(_postings(spark, folder), D.posting_age(F.col("posted"), as_of).alias("days_old"))


def registered_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Registered domain of every distinct posting URL, by the suffix table."""
    urls = _postings(spark, folder).select("url").where(F.col("url").isNotNull()).distinct()
    with_host = urls.select("url", T.url_host(F.col("url")).alias("host"))
    return I.with_domain(with_host, "host", "domain", TB.domain_suffixes(spark, folder)).select("url", "domain")


def _distinct_text(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return _postings(spark, folder).select(F.coalesce(F.col(column), F.lit("")).alias(column)).distinct()


def company_name_key(spark: SparkSession, folder: str) -> DataFrame:
    d = _distinct_text(spark, folder, "company")
    return d.select("company", T.company_key(F.col("company")).alias("company_key"))


def title_key(spark: SparkSession, folder: str) -> DataFrame:
    d = _distinct_text(spark, folder, "title")
    return d.select("title", T.title_key(F.col("title")).alias("title_key"))


def url_key(spark: SparkSession, folder: str) -> DataFrame:
    d = _distinct_text(spark, folder, "url")
    return d.select("url", T.url_key(F.col("url")).alias("url_key"))


def role_family(spark: SparkSession, folder: str) -> DataFrame:
    d = _distinct_text(spark, folder, "title")
    return d.select("title", C.role_family(T.match_text(F.col("title"))).alias("role_family"))


def seniority(spark: SparkSession, folder: str) -> DataFrame:
    d = _distinct_text(spark, folder, "title")
    return d.select("title", C.seniority(T.match_text(F.col("title"))).alias("seniority"))


def agency_flag(spark: SparkSession, folder: str) -> DataFrame:
    d = _distinct_text(spark, folder, "company")
    return d.select("company", C.agency_flag(T.match_text(F.col("company"))).alias("is_agency"))


def first_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """First hard-restriction pattern (list order) over title, location and description prefix."""
    p = Q.description_fields(Q.short_fields(_postings(spark, folder)))
    p = C.with_restriction(p)
    ev = F.when(F.col("restriction_pattern_pos").isNotNull(), F.col("restriction_evidence")).otherwise(F.lit(""))
    return _one_per_item(p, ev.alias("evidence"), F.col("restriction_pattern_pos").cast("int").alias("pattern_pos"))


def restriction_status(spark: SparkSession, folder: str) -> DataFrame:
    p = C.with_restriction(Q.description_fields(Q.short_fields(_postings(spark, folder))))
    return _one_per_item(p, "restricted", "restriction_evidence")


def remote_status(spark: SparkSession, folder: str) -> DataFrame:
    p = C.with_remote(Q.description_fields(Q.short_fields(_postings(spark, folder))))
    return _one_per_item(p, "remote_class", "global_remote_evidence")


def timezone_evidence(spark: SparkSession, folder: str) -> DataFrame:
    p = Q.description_fields(_postings(spark, folder))
    return _one_per_item(p, C.timezone_evidence(F.col("m_desc_3000")).alias("timezone_evidence"))


def tech_tags(spark: SparkSession, folder: str) -> DataFrame:
    p = Q.description_fields(_postings(spark, folder))
    p = p.select("item_seq", C.tech_tag_array(F.col("m_desc_5000")).alias("tags"))
    return _one_per_item(p, C.tech_tags(F.col("tags")).alias("tech_stack_detected"), F.size("tags").alias("tag_count"))


def lead_score(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _one_per_item(features(spark, folder, as_of), "raw_score", "icp_score")


def score_reasons(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _one_per_item(features(spark, folder, as_of), "score_reasons")


def quality_tier(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _one_per_item(features(spark, folder, as_of), "quality_tier")


def gate_outcomes(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Every gate's verdict per posting and the first failing gate ('' if none)."""
    return _one_per_item(features(spark, folder, as_of), *Q.GATES, "first_failed")


# --- company facts ------------------------------------------------------------


def attach_company_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting's company facts, taken from its catalog entry (never by company name).

    Without facts in the entry the copied fields are null; domain and website are
    then the entry's own, or ''."""
    meta = I.source_meta(TB.feed_sources(spark, folder))
    items = _postings(spark, folder).select("item_seq", "source_seq").dropDuplicates(["item_seq"])
    j = items.join(meta, "source_seq", "left")
    return j.select(
        "item_seq",
        "source_seq",
        F.coalesce("meta_domain", F.lit("")).alias("meta_domain"),
        F.coalesce("meta_website", F.lit("")).alias("meta_website"),
        "headcount_bucket",
        "headcount_estimate",
        "hq_country",
        "company_type",
        "target_market_fit",
    )


def company_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Company domain and website per posting from its own metadata and URL."""
    p = _postings(spark, folder).select(
        "item_seq",
        "company_meta",
        T.clean_text(F.col("company")).alias("company_c"),
        F.col("url").alias("url_c"),
    ).dropDuplicates(["item_seq"])
    return I.company_identity(p, TB.domain_suffixes(spark, folder)).select("item_seq", "company_domain", "company_website")


# --- summaries over postings -----------------------------------------------------


def cross_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """URL keys landed by two or more sources."""
    p = _postings(spark, folder).where(F.col("url").isNotNull() & (F.col("url") != ""))
    keyed = p.select(T.url_key(F.col("url")).alias("url_key"), "source_seq", "item_seq", "run_date")
    g = keyed.groupBy("url_key").agg(
        F.countDistinct("source_seq").alias("sources"),
        F.countDistinct("item_seq").alias("postings"),
        F.min("item_seq").alias("first_item_seq"),
        F.min("run_date").alias("first_run_date"),
    )
    return g.where(F.col("sources") >= 2)


def family_seniority_counts(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Postings and qualified postings by family and seniority, with subtotals and a grand total."""
    f = _one_per_item(features(spark, folder, as_of), "role_family", "seniority", "first_failed")
    return f.rollup("role_family", "seniority").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("first_failed") == "").alias("qualified"),
    )


def restriction_evidence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each restriction evidence text rejects a posting, and its share of all postings."""
    p = C.with_restriction(Q.description_fields(Q.short_fields(_postings(spark, folder))))
    items = _one_per_item(p, "restricted", "restriction_evidence")
    total = items.agg(F.count(F.lit(1)).alias("total"))
    counts = items.where("restricted").groupBy("restriction_evidence").agg(F.count(F.lit(1)).alias("postings"))
    return counts.crossJoin(total).select(
        "restriction_evidence", "postings", (F.col("postings") / F.col("total")).alias("share")
    )


def daily_source_stats(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per source and run date: postings, late landings, qualified and undated postings."""
    f = _one_per_item(features(spark, folder, as_of), "source_seq", "run_date", "landed_at", "posted", "first_failed")
    return f.groupBy("source_seq", "run_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(D.utc_day(F.col("landed_at")) > F.col("run_date")).alias("late"),
        F.count_if(F.col("first_failed") == "").alias("qualified"),
        F.count_if(F.col("posted").isNull()).alias("undated"),
    )


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: postings, late ones, and the longest delay in whole hours."""
    p = _one_per_item(_postings(spark, folder), "run_date", "landed_at")
    late = D.utc_day(F.col("landed_at")) > F.col("run_date")
    delay_us = F.unix_micros(F.col("landed_at")) - F.unix_date("run_date") * F.lit(D.MICROS_PER_DAY)
    hours = F.floor(delay_us / F.lit(3_600_000_000)).cast("long")
    return p.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, hours)).alias("max_delay_hours"),
    )


def agency_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Employers flagged as agencies or anonymous, with posting and source counts."""
    p = _one_per_item(_postings(spark, folder), "source_seq", "company")
    flagged = p.where(C.agency_flag(T.match_text(F.col("company"))))
    keyed = flagged.select(
        T.company_key(F.coalesce(F.col("company"), F.lit(""))).alias("company_key"), "source_seq", "item_seq", "company"
    )
    return keyed.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("postings"),
        F.countDistinct("source_seq").alias("sources"),
        F.min_by("company", "item_seq").alias("sample_company"),
    )


def gate_funnel(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per source, postings by the first gate that drops them ('' when all pass)."""
    f = _one_per_item(features(spark, folder, as_of), "source_seq", "first_failed")
    return f.groupBy("source_seq", "first_failed").agg(F.count(F.lit(1)).alias("postings"))


def weak_remote_candidates(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Postings failing only for lack of worldwide proof (and perhaps the tier), for review."""
    f = features(spark, folder, as_of)
    others = [g for g in Q.GATES if g not in ("worldwide", "tier_ok")]
    ok = F.col("remote_class") == R.WEAK
    for g in others:
        ok = ok & F.col(g)
    return _one_per_item(
        f.where(ok),
        F.col("title_c").alias("title"),
        F.col("location_c").alias("location"),
        "source",
        F.col("weak_evidence").alias("weak_evidence"),
    )


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct employer keys per source.

    The sketch lists keys while there are few, so small counts are practically exact."""
    p = _postings(spark, folder).select("source_seq", T.company_key(F.coalesce(F.col("company"), F.lit(""))).alias("k"))
    return p.groupBy("source_seq").agg(F.hll_sketch_estimate(F.hll_sketch_agg("k", 14)).cast("double").alias("companies_est"))


def approx_description_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned description length per source label."""
    p = _one_per_item(_postings(spark, folder), "source_type", F.length(T.clean_text(F.col("description"))).alias("n_chars"))
    q = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], 10000)
    g = p.groupBy("source_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "source_type",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_title_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent title keys with their counts.

    Counting is a partial-then-final aggregate, so a hot key costs one row per
    map task; the top ``k`` is taken per partition before the final merge."""
    p = _one_per_item(_postings(spark, folder), T.title_key(F.coalesce(F.col("title"), F.lit(""))).alias("title_key"))
    counts = p.groupBy("title_key").agg(F.count(F.lit(1)).cast("double").alias("count_est"))
    return counts.orderBy(F.col("count_est").desc(), F.col("title_key")).limit(k)


# --- reference SQL (DuckDB over the landed tables as views) -------------------------------

REPLAY_COPIES_SQL = """
SELECT item_seq, any_value(source_seq) AS source_seq, any_value(request_seq) AS request_seq,
       any_value(run_date) AS run_date, any_value(landed_at) AS landed_at, any_value(url) AS url,
       any_value(title) AS title, count(*) AS copies
FROM job_postings GROUP BY item_seq
"""

LATE_LANDINGS_SQL = """
WITH p AS (SELECT DISTINCT item_seq, run_date, landed_at FROM job_postings),
l AS (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) > run_date AS is_late FROM p)
SELECT run_date, count(*) AS postings, count(*) FILTER (WHERE is_late) AS late,
       max(CASE WHEN is_late THEN CAST(floor((epoch_us(landed_at) - epoch_us(CAST(run_date AS TIMESTAMP)))
           / 3600000000.0) AS BIGINT) END) AS max_delay_hours
FROM l GROUP BY run_date
"""

POSTING_AGE_SQL = """
SELECT DISTINCT item_seq,
       CASE WHEN posted IS NULL THEN 999
            ELSE greatest(0, CAST(floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(posted))
                 / 86400000000.0) AS INTEGER)) END AS days_old
FROM job_postings
"""
