"""The lead list: qualify, deduplicate, rank, and the summaries built on it.

Every public function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads import rules as R
from jobleads.functions import text as T
from jobleads.operators import dedup as DD
from jobleads.operators import qualify as Q
from jobleads.operators import rank as RK
from jobleads.operators.components import connected_components
from jobleads.session import cut_lineage
from jobleads.sources import tables as TB

AS_OF = Q.DEFAULT_AS_OF
ARRIVAL = DD.ARRIVAL
KEEP = ("item_seq", "source_seq", "request_seq", "run_date")


def qualified_from(postings: DataFrame, suffixes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Qualified leads of ``postings``, one per distinct item_seq, with dedup keys,
    arrival order and run date.

    Replays are exact copies, so they are classified like any row and
    collapsed afterwards on the much smaller qualified set."""
    return Q.qualified_leads(postings, suffixes, as_of, keep=KEEP).dropDuplicates(["item_seq"])


def qualified(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return qualified_from(TB.job_postings(spark, folder), TB.domain_suffixes(spark, folder), as_of)


def qualified_leads(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Postings passing all gates: the 22 lead columns plus dedup keys, before dedup."""
    q = qualified(spark, folder, as_of)
    return q.select("item_seq", *Q.LEAD_COLUMNS, *Q.DEDUP_KEYS)


def priority_order() -> list:
    """Dedup priority: capped score descending, company ascending, then arrival."""
    return [F.col("icp_score").desc(), F.col("company").asc(), *[F.col(c).asc() for c in ARRIVAL]]


def dedup_priority(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """1-based rank of every qualified lead in dedup priority order."""
    # Ordering reads its input twice, so only the stored keys are ordered.
    q = cut_lineage(qualified(spark, folder, as_of).select("item_seq", "icp_score", "company", *ARRIVAL[:2]))
    r = RK.ordered_rank(q, priority_order(), "priority")
    return r.select("item_seq", F.col("priority").cast("long").alias("priority"))


def dedup_by_url(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The best lead per URL key and how many others share it."""
    q = qualified(spark, folder, as_of)
    best = DD.best_per_url(q, ARRIVAL)
    return best.select(
        "url_key",
        F.col("best.item_seq").alias("item_seq"),
        (-F.col("best.neg_score")).cast("int").alias("icp_score"),
        F.col("best.company").alias("company"),
        F.col("dropped").cast("long").alias("dropped"),
    )


def similar_titles(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Pairs of distinct similar title keys (ratio >= 92) within a company and family block."""
    q = qualified(spark, folder, as_of)
    return DD.similar_title_pairs(q.select(*DD.GROUP))


def approx_similar_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Similar title keys (ratio >= 92) across all postings, whatever the company; about one pair in twenty may be missed."""
    return DD.approx_similar_pairs(TB.job_postings(spark, folder).select("title").distinct().select(T.title_key(F.col("title")).alias("title_key")))


def kept_leads_from(q: DataFrame) -> DataFrame:
    """Qualified leads surviving greedy dedup (all columns of ``q``)."""
    return DD.greedy_dedup(cut_lineage(q))


def dedup_greedy(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Leads kept by the greedy rule, with their dedup priority and keys."""
    q = cut_lineage(qualified(spark, folder, as_of))
    kept = DD.greedy_dedup(q)
    prio = RK.ordered_rank(q.select("item_seq", "icp_score", "company", *ARRIVAL[:2]), priority_order(), "priority")
    return kept.join(prio.select("item_seq", "priority"), "item_seq").select(
        "item_seq", F.col("priority").cast("long").alias("priority"), "url_key", "company_key", "role_family", "title_key"
    )


def ranked_from(kept: DataFrame) -> DataFrame:
    """Kept leads in final order with lead_rank and all input columns."""
    r = RK.ordered_rank(kept, RK.final_order(ARRIVAL), "lead_rank")
    return r.select(F.col("lead_rank").cast("int").alias("lead_rank"), *[c for c in r.columns if c != "lead_rank"])


def ranked_all(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Ranked leads with lead columns, dedup keys and arrival columns."""
    return ranked_from(kept_leads_from(qualified(spark, folder, as_of)))


def ranked_leads(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Flagship: qualified, deduplicated leads in tier, score and date order."""
    return ranked_all(spark, folder, as_of).select("lead_rank", *Q.LEAD_COLUMNS)


def title_clusters(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Connected groups of similar title keys within each block, named by their smallest key."""
    q = cut_lineage(qualified(spark, folder, as_of).select(*DD.GROUP).distinct())
    pairs = DD.similar_title_pairs(q)
    block = list(DD.BLOCK)
    node = lambda title: F.struct(*block, F.col(title).alias("title_key"))
    found = connected_components(pairs.select(node("title_a").alias("src"), node("title_b").alias("dst")))
    found = found.select("node.*", F.col("component.title_key").alias("cluster"))
    labels = q.join(found, [*block, "title_key"], "left").withColumn("cluster", F.coalesce("cluster", "title_key"))
    sizes = labels.groupBy(*block, "cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, [*block, "cluster"]).select(*block, "title_key", "cluster", "size")


def board_block_sizes(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Size of every dedup block: leads, distinct title keys, companies and sources."""
    q = qualified(spark, folder, as_of)
    return q.groupBy("company_key", "role_family").agg(
        F.count(F.lit(1)).alias("leads"),
        F.countDistinct("title_key").alias("title_keys"),
        F.countDistinct("company").alias("companies"),
        F.countDistinct("source").alias("sources"),
    )


def company_lead_rollup(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per company domain: final leads, best tier and score, families, newest posting day."""
    r = ranked_leads(spark, folder, as_of)
    return r.groupBy("company_domain").agg(
        F.count(F.lit(1)).alias("leads"),
        F.min("quality_tier").alias("best_tier"),
        F.max("icp_score").alias("max_score"),
        F.sort_array(F.collect_set("role_family")).alias("families"),
        F.coalesce(F.max(F.when(F.col("posted_date") != "", F.col("posted_date"))), F.lit("")).alias(
            "newest_posted_date"
        ),
    )


def tech_tag_counts(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """How many final leads, and top-tier leads, name each technology."""
    r = ranked_leads(spark, folder, as_of)
    tags = r.select(F.explode(F.split("tech_stack_detected", ", ")).alias("tag"), "quality_tier").where(F.col("tag") != "")
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("quality_tier") == R.TIER_A).alias("a_leads")
    )


def new_leads_by_day(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per run date: qualified URL keys seen, new ones, and returning ones."""
    q = qualified(spark, folder, as_of).select("url_key", "run_date")
    first = q.groupBy("url_key").agg(F.min("run_date").alias("first_day"))
    per_day = q.distinct().join(first, "url_key")
    g = per_day.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("seen"), F.count_if(F.col("run_date") == F.col("first_day")).alias("new")
    )
    return g.select("run_date", "seen", "new", (F.col("seen") - F.col("new")).alias("returning"))
