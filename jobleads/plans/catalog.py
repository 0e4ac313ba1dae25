"""Looking after the source catalog: employers to add, facts to share, and what the feeds deliver.

Every public query takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads.functions import text as T
from jobleads.functions.stage import pin
from jobleads.operators import identity as I
from jobleads.operators import qualify as Q
from jobleads.plans import ingest as IG
from jobleads.plans import leads as L
from jobleads.session import cut_lineage
from jobleads.sources import feeds as FD
from jobleads.sources import tables as TB

# Feeds that hold the postings of one employer.
BOARD_TYPES = ("greenhouse", "lever", "ashby")


def boards(sources: DataFrame) -> DataFrame:
    """Company boards of the catalog with the employer's normalised name, ``employer_key``."""
    name = F.coalesce(I.nonempty(F.col("company_name")), I.nonempty(F.col("board")))
    return sources.where(F.col("type").isin(*BOARD_TYPES)).withColumn("employer_key", T.company_key(name))


def catalog_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Employers with qualified leads but no board in the catalog, enabled or not.

    Names are compared by their normalised key; leads without one are left out."""
    known = boards(TB.feed_sources(spark, folder)).select("employer_key").distinct()
    leads = L.qualified(spark, folder).withColumn("employer_key", T.company_key(F.col("company"))).where("employer_key <> ''")
    first = F.min_by(F.struct("company", "job_url"), "item_seq")
    return leads.join(known, "employer_key", "left_anti").groupBy("employer_key").agg(
        first["company"].alias("company"), F.countDistinct("url_key").alias("jobs"), F.countDistinct("source_seq").alias("sources"),
        F.max("run_date").alias("last_run_date"), F.array_sort(F.collect_set("role_family")).alias("families"), first["job_url"].alias("job_url"),
    )


def _no_facts(meta: Column, fields: list[str]) -> Column:
    """Whether a struct of company facts is null or has only null and empty fields."""
    return meta.isNull() | (F.concat_ws("", *[meta.getField(f) for f in fields]) == "")


def lead_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Postings without company facts that get those of a board of the same employer, and their lead tier before and after.

    Of several enabled boards with facts the first in the catalog gives them.
    Tiers are \'\' where a gate drops the posting."""
    sources = TB.feed_sources(spark, folder)
    fields = sources.schema["company_meta"].dataType.names
    donors = boards(IG.enabled(sources)).where(~_no_facts(F.col("company_meta"), fields) & (F.col("employer_key") != ""))
    donors = donors.select("employer_key", "source_seq").join(I.merged_meta_struct(sources), "source_seq")
    donors = donors.groupBy("employer_key").agg(F.min("source_seq").alias("donor_source_seq"), F.min_by("company_meta", "source_seq").alias("donated"))

    bare = TB.job_postings(spark, folder).where(_no_facts(F.col("company_meta"), fields)).withColumn("employer_key", T.company_key(F.col("company")))
    read = Q.verdicts(Q.description_fields(Q.short_fields(bare.join(donors, "employer_key"))))
    passes = F.when(F.array_min(F.array(*Q.GATES)), F.col("quality_tier")).otherwise("")

    before = pin(Q.scores(read).withColumn("tier_before", passes), "tier_before").select(*read.columns, "tier_before")
    after = Q.with_facts(before.withColumn("company_meta", F.col("donated")))
    scored = Q.scores(after).withColumn("tier_after", passes)
    found = I.company_identity(scored, TB.domain_suffixes(spark, folder))
    return found.select("item_seq", "donor_source_seq", "tier_before", "tier_after", "icp_score", "company_domain").dropDuplicates(["item_seq"])


def _json_values(items: DataFrame) -> list[DataFrame]:
    """Every value inside JSON items, one DataFrame for each depth: the columns of ``items``, its path and its kind."""
    spark, levels = items.sparkSession, []
    inner = F.when(F.col("key").isNull(), F.concat("path", F.lit("[]"))).when(F.col("path") == "", F.col("key")).otherwise(F.concat_ws(".", "path", "key"))
    level = items.withColumn("path", F.lit("")).withColumnRenamed("item", "value")
    names = [c for c in level.columns if c not in ("path", "value")]
    while True:
        level = cut_lineage(level.withColumn("value_type", F.lower(FD.vkind(F.col("value")))))
        levels.append(level.drop("value"))
        within = level.where(F.col("value_type").isin("object", "array")).withColumnRenamed("value", "holder").drop("value_type")
        if within.isEmpty():
            return levels
        level = within.lateralJoin(spark.tvf.variant_explode(F.col("holder").outer())).select(*names, inner.alias("path"), "value")


def fields_from(payloads: DataFrame) -> DataFrame:
    """Fields of all items in usable responses: how many items hold them, from how many sources, and when."""
    p = FD.parsed(payloads)
    item = ["type", "source_seq", "request_seq", "run_date", "item_pos"]
    found = _json_values(FD._json_items(p).select(*item, "item"))
    # An RSS item is listed with its child elements as they are named, whatever they hold.
    feed = F.from_xml("body", "channel struct<item: array<map<string,string>>>", {"excludeAttribute": "true"})
    rss = p.where(F.col("usable") & (F.col("type") == "rss")).select(*item[:-1], F.posexplode(feed["channel"]["item"]).alias("item_pos", "members"))
    found.append(rss.select(*item, F.lit("").alias("path"), F.lit("object").alias("value_type")))
    found.append(rss.select(*item, F.explode(F.map_keys("members")).alias("path"), F.lit("string").alias("value_type")))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.distinct().groupBy("type", "path", "value_type").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("source_seq").alias("sources"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"))


def feed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of the fields and value types that each feed format delivers, with the first and last run that had them."""
    return fields_from(TB.feed_payloads(spark, folder))
