"""What single rules and single sources do to the lead list.

Rules: how many postings each entry of the rejecting lists hits, and how many leads it alone keeps out.
Classifiers stop at the first entry that matches.  Whoever maintains the lists
needs all of them: a posting that two entries reject comes back only if both go.
So every posting gets the set of entries that match it.  One whose set holds a
single entry becomes a lead without that entry exactly if it is a lead under
rules without any rejecting entry, which one pass over the postings tells for all entries.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads import rules as R
from jobleads.functions import batch_search as B
from jobleads.functions import evidence as E
from jobleads.operators import classify as C
from jobleads.operators import dedup as DD
from jobleads.operators import qualify as Q
from jobleads.operators.components import connected_components
from jobleads.plans import leads as L
from jobleads.session import cut_lineage
from jobleads.sources import tables as TB

# The labels of the rejecting lists in reports, and where a rule set holds them.
REJECTING_LISTS = {
    "V2": "non_core_terms",
    "V6": "hard_restriction_patterns",
    "V7": "restricted_places",
    "V8": "agency_terms",
    "V9": "anonymous_terms",
}


def matching_entries(rules: R.RuleSet = R.DEFAULT_RULES) -> Column:
    """All entries that match a posting, as an array of (rule_list, position).

    Needs m_company, m_title, m_location and m_desc_3500.  Places count only where the location has no worldwide word."""
    place_words = [E.literal_word(p) for p in rules.restricted_places]
    anywhere = E.contains_any(F.col("m_location"), rules.location_strong_words)
    found = {
        "V2": E.matched_positions(F.col("m_title"), rules.non_core_terms, E.quoted_alternation),
        "V6": B.matched_positions(F.col("__restrictions"), rules.hard_restriction_patterns),
        "V7": F.when(~anywhere, E.matched_positions(F.col("m_location"), place_words)).otherwise(F.array().cast("array<int>")),
        "V8": E.matched_positions(F.col("m_company"), rules.agency_terms, E.quoted_alternation),
        "V9": E.matched_positions(F.col("m_company"), rules.anonymous_terms, E.quoted_alternation),
    }
    labelled = lambda label: lambda p: F.struct(F.lit(label).alias("rule_list"), p.alias("position"))
    return F.concat(*[F.transform(positions, labelled(label)) for label, positions in found.items()])


def _entries(df: DataFrame, rules: R.RuleSet) -> DataFrame:
    """(item_seq, entries) of ``df``, each posting once."""
    text = C.restriction_text(F.col("m_title"), F.col("m_location"), F.col("m_desc_3500"))
    with_text = df.select("item_seq", "m_company", "m_title", "m_location", text.alias("__restrictions"))
    return with_text.select("item_seq", matching_entries(rules).alias("entries")).dropDuplicates(["item_seq"])


def rule_impact_from(postings: DataFrame, as_of: str = Q.DEFAULT_AS_OF, rules: R.RuleSet = R.DEFAULT_RULES) -> DataFrame:
    """One row per entry of the rejecting lists: rule_list, position (from 1), term, ``hits`` and ``released``.

    ``hits`` counts the postings that the entry matches.  ``released`` counts
    those that fail some gate now and would pass all ten, scores worked out
    anew, if this entry alone were deleted."""
    every = _entries(Q.description_fields(Q.short_fields(postings, as_of, rules)), rules)
    hits = every.select(F.inline("entries")).groupBy("rule_list", "position").agg(F.count(F.lit(1)).alias("hits"))

    lenient = replace(rules, **{name: () for name in REJECTING_LISTS.values()})
    alone = _entries(Q.featurize_passing(postings, as_of, lenient), rules).where(F.size("entries") == 1)
    released = alone.select(F.inline("entries")).groupBy("rule_list", "position").agg(F.count(F.lit(1)).alias("released"))

    listed = [(label, i, term) for label, name in REJECTING_LISTS.items() for i, term in enumerate(getattr(rules, name), 1)]
    entries = postings.sparkSession.createDataFrame(listed, "rule_list string, position int, term string")
    key = ["rule_list", "position"]
    return entries.join(hits, key, "left").join(released, key, "left").select(
        *key, "term", F.coalesce("hits", F.lit(0)).alias("hits"), F.coalesce("released", F.lit(0)).alias("released"))


def rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and cost in leads of every entry of the rejecting rule lists, over all landed postings."""
    return rule_impact_from(TB.job_postings(spark, folder))


def source_impact_from(q: DataFrame) -> DataFrame:
    """What the final list loses and gains without each source; ``q`` holds the qualified leads.

    Taking out a source changes the list only among leads that are connected, by
    shared URL keys and similar titles, with one it has there.  These leads,
    without the source's own, are deduplicated again, for all sources at once:
    the source left out becomes part of the keys that leads are compared by."""
    q = cut_lineage(q.select(*DD.ARRIVAL, "icp_score", "company", "company_domain", "url_key", *DD.GROUP))
    kept = cut_lineage(DD.greedy_dedup(q).select("item_seq"))

    title = F.concat_ws("\n", F.lit("title"), *DD.GROUP)
    address = F.concat_ws("\n", F.lit("url"), "url_key")
    of = lambda side: F.concat_ws("\n", F.lit("title"), *DD.BLOCK, side)
    links = q.select(address.alias("src"), title.alias("dst")).unionByName(
        DD.similar_title_pairs(q).select(of("title_a").alias("src"), of("title_b").alias("dst"))).distinct()
    found = connected_components(links).withColumnRenamed("component", "joined_to")
    leads = q.withColumn("node", title).join(found, "node", "left").withColumn("component", F.coalesce("joined_to", "node")).drop("node", "joined_to")
    leads = cut_lineage(leads.join(kept.withColumn("listed", F.lit(True)), "item_seq", "left").withColumn("listed", F.coalesce("listed", F.lit(False))))

    left_out = leads.where("listed").select("component", F.col("source_seq").alias("without")).distinct()
    touched = leads.join(left_out, "component")
    apart = lambda key: F.concat_ws(" ", "without", key)
    others = cut_lineage(touched.where("source_seq <> without").withColumns({"url_key": apart("url_key"), "company_key": apart("company_key")}))
    kept_then = DD.greedy_dedup(others, ("without", *DD.ARRIVAL)).select("without", "item_seq", F.lit(True).alias("listed_then"))
    both = touched.join(kept_then, ["without", "item_seq"], "left").withColumn("listed_then", F.coalesce("listed_then", F.lit(False)))
    both = cut_lineage(both.select("without", "source_seq", "company_domain", "listed", "listed_then"))

    changes = both.groupBy("without").agg(
        F.count_if(F.col("listed_then") & ~F.col("listed")).alias("revived"),
        F.count_if(~F.col("listed_then") & F.col("listed") & (F.col("source_seq") != F.col("without"))).alias("displaced"))
    # A company is lost if as many of its leads go as the list has, and none comes.
    companies = leads.where("listed").groupBy("company_domain").agg(F.count(F.lit(1)).alias("in_list"))
    fewer = both.groupBy("without", "company_domain").agg((F.count_if("listed") - F.count_if("listed_then")).alias("fewer"))
    lost = fewer.join(companies, "company_domain").where("fewer = in_list").groupBy("without").agg(F.count(F.lit(1)).alias("lost_companies"))
    per_source = leads.groupBy(F.col("source_seq").alias("without")).agg(F.count(F.lit(1)).alias("qualified"), F.count_if("listed").alias("listed"))
    return per_source.join(changes, "without", "left").join(lost, "without", "left").withColumnRenamed("without", "source_seq")


def source_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For every source with postings: its qualified and listed leads, and how the final list would change without it."""
    impact = source_impact_from(L.qualified(spark, folder))
    counts = ("qualified", "listed", "revived", "displaced", "lost_companies")
    sources = TB.job_postings(spark, folder).select("source_seq").distinct()
    return sources.join(impact, "source_seq", "left").select("source_seq", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
