"""Feature columns, the ten qualification gates and the lead projection.

Features are added in a few narrow projections, each referring to columns of
the one before, so every costly value (cleaned text, a pattern search) is
computed once per row and all of it stays in whole-stage generated code.

``featurize`` adds every classifier, score and gate column to posting rows.
``featurize_passing`` reaches the same passing rows faster: the gates are
independent predicates, so the cheap ones (URL, trust, headcount, age,
agency, role, seniority) run first and the description is cleaned and
searched only for the rows they keep.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobleads import rules as R
from jobleads.functions import dates as D
from jobleads.functions import text as T
from jobleads.functions.stage import pin
from jobleads.operators import classify as C
from jobleads.operators import identity as I
from jobleads.operators import score as S

DEFAULT_AS_OF = "2024-01-31T00:00:00Z"

# Gate columns in evaluation order (true means the posting passes).
GATES = (
    "url_ok", "not_agency", "core_role", "not_junior", "fresh",
    "unrestricted", "worldwide", "headcount_ok", "tier_ok", "trusted",
)
# Gates decided by short fields alone, checked before any description work.
CHEAP_GATES = ("url_ok", "trusted", "headcount_ok", "fresh", "not_agency", "core_role", "not_junior")
# What is decided by searching short fields for lists of terms.
TERM_VERDICTS = ("role_family", "seniority", "is_agency", "not_agency", "core_role", "not_junior")

LEAD_COLUMNS = (
    "quality_tier", "company", "company_domain", "company_website", "company_headcount_bucket",
    "company_hq_country", "job_title", "role_family", "seniority", "location", "icp_score",
    "posted_date", "days_old", "source", "source_type", "job_url", "global_remote_evidence",
    "restriction_evidence", "timezone_evidence", "score_reasons", "tech_stack_detected",
    "description_summary",
)
DEDUP_KEYS = ("url_key", "company_key", "title_key")

FEATURE_FIELDS = (
    "company_c", "title_c", "location_c", "url_c", "desc_c",
    "m_company", "m_title", "m_location", "m_desc_full", "m_desc_3000", "m_desc_3500", "m_desc_4000", "m_desc_5000",
    "role_family", "seniority", "is_agency", "restricted", "restriction_evidence", "restriction_pattern_pos",
    "remote_class", "global_remote_evidence", "weak_evidence", "timezone_evidence", "tag_array",
    "tech_stack_detected", "tag_count", "days_old", "company_headcount_bucket", "trust",
    "raw_score", "icp_score", "score_reasons", "quality_tier", *GATES, "first_failed",
)


def fact_gates(age: Column, trust: Column, bucket: Column, rules: R.RuleSet = R.DEFAULT_RULES) -> dict[str, Column]:
    """The gates that need no text."""
    return {
        "fresh": (age <= R.MAX_AGE_DAYS) | (trust >= R.TRUSTED_ATS),
        "headcount_ok": ~bucket.isin(*rules.excluded_headcount),
        "trusted": trust >= R.MIN_TRUST,
    }


def trust_score() -> Column:
    return F.coalesce(F.col("trust_score"), F.lit(0))


def short_fields(df: DataFrame, as_of: str = DEFAULT_AS_OF, rules: R.RuleSet = R.DEFAULT_RULES) -> DataFrame:
    """Cleaned short texts and everything decided by them.

    Reads company, title, location, url, posted, trust_score, company_meta."""
    step = df.select(
        "*",
        T.clean_text(F.col("company")).alias("company_c"),
        T.clean_text(F.col("title")).alias("title_c"),
        T.clean_text(F.col("location")).alias("location_c"),
        T.clean_text(F.col("url")).alias("url_c"),
    )
    step = step.select(
        "*",
        F.lower("company_c").alias("m_company"),
        F.lower("title_c").alias("m_title"),
        F.lower("location_c").alias("m_location"),
        D.posting_age(F.col("posted"), as_of).alias("days_old"),
        S.headcount_bucket(F.col("company_meta")).alias("company_headcount_bucket"),
        trust_score().alias("trust"),
    )
    step = step.select(
        "*",
        C.role_family(F.col("m_title"), rules).alias("role_family"),
        C.seniority(F.col("m_title"), rules).alias("seniority"),
        C.agency_flag(F.col("m_company"), rules).alias("is_agency"),
    )
    return step.select(
        "*",
        (F.col("url_c") != "").alias("url_ok"),
        (~F.col("is_agency")).alias("not_agency"),
        (F.col("role_family") != R.REJECT).alias("core_role"),
        (F.col("seniority") != R.REJECT).alias("not_junior"),
        *[gate.alias(name) for name, gate in fact_gates(
            F.col("days_old"), F.col("trust"), F.col("company_headcount_bucket"), rules).items()],
    )


def with_facts(df: DataFrame, rules: R.RuleSet = R.DEFAULT_RULES) -> DataFrame:
    """``df`` (from `short_fields`) with what follows from ``company_meta`` worked out anew, after that has changed."""
    step = df.withColumn("company_headcount_bucket", S.headcount_bucket(F.col("company_meta")))
    return step.withColumn("headcount_ok", ~F.col("company_headcount_bucket").isin(*rules.excluded_headcount))


# How much of a description each search reads.
BUDGETS = (R.TIMEZONE_BUDGET, R.RESTRICTION_BUDGET, R.REMOTE_BUDGET, R.TECH_BUDGET)


def description_fields(df: DataFrame, budgets: tuple[int, ...] = BUDGETS) -> DataFrame:
    """Cleaned description and its lower-cased prefixes at each budget."""
    step = df.select("*", T.clean_text(F.col("description")).alias("desc_c"))
    return with_prefixes(step.select("*", F.lower("desc_c").alias("m_desc_full")), budgets)


def with_prefixes(df: DataFrame, budgets: tuple[int, ...]) -> DataFrame:
    """``df`` with the lower-cased prefix of the description at each budget.

    A budget cuts the raw text before cleaning; when the raw text fits the
    budget the cleaned full text is reused."""
    raw, full = F.coalesce(F.col("description"), F.lit("")), F.col("m_desc_full")
    return df.select("*", *[T.match_prefix(raw, full, budget).alias(f"m_desc_{budget}") for budget in budgets])


def verdicts(df: DataFrame, rules: R.RuleSet = R.DEFAULT_RULES, passing: bool = False) -> DataFrame:
    """Restriction, remote class, timezone evidence and technology tags.

    With ``passing``, restricted postings are dropped as soon as they are known, and
    ``df`` needs the restriction budget's prefix alone: only the rest get the others."""
    step = C.with_restriction(df, rules)
    if passing:
        step = with_prefixes(step.where(~F.col("restricted")), tuple(b for b in BUDGETS if b != R.RESTRICTION_BUDGET))
    step = C.with_remote(step, rules)
    step = step.select(
        "*",
        C.timezone_evidence(F.col("m_desc_3000"), rules).alias("timezone_evidence"),
        C.tech_tag_array(F.col("m_desc_5000"), rules).alias("tag_array"),
        C.names_tech(F.col("m_desc_5000"), rules).alias("names_tech"),
    )
    return step.select(
        "*",
        C.tech_tags(F.col("tag_array")).alias("tech_stack_detected"),
        F.size("tag_array").alias("tag_count"),
        (~F.col("restricted")).alias("unrestricted"),
        (F.col("remote_class") == R.PROVEN).alias("worldwide"),
    )


def scores(df: DataFrame, rules: R.RuleSet = R.DEFAULT_RULES) -> DataFrame:
    """Raw and capped score, reasons, tier and the tier gate."""
    parts = S.score_parts(
        F.col("remote_class"),
        F.col("unrestricted"),
        F.col("timezone_evidence"),
        F.col("company_headcount_bucket"),
        F.col("company_meta"),
        F.col("m_desc_full"),
        F.col("role_family"),
        F.col("days_old"),
        F.col("trust"),
        F.col("names_tech"),
        rules,
    )
    step = df.select("*", S.raw_score(parts).alias("raw_score"), S.score_reasons(parts).alias("score_reasons"))
    step = step.select(
        "*",
        S.capped_score(F.col("raw_score")).alias("icp_score"),
        S.quality_tier(F.col("raw_score"), F.col("company_headcount_bucket"), F.col("remote_class"), rules).alias(
            "quality_tier"
        ),
    )
    return step.withColumn("tier_ok", F.col("quality_tier") != R.TIER_DROP)


def first_failed() -> "F.Column":
    """Name of the first failing gate in evaluation order, '' when all pass."""
    expr = None
    for name in GATES:
        cond = ~F.col(name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(""))


def featurize(df: DataFrame, as_of: str = DEFAULT_AS_OF, rules: R.RuleSet = R.DEFAULT_RULES) -> DataFrame:
    """``df`` plus every feature column (see ``FEATURE_FIELDS``); every gate
    is computed for every row."""
    step = scores(verdicts(description_fields(short_fields(df, as_of, rules)), rules), rules)
    step = step.withColumn("first_failed", first_failed())
    return step.select(*df.columns, *FEATURE_FIELDS)


def featurize_passing(df: DataFrame, as_of: str = DEFAULT_AS_OF, rules: R.RuleSet = R.DEFAULT_RULES) -> DataFrame:
    """Feature rows of the postings passing all ten gates, cheap gates first."""
    # Old postings and others that numbers rule out go before any text is cleaned.
    facts = fact_gates(D.posting_age(F.col("posted"), as_of), trust_score(), S.headcount_bucket(F.col("company_meta")), rules)
    # Verdicts are pinned: else the gates would search the fields once more, and put them in small letters anew for every term.
    short = pin(short_fields(df.where(reduce(and_, facts.values())), as_of, rules), *TERM_VERDICTS)
    cheap = F.lit(True)
    for g in CHEAP_GATES:
        cheap = cheap & F.col(g)
    step = verdicts(description_fields(short.where(cheap), (R.RESTRICTION_BUDGET,)), rules, passing=True)
    step = scores(step.where(F.col("unrestricted") & F.col("worldwide")), rules).where(F.col("tier_ok"))
    step = step.withColumn("first_failed", F.lit(""))
    return step.select(*df.columns, *FEATURE_FIELDS)


def lead_projection(d: DataFrame, suffixes: DataFrame, keep: tuple = ()) -> DataFrame:
    """The 22 lead columns, the dedup keys and any ``keep`` columns."""
    d = I.company_identity(d, suffixes)
    return d.select(
        *keep,
        "quality_tier",
        F.col("company_c").alias("company"),
        "company_domain",
        "company_website",
        "company_headcount_bucket",
        F.coalesce(F.col("company_meta.hq_country"), F.lit("unknown")).alias("company_hq_country"),
        F.col("title_c").alias("job_title"),
        "role_family",
        "seniority",
        F.col("location_c").alias("location"),
        "icp_score",
        D.posted_date(F.col("posted_day")).alias("posted_date"),
        "days_old",
        "source",
        "source_type",
        F.col("url_c").alias("job_url"),
        "global_remote_evidence",
        "restriction_evidence",
        "timezone_evidence",
        "score_reasons",
        "tech_stack_detected",
        F.substring(F.col("desc_c"), 1, R.SUMMARY_CHARS).alias("description_summary"),
        T.url_key(F.col("url_c")).alias("url_key"),
        F.col("company_domain").alias("company_key"),
        T.title_key(F.col("title_c")).alias("title_key"),
    )


def qualified_leads(
    postings: DataFrame,
    suffixes: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    rules: R.RuleSet = R.DEFAULT_RULES,
    keep: tuple = ("item_seq", "source_seq", "request_seq"),
) -> DataFrame:
    """Postings passing all ten gates, projected to lead columns plus dedup keys."""
    return lead_projection(featurize_passing(postings, as_of, rules), suffixes, keep)
