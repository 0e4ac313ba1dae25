"""Posting classifiers as Column expressions over cleaned, lower-cased text.

"Contains" means a plain substring test without word boundaries, exactly as
the rules are written; several rules are searched in list order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobleads import rules as R
from jobleads.functions import batch_search as B
from jobleads.functions import evidence as E
from jobleads.functions.stage import pin


def role_family(match_title: Column, rules: R.RuleSet = R.DEFAULT_RULES) -> Column:
    """'reject' for non-core titles, else the first family with a contained term, else 'reject'."""
    expr = F.when(E.contains_any(match_title, rules.non_core_terms), F.lit(R.REJECT))
    for family, terms in rules.role_families:
        expr = expr.when(E.contains_any(match_title, terms), F.lit(family))
    return expr.otherwise(F.lit(R.REJECT))


def seniority(match_title: Column, rules: R.RuleSet = R.DEFAULT_RULES) -> Column:
    """First seniority rule whose terms are contained in the title."""
    expr = None
    for level, terms in rules.seniority_rules:
        cond = E.contains_any(match_title, terms)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(R.DEFAULT_SENIORITY))


def agency_flag(match_company: Column, rules: R.RuleSet = R.DEFAULT_RULES) -> Column:
    """True for empty companies and those naming a staffing or anonymous-employer term."""
    return (match_company == "") | E.contains_any(match_company, rules.agency_terms + rules.anonymous_terms)


def restriction_text(match_title: Column, match_location: Column, match_desc_3500: Column) -> Column:
    """Title, location and description prefix joined by single spaces, as searched for restrictions."""
    return F.concat_ws(" ", match_title, match_location, match_desc_3500)


def remote_text(match_location: Column, match_desc_4000: Column) -> Column:
    """Location and description prefix joined by a space, as searched for remote proof."""
    return F.concat(match_location, F.lit(" "), match_desc_4000)


def with_restriction(df: DataFrame, rules: R.RuleSet = R.DEFAULT_RULES) -> DataFrame:
    """Add restricted, restriction_evidence and restriction_pattern_pos.

    Needs m_title, m_location and m_desc_3500.  (a) The first hard-restriction
    pattern, in list order, matching title, location and description gives
    the evidence; (b) else, unless the location holds a strong worldwide
    word, the first listed place named in the location as a whole word;
    (c) else unrestricted."""
    places = F.array(*[F.lit(p) for p in rules.restricted_places]).cast("array<string>")
    step = df.select("*", restriction_text(F.col("m_title"), F.col("m_location"), F.col("m_desc_3500")).alias("__rtext"))
    step = step.select(
        "*", B.first_pattern_pos(F.col("__rtext"), rules.hard_restriction_patterns).alias("restriction_pattern_pos")
    )
    step = step.select(
        "*",
        F.when(
            F.col("restriction_pattern_pos").isNull() & ~E.contains_any(F.col("m_location"), rules.location_strong_words),
            E.first_word_pos(F.col("m_location"), rules.restricted_places),
        ).alias("__place_pos"),
    )
    pos, place_pos = F.col("restriction_pattern_pos"), F.col("__place_pos")
    step = pin(step.withColumn("restricted", pos.isNotNull() | place_pos.isNotNull()), "restricted", "restriction_pattern_pos", "__place_pos")
    # The evidence stays outside, so that jobs that only need the verdict don't look for it.
    return step.select(
        *[c for c in step.columns if c not in ("__rtext", "__place_pos")],
        F.when(pos.isNotNull(), E.evidence_at(F.col("__rtext"), rules.hard_restriction_patterns, pos, R.EVIDENCE_CHARS))
        .when(place_pos.isNotNull(), F.element_at(places, place_pos))
        .otherwise(F.lit(R.NO_RESTRICTION))
        .alias("restriction_evidence"),
    )


def with_remote(df: DataFrame, rules: R.RuleSet = R.DEFAULT_RULES) -> DataFrame:
    """Add remote_class, global_remote_evidence and weak_evidence.

    Needs m_location and m_desc_4000.  (a) The first strong location word
    contained in the location, or (b) the first strong worldwide pattern
    over location and description, proves worldwide scope; (c) else a weak
    remote pattern in location or description gives weak remote, with the
    first weak match over both as evidence; (d) else unknown location."""
    loc, desc = F.col("m_location"), F.col("m_desc_4000")
    step = df.select(
        "*",
        remote_text(loc, desc).alias("__both"),
        E.first_contained(loc, rules.location_strong_words).alias("__loc_word"),
        (E.any_pattern(loc, rules.weak_remote_patterns) | B.any_pattern(desc, rules.weak_remote_patterns)).alias(
            "__weak_any"
        ),
    )
    both, loc_word, weak_any = F.col("__both"), F.col("__loc_word"), F.col("__weak_any")
    step = step.select(
        "*",
        B.first_pattern_pos(F.when(loc_word.isNull(), both), rules.strong_global_patterns).alias("__strong_pos"),
        B.first_pattern_pos(F.when(weak_any, both), rules.weak_remote_patterns).alias("__weak_pos"),
    )
    strong_pos = F.col("__strong_pos")
    step = step.select(
        "*",
        E.evidence_at(both, rules.weak_remote_patterns, F.col("__weak_pos"), R.EVIDENCE_CHARS).alias("weak_evidence"),
        E.evidence_at(both, rules.strong_global_patterns, strong_pos, R.EVIDENCE_CHARS).alias("__strong_ev"),
    )
    weak_ev = F.col("weak_evidence")
    step = step.select(
        *[c for c in step.columns if not c.startswith("__")],
        F.when(loc_word.isNotNull() | strong_pos.isNotNull(), F.lit(R.PROVEN))
        .when(weak_any, F.lit(R.WEAK))
        .otherwise(F.lit(R.UNKNOWN_LOCATION))
        .alias("remote_class"),
        F.when(loc_word.isNotNull(), F.substring(loc_word, 1, R.EVIDENCE_CHARS))
        .when(strong_pos.isNotNull(), F.col("__strong_ev"))
        .when(weak_any, F.when(weak_ev == "", F.lit("remote")).otherwise(weak_ev))
        .otherwise(F.lit(R.NO_REMOTE_PROOF))
        .alias("global_remote_evidence"),
    )
    # The evidence stays outside, so that jobs that only need the class don't look for it.
    return pin(step, "remote_class")


def timezone_evidence(match_desc_3000: Column, rules: R.RuleSet = R.DEFAULT_RULES) -> Column:
    """First timezone-friendly phrase contained in the description, '' if none."""
    return E.first_contained(match_desc_3000, rules.timezone_phrases, default="")


def names_tech(match_desc_5000: Column, rules: R.RuleSet = R.DEFAULT_RULES) -> Column:
    """Whether the description has any technology term, without telling which."""
    return B.any_pattern(match_desc_5000, [E.literal_word(t) for t in rules.tech_terms]) if rules.tech_terms else F.lit(False)


def tech_tag_array(match_desc_5000: Column, rules: R.RuleSet = R.DEFAULT_RULES) -> Column:
    """Distinct whole-word technology terms, sorted ascending."""
    return F.array_sort(F.array_distinct(B.matched_words(match_desc_5000, rules.tech_terms)))


def tech_tags(tag_array: Column) -> Column:
    """First 12 sorted tags joined by ', '."""
    return F.array_join(F.slice(tag_array, 1, R.MAX_TECH_TAGS), ", ")
