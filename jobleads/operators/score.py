"""Lead score, score reasons and quality tier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobleads import rules as R


def headcount_bucket(meta: Column) -> Column:
    """The company's headcount bucket; 'unknown' when metadata or bucket is null."""
    return F.coalesce(meta.getField("headcount_bucket"), F.lit("unknown"))


def score_parts(
    remote_class: Column,
    unrestricted: Column,
    tz_evidence: Column,
    bucket: Column,
    meta: Column,
    match_desc_full: Column,
    family: Column,
    age: Column,
    trust: Column,
    names_tech: Column,
    rules: R.RuleSet = R.DEFAULT_RULES,
) -> list[tuple[Column, Column]]:
    """(points, reason) per rule in table order; points are 0 and reasons null when a rule does not fire."""
    hq = meta.getField("hq_country")
    fit = meta.getField("target_market_fit")
    ctype = F.coalesce(meta.getField("company_type"), F.lit(""))

    def rule(cond: Column, points: int, label: str):
        cond = F.coalesce(cond, F.lit(False))
        return F.when(cond, F.lit(points)).otherwise(F.lit(0)), F.when(cond, F.lit(f"{label} +{points}"))

    parts = [
        rule(remote_class == R.PROVEN, 30, "proven remote worldwide"),
        rule(unrestricted, 15, "no country restriction found"),
        rule(tz_evidence != "", 5, "timezone or async friendly"),
    ]
    strict = bucket.isin(*rules.strict_headcount)
    secondary = bucket.isin(*rules.secondary_headcount)
    parts.append(
        (
            F.when(strict, F.lit(20)).when(secondary, F.lit(5)).otherwise(F.lit(0)),
            F.when(strict, F.lit("headcount 10-200 +20")).when(secondary, F.lit("headcount not strict +5")),
        )
    )
    parts.append(rule(hq.isin(*rules.target_markets) | (fit == "yes"), 10, "target English market"))
    soft = (ctype != "") | F.contains(match_desc_full, F.lit("saas")) | F.contains(match_desc_full, F.lit("software"))
    parts.append(rule(soft, 5, "software or SaaS company"))
    parts.append(rule(family != R.REJECT, 15, "core engineering role"))
    age_pts = None
    age_reason = None
    for bound, pts in rules.age_points:
        cond = age <= bound
        label = F.lit(f"posted within {bound} days +{pts}")
        age_pts = F.when(cond, F.lit(pts)) if age_pts is None else age_pts.when(cond, F.lit(pts))
        age_reason = F.when(cond, label) if age_reason is None else age_reason.when(cond, label)
    parts.append((age_pts.otherwise(F.lit(0)), age_reason))
    parts.append(
        (
            F.when(trust >= R.TRUSTED_ATS, F.lit(10)).when(trust >= R.TRUSTED_BOARD, F.lit(6)).otherwise(F.lit(0)),
            F.when(trust >= R.TRUSTED_ATS, F.lit("official ATS or company career source +10")).when(
                trust >= R.TRUSTED_BOARD, F.lit("trusted remote board +6")
            ),
        )
    )
    parts.append(rule(names_tech, 3, "tech stack detected"))
    return parts


def raw_score(parts) -> Column:
    total = parts[0][0]
    for pts, _ in parts[1:]:
        total = total + pts
    return total.cast("int")


def capped_score(raw: Column) -> Column:
    return F.least(raw, F.lit(R.SCORE_CAP)).cast("int")


def score_reasons(parts) -> Column:
    return F.concat_ws(" | ", *[reason for _, reason in parts])


def quality_tier(raw: Column, bucket: Column, remote_class: Column, rules: R.RuleSet = R.DEFAULT_RULES) -> Column:
    proven = remote_class == R.PROVEN
    return (
        F.when((raw >= R.TIER_A_SCORE) & bucket.isin(*rules.strict_headcount) & proven, F.lit(R.TIER_A))
        .when((raw >= R.TIER_B_SCORE) & proven, F.lit(R.TIER_B))
        .otherwise(F.lit(R.TIER_DROP))
    )
