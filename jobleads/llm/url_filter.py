"""URL filter: host and path rules first, then a weighted vocabulary.

A page is judged by its address alone, before its body is read.

1. *Rules* name a host and the start of a path (``example.org/es/``).  A rule
   fits its host and every subdomain; the longest fitting rule decides.
2. *Vocabulary* for everything else.  One Aho-Corasick automaton finds all
   strict and soft terms in a single pass over host and path.  A term counts
   only between boundaries (no letter or digit on either side).  One strict
   term, or ``soft_limit`` distinct soft terms, blocks the page.

Rules and vocabulary are small lists given by the caller, so each task builds
its automaton once and the table is judged in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that alone mark an address as unwanted.
STRICT_TERMS = ("adult", "casino", "escort", "malware", "phishing", "porn", "spam", "torrent", "viagra", "warez", "xxx")

# Terms that are common in harmless addresses too; several of them together are not.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "crack", "deals", "farm", "free", "jackpot", "keygen",
    "loan", "pills", "poker", "promo", "slots", "track", "tracker", "win", "winner",
)


@dataclass(frozen=True)
class UrlPolicy:
    """``rules`` are (``allow`` or ``block``, rule) pairs; a rule is host and path start in one string."""

    rules: tuple[tuple[str, str], ...] = ()
    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    soft_limit: int = 2
    verdicts: tuple[str, str] = field(default=("allow", "block"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both ``''`` without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    authority = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    host = F.translate(authority, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_column(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does.

    Rules are tried from the longest to the shortest, equal lengths in text order."""
    chosen = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return chosen if chosen is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _automaton(policy: UrlPolicy) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in policy.soft:
        found.add_word(term, (term, False))
    for term in policy.strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def count_terms(address: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """Distinct strict and soft terms that stand between boundaries in ``address`` (lower case)."""
    strict, soft = set(), set()
    for end, (term, is_strict) in automaton.iter(address):
        start = end - len(term) + 1
        if (start == 0 or not address[start - 1].isalnum()) and not address[end + 1 : end + 2].isalnum():
            (strict if is_strict else soft).add(term)
    return len(strict), len(soft)


def filter_urls(pages: DataFrame, url: str = "url", policy: UrlPolicy = UrlPolicy()) -> DataFrame:
    """``pages`` with host, path, rule, strict_terms, soft_terms and verdict.

    A null or odd address has empty host and path, holds no terms and is
    allowed.  Existing columns of these names are replaced; all rows stay.
    """
    vocabulary = policy.strict or policy.soft

    @F.pandas_udf("strict_terms int, soft_terms int")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(policy)
        for batch in batches:
            yield pd.DataFrame(
                [count_terms(a.lower(), automaton) for a in batch], columns=["strict_terms", "soft_terms"], dtype="int32"
            )

    allow, block = policy.verdicts
    made = ("host", "path", "rule", "strict_terms", "soft_terms", "verdict")
    keep = [c for c in pages.columns if c not in made or c == url]
    host, path = host_and_path(F.col("__url"))
    judged = (
        pages.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{url}`").alias("__url"))
        .withColumn("__host", host)
        .withColumn("__path", path)
        .withColumn("__rule", rule_column(F.col("__host"), F.col("__path"), policy.rules))
    )
    counts = terms(F.concat("__host", "__path")) if vocabulary else F.struct(
        F.lit(0).alias("strict_terms"), F.lit(0).alias("soft_terms"))
    judged = judged.withColumn("__terms", counts)
    unwanted = (F.col("__terms.strict_terms") >= 1) | (F.col("__terms.soft_terms") >= policy.soft_limit)
    return judged.select(
        *[F.col(f"`{c}`") for c in keep],
        F.col("__host").alias("host"),
        F.col("__path").alias("path"),
        F.col("__rule.rule").alias("rule"),
        F.col("__terms.strict_terms").alias("strict_terms"),
        F.col("__terms.soft_terms").alias("soft_terms"),
        F.coalesce(F.col("__rule.verdict"), F.when(unwanted, block).otherwise(allow)).alias("verdict"),
    )
