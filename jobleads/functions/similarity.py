"""Title similarity as the insert/delete ratio, in integer arithmetic.

Two strings of lengths ``la`` and ``lb`` (``n = la + lb``) are similar when
``200 * LCS / n >= 92``, i.e. when the insert/delete distance
``d = n - 2 * LCS`` satisfies ``25 * d <= 2 * n``.  The Levenshtein distance
``lev`` bounds ``d`` from both sides (``lev <= d <= 2 * lev``), so most pairs
are settled by Spark's generated ``levenshtein`` code and only the rest pay
for an exact LCS.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest string handled by the 63-bit bit-parallel LCS; longer ones use a DP.
_BITS = 62


def _bit_parallel_lcs(a: str, b: str) -> str:
    """SQL for LCS(a, b) with ``length(b) <= 62`` (Allison-Dix / Hyyro bit vectors)."""
    mask = f"(shiftleft(1L, length({b})) - 1L)"
    match_mask = (
        f"aggregate(sequence(1, length({b})), 0L, (m, j) -> "
        f"m | IF(substring({b}, j, 1) = ch, shiftleft(1L, j - 1), 0L))"
    )
    step = (
        f"aggregate(array({match_mask}), v, (ignored, mm) -> "
        f"((v + (v & mm)) | (v - (v & mm))) & {mask})"
    )
    final = f"aggregate(split({a}, ''), {mask}, (v, ch) -> {step})"
    return f"(length({b}) - bit_count({final}))"


def _dp_lcs(a: str, b: str) -> str:
    """SQL for LCS(a, b) by the classic dynamic programme, one row at a time."""
    row = (
        f"aggregate(sequence(1, length({b})), array(0), (cur, j) -> "
        f"concat(cur, array(IF(substring({b}, j, 1) = ch, prev[j - 1] + 1, "
        f"greatest(prev[j], cur[j - 1])))))"
    )
    table = f"aggregate(split({a}, ''), array_repeat(0, length({b}) + 1), (prev, ch) -> {row})"
    return f"element_at({table}, length({b}) + 1)"


def lcs_length_sql(a: str, b: str) -> str:
    """SQL for the longest-common-subsequence length of two string columns."""
    short, long_ = f"IF(length({a}) <= length({b}), {a}, {b})", f"IF(length({a}) <= length({b}), {b}, {a})"
    return (
        f"CASE WHEN length({a}) = 0 OR length({b}) = 0 THEN 0 "
        f"WHEN least(length({a}), length({b})) <= {_BITS} THEN {_bit_parallel_lcs(long_, short)} "
        f"ELSE {_dp_lcs(long_, short)} END"
    )


def lcs_length(a: str, b: str) -> Column:
    """LCS length of two string columns given by name."""
    return F.expr(lcs_length_sql(f"`{a}`", f"`{b}`"))


def similarity_score(lcs: Column, a: Column, b: Column) -> Column:
    """``200 * LCS / (len a + len b)`` rounded to two decimals (100 for two empty strings)."""
    n = F.length(a) + F.length(b)
    return F.when(n == 0, F.lit(100.0)).otherwise(F.round(lcs * 200.0 / n, 2))
