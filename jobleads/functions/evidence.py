"""Ordered pattern search over text columns.

A rule list is searched in list order: the first pattern that matches
anywhere decides, not the leftmost match in the text.  One alternation over
the whole list picks out the few passages that match, in a single scan of the
text; which patterns they are is then found by bisection within these short
passages.  Lists that can't be searched so are bisected over the text itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FLAGS = "(?iU)"
# Patterns that start and end with a letter or digit at a word boundary: what one matches, it also matches when that stands alone.
_WHOLE_WORDS = re.compile(r"\\b[A-Za-z0-9](?:(?!\(\?|\\[A-Za-rt-z0-9]|[|^$]).)*(?<!\\)[A-Za-z0-9]\\b", re.S)
# Those of them that match one fixed text, apart from case.
_FIXED = re.compile(r"\\b(?:[A-Za-z0-9 %,/'-]|\\[^A-Za-z0-9])+\\b")


def java_regex(pattern: str) -> str:
    """A Python-style pattern as a case-insensitive, Unicode-aware Java regex."""
    return _FLAGS + pattern


def literal_word(term: str) -> str:
    """A whole-word regex for a literal term."""
    return r"\b" + re.escape(term) + r"\b"


def alternation(patterns) -> str:
    """One regex matching wherever any of ``patterns`` matches.

    Word-bounded patterns share their boundaries, which lets the regex engine
    test the alternatives only at word boundaries."""
    pats = list(patterns)
    if all(p.startswith(r"\b") and p.endswith(r"\b") and not p.endswith(r"\\b") for p in pats):
        return _FLAGS + r"\b(?:" + _branches([p[2:-2] for p in pats]) + r")\b"
    return _FLAGS + "|".join(f"(?:{p})" for p in pats)


def _branches(patterns: list[str]) -> str:
    """Alternatives that begin alike written as one, so that a word is compared with few of them.

    Those that can match at the same place keep their order."""

    def grouped(pats: list[str]) -> list[str]:
        if len(pats) == 1 or not all(re.fullmatch(r"[A-Za-z0-9 ](?![*+?{])[^|]*", p) for p in pats):
            return pats
        alike = {}
        for p in pats:
            alike.setdefault(p[0].lower(), []).append(p[1:])
        rests = {first: grouped(rest) for first, rest in alike.items()}
        return [first + (rest[0] if len(rest) == 1 else f"(?:{'|'.join(rest)})") for first, rest in rests.items()]

    alternatives = grouped(patterns)
    if alternatives is patterns:
        return "|".join(patterns)
    # Most words are passed over by a look at their first letter.
    return f"(?=[{''.join(sorted({p[0] for p in alternatives}))}])(?:{'|'.join(alternatives)})"


def _passages(text: Column, patterns: list[str]) -> Column:
    """The distinct passages that match: at each place what the first matching pattern, in list order, matches there.

    Takes word-bounded patterns only."""
    found = rf"{_FLAGS}\b(?=((?:{_branches([p[2:-2] for p in patterns])})\b))"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(found), F.lit(1)))


def _quoted(term: str) -> str:
    """A Java regex matching ``term`` literally."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def quoted_alternation(terms) -> str:
    """One regex matching wherever the text contains any of ``terms`` literally."""
    return "|".join(_quoted(t) for t in terms)


def contains_any(text: Column, terms) -> Column:
    """True when any term is a plain (case-sensitive) substring of the text.

    Terms are compared as bytes, one after another; the plan stays small however long the list."""
    terms = list(terms)
    if not terms:
        return F.lit(False)
    return F.exists(F.array(*[F.lit(t) for t in terms]), lambda term: F.contains(text, term))


def first_contained(text: Column, terms, default=None) -> Column:
    """The first term, in list order, that is a substring of the text."""
    expr = None
    for t in terms:
        cond = F.contains(text, F.lit(t))
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def any_pattern(text: Column, patterns) -> Column:
    """True when any of the patterns matches."""
    return text.rlike(alternation(patterns))


def first_pattern_pos(text: Column, patterns) -> Column:
    """1-based position of the first pattern, in list order, matching anywhere; null if none.

    ``text`` should be a cheap reference (a column or bound variable)."""
    pats = list(patterns)
    if not pats:
        return F.lit(None).cast("int")

    def search(part: Column, lo: int, hi: int) -> Column:
        if hi - lo == 1:
            return F.lit(lo + 1)
        mid = (lo + hi) // 2
        return F.when(part.rlike(alternation(pats[lo:mid])), search(part, lo, mid)).otherwise(search(part, mid, hi))

    if all(_WHOLE_WORDS.fullmatch(p) for p in pats):
        return F.array_min(F.transform(_passages(text, pats), lambda passage: search(passage, 0, len(pats))))
    return F.when(text.rlike(alternation(pats)), search(text, 0, len(pats)))


def evidence_at(text: Column, patterns, pos: Column, max_chars: int = 120) -> Column:
    """Text matched by pattern number ``pos`` (1-based), cut to ``max_chars``; '' when pos is null.

    The pattern is picked from a literal array by position, so the plan holds
    one search expression rather than one branch per pattern; the regex is
    compiled only for rows that have a match."""
    pats = F.array(*[F.lit(java_regex(p)) for p in patterns]).cast("array<string>")
    found = F.when(pos.isNotNull(), F.regexp_substr(text, F.element_at(pats, pos)))
    return F.substring(F.coalesce(found, F.lit("")), 1, max_chars)


def first_word_pos(text: Column, words) -> Column:
    """1-based position of the first listed word found as a whole word; null if none."""
    return first_pattern_pos(text, [literal_word(w) for w in words])


def matched_positions(text: Column, patterns, joined=alternation) -> Column:
    """Array of the 1-based positions of all patterns that match, not of the first one only.

    ``joined`` makes one regex of several patterns; `quoted_alternation` takes them literally."""
    pats = list(patterns)
    none = F.array().cast("array<int>")

    def search(part: Column, listed: list[int]) -> Column:
        half = len(listed) // 2
        found = F.concat(search(part, listed[:half]), search(part, listed[half:])) if half else F.array(F.lit(listed[0] + 1))
        return F.when(part.rlike(joined([pats[i] for i in listed])), found).otherwise(none)

    # Of fixed texts that match at one place the longest holds the others.
    fixed = [i for i, p in enumerate(pats) if joined is alternation and _WHOLE_WORDS.fullmatch(p) and _FIXED.fullmatch(p)]
    others = [i for i in range(len(pats)) if i not in fixed]
    parts = [search(text, others)] if others else []
    if fixed:
        longest_first = sorted((pats[i] for i in fixed), key=lambda p: -len(re.sub(r"\\(.)", r"\1", p)))
        parts.append(F.flatten(F.transform(_passages(text, longest_first), lambda passage: search(passage, fixed))))
    return F.coalesce(F.array_sort(F.array_distinct(F.concat(*parts))), none) if parts else none


def matched_words(text: Column, words) -> Column:
    """Array of the listed words found as whole words, in list order."""
    ws = list(words)
    listed = F.array(*[F.lit(w) for w in ws]).cast("array<string>")
    return F.transform(matched_positions(text, [literal_word(w) for w in ws]), lambda position: F.element_at(listed, position))
