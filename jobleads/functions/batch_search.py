"""Rule lists searched in whole batches of long texts.

The regex engine of the JVM tries the alternatives of a list one by one at
every word.  Arrow's engine reads a text once however long the list is, so
descriptions are searched there, a batch at a time.  Results are those of
`evidence`, which also does the search for patterns that the two engines may
read differently.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobleads.functions import evidence as E

# Workers get these functions along with a job, so that job queries need no copy of the library there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Word-bounded patterns of letters, digits, spaces and punctuation that both engines read alike.
_ATOM = r"(?:[A-Za-z0-9 %,/'-]|\\s|\\[ -/:-@]|\[-?[ %,/'(0-9]+\])"
_COMMON = re.compile(rf"\\b(?=[A-Za-z0-9])(?:{_ATOM}[*+?]?)*[A-Za-z0-9]\\b", re.A)

# Arrow's engine takes only ASCII letters for words and ASCII spaces for spaces, so both are spelt out.
_NO_WORD = r"[^\pL\pM\p{Nd}\p{Nl}\p{Pc}\x{200c}\x{200d}\x{24b6}-\x{24e9}\x{1f130}-\x{1f149}\x{1f150}-\x{1f169}\x{1f170}-\x{1f189}]"
_SPACE = r"[\t-\r\x{85}\pZ]"


def _alternation(patterns: list[str]) -> str:
    inner = "|".join(p[2:-2].replace(r"\s", _SPACE) for p in patterns)
    return f"(?:^|{_NO_WORD})(?:{inner})(?:$|{_NO_WORD})"


def _dotted(texts: pa.Array) -> pa.Array:
    """``texts`` with the Turkish forms of i, which the JVM's engine takes for an i, written as that."""
    for letter in "ıİ":
        texts = pc.replace_substring(texts, letter, "i")
    return texts


def _matching(texts: pa.Array, patterns: list[str]) -> np.ndarray:
    found = pc.match_substring_regex(texts, _alternation(patterns), ignore_case=True)
    return pc.fill_null(found, False).to_numpy(zero_copy_only=False)


def _positions(texts: pa.Array, patterns: list[str], every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row and the 1-based position of a pattern that matches there: all of them, or each row's first."""
    rows, found = [np.empty(0, np.int64)], [np.empty(0, np.int32)]

    def search(part: pa.Array, at: np.ndarray, lo: int, hi: int) -> None:
        """Some pattern of ``lo`` to ``hi`` matches each text of ``part``."""
        if not len(at):
            return
        if hi - lo == 1:
            rows.append(at)
            found.append(np.full(len(at), lo + 1, np.int32))
            return
        mid = (lo + hi) // 2
        left = _matching(part, patterns[lo:mid])
        right = _matching(part, patterns[mid:hi]) if every else ~left
        for hit, start, end in ((left, lo, mid), (right, mid, hi)):
            search(part.filter(pa.array(hit)), at[hit], start, end)

    texts = _dotted(texts)
    hit = _matching(texts, patterns)
    search(texts.filter(pa.array(hit)), np.flatnonzero(hit), 0, len(patterns))
    return np.concatenate(rows), np.concatenate(found)


def _searchable(patterns: list[str]) -> bool:
    return bool(patterns) and all(_COMMON.fullmatch(p) for p in patterns)


def any_pattern(text: Column, patterns) -> Column:
    """`evidence.any_pattern` for long texts."""
    pats = list(patterns)
    if not _searchable(pats):
        return E.any_pattern(text, pats)

    @F.arrow_udf("boolean")
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array(_matching(_dotted(texts), pats), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return matches(text)


def first_pattern_pos(text: Column, patterns) -> Column:
    """`evidence.first_pattern_pos` for long texts."""
    pats = list(patterns)
    if not _searchable(pats):
        return E.first_pattern_pos(text, pats)

    @F.arrow_udf("int")
    def first(texts: pa.Array) -> pa.Array:
        rows, found = _positions(texts, pats, every=False)
        position = np.zeros(len(texts), np.int32)
        position[rows] = found
        return pa.array(position, mask=position == 0)

    return first(text)


def matched_positions(text: Column, patterns) -> Column:
    """`evidence.matched_positions` for long texts."""
    pats = list(patterns)
    if not _searchable(pats):
        return E.matched_positions(text, pats)

    @F.arrow_udf("array<int>")
    def matched(texts: pa.Array) -> pa.Array:
        rows, found = _positions(texts, pats, every=True)
        ends = np.cumsum(np.bincount(rows, minlength=len(texts)))
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[np.lexsort((found, rows))]))

    return matched(text)


def matched_words(text: Column, words) -> Column:
    """`evidence.matched_words` for long texts."""
    listed = F.array(*[F.lit(w) for w in words]).cast("array<string>")
    positions = matched_positions(text, [E.literal_word(w) for w in words])
    return F.transform(positions, lambda position: F.element_at(listed, position))
