"""Keeping costly column values computed once.

Catalyst pushes a filter below the projections that define the columns it
reads, substituting each column by its defining expression.  For a pattern
position that later expressions compare against many times, that turns one
regex search per row into hundreds.  Passing finished columns through a
one-row generator (``inline`` of a one-element array) ends such
substitution: predicates on generated columns stay above the generator, and
the values are read, not recomputed.  The generator adds no shuffle and stays
in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pin(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with columns ``names`` passed through a one-row generator."""
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))
