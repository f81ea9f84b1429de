"""Key rendering and comparison helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARK = "\\N"


def key_text(columns: Sequence[str], separator: str = "|") -> Column:
    """Join key values as text, NULL written as \\N. Empty list gives ''."""
    if not columns:
        return F.lit("")
    return F.concat_ws(
        separator,
        *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in columns],
    )


def null_safe_equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition matching NULL to NULL on every listed column."""
    return reduce(
        lambda acc, c: acc & left[c].eqNullSafe(right[c]),
        columns[1:],
        left[columns[0]].eqNullSafe(right[columns[0]]),
    )
