"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces, then upper-case.

    Spark's ``trim`` removes the space character only, so tabs, no-break
    spaces and inner spaces survive; all-space text becomes ''. NULL stays NULL.
    """
    return F.upper(F.trim(F.col(column) if isinstance(column, str) else column))
