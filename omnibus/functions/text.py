"""Text helpers for catalogue names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tidy_name(c: Column | str) -> Column:
    """Trim a name and squeeze inner runs of white space, non-breaking included, to one space.

    Case and accents are kept; NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(col, r"[\s\p{Z}]+", " "))
