"""General grouping, ordering and set helpers used by the analyses.

Thin, named forms of common DataFrame steps, so analyses read as the
question they answer.  All run as Spark built-ins; none gathers an unbounded
group in one place except :func:`group_rows`, which is for groups whose size
is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.operators.sequences import DEFAULT_SLICE_SECONDS, with_next_value


def group_mean(df: DataFrame, keys: Sequence[str], col: str, out: str = "mean") -> DataFrame:
    """Mean of ``col`` per group (NULLs ignored), as a double."""
    return df.groupBy(*keys).agg(F.avg(F.col(col).cast("double")).alias(out))


def group_distinct_count(df: DataFrame, keys: Sequence[str], col: str, out: str = "n_distinct") -> DataFrame:
    """Exact number of distinct non-NULL values of ``col`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out))


def group_min(df: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Minimum of ``col`` per group."""
    return df.groupBy(*keys).agg(F.min(col).alias(out or col))


def group_rows(df: DataFrame, keys: Sequence[str], cols: Sequence[str], out: str = "rows") -> DataFrame:
    """The rows of each group as a sorted array of structs.

    Only for groups of known, small size (a series of days, the lags of a
    correlogram): the whole group is held in one task.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(out))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group, ``cols`` of the first row in ``order`` (NULLs last), all from one row.

    A grouped minimum over a struct, so it combines on the map side.
    """
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    key = F.struct(*parts, *[F.col(c).alias(c) for c in cols])
    first = df.groupBy(*keys).agg(F.min(key).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def order_by_time(df: DataFrame, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """Rows in ascending time within each key (a global sort; use for output only)."""
    return df.orderBy(*keys, "ts")


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-n, not a full sort."""
    return df.orderBy(*order).limit(n)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Stack batches with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def lag_series(series: DataFrame, keys: Sequence[str] = ("line_id",), n: int = 1, col: str = "y", out: str = "lagged") -> DataFrame:
    """Each series shifted by ``n`` rows (``t`` order); the first ``n`` rows get NULL."""
    return series.withColumn(out, F.lag(col, n).over(Window.partitionBy(*keys).orderBy("t")))


def state_transitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    before,
    after,
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Rows where ``col`` equals ``before`` and the next row of the group has ``after``.

    ``order`` must start with ``ts``; groups are split into time slices as in
    :func:`omnibus.operators.sequences.with_next_value`.
    """
    marked = with_next_value(df, col, keys, order, out="_next", slice_seconds=slice_seconds)
    return marked.where((F.col(col) == F.lit(before)) & (F.col("_next") == F.lit(after))).drop("_next")
