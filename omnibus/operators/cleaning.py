"""Cleaning and simple selections of position reports.

Cleaning keeps a report only when all 15 report fields are present and keeps
each distinct report once, whichever feed files delivered it.  The service
date of a cleaned report is the UTC date of its own time, not of its file, so
a report delivered late still counts on its own day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.functions.timefmt import utc_date
from omnibus.schema import REPORT_COLUMNS


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop a row when any of ``cols`` (default: the 15 report fields) is NULL; NaN is a value."""
    complete = F.lit(True)
    for name in cols or REPORT_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    return df.where(complete)


def drop_duplicate_reports(df: DataFrame) -> DataFrame:
    """Keep one row per distinct report; provenance columns are not compared.

    Spark combines copies on the map side before the shuffle, so even a report
    repeated a great many times costs one row per task in the exchange.
    """
    return df.select(*REPORT_COLUMNS).dropDuplicates(REPORT_COLUMNS)


def with_service_date(df: DataFrame) -> DataFrame:
    return df.withColumn("service_date", utc_date("ts"))


def clean_pings(pings: DataFrame) -> DataFrame:
    """Complete, distinct reports with their UTC service date.

    Output columns: the 15 report fields and ``service_date``.  Idempotent:
    cleaning cleaned reports changes nothing.
    """
    return pings.transform(drop_incomplete).transform(drop_duplicate_reports).transform(with_service_date)


def clean_pings_for_table(pings: DataFrame) -> DataFrame:
    """Cleaned reports laid out for writing a table partitioned by service date.

    Equal to :func:`clean_pings`.  Copies are combined before the first shuffle;
    the distinct reports are then range-partitioned by
    ``(service_date, line_id, stop_id, ts)``, so each task covers a narrow span
    of dates (few, large files per date folder) and a busy stop on a busy day is
    split over several tasks by time.
    """
    return clean_pings(pings).repartitionByRange("service_date", "line_id", "stop_id", "ts")


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Empty text becomes NULL in the given string columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def blank_to_default(df: DataFrame, cols: Iterable[str], value: int = 0) -> DataFrame:
    """NULL becomes ``value`` in the given columns (a missing line is line 0)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in cols})


def filter_operator_contains(df: DataFrame, text: str) -> DataFrame:
    """Reports whose operator contains ``text``, case-sensitive."""
    return df.where(F.col("operator").contains(text))


def filter_operator(df: DataFrame, code: str) -> DataFrame:
    """Reports whose operator equals ``code`` exactly."""
    return df.where(F.col("operator") == F.lit(code))


def filter_lines(df: DataFrame, line_ids: Iterable[int]) -> DataFrame:
    """Reports of the given lines."""
    return df.where(F.col("line_id").isin([int(x) for x in line_ids]))


def filter_status(df: DataFrame, at_stop: int | None = None, congestion: int | None = None) -> DataFrame:
    """Reports matching the given flag values; ``None`` leaves a flag free."""
    cond: Column = F.lit(True)
    if at_stop is not None:
        cond = cond & (F.col("at_stop") == at_stop)
    if congestion is not None:
        cond = cond & (F.col("congestion") == congestion)
    return df.where(cond)


def filter_dates(df: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Cleaned reports with ``first <= service_date <= last`` (inclusive, optional)."""
    if first is not None:
        df = df.where(F.col("service_date") >= F.to_date(F.lit(first)))
    if last is not None:
        df = df.where(F.col("service_date") <= F.to_date(F.lit(last)))
    return df


def filter_ts_range(df: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Raw reports whose time falls on UTC dates ``first``..``last``.

    Written on ``ts`` itself so the bounds are pushed to the Parquet scan.
    """
    if first is not None:
        df = df.where(F.col("ts") >= _utc_midnight(first))
    if last is not None:
        df = df.where(F.col("ts") < _utc_midnight(last, plus_days=1))
    return df


def _utc_midnight(day: str, plus_days: int = 0) -> Column:
    start = F.date_add(F.to_date(F.lit(day)), plus_days)
    return F.timestamp_seconds(F.unix_date(start).cast("bigint") * 86400)


def project_pings(df: DataFrame, cols: Iterable[str], renames: dict[str, str] | None = None, **constants) -> DataFrame:
    """Keep ``cols``, rename some of them, and add literal columns."""
    out = df.select(*cols)
    if renames:
        out = out.withColumnsRenamed(renames)
    if constants:
        out = out.withColumns({name: F.lit(value) for name, value in constants.items()})
    return out


# The usual short name for removing repeated reports.
drop_duplicate_pings = drop_duplicate_reports
