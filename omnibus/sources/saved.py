"""Reloading result files saved by an earlier run.

Saved results are headerless CSV lines kept as ``file_name, line_no, text``.
Their day labels carry no year (``Dec  1``, ``Dec-01``), their series carry a
ctime text (``Sun Dec  1 00:01:33 2024``) and congestion times were written
in scientific notation (``1.73301E+15``), so the readers below restore dates
and times from those texts.  A line with a missing or unparseable field gives
NULL in the affected columns instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.functions.timefmt import parse_ctime, parse_epoch_micros, parse_month_day, utc_date
from omnibus.sources.feed import DECIMAL_RE, INTEGER_RE, strip_carriage_return

DAILY_DELAY_FILES = ("avg_delay.csv", "avg_delays_8_days.csv")
SERIES_PREFIX = "average_delays_"
FEATURES_PREFIX = "features_"
CONGESTIONS_FILE = "congestions.csv"


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", F.split(strip_carriage_return(F.col("text")), ",", -1))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _int(raw: Column, kind: str = "int") -> Column:
    return F.when(F.trim(raw).rlike(INTEGER_RE), F.trim(raw).try_cast(kind))


def _double(raw: Column) -> Column:
    return F.when(F.trim(raw).rlike(DECIMAL_RE), F.trim(raw).try_cast("double"))


def reload_saved_daily_delays(saved: DataFrame, year: int = 2024) -> DataFrame:
    """Daily line delays: ``line, mean delay, date label, weekday`` per line."""
    rows = _fields(saved.where(F.col("file_name").isin(list(DAILY_DELAY_FILES))))
    return rows.select(
        "file_name",
        "line_no",
        _int(_field(0)).alias("line_id"),
        _double(_field(1)).alias("avg_delay"),
        parse_month_day(_field(2), year).alias("service_date"),
        _field(3).alias("weekday"),
    )


def reload_saved_series(saved: DataFrame) -> DataFrame:
    """Delay series (``line, mean, ctime``) and feature files
    (``line, congestions, stop events, mean, ctime``) with times restored."""
    is_series = F.col("file_name").startswith(SERIES_PREFIX)
    is_features = F.col("file_name").startswith(FEATURES_PREFIX)
    rows = _fields(saved.where(is_series | is_features))
    ctime = F.when(is_series, _field(2)).otherwise(_field(4))
    first_ts = parse_ctime(ctime)
    return rows.select(
        "file_name",
        "line_no",
        _int(_field(0)).alias("line_id"),
        _double(F.when(is_series, _field(1)).otherwise(_field(3))).alias("avg_delay"),
        F.when(is_features, _int(_field(1), "bigint")).alias("n_congestions"),
        F.when(is_features, _int(_field(2), "bigint")).alias("n_stop_events"),
        first_ts.alias("first_ts"),
        utc_date(first_ts).alias("service_date"),
    )


def reload_saved_congestions(saved: DataFrame, year: int = 2024) -> DataFrame:
    """Congestion instants with times written in scientific notation."""
    rows = _fields(saved.where(F.col("file_name") == CONGESTIONS_FILE))
    raw_time = F.trim(_field(1))
    return rows.select(
        "file_name",
        "line_no",
        _int(_field(0)).alias("line_id"),
        F.when(raw_time.rlike(DECIMAL_RE), parse_epoch_micros(raw_time)).alias("ts"),
        parse_month_day(_field(2), year).alias("service_date"),
        _field(3).alias("weekday"),
    )


def saved_series(saved: DataFrame) -> DataFrame:
    """Reloaded delay series as ``(line_id, t, service_date, y)`` in date order."""
    from pyspark.sql import Window

    rows = reload_saved_series(saved).where(F.col("file_name").startswith(SERIES_PREFIX))
    rows = rows.where(F.col("line_id").isNotNull() & F.col("service_date").isNotNull())
    w = Window.partitionBy("line_id").orderBy("service_date", "first_ts", "file_name", "line_no")
    return rows.select("line_id", F.row_number().over(w).alias("t"), "service_date", F.col("avg_delay").alias("y"))


def saved_features(saved: DataFrame) -> DataFrame:
    """Every line of the saved feature files as regression rows."""
    rows = reload_saved_series(saved).where(F.col("file_name").startswith(FEATURES_PREFIX))
    return rows.select("line_id", "service_date", "n_congestions", "n_stop_events", "avg_delay")
