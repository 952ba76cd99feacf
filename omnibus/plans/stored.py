"""Jobs that keep small or well laid out tables and answer later questions from them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.operators import sequences, summaries, transit
from omnibus.operators.cleaning import clean_pings
from omnibus.plans.reports import cleaned, complete
from omnibus.session import fresh_dir
from omnibus.sources.sinks import append_table
from omnibus.sources.tables import read_pings

#: Reports in a bucket of the table by stop.
BUCKET_REPORTS = 2_000_000


def add_to(table: str, summary: DataFrame) -> DataFrame:
    """Append summaries of new days to ``table`` and return all of it; earlier days' reports are not read."""
    append_table(summary, table)
    return summary.sparkSession.read.schema(summary.schema).parquet(table)


def period_delay_summary(spark: SparkSession, data_dir: str, periods: Sequence[tuple] | None = None) -> DataFrame:
    """Statistics and delay correlations of each period, by default every calendar week, from stored daily summaries."""
    moments = summaries.daily_moments(cleaned(spark, data_dir), summaries.origins(complete(spark, data_dir)))
    days = add_to(f"{fresh_dir(spark, 'period_delay_summary')}/days", moments)
    chosen = summaries.calendar_weeks(days) if periods is None else spark.createDataFrame(list(periods), "first_date date, last_date date")
    return summaries.merge_moments(days, chosen)


def operator_fleet_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Different vehicles each operator ran in the week up to each date, from stored daily sketches."""
    sketches = summaries.daily_vehicle_sketches(complete(spark, data_dir))
    return summaries.fleet_trend(add_to(f"{fresh_dir(spark, 'operator_fleet_trend')}/days", sketches), days)


def write_stop_table(clean: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Cleaned reports written in buckets by day, line and stop, and registered as a table of the session.

    Stop sequences over it (with ``slice_seconds=None``) need no exchange of
    reports.  The buckets follow the number of reports unless given.
    """
    spark, name = clean.sparkSession, f"reports_by_stop_{uuid.uuid4().hex}"
    n_buckets = n_buckets or 1 + clean.count() // BUCKET_REPORTS
    by_stop = clean.repartition(n_buckets, *sequences.STOP_GROUP)
    written = by_stop.write.bucketBy(n_buckets, *sequences.STOP_GROUP).sortBy(*sequences.STOP_GROUP, "ts")
    written.options(path=fresh_dir(spark, "reports_by_stop")).saveAsTable(name)
    return spark.table(name)


def stop_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, departures and mean departure delay per line, stop and day, from a table kept by stop."""
    table = write_stop_table(clean_pings(read_pings(spark, data_dir)))
    counts = table.groupBy(*sequences.STOP_GROUP).agg(F.count("*").alias("n_pings"))
    delays = transit.stop_reaching_delay(table, slice_seconds=None).select(*sequences.STOP_GROUP, "n_departures", "avg_delay")
    return counts.join(delays, sequences.STOP_GROUP, "left").fillna(0, "n_departures")
