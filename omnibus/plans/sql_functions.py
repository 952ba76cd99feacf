"""Analyses as SQL table functions, to be called with parameters from SQL text alone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from omnibus.operators.sequences import clean_and_mark
from omnibus.sources.tables import read_pings

#: The view that the functions read: cleaned reports with their departure flag.
REPORTS = "marked_reports"
_CHOICE = "line_ids ARRAY<INT> DEFAULT NULL, first_date DATE DEFAULT NULL, last_date DATE DEFAULT NULL"
_CHOSEN = """(line_ids IS NULL OR array_contains(line_ids, r.line_id))
    AND (first_date IS NULL OR r.service_date >= first_date) AND (last_date IS NULL OR r.service_date <= last_date)"""

FUNCTIONS = {
    "line_delays": f"""({_CHOICE})
RETURNS TABLE (line_id INT, service_date DATE, n_pings BIGINT, avg_delay DOUBLE)
RETURN SELECT r.line_id, r.service_date, count(*), avg(CAST(r.delay_s AS DOUBLE))
FROM {REPORTS} r WHERE {_CHOSEN} GROUP BY r.line_id, r.service_date""",
    "line_departures": f"""({_CHOICE})
RETURNS TABLE (line_id INT, service_date DATE, n_stop_events BIGINT)
RETURN SELECT r.line_id, r.service_date, count_if(r.is_departure)
FROM {REPORTS} r WHERE {_CHOSEN} GROUP BY r.line_id, r.service_date""",
}

WEEKDAY_PROFILE = """
WITH days AS (
    SELECT line_id, service_date, avg_delay, n_stop_events
    FROM line_delays(:line_ids, :first_date, :last_date)
    JOIN line_departures(:line_ids, :first_date, :last_date) USING (line_id, service_date)
),
lines AS (SELECT line_id, avg(avg_delay) AS line_avg_delay FROM days GROUP BY line_id)
SELECT line_id, date_format(service_date, 'EEE') AS weekday, count(*) AS n_days, avg(avg_delay) AS avg_delay,
       avg(n_stop_events) AS avg_stop_events, first(line_avg_delay) AS line_avg_delay
FROM days JOIN lines USING (line_id)
GROUP BY line_id, date_format(service_date, 'EEE')
"""


def register(spark: SparkSession, pings: DataFrame) -> None:
    """Offer ``line_delays`` and ``line_departures`` over these reports to the session's SQL.

    Both take ``line_ids``, ``first_date`` and ``last_date``; NULL or nothing means all.
    """
    clean_and_mark(pings).createOrReplaceTempView(REPORTS)
    for name, definition in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")


def weekday_line_profile(
    spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Each line's usual delay and departures per weekday, asked in SQL."""
    register(spark, read_pings(spark, data_dir))
    chosen = {"line_ids": None if line_ids is None else list(line_ids), "first_date": first_date, "last_date": last_date}
    return spark.sql(WEEKDAY_PROFILE, args=chosen)
