"""The monthly analysis run: clean once, then write every daily result.

Over a range of service dates the run reads the feed in one scan (the date
bounds reach the Parquet reader as time predicates), writes the cleaned
reports partitioned by service date, and computes every result from that
written table, so each result reads the cleaned reports instead of cleaning
again.  Each result is written to its own folder through a staging folder and
published only when complete: a rerun after a failure keeps what is finished,
writes what is missing and never duplicates or overwrites a result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from omnibus.operators import transit
from omnibus.operators.cleaning import filter_dates, filter_ts_range
from omnibus.operators.sequences import clean_and_mark
from omnibus.sources.sinks import ResultExistsError, path_exists, publish, read_result, write_result_once, write_table


def write_cleaned(clean: DataFrame, path: str) -> DataFrame:
    """Write cleaned reports partitioned by ``service_date`` and read them back."""
    write_table(clean, path, ["service_date"])
    return clean.sparkSession.read.schema(clean.schema).parquet(path)


def cleaned_once(spark: SparkSession, clean: DataFrame, path: str, staging_root: str) -> DataFrame:
    """The cleaned table at ``path``, writing it first unless a run already did."""
    if not path_exists(spark, path):
        staged = f"{staging_root.rstrip('/')}/cleaned-{uuid.uuid4().hex[:12]}"
        write_table(clean, staged, ["service_date"])
        publish(spark, staged, path)
    return spark.read.schema(clean.schema).parquet(path)


def claim_range(spark: SparkSession, out_dir: str, staging_root: str, first: str | None, last: str | None) -> None:
    """Tie ``out_dir`` to a date range; raise if its results are for another one."""
    wanted = spark.createDataFrame([(first, last)], "first string, last string")
    write_result_once(wanted, f"{out_dir}/date_range", staging_root, single_file=True)
    held = read_result(spark, f"{out_dir}/date_range", wanted.schema).first()
    if tuple(held) != (first, last):
        raise ResultExistsError(f"{out_dir} holds results for {held['first']} to {held['last']}, not {first} to {last}")


RESULTS = {
    "daily_line_delay": transit.daily_line_delay,
    "busy_lines": transit.busy_lines,
    "stop_reaching_delay": transit.stop_reaching_delay,
    "congestion_times": transit.congestion_times,
    "operator_influence": transit.operator_influence,
    "operator_latency": transit.operator_latency,
}


def monthly_analysis_run(
    spark: SparkSession,
    pings: DataFrame,
    out_dir: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Run the whole analysis for service dates ``first..last`` (inclusive).

    Writes ``out_dir/cleaned`` (partitioned by service date, each report with
    its departure flag, so the stop sequences are read once for all results)
    and one headerless CSV folder per result under ``out_dir``; returns the
    per line and day features (congestion instants, departures, mean delay)
    read from theirs.  A folder belongs to the range of its first run: another
    range raises :class:`ResultExistsError`.
    """
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging"
    claim_range(spark, out_dir, staging, first, last)
    in_range = filter_ts_range(pings, first, last)
    clean = filter_dates(clean_and_mark(in_range), first, last)
    table = cleaned_once(spark, clean, f"{out_dir}/cleaned", staging)
    for name, build in RESULTS.items():
        single = name.startswith("operator_")
        write_result_once(build(table), f"{out_dir}/{name}", staging, single_file=single)
    features = transit.daily_line_features(table)
    write_result_once(features, f"{out_dir}/daily_line_features", staging)
    return read_result(spark, f"{out_dir}/daily_line_features", features.schema)
