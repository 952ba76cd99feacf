"""Named streaming and loading jobs over a data folder.

Each job runs its stream or loader over the folder's tables until all input
present has been processed (``availableNow``), then returns the result as
the job's state holds it.  State, checkpoints and written tables go to a
fresh folder under the shared work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.timefmt import file_date
from omnibus.plans import loading
from omnibus.session import fresh_dir
from omnibus.sources.sinks import write_table
from omnibus.sources.tables import read_feed_lines, read_pings, stream_source
from omnibus.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_line_delay")
    _run(jobs.stream_line_delay(spark, jobs.read_ping_stream(spark, stream_source(data_dir, "pings")), root))
    return jobs.line_delay_result(spark, root)


def stream_busy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_busy_lines")
    _run(jobs.stream_busy_lines(spark, jobs.read_ping_stream(spark, stream_source(data_dir, "pings")), root))
    return jobs.busy_lines_result(spark, root)


def stream_congestion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_congestion_times")
    _run(jobs.stream_congestion_times(spark, jobs.read_ping_stream(spark, stream_source(data_dir, "pings")), root))
    return jobs.congestion_result(spark, root)


def stream_operator_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_operator_vehicles")
    _run(jobs.stream_operator_vehicles(spark, jobs.read_ping_stream(spark, stream_source(data_dir, "pings")), root))
    return jobs.operator_vehicles_result(spark, root)


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_vehicle_positions")
    _run(jobs.stream_vehicle_positions(spark, jobs.read_ping_stream(spark, stream_source(data_dir, "pings")), root))
    return jobs.vehicle_positions_result(spark, root)


def stream_silent_runs(spark: SparkSession, data_dir: str, gap_s: int = 120) -> DataFrame:
    root = fresh_dir(spark, "stream_silent_runs")
    _run(jobs.stream_silent_runs(spark, jobs.read_ping_stream(spark, stream_source(data_dir, "pings")), root))
    return jobs.silent_runs_result(spark, root, gap_s)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_ingest_feed")
    _run(jobs.stream_ingest_feed(spark, jobs.read_feed_stream(spark, stream_source(data_dir, "feed_lines")), root))
    return jobs.ingested_reports(spark, root)


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed file of the folder, then run again: the second run finds
    nothing new.  Returns the load log (file, loaded lines, quarantined lines)."""
    root = fresh_dir(spark, "incremental_daily_load")
    lines = read_feed_lines(spark, data_dir)
    loading.load_new_feed_files(spark, lines, root)
    log = loading.load_new_feed_files(spark, lines, root)
    return log.select("file_name", "n_loaded", "n_quarantined")


def merge_late_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed one file at a time in date order, then the latest file again (a rerun adds nothing).

    The feed is first written with a folder a file, so that each merge reads its
    own.  Returns reports and late reports per day.
    """
    root = fresh_dir(spark, "merge_late_pings")
    table, pings = f"{root}/cleaned", read_pings(spark, data_dir)
    write_table(pings, f"{root}/feed", ["source_file"])
    pings = spark.read.schema(pings.schema).parquet(f"{root}/feed")
    files = pings.select("source_file", file_date("source_file").alias("day")).distinct().orderBy("day", "source_file").collect()
    for name in [f["source_file"] for f in files] + [f["source_file"] for f in files[-1:]]:
        loading.merge_reports(spark, pings.where(F.col("source_file") == name), table)
    return loading.merge_summary(spark, table)


def monthly_analysis_run(spark: SparkSession, data_dir: str, first: str | None = None, last: str | None = None) -> DataFrame:
    from omnibus.plans.monthly import monthly_analysis_run as run

    out_dir = fresh_dir(spark, "monthly_analysis_run")
    return run(spark, read_pings(spark, data_dir), out_dir, first, last)
