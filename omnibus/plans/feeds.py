"""Named jobs over raw feed lines and saved result files.

``ingest_feed_files`` writes the typed reports partitioned by UTC service
date and the quarantined lines to their own table, then returns the typed
reports read back from storage.  The saved-result jobs reload the lines of
earlier result files and model them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.timefmt import utc_date
from omnibus.operators import regression, sequences, timeseries, transit
from omnibus.operators.cleaning import drop_incomplete
from omnibus.plans.loading import feed_report_schema
from omnibus.session import fresh_dir, work_root
from omnibus.sources import feed, saved
from omnibus.sources.files import read_feed_files
from omnibus.sources.sinks import ResultExistsError, path_exists, write_and_reload, write_table
from omnibus.sources.tables import read_feed_lines, read_saved_results
from omnibus.schema import REPORT_COLUMNS


def write_parsed(parsed: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write valid reports (partitioned by UTC date of ``ts``) and quarantined lines.

    Returns the two table paths.  The parse is checkpointed first so the two
    writes share one read of the lines.
    """
    out_dir = out_dir.rstrip("/")
    reports_path, quarantine_path = f"{out_dir}/reports", f"{out_dir}/quarantine"
    parsed = parsed.checkpoint(eager=True)
    write_table(feed.valid_reports(parsed).withColumn("service_date", utc_date("ts")), reports_path, ["service_date"])
    write_table(feed.quarantined(parsed), quarantine_path)
    return reports_path, quarantine_path


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)
    parsed = feed.parse_feed_lines(read_feed_lines(spark, data_dir))
    reports_path, _ = write_parsed(parsed, fresh_dir(spark, "ingest_feed_files"))
    return spark.read.schema(feed_report_schema()).parquet(reports_path).select("file_name", "line_no", *REPORT_COLUMNS)


def feed_folder_run(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Every line's daily delay, congestion and departures from a folder of daily feed files.

    Invalid lines go to ``out_dir/quarantine`` with their file and reason.  The
    result is a headerless CSV folder, ``out_dir/line_days``; one that exists
    already is not overwritten.
    """
    work_root(spark)
    if path_exists(spark, f"{out_dir}/line_days"):
        raise ResultExistsError(f"result folder exists, not overwritten: {out_dir}/line_days")
    path, _ = write_parsed(feed.parse_feed_lines(read_feed_files(spark, folder)), out_dir)
    reports = drop_incomplete(spark.read.schema(feed_report_schema()).parquet(path))
    day = ["line_id", "service_date"]
    files = reports.groupBy(*day).agg(F.count_distinct("file_name").alias("n_files"))
    clean = sequences.clean_and_mark(reports)
    counts = clean.groupBy(*day).agg(F.count("*").alias("n_pings"))
    days = transit.daily_line_features(clean).join(counts, day).join(files, day)
    return write_and_reload(days.select(*day, "n_pings", "n_files", "avg_delay", "n_congestions", "n_stop_events"), f"{out_dir}/line_days")


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'quarantine_feed_lines')}/quarantine"
    write_table(feed.quarantine_feed_lines(read_feed_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.validate_feed_files(read_feed_lines(spark, data_dir))


def raw_records_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.raw_records_per_line(read_feed_lines(spark, data_dir))


def reload_saved_daily_delays(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return saved.reload_saved_daily_delays(read_saved_results(spark, data_dir), year)


def reload_saved_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved.reload_saved_series(read_saved_results(spark, data_dir))


def reload_saved_congestions(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return saved.reload_saved_congestions(read_saved_results(spark, data_dir), year)


def saved_series_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.model_comparison(saved.saved_series(read_saved_results(spark, data_dir)))


def saved_features_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.linear_regression(saved.saved_features(read_saved_results(spark, data_dir)))
