"""Readers of the stored tables a job starts from.

Every table is one Parquet dataset under a data folder.  Readers return lazy
DataFrames so that filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.timefmt import file_date


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source(data_dir: str, name: str) -> str:
    """A path a streaming file source accepts for table ``name``.

    The table's path is written as a glob that matches exactly that path
    (``[p]ings.parquet``): a streaming file source needs a folder or a glob,
    and a table may be stored as a single Parquet file.
    """
    path = table_path(data_dir, name)
    base, _, leaf = path.rpartition("/")
    return f"{base}/[{leaf[0]}]{leaf[1:]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed position reports with the feed file each came from."""
    return read_table(spark, data_dir, "pings")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the daily feed files: ``file_name, line_no, text``."""
    return read_table(spark, data_dir, "feed_lines")


def read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop catalogue: ``stop_id, stop_name, lon, lat, fare_zone``."""
    return read_table(spark, data_dir, "stops")


def read_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of result files saved by an earlier run: ``file_name, line_no, text``."""
    return read_table(spark, data_dir, "saved_results")


def first_file_dates(pings: DataFrame, n_days: int = 8) -> DataFrame:
    """The ``n_days`` earliest distinct feed-file dates present, as one column.

    The result is at most ``n_days`` rows.
    """
    dates = pings.select(file_date("source_file").alias("file_date")).where(F.col("file_date").isNotNull()).distinct()
    return dates.orderBy("file_date").limit(n_days)


def select_first_file_days(pings: DataFrame, n_days: int = 8) -> DataFrame:
    """Rows of every feed file whose date is among the ``n_days`` earliest.

    All files of a chosen date are kept, and a late row keeps its own time.
    """
    dates = [row["file_date"] for row in first_file_dates(pings, n_days).collect()]
    # The date stands after the first dot of a file's name, so the choice filters the stored column itself.
    wanted = F.lit(False)
    for day in dates:
        wanted = wanted | F.col("source_file").like(f"%.{day:%Y%m%d}%")
    return pings.where(wanted & file_date("source_file").isin(dates))
