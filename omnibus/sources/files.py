"""Reading feed and result files straight from storage.

Feed files are headerless, unquoted CSV.  They are read as text lines with
the name of the file each line came from, and parsed by
:mod:`omnibus.sources.feed`, which keeps an empty field and the text
``null`` apart where that matters and sets malformed lines aside.  Spark's
own CSV reader cannot do that: it reads a blank field as NULL whatever
``nullValue`` says, and it accepts short and long rows silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of feed files as ``file_name, line_no, text``, one scan over all files.

    ``line_no`` is NULL: a split text scan does not number lines, and the
    parser does not need the number.  Keep the files in a folder per day and
    pass a glob to read a date range in one scan.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("text"),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, names: list[str] | None = None) -> DataFrame:
    """A headerless CSV result file, with a given schema or positional names.

    Without a schema every column is text; ``names`` renames ``_c0, _c1, ...``.
    """
    reader = spark.read.option("header", "false")
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    if names:
        df = df.toDF(*names)
    return df


def list_feed_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files directly in ``folder``, sorted by name (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath()) for s in fs.listStatus(path) if s.isFile() and not s.getPath().getName().startswith(("_", ".")))


def read_first_feed_days(spark: SparkSession, folder: str, n_days: int = 8) -> DataFrame:
    """Lines of every feed file whose date is among the ``n_days`` earliest file dates.

    The choice uses the file listing only (the date after the first dot of a
    name like ``feed.20250101.000.csv``); the chosen files, all files of each
    chosen date, are then read in one scan with their file names.
    """
    import re

    dated = []
    for p in list_feed_files(spark, folder):
        m = re.match(r"^[^.]*\.(\d{8})", p.rsplit("/", 1)[-1])
        if m:
            dated.append((m.group(1), p))
    days = sorted({d for d, _ in dated})[:n_days]
    chosen = [p for d, p in dated if d in set(days)]
    if not chosen:
        return spark.createDataFrame([], "file_name string, line_no bigint, text string")
    lines = spark.read.option("lineSep", "\n").text(chosen)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("text"),
    )


def read_ping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed position reports from headerless feed files, one scan over ``path``.

    Lines are split on every comma without quoting and typed field by field
    (see :mod:`omnibus.sources.feed`); lines that do not parse are left out
    here, and :func:`omnibus.sources.feed.quarantine_feed_lines` lists them.
    ``source_file`` carries the name of the file each report came from.
    """
    from omnibus.schema import REPORT_COLUMNS
    from omnibus.sources.feed import parse_feed_lines

    parsed = parse_feed_lines(read_feed_files(spark, path))
    return parsed.where("is_valid").select(*REPORT_COLUMNS, F.col("file_name").alias("source_file"))
