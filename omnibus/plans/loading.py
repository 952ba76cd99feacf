"""Restartable loading: new feed files into typed tables, and cleaned-report merges.

Both loaders only ever append, and never delete or rewrite what an earlier
run wrote, so a run that stops at any point can simply be started again.

*Incremental feed loading* writes, for each run, the typed reports
(partitioned by UTC service date) and the quarantined lines, each row tagged
with the run's ``attempt`` id, and only then appends one entry per loaded
file to a load log.  The log is the commit: a file counts as loaded once it
is in the log, readers take only rows whose attempt is logged, and a rerun
skips logged files and loads the rest under a new attempt.  Rows left behind
by a run that stopped before its log entry are never read.

*Merging cleaned reports* upserts a batch of raw reports into a table
partitioned by service date and UTC hour: the batch is cleaned, compared
with the rows already stored in the same (date, hour) partitions (copies of a
report share its time, so nothing else can hold them), and only reports not
yet stored are appended.  Late reports land in the partition of their own date, and merging
the same file again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnibus.functions.timefmt import file_date, utc_date
from omnibus.operators.cleaning import drop_incomplete
from omnibus.schema import REPORT_COLUMNS
from omnibus.session import work_root
from omnibus.sources import feed
from omnibus.sources.sinks import append_table, path_exists

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("n_loaded", T.LongType()),
        T.StructField("n_quarantined", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


class StopRequested(RuntimeError):
    """Raised by the loader when asked to stop between its data and log writes."""


QUARANTINE_COLUMNS = "file_name string, line_no bigint, text string, reason string"


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"reports": f"{root}/reports", "quarantine": f"{root}/quarantine", "log": f"{root}/load_log"}


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """The load log: one row per loaded file (the first logged attempt wins)."""
    path = _paths(root)["log"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    first = log.groupBy("file_name").agg(F.min_by(F.struct(*[c for c in LOG_SCHEMA.fieldNames() if c != "file_name"]), "loaded_at").alias("_e"))
    return first.select("file_name", "_e.*")


def loaded_reports(spark: SparkSession, root: str) -> DataFrame:
    """Typed reports of logged attempts only (partitioned by ``service_date``)."""
    path = _paths(root)["reports"]
    log = load_log(spark, root).select("file_name", "attempt")
    if not path_exists(spark, path):
        return spark.createDataFrame([], feed_report_schema())
    rows = spark.read.schema(feed_report_schema().add("attempt", "string")).parquet(path)
    return rows.join(log, ["file_name", "attempt"], "left_semi").drop("attempt")


def loaded_quarantine(spark: SparkSession, root: str) -> DataFrame:
    path = _paths(root)["quarantine"]
    log = load_log(spark, root).select("file_name", "attempt")
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_COLUMNS)
    rows = spark.read.schema(f"{QUARANTINE_COLUMNS}, attempt string").parquet(path)
    return rows.join(log, ["file_name", "attempt"], "left_semi").drop("attempt")


def feed_report_schema() -> T.StructType:
    from omnibus.schema import REPORT_SCHEMA

    return T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
        + REPORT_SCHEMA.fields
        + [T.StructField("service_date", T.DateType())]
    )


def load_new_feed_files(spark: SparkSession, lines: DataFrame, root: str, stop_before_log: bool = False) -> DataFrame:
    """Load the feed files of ``lines`` that the log does not list yet.

    Writes typed reports (partitioned by UTC date of ``ts``) and quarantined
    lines under ``root``, then logs each file with its loaded and quarantined
    counts.  Returns the whole load log.  ``stop_before_log`` stops the run
    after the data writes, as a crash would.
    """
    work_root(spark)
    paths = _paths(root)
    done = load_log(spark, root).select("file_name")
    new_lines = lines.join(done, "file_name", "left_anti")
    attempt = uuid.uuid4().hex
    parsed = feed.parse_feed_lines(new_lines).withColumn("attempt", F.lit(attempt)).checkpoint(eager=True)
    counts = parsed.groupBy("file_name").agg(
        F.count_if("is_valid").alias("n_loaded"), F.count_if(~F.col("is_valid")).alias("n_quarantined")
    ).checkpoint(eager=True)
    if counts.isEmpty():
        return load_log(spark, root)
    reports = parsed.where("is_valid").select("file_name", "line_no", *REPORT_COLUMNS, "attempt")
    append_table(reports.withColumn("service_date", utc_date("ts")), paths["reports"], ["service_date"])
    parsed.where(~F.col("is_valid")).select("file_name", "line_no", "text", "reason", "attempt").write.mode("append").parquet(
        paths["quarantine"]
    )
    if stop_before_log:
        raise StopRequested("stopped after writing data, before logging it")
    entries = counts.select(
        "file_name",
        F.col("n_loaded").cast("bigint"),
        F.col("n_quarantined").cast("bigint"),
        F.lit(attempt).alias("attempt"),
        F.current_timestamp().alias("loaded_at"),
    )
    entries.write.mode("append").parquet(paths["log"])
    return load_log(spark, root)


# Merging cleaned reports

#: Beside a merged table: reports that a later merged, but earlier dated file delivered too.
EARLIER = "_earlier"


def clean_batch(pings: DataFrame) -> DataFrame:
    """A batch of raw reports cleaned, each report once with its earliest delivering file date.

    Adds ``service_date`` and ``ts_hour`` (the UTC hour of the report), the two
    partition levels of a merged table.
    """
    complete = drop_incomplete(pings).withColumn("_file_date", file_date("source_file"))
    once = complete.groupBy(*REPORT_COLUMNS).agg(F.min("_file_date").alias("first_file_date"))
    return _with_partition(once)


def _with_partition(reports: DataFrame) -> DataFrame:
    hour = F.hour(F.to_utc_timestamp(F.col("ts"), F.current_timezone()))
    return reports.withColumns({"service_date": utc_date("ts"), "ts_hour": hour})


def touched_partitions(batch: DataFrame):
    """A predicate selecting the (date, hour) partitions a batch touches.

    The pairs are collected: they are bounded by 24 per day the batch spans.
    """
    return _selecting(batch.select("service_date", "ts_hour").distinct().collect())


def _selecting(pairs: list):
    by_date: dict = {}
    for r in pairs:
        by_date.setdefault(r["service_date"], []).append(r["ts_hour"])
    cond = F.lit(False)
    for day, hours in by_date.items():
        cond = cond | ((F.col("service_date") == F.lit(day)) & F.col("ts_hour").isin(hours))
    return cond, bool(pairs)


def merge_reports(spark: SparkSession, pings: DataFrame, table: str, batch_tag: str | None = None):
    """Upsert raw reports into the cleaned table at ``table``.

    The table is partitioned by ``service_date`` and then ``ts_hour``.  Copies
    of a report share its time, so only the (date, hour) partitions the batch
    touches are read back and compared (partition pruning), and only reports
    not already stored are appended.  ``batch_tag`` is stored with each added
    row (streams store their batch id there).  Returns a predicate selecting
    the partitions the batch touched (``None`` for an empty batch).
    """
    batch = clean_batch(pings).withColumn("batch_tag", F.lit(batch_tag).cast("string"))
    hours = _with_partition(drop_incomplete(pings)).groupBy("service_date", "ts_hour").agg(F.min(file_date("source_file")).alias("file_date")).collect()
    touched, any_rows = _selecting(hours)
    if not any_rows:
        return None
    added = batch
    if path_exists(spark, table):
        stored = spark.read.parquet(table).where(touched).select(*REPORT_COLUMNS, F.col("first_file_date").alias("known_date"))
        # A file may be merged after a later one that already delivered some of its reports.
        file_dates = [r["file_date"] for r in hours if r["file_date"] is not None]
        last_known = stored.agg(F.max("known_date")).first()[0]
        if file_dates and last_known is not None and min(file_dates) < last_known:
            earlier = batch.join(stored, REPORT_COLUMNS).where("first_file_date < known_date").drop("known_date", "batch_tag")
            append_table(earlier, table + EARLIER, ["service_date", "ts_hour"])
        # Without date and hour, which follow from the time, the cleaned batch is already dealt out by these keys.
        added = batch.join(stored, REPORT_COLUMNS, "left_anti")
    # The stored side is listed when the plan is made, so the rows appended
    # here are not read back by this same comparison.
    append_table(added, table, ["service_date", "ts_hour"])
    return touched


def merged_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged cleaned reports: the 15 fields and ``service_date``."""
    return spark.read.parquet(table).select(*REPORT_COLUMNS, "service_date")


def merge_summary(spark: SparkSession, table: str) -> DataFrame:
    """Per service date: stored reports and those first delivered by a later day's file."""
    keys = REPORT_COLUMNS + ["service_date", "ts_hour"]
    schema = T.StructType([*feed_report_schema()[2:], T.StructField("ts_hour", T.IntegerType()), T.StructField("first_file_date", T.DateType())])
    # Nothing is stored where no report was complete.
    rows = spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)
    if path_exists(spark, table + EARLIER):
        earlier = spark.read.schema(rows.schema).parquet(table + EARLIER)
        earlier = earlier.groupBy(*keys).agg(F.min("first_file_date").alias("earlier_date"))
        first = F.least("first_file_date", "earlier_date")
        rows = rows.join(earlier, keys, "left").withColumn("first_file_date", first)
    return rows.groupBy("service_date").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(F.col("first_file_date") > F.col("service_date")).alias("n_late"),
    )
