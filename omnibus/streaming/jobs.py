"""Results kept up to date from streams of reports or feed lines.

Every stream here is a Structured Streaming query with a ``foreachBatch``
sink, checkpointed under its own folder, so a restarted query resumes from
the last committed micro-batch.  Each micro-batch:

1. merges its reports into a cleaned table partitioned by service date
   (only reports not stored yet are appended, each tagged with the batch id),
   so copies are counted once however far apart they arrive and late reports
   land on their own day;
2. recomputes the result only for the groups the batch touched (the rows the
   batch added, read back by their batch id, which also covers a batch that
   is being replayed after a failure), reading just the affected date
   partitions of the cleaned table;
3. appends the recomputed rows, tagged with the batch id, to a change log.

The current result is the latest change-log row of each key.  Nothing is
overwritten, a replayed batch appends rows equal to those it appended before,
and no state grows without bound inside the stream itself: the cleaned table
and the change logs are ordinary partitioned tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from omnibus.functions.timefmt import utc_date
from omnibus.operators.sequences import merge_stop_summaries, summarize_stops
from omnibus.plans.loading import feed_report_schema, merge_reports, touched_partitions
from omnibus.schema import FEED_LINE_SCHEMA, PING_SCHEMA, REPORT_COLUMNS
from omnibus.session import work_root
from omnibus.sources import feed
from omnibus.sources.sinks import append_table, path_exists


#: Silences within an hour are kept from this length on.
SHORTEST_SILENCE_S = 60


def _paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {
        "checkpoint": f"{root}/_checkpoint",
        "cleaned": f"{root}/cleaned",
        "changes": f"{root}/changes",
        "vehicles": f"{root}/vehicles",
        "reports": f"{root}/reports",
        "quarantine": f"{root}/quarantine",
        "log": f"{root}/batch_log",
    }


def read_ping_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Position reports arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(PING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed lines (``file_name, line_no, text``) arriving as Parquet files."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _touched(spark: SparkSession, cleaned: str, partitions, tag: str) -> DataFrame:
    """Rows stored by batch ``tag`` (including by an earlier, failed run of it),
    read from the (date, hour) partitions the batch touched."""
    return spark.read.parquet(cleaned).where(partitions & (F.col("batch_tag") == F.lit(tag)))


def _start(
    stream: DataFrame,
    root: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", _paths(root)["checkpoint"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _pings_query(spark: SparkSession, stream: DataFrame, root: str, update: Callable, available_now: bool) -> StreamingQuery:
    work_root(spark)
    paths = _paths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = str(batch_id)
        partitions = merge_reports(spark, batch, paths["cleaned"], batch_tag=tag)
        if partitions is None or not path_exists(spark, paths["cleaned"]):
            return
        touched = _touched(spark, paths["cleaned"], partitions, tag)
        update(spark, paths, touched, tag)

    return _start(stream, root, handle, available_now)


def _affected(spark: SparkSession, cleaned: str, keys: DataFrame) -> DataFrame:
    """Cleaned rows of the groups in ``keys`` (which carry ``service_date`` and,
    when the groups are hourly, ``ts_hour``), reading only those partitions."""
    if "ts_hour" in keys.columns:
        cond, _ = touched_partitions(keys)
    else:
        dates = [r["service_date"] for r in keys.select("service_date").distinct().collect()]
        cond = F.col("service_date").isin(dates)
    return spark.read.parquet(cleaned).where(cond).join(keys, keys.columns, "left_semi")


def _append_changes(df: DataFrame, path: str, tag: str) -> None:
    df.withColumn("batch_tag", F.lit(tag)).withColumn("batch_no", F.lit(int(tag))).write.mode("append").parquet(path)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that batches append to; empty if none has had anything to store."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest change-log row of each key (a grouped ``max_by``, combined map-side)."""
    changes = _stored(spark, path, f"{schema}, batch_no int")
    values = [c for c in changes.columns if c not in keys and c != "batch_no"]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_no").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# Line delay


def _update_line_delay(spark: SparkSession, paths: dict, touched: DataFrame, tag: str) -> None:
    # Partial sums per (line, date, hour): a batch re-reads only the hours it touched.
    keys = touched.select("line_id", "service_date", "ts_hour").distinct()
    rows = _affected(spark, paths["cleaned"], keys)
    agg = rows.groupBy("line_id", "service_date", "ts_hour").agg(
        F.count(F.lit(1)).alias("n_pings"), F.sum(F.col("delay_s").cast("double")).alias("sum_delay")
    )
    _append_changes(agg, paths["changes"], tag)


def stream_line_delay(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep each line's daily mean delay current as reports stream in."""
    return _pings_query(spark, stream, root, _update_line_delay, available_now)


def line_delay_result(spark: SparkSession, root: str) -> DataFrame:
    schema = "line_id int, service_date date, ts_hour int, n_pings bigint, sum_delay double"
    hours = _latest(spark, _paths(root)["changes"], schema, ["line_id", "service_date", "ts_hour"])
    out = hours.groupBy("line_id", "service_date").agg(F.sum("n_pings").alias("n_pings"), F.sum("sum_delay").alias("_sum"))
    return out.select("line_id", "service_date", F.col("n_pings").cast("bigint"), (F.col("_sum") / F.col("n_pings")).alias("avg_delay"))


# Busy lines


STOP_HOUR: list[str] = ["service_date", "line_id", "stop_id", "ts_hour"]


def _update_busy_lines(spark: SparkSession, paths: dict, touched: DataFrame, tag: str) -> None:
    # A summary per stop and hour: a batch reads the hours it touched, and no others of the day.
    rows = _affected(spark, paths["cleaned"], touched.select(*STOP_HOUR).distinct())
    _append_changes(summarize_stops(rows, "ts_hour"), paths["changes"], tag)


def stream_busy_lines(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Count departures per line and day; a late report re-decides its stop's sequence."""
    return _pings_query(spark, stream, root, _update_busy_lines, available_now)


def busy_lines_result(spark: SparkSession, root: str) -> DataFrame:
    schema = "service_date date, line_id int, stop_id int, ts_hour int, first_at_stop int, last_at_stop int, n_departures bigint"
    stops = merge_stop_summaries(_latest(spark, _paths(root)["changes"], schema, STOP_HOUR), "ts_hour")
    return stops.groupBy("line_id", "service_date").agg(F.sum("n_departures").cast("bigint").alias("n_stop_events"))


# Congestion times


def _update_congestion(spark: SparkSession, paths: dict, touched: DataFrame, tag: str) -> None:
    instants = touched.where((F.col("congestion") == 1) & (F.col("at_stop") == 0)).select("line_id", "ts", "service_date").distinct()
    if path_exists(spark, paths["changes"]):
        # The log is partitioned by date, so a batch reads the dates it touches only.
        dates = [r["service_date"] for r in instants.select("service_date").distinct().collect()]
        emitted = _congestion_log(spark, paths).where(F.col("service_date").isin(dates)).select("line_id", "ts")
        instants = instants.join(emitted, ["line_id", "ts"], "left_anti")
    append_table(instants, paths["changes"], ["service_date"])


def _congestion_log(spark: SparkSession, paths: dict) -> DataFrame:
    return _stored(spark, paths["changes"], "line_id int, ts timestamp, service_date date")


def stream_congestion_times(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Emit each distinct congested instant of a line once, also across restarts."""
    return _pings_query(spark, stream, root, _update_congestion, available_now)


def congestion_result(spark: SparkSession, root: str) -> DataFrame:
    # A replayed batch may have appended an instant twice; they are equal rows.
    return _congestion_log(spark, _paths(root)).distinct()


# Operator vehicles and delay


def _update_operators(spark: SparkSession, paths: dict, touched: DataFrame, tag: str) -> None:
    vehicles = touched.select("operator", "vehicle_id").distinct()
    if path_exists(spark, paths["vehicles"]):
        seen = spark.read.parquet(paths["vehicles"]).select("operator", "vehicle_id")
        vehicles = vehicles.join(seen, ["operator", "vehicle_id"], "left_anti")
    vehicles.withColumn("batch_tag", F.lit(tag)).write.mode("append").parquet(paths["vehicles"])
    keys = touched.select("operator", "service_date", "ts_hour").distinct()
    rows = _affected(spark, paths["cleaned"], keys)
    agg = rows.groupBy("operator", "service_date", "ts_hour").agg(
        F.count(F.lit(1)).alias("n_pings"), F.sum(F.col("delay_s").cast("double")).alias("sum_delay")
    )
    _append_changes(agg, paths["changes"], tag)


def stream_operator_vehicles(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep distinct vehicles and mean delay per operator current."""
    return _pings_query(spark, stream, root, _update_operators, available_now)


def operator_vehicles_result(spark: SparkSession, root: str) -> DataFrame:
    paths = _paths(root)
    schema = "operator string, service_date date, ts_hour int, n_pings bigint, sum_delay double"
    days = _latest(spark, paths["changes"], schema, ["operator", "service_date", "ts_hour"])
    delay = days.groupBy("operator").agg((F.sum("sum_delay") / F.sum("n_pings")).alias("avg_delay"))
    vehicles = _stored(spark, paths["vehicles"], "operator string, vehicle_id bigint").distinct()
    counts = vehicles.groupBy("operator").agg(F.count(F.lit(1)).alias("n_vehicles"))
    return counts.join(delay, "operator", "inner").select("operator", "n_vehicles", "avg_delay")


# Vehicle positions

POSITION: list[str] = ["ts", "line_id", "direction", "vehicle_journey_id", "stop_id", "at_stop", "delay_s", "lon", "lat"]


def _latest_positions(reports: DataFrame) -> DataFrame:
    """Each vehicle's latest report; the largest by the fields of ``POSITION`` among those of one time."""
    return reports.groupBy("vehicle_id").agg(F.max(F.struct(*POSITION)).alias("_p")).select("vehicle_id", "_p.*")


def _update_positions(spark: SparkSession, paths: dict, touched: DataFrame, tag: str) -> None:
    _append_changes(_latest_positions(touched), paths["changes"], tag)


def stream_vehicle_positions(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Keep every vehicle's latest position, stop and delay; a late report never replaces a newer one."""
    return _pings_query(spark, stream, root, _update_positions, available_now)


def vehicle_positions_result(spark: SparkSession, root: str) -> DataFrame:
    fields = ", ".join(f"{c} {PING_SCHEMA[c].dataType.simpleString()}" for c in ["vehicle_id", *POSITION])
    return _latest_positions(_stored(spark, _paths(root)["changes"], fields))


# Silent runs

RUN_HOUR: list[str] = ["vehicle_id", "vehicle_journey_id", "service_date", "ts_hour"]
_MOMENT = "struct<ts:timestamp,stop_id:int,line_id:int>"


def _update_silences(spark: SparkSession, paths: dict, touched: DataFrame, tag: str) -> None:
    # Each run's distinct moments of an hour: its first, its last, and neighbours that lie far apart.
    # The shortest gap that a reader may ask for decides what counts as far.
    # A batch mostly touches every run of its hours, so these are read whole and dealt out once; a join that
    # picks the touched runs first would sort all reports a second time.
    rows = spark.read.parquet(paths["cleaned"]).where(touched_partitions(touched)[0]).repartition(*RUN_HOUR)
    added = F.col("batch_tag") == F.lit(tag)
    moments = rows.groupBy(*RUN_HOUR, "ts").agg(F.max(F.struct("stop_id", "line_id")).alias("at"), F.bool_or(added).alias("added"))
    moments = moments.withColumn("moment", F.struct("ts", "at.stop_id", "at.line_id"))
    following = F.lead("ts").over(Window.partitionBy(*RUN_HOUR).orderBy("ts"))
    far = F.unix_micros("next_ts") - F.unix_micros("ts") > SHORTEST_SILENCE_S * 1_000_000
    hours = moments.withColumn("next_ts", following).groupBy(*RUN_HOUR).agg(
        F.min("ts").alias("first_ts"),
        F.max("moment").alias("last"),
        F.collect_list(F.when(far, F.struct("moment", "next_ts"))).alias("silences"),
        F.bool_or("added").alias("added"),
    ).where("added").drop("added")
    _append_changes(hours, paths["changes"], tag)


def stream_silent_runs(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Watch for buses that fall silent in the middle of a run; late reports split, shorten or remove a silence."""
    return _pings_query(spark, stream, root, _update_silences, available_now)


def silent_runs_result(spark: SparkSession, root: str, gap_s: int = 120) -> DataFrame:
    """Silences of more than ``gap_s`` seconds, within an hour or from one hour with reports to the next."""
    if gap_s < SHORTEST_SILENCE_S:
        raise ValueError(f"silences of up to {SHORTEST_SILENCE_S} seconds are not kept")
    schema = (
        "vehicle_id bigint, vehicle_journey_id bigint, service_date date, ts_hour int, "
        f"first_ts timestamp, last {_MOMENT}, silences array<struct<moment:{_MOMENT},next_ts:timestamp>>"
    )
    hours = _latest(spark, _paths(root)["changes"], schema, RUN_HOUR)
    later = F.lead("first_ts").over(Window.partitionBy(*RUN_HOUR[:2]).orderBy("service_date", "ts_hour"))
    between = F.array(F.struct(F.col("last").alias("moment"), later.alias("next_ts")))
    found = hours.withColumn("between", between).select(*RUN_HOUR[:2], F.inline(F.concat("silences", "between")))
    silent_s = (F.unix_micros("next_ts") - F.unix_micros("moment.ts")) / 1e6
    return found.select(
        *RUN_HOUR[:2], F.col("moment.ts").alias("silent_from"), F.col("next_ts").alias("silent_to"), silent_s.alias("silent_s"), "moment.line_id", "moment.stop_id"
    ).where(F.col("silent_s") > gap_s)


# Feed ingestion


def stream_ingest_feed(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Parse feed lines as they arrive: typed reports, quarantined lines, a batch log.

    A batch already in the log is skipped when replayed.  Rows written by a
    replay attempt that stopped before logging carry an attempt id that is
    never logged, and readers ignore them.
    """
    import uuid

    work_root(spark)
    paths = _paths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, paths["log"]):
            if not spark.read.parquet(paths["log"]).where(F.col("batch_id") == batch_id).isEmpty():
                return
        attempt = uuid.uuid4().hex
        parsed = feed.parse_feed_lines(batch).withColumn("attempt", F.lit(attempt)).checkpoint(eager=True)
        reports = parsed.where("is_valid").select("file_name", "line_no", *REPORT_COLUMNS, "attempt")
        append_table(reports.withColumn("service_date", utc_date("ts")), paths["reports"], ["service_date"])
        parsed.where(~F.col("is_valid")).select("file_name", "line_no", "text", "reason", "attempt").write.mode("append").parquet(
            paths["quarantine"]
        )
        log = parsed.agg(F.count_if("is_valid").alias("n_loaded"), F.count_if(~F.col("is_valid")).alias("n_quarantined"))
        log.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"), "*").write.mode(
            "append"
        ).parquet(paths["log"])

    return _start(stream, root, handle, available_now)


def ingested_reports(spark: SparkSession, root: str) -> DataFrame:
    """Typed reports of logged batches, one row per feed line."""
    paths = _paths(root)
    attempts = _stored(spark, paths["log"], "attempt string")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in feed_report_schema())
    rows = _stored(spark, paths["reports"], f"{fields}, attempt string").join(attempts, "attempt", "left_semi")
    return rows.select("file_name", "line_no", *REPORT_COLUMNS)
