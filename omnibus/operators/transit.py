"""Transit measures: delays by line, stop and operator, stop visits, congestion.

All functions take cleaned reports (see :func:`omnibus.operators.cleaning.clean_pings`)
unless they say otherwise, and compute every line and day in one plan.
Aggregations are Spark's built-ins, combined on the map side before any
shuffle, so a line or operator carrying a large share of the reports costs
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.text import tidy_name
from omnibus.functions.timefmt import dash_label, date_label, format_ctime, weekday_label
from omnibus.operators.sequences import DEFAULT_SLICE_SECONDS, mark_departures


def with_day_labels(df: DataFrame, date_col: str = "service_date") -> DataFrame:
    """Add ``date_label`` (``Jan  5``) and ``weekday`` (``Sun``) of a date column."""
    return df.withColumns({"date_label": date_label(date_col), "weekday": weekday_label(date_col)})


def daily_line_delay(clean: DataFrame) -> DataFrame:
    """Mean delay per line and day over all reports (weighted by report)."""
    out = clean.groupBy("line_id", "service_date").agg(
        F.count(F.lit(1)).alias("n_pings"), F.avg(F.col("delay_s").cast("double")).alias("avg_delay")
    )
    return with_day_labels(out)


def day_labels(clean: DataFrame) -> DataFrame:
    """Per service date: ``date_label``, ``dash_label``, ``weekday``, ``first_ctime``."""
    days = clean.groupBy("service_date").agg(F.min("ts").alias("first_ts"))
    return days.select(
        "service_date",
        date_label("service_date").alias("date_label"),
        dash_label("service_date").alias("dash_label"),
        weekday_label("service_date").alias("weekday"),
        format_ctime("first_ts").alias("first_ctime"),
    )


def line_delay_series(clean: DataFrame, line_ids: list[int] | None = None) -> DataFrame:
    """Each line's daily mean delays in date order, numbered 1, 2, ... without gaps."""
    from omnibus.operators.timeseries import daily_series

    series = daily_series(clean, line_ids=line_ids)
    return series.select("line_id", F.col("t").alias("day_index"), "service_date", F.col("y").alias("avg_delay"))


def busy_lines(
    clean: DataFrame, slice_seconds: int | None = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Departures per line and day, summed over stops; a line with none reports 0."""
    marked = mark_departures(clean, slice_seconds=slice_seconds)
    out = marked.groupBy("line_id", "service_date").agg(F.count_if("is_departure").alias("n_stop_events"))
    return with_day_labels(out)


def stop_reaching_delay(
    clean: DataFrame, slice_seconds: int | None = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Mean departure delay per line, stop and day; stops without departures are absent."""
    deps = mark_departures(clean, slice_seconds=slice_seconds).where("is_departure")
    out = deps.groupBy("line_id", "stop_id", "service_date").agg(
        F.count(F.lit(1)).alias("n_departures"), F.avg(F.col("delay_s").cast("double")).alias("avg_delay")
    )
    return with_day_labels(out)


def congestion_times(clean: DataFrame) -> DataFrame:
    """Distinct instants at which a line had a congested bus away from a stop."""
    congested = clean.where((F.col("congestion") == 1) & (F.col("at_stop") == 0))
    return congested.select("line_id", "ts", "service_date").distinct()


def operator_influence(clean: DataFrame) -> DataFrame:
    """Distinct vehicles per operator over the whole input."""
    return clean.groupBy("operator").agg(F.count_distinct("vehicle_id").alias("n_vehicles"))


def operator_latency(clean: DataFrame) -> DataFrame:
    """Report count and mean delay per operator."""
    return clean.groupBy("operator").agg(
        F.count(F.lit(1)).alias("n_pings"), F.avg(F.col("delay_s").cast("double")).alias("avg_delay")
    )


def operator_daily_report(clean: DataFrame) -> DataFrame:
    """Per operator and day: distinct vehicles, reports and mean delay."""
    return clean.groupBy("operator", "service_date").agg(
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.count(F.lit(1)).alias("n_pings"),
        F.avg(F.col("delay_s").cast("double")).alias("avg_delay"),
    )


def daily_line_features(
    clean: DataFrame, slice_seconds: int | None = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Per line and day: congestion instants, departures and mean delay.

    One pass over the marked reports: the congestion count is a distinct count
    of congested away-from-stop times, so simultaneous buses count once.
    """
    marked = mark_departures(clean, slice_seconds=slice_seconds)
    congested_ts = F.when((F.col("congestion") == 1) & (F.col("at_stop") == 0), F.col("ts"))
    return marked.groupBy("line_id", "service_date").agg(
        F.count_distinct(congested_ts).alias("n_congestions"),
        F.count_if("is_departure").alias("n_stop_events"),
        F.avg(F.col("delay_s").cast("double")).alias("avg_delay"),
    )


def stop_locations(pings: DataFrame) -> DataFrame:
    """Position of each stop of each line, from uncleaned reports.

    Uses reports at the stop with a known stop id; a missing line counts as
    line 0.  The position is that of the pair's earliest such report, ordered
    by ``ts, vehicle_id, lon, lat`` with NULLs last, both coordinates from the
    same report.  One grouped minimum, so repeated reports change nothing.
    """
    at_stop = pings.where((F.col("at_stop") == 1) & F.col("stop_id").isNotNull())
    at_stop = at_stop.withColumn("line_id", F.coalesce(F.col("line_id"), F.lit(0)))
    # NULLs sort last: each order key is preceded by an "is null" flag.
    key = F.struct(
        F.col("ts").isNull().alias("ts_null"),
        F.col("ts").alias("ts"),
        F.col("vehicle_id").isNull().alias("vehicle_null"),
        F.col("vehicle_id").alias("vehicle_id"),
        F.col("lon").isNull().alias("lon_null"),
        F.col("lon").alias("lon"),
        F.col("lat").isNull().alias("lat_null"),
        F.col("lat").alias("lat"),
    )
    first = at_stop.groupBy("line_id", "stop_id").agg(F.min(key).alias("_first"))
    return first.select("line_id", "stop_id", F.col("_first.lon").alias("lon"), F.col("_first.lat").alias("lat"))


def bounding_box(located: DataFrame, keys: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Minimum and maximum longitude and latitude of located stops, per key."""
    return located.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
    )


def stop_bounding_box(pings: DataFrame) -> DataFrame:
    """The area spanned by each line's located stops (uncleaned reports)."""
    return bounding_box(stop_locations(pings))


def line_stop_coverage(clean: DataFrame) -> DataFrame:
    """Per line: distinct stops reported and distinct stops actually stopped at."""
    return clean.groupBy("line_id").agg(
        F.count_distinct("stop_id").alias("n_stops_reported"),
        F.count_distinct(F.when(F.col("at_stop") == 1, F.col("stop_id"))).alias("n_stops_served"),
    )


def stop_delay_report(
    clean: DataFrame,
    stops: DataFrame,
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Per line and stop over the whole period: departures, mean departure delay,
    the stop's tidy name and fare zone.

    The catalogue side is joined after aggregation, on per-(line, stop) rows,
    so the join input is bounded by the number of line-stop pairs.
    """
    deps = mark_departures(clean, slice_seconds=slice_seconds).where("is_departure")
    per_stop = deps.groupBy("line_id", "stop_id").agg(
        F.count(F.lit(1)).alias("n_departures"), F.avg(F.col("delay_s").cast("double")).alias("avg_delay")
    )
    catalogue = stops.select("stop_id", tidy_name("stop_name").alias("stop_name"), tidy_name("fare_zone").alias("fare_zone"))
    return per_stop.join(catalogue, "stop_id", "left").select(
        "line_id", "stop_id", "n_departures", "avg_delay", "stop_name", "fare_zone"
    )


def stop_position_check(clean: DataFrame, stops: DataFrame, far_m: float = 200.0) -> DataFrame:
    """How far at-stop reports lie from their stop's planned position."""
    from omnibus.functions.geo import haversine_m

    at_stop = clean.where(F.col("at_stop") == 1).select("stop_id", "lon", "lat")
    planned = stops.select("stop_id", F.col("lon").alias("stop_lon"), F.col("lat").alias("stop_lat"))
    joined = at_stop.join(planned, "stop_id", "inner")
    dist = haversine_m("lon", "lat", "stop_lon", "stop_lat")
    return (
        joined.withColumn("_d", dist)
        .groupBy("stop_id")
        .agg(
            F.count(F.lit(1)).alias("n_at_stop"),
            F.count_if(F.col("_d") > far_m).alias("n_far"),
            F.max("_d").alias("max_distance_m"),
            F.avg("_d").alias("mean_distance_m"),
        )
    )


def unknown_stop_report(clean: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop ids used by reports but missing from the catalogue.

    Reports are summed up per stop first, so the catalogue meets one row a stop.
    """
    per_stop = clean.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_id").alias("n_lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_stop.join(stops.select("stop_id"), "stop_id", "left_anti")


def earliest_pings(clean: DataFrame, n: int = 20) -> DataFrame:
    """Preview: the first ``n`` cleaned reports in time order, ranked 1..n.

    A top-``n`` (each task keeps its own first ``n``), not a global sort.
    """
    order = ["ts", "vehicle_id", "stop_id", "at_stop", "delay_s", "vehicle_journey_id"]
    top = clean.select(*order, "line_id").orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w)).select("rank", *order, "line_id")


def delay_by_hour(clean: DataFrame) -> DataFrame:
    """Reports and mean delay per line and UTC hour of day, over all days.

    Shows when in the day a line's delay builds up.
    """
    hour = F.hour(F.to_utc_timestamp(F.col("ts"), F.current_timezone()))
    return clean.groupBy("line_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_pings"), F.avg(F.col("delay_s").cast("double")).alias("avg_delay")
    )


def on_time_share(clean: DataFrame, early_s: int = 60, late_s: int = 300) -> DataFrame:
    """Per line and day: the share of reports no more than ``early_s`` seconds
    early and no more than ``late_s`` seconds late."""
    on_time = (F.col("delay_s") >= -early_s) & (F.col("delay_s") <= late_s)
    out = clean.groupBy("line_id", "service_date").agg(
        F.count(F.lit(1)).alias("n_pings"), F.count_if(on_time).alias("n_on_time")
    )
    return out.withColumn("on_time_share", F.col("n_on_time") / F.col("n_pings"))
