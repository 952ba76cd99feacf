"""Time-ordered report sequences at a stop, and the departures read from them.

A bus's visit to a stop shows in its reports as approaching (``at_stop`` 0),
at the stop (1) and, sometimes, leaving (0).  A *departure* is an at-stop
report whose next report in the stop's sequence is not at the stop; its delay
is the delay the bus had when it left.

Sequences are ordered within ``(service_date, line_id, stop_id)``.  A single
busy stop on a busy day can hold a large share of all reports, so the window
is not run over whole groups: each group is cut into time slices, the next
row is found inside each slice, and the last row of a slice looks up the first
row of the following slice.  The result equals
an unsplit window exactly; only the work is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STOP_GROUP: list[str] = ["service_date", "line_id", "stop_id"]
STOP_ORDER: list[str] = ["ts", "vehicle_id", "at_stop", "delay_s", "vehicle_journey_id"]
VEHICLE_GROUP: list[str] = ["service_date", "line_id", "stop_id", "vehicle_id"]
VEHICLE_ORDER: list[str] = ["ts", "at_stop", "delay_s", "vehicle_journey_id"]
# Every report field but the group keys, so that numbering is fully determined.
FULL_ORDER: list[str] = [
    "ts",
    "vehicle_id",
    "at_stop",
    "delay_s",
    "vehicle_journey_id",
    "direction",
    "journey_pattern_id",
    "timeframe",
    "operator",
    "congestion",
    "lon",
    "lat",
    "block_id",
]

DEFAULT_SLICE_SECONDS = 3600


def _slice(ts_col: str, slice_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / (slice_seconds * 1_000_000))


def _sliced(df: DataFrame, slice_seconds: int) -> DataFrame:
    """``df`` with its time slice; a slice already present is reused as is."""
    return df if "_slice" in df.columns else df.withColumn("_slice", _slice("ts", slice_seconds))


def clean_for_stop_sequences(pings: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Cleaned reports clustered by stop, day and time slice.

    Equal to :func:`omnibus.operators.cleaning.clean_pings` plus a ``_slice``
    column.  Copies of a report are combined before anything is shuffled; the
    distinct reports are then hash-partitioned by
    ``(service_date, line_id, stop_id, _slice)``, which every sequence window
    and per-slice summary reuses.  The slice bounds how much of one busy stop
    a single task holds.
    """
    from omnibus.operators.cleaning import clean_pings

    clean = clean_pings(pings).withColumn("_slice", _slice("ts", slice_seconds))
    # Both keys follow from a present ts; stating it keeps the filters of every
    # branch built on these rows identical, so Spark can reuse their shuffle.
    keyed = clean.where(F.col("service_date").isNotNull() & F.col("_slice").isNotNull())
    return keyed.repartition("service_date", "line_id", "stop_id", "_slice")


def clean_and_mark(pings: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Cleaned reports with their ``is_departure`` flag.

    For writing a cleaned table once: every departure result over that table
    is then a plain aggregation, with no sequence window per result.
    """
    return mark_departures(clean_for_stop_sequences(pings, slice_seconds), slice_seconds=slice_seconds).drop("_slice")


def with_next_value(
    df: DataFrame,
    value: str,
    group: Sequence[str] = STOP_GROUP,
    order: Sequence[str] = STOP_ORDER,
    out: str = "next_value",
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row in ``order`` within ``group``.

    The last row of a group gets NULL.  ``order`` must start with ``ts``; the
    group is split into ``slice_seconds`` time slices (``None`` runs one window
    per group).  A slice's first row is the one without a row before it in the
    slice's own window, so the summary reuses that window's shuffle.
    """
    group, order = list(group), list(order)
    if slice_seconds is None:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(out, F.lead(value).over(w))
    if order[0] != "ts":
        raise ValueError("sliced sequences must be ordered by ts first")
    keys = group + ["_slice"]
    sliced = _sliced(df, slice_seconds)
    w = Window.partitionBy(*keys).orderBy(*order)
    in_slice = sliced.withColumn("_next_in_slice", F.lead(value).over(w))
    first_of_slice = sliced.withColumn("_before", F.lag(F.lit(1)).over(w)).where(F.col("_before").isNull())
    following = first_of_slice.withColumn(
        "_next_slice_first", F.lead(value).over(Window.partitionBy(*group).orderBy("_slice"))
    ).select(*keys, "_next_slice_first")
    joined = in_slice.join(following, keys, "left")
    extra = ["_next_in_slice", "_next_slice_first"] + ([] if "_slice" in df.columns else ["_slice"])
    return joined.withColumn(out, F.coalesce(F.col("_next_in_slice"), F.col("_next_slice_first"))).drop(*extra)


def with_previous_value(
    df: DataFrame,
    value: str,
    group: Sequence[str] = STOP_GROUP,
    order: Sequence[str] = STOP_ORDER,
    out: str = "previous_value",
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in ``order`` within ``group``.

    The mirror of :func:`with_next_value`: the first row of a slice reads the
    last row of the preceding non-empty slice.
    """
    group, order = list(group), list(order)
    if slice_seconds is None:
        return df.withColumn(out, F.lag(value).over(Window.partitionBy(*group).orderBy(*order)))
    if order[0] != "ts":
        raise ValueError("sliced sequences must be ordered by ts first")
    keys = group + ["_slice"]
    sliced = _sliced(df, slice_seconds)
    w = Window.partitionBy(*keys).orderBy(*order)
    in_slice = sliced.withColumn("_prev_in_slice", F.lag(value).over(w))
    last_of_slice = sliced.withColumn("_after", F.lead(F.lit(1)).over(w)).where(F.col("_after").isNull())
    preceding = last_of_slice.withColumn(
        "_prev_slice_last", F.lag(value).over(Window.partitionBy(*group).orderBy("_slice"))
    ).select(*keys, "_prev_slice_last")
    joined = in_slice.join(preceding, keys, "left")
    extra = ["_prev_in_slice", "_prev_slice_last"] + ([] if "_slice" in df.columns else ["_slice"])
    return joined.withColumn(out, F.coalesce(F.col("_prev_in_slice"), F.col("_prev_slice_last"))).drop(*extra)


def number_rows(
    df: DataFrame,
    group: Sequence[str] = STOP_GROUP,
    order: Sequence[str] = FULL_ORDER,
    out: str = "seq",
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within ``group``, without gaps.

    With slices, a row's number is its number within its slice plus the row
    count of the group's earlier slices, which is their last row's number.
    """
    group, order = list(group), list(order)
    if slice_seconds is None:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("bigint"))
    keys = group + ["_slice"]
    sliced = _sliced(df, slice_seconds)
    w = Window.partitionBy(*keys).orderBy(*order)
    local = sliced.withColumn("_local", F.row_number().over(w))
    last = sliced.withColumns({"_n": F.row_number().over(w), "_after": F.lead(F.lit(1)).over(w)})
    counts = last.where(F.col("_after").isNull()).select(*keys, "_n")
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(*keys, "_offset")
    joined = local.join(offsets, keys, "inner")
    extra = ["_local", "_offset"] + ([] if "_slice" in df.columns else ["_slice"])
    return joined.withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint")).drop(*extra)


def mark_departures(
    clean: DataFrame,
    per_vehicle: bool = False,
    slice_seconds: int | None = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Cleaned reports with ``is_departure``: at a stop and next report not.

    Buses sharing a stop interleave in one sequence unless ``per_vehicle``.
    A group's last report is never a departure.  Reports that already carry ``is_departure``
    (a table written by :func:`clean_and_mark`) are returned as they are when
    ``per_vehicle`` is false, so results over such a table need no window.
    """
    if "is_departure" in clean.columns and not per_vehicle:
        return clean
    group, order = (VEHICLE_GROUP, VEHICLE_ORDER) if per_vehicle else (STOP_GROUP, STOP_ORDER)
    marked = with_next_value(
        clean, "at_stop", group, order, out="_next_at_stop", slice_seconds=slice_seconds
    )
    flag = (F.col("at_stop") == 1) & (F.col("_next_at_stop") == 0)
    return marked.withColumn("is_departure", F.coalesce(flag, F.lit(False))).drop("_next_at_stop")


def stop_departures(
    clean: DataFrame, slice_seconds: int | None = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """One row per departure: ``line_id, stop_id, service_date, ts, vehicle_id, delay_s``."""
    return (
        mark_departures(clean, slice_seconds=slice_seconds)
        .where("is_departure")
        .select("line_id", "stop_id", "service_date", "ts", "vehicle_id", "delay_s")
    )


def stop_departures_per_vehicle(
    clean: DataFrame, slice_seconds: int | None = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Departures with one sequence per vehicle, so buses do not interleave."""
    return (
        mark_departures(clean, per_vehicle=True, slice_seconds=slice_seconds)
        .where("is_departure")
        .select("line_id", "stop_id", "service_date", "vehicle_id", "ts", "delay_s")
    )


def ping_sequence(clean: DataFrame, slice_seconds: int | None = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Each cleaned report numbered in time order within its stop and day."""
    return number_rows(clean, STOP_GROUP, FULL_ORDER, "seq", slice_seconds).select(
        "service_date", "line_id", "stop_id", "seq", "ts", "vehicle_id", "at_stop", "delay_s"
    )


def adjacent_pairs(df: DataFrame, group: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Each row paired with the next row of its group (``next_<col>`` columns).

    The pairing of a numbered self-join on ``row = previous row + 1``, done
    with ``lead`` so that no join is needed.  A group's last row is dropped.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    nxt = F.lead(F.struct(*[F.col(c) for c in cols])).over(w)
    out = df.withColumn("_next", nxt).where(F.col("_next").isNotNull())
    return out.select("*", *[F.col(f"_next.{c}").alias(f"next_{c}") for c in cols]).drop("_next")


def stop_dwell_times(
    clean: DataFrame, slice_seconds: int | None = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Per line, stop and day: visits and time spent at the stop.

    A visit is a run of consecutive at-stop reports of one vehicle at one
    stop (per-vehicle sequence); it lasts from the run's first to its last
    report.  Visits start and end in turn, so the total dwell is the sum of
    end times minus the sum of start times: no visit needs to be paired.
    A visit still open at midnight ends there, as sequences are per day.
    """
    order = VEHICLE_ORDER
    marked = with_next_value(
        clean, "at_stop", VEHICLE_GROUP, order, out="_next", slice_seconds=slice_seconds
    )
    marked = with_previous_value(
        marked, "at_stop", VEHICLE_GROUP, order, out="_prev", slice_seconds=slice_seconds
    )
    at = F.col("at_stop") == 1
    starts = at & ~F.coalesce(F.col("_prev") == 1, F.lit(False))
    ends = at & ~F.coalesce(F.col("_next") == 1, F.lit(False))
    secs = F.unix_micros("ts").cast("double") / 1e6
    out = marked.groupBy("line_id", "stop_id", "service_date").agg(
        F.count_if(starts).alias("n_visits"),
        F.sum(F.when(ends, secs)).alias("_end"),
        F.sum(F.when(starts, secs)).alias("_start"),
    ).where(F.col("n_visits") > 0)
    total = F.col("_end") - F.col("_start")
    return out.select(
        "line_id", "stop_id", "service_date", "n_visits", total.alias("total_dwell_s"), (total / F.col("n_visits")).alias("avg_dwell_s")
    )


def headway_regularity(
    clean: DataFrame, slice_seconds: int | None = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Per line, stop and day: the gaps between consecutive departures.

    Departures are those of :func:`stop_departures_per_vehicle`, so a bus that
    leaves while another approaches departs once.  Each departure's gap is the
    time since the previous departure of the line at that stop that day (ties
    in time give a gap of 0).  Output: departures, gaps, mean and sample
    deviation of the gap in seconds, and their ratio (the coefficient of
    variation: 0 for perfectly regular service).
    """
    deps = stop_departures_per_vehicle(clean, slice_seconds=slice_seconds)
    secs = deps.withColumn("_secs", F.unix_micros("ts").cast("double") / 1e6)
    order = ["ts", "vehicle_id", "delay_s"]
    # A stop has few departures a day, so one window per stop holds them.
    with_prev = with_previous_value(secs, "_secs", STOP_GROUP, order, out="_prev", slice_seconds=None)
    gap = F.col("_secs") - F.col("_prev")
    out = with_prev.groupBy("line_id", "stop_id", "service_date").agg(
        F.count(F.lit(1)).alias("n_departures"),
        F.count(gap).alias("n_gaps"),
        F.avg(gap).alias("mean_headway_s"),
        F.stddev_samp(gap).alias("std_headway_s"),
    )
    cv = F.when(F.col("mean_headway_s") > 0, F.col("std_headway_s") / F.col("mean_headway_s"))
    return out.withColumn("headway_cv", cv)


# Summaries that can be merged


def summarize_stops(reports: DataFrame, part: str) -> DataFrame:
    """Per stop, day and ``part`` of the day: the first and last ``at_stop`` and the departures in between.

    Parts are spans of time, such as hours.  Whatever reports arrive later in one
    of them, the summaries of the others stay.
    """
    keys, order = [*STOP_GROUP, part], F.struct(*STOP_ORDER)
    marked = with_next_value(reports, "at_stop", keys, STOP_ORDER, out="_next", slice_seconds=None)
    return marked.groupBy(*keys).agg(
        F.min_by("at_stop", order).alias("first_at_stop"),
        F.max_by("at_stop", order).alias("last_at_stop"),
        F.count_if((F.col("at_stop") == 1) & (F.col("_next") == 0)).alias("n_departures"),
    )


def merge_stop_summaries(summaries: DataFrame, part: str, keys: Sequence[str] = STOP_GROUP) -> DataFrame:
    """One summary per ``keys`` from those of its parts, in their order.

    A departure can lie between two parts: the last report of one is at the stop
    and the first of the next is not.  The result is a summary again, so hours may
    be merged into halves and these into days, or all at once.
    """
    following = F.lead("first_at_stop").over(Window.partitionBy(*keys).orderBy(part))
    between = ((F.col("last_at_stop") == 1) & (following == 0)).cast("int")
    joined = summaries.withColumn("n_departures", F.col("n_departures") + F.coalesce(between, F.lit(0)))
    return joined.groupBy(*keys).agg(
        F.min_by("first_at_stop", part).alias("first_at_stop"),
        F.max_by("last_at_stop", part).alias("last_at_stop"),
        F.sum("n_departures").alias("n_departures"),
    )
