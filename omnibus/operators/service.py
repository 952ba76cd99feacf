"""How the service ran: congestion, calls and connections against the timetable, running times, delay carried over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.geo import haversine_m
from omnibus.operators.sequences import mark_departures, with_previous_value
from omnibus.operators.transit import stop_locations


def _seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def congestion_episodes(clean: DataFrame, gap_s: int = 300) -> DataFrame:
    """Each line's congested moments away from stops, joined where at most ``gap_s`` seconds lie between them.

    Episodes are cut on a line's distinct moments, at most one a second however
    many buses report.
    """
    congested = clean.where("congestion = 1 and at_stop = 0").select("line_id", "ts", "vehicle_id").distinct()
    in_time = Window.partitionBy("line_id").orderBy("ts")
    moments = congested.select("line_id", "ts").distinct().withColumn("before", F.lag("ts").over(in_time))
    opens = F.when(F.col("before").isNull() | (_seconds("ts", "before") > gap_s), F.col("ts"))
    episodes = moments.select("line_id", "ts", F.last(opens, ignorenulls=True).over(in_time).alias("start_ts"))
    return congested.join(episodes, ["line_id", "ts"]).groupBy("line_id", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count_distinct("ts").alias("n_moments"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
    ).select("line_id", "start_ts", "end_ts", _seconds("end_ts", "start_ts").alias("duration_s"), "n_moments", "n_vehicles")


def line_stop_map(pings: DataFrame, clean: DataFrame) -> DataFrame:
    """Where each stop of each line lies, and how late buses leave it.

    ``pings`` are the uncleaned reports that locate stops, ``clean`` the cleaned
    ones that departures are read from.
    """
    located = stop_locations(pings.where("line_id is not null"))
    departures = mark_departures(clean).where("is_departure").groupBy("line_id", "stop_id")
    delays = departures.agg(F.count("*").alias("n_departures"), F.avg(F.col("delay_s").cast("double")).alias("avg_delay"))
    return located.join(delays, ["line_id", "stop_id"], "left").fillna(0, "n_departures")


def left_stop(clean: DataFrame) -> DataFrame:
    """When each run was last reported at each of its stops."""
    return clean.where("at_stop = 1").groupBy("vehicle_journey_id", "stop_id").agg(F.max("ts").alias("left_ts"))


def planned_calls(timetable: DataFrame, clean: DataFrame) -> DataFrame:
    """Every planned call with ``left_ts``, ``lateness_s`` and whether its run reported at all (``ran``)."""
    ran = clean.select("vehicle_journey_id").distinct().withColumn("ran", F.lit(True))
    calls = timetable.join(left_stop(clean), ["vehicle_journey_id", "stop_id"], "left").join(ran, "vehicle_journey_id", "left")
    return calls.withColumn("lateness_s", _seconds("left_ts", "due_ts")).fillna(False, "ran")


def adherence(calls: DataFrame, early_s: int = 60, late_s: int = 300) -> DataFrame:
    """Per line and day, from :func:`planned_calls`: what ran, what was served, and what was on time."""
    run = F.col("vehicle_journey_id")
    return calls.groupBy("line_id", "service_date").agg(
        F.count_distinct(run).alias("n_runs"),
        F.count_distinct(F.when(~F.col("ran"), run)).alias("n_cancelled"),
        F.count("*").alias("n_calls"),
        F.count("left_ts").alias("n_served"),
        F.count_if(F.col("lateness_s").between(-early_s, late_s)).alias("n_on_time"),
        F.avg("lateness_s").alias("avg_lateness_s"),
    )


def stop_pair_running_times(timetable: DataFrame, clean: DataFrame, early_s: int = 60, late_s: int = 300) -> DataFrame:
    """Actual and planned seconds between neighbouring stops, and the share of punctual arrivals.

    A pair counts where both calls have a planned time and a report at the stop.
    """
    calls = timetable.join(left_stop(clean), ["vehicle_journey_id", "stop_id"], "left")
    in_run = Window.partitionBy("vehicle_journey_id").orderBy("stop_seq", "stop_id")
    following = {f"to_{c}": F.lead(c).over(in_run) for c in ("stop_id", "left_ts", "due_ts")}
    pairs = calls.withColumns(following).dropna(subset=["left_ts", "due_ts", "to_left_ts", "to_due_ts"])
    on_time = _seconds("to_left_ts", "to_due_ts").between(-early_s, late_s)
    return pairs.groupBy("line_id", "direction", F.col("stop_id").alias("from_stop_id"), "to_stop_id").agg(
        F.count("*").alias("n_runs"),
        F.avg(_seconds("to_left_ts", "left_ts")).alias("avg_running_s"),
        F.avg(_seconds("to_due_ts", "due_ts")).alias("avg_planned_s"),
        F.avg(on_time.cast("double")).alias("on_time_share"),
    )


def _visits(reports: DataFrame) -> DataFrame:
    """When each run was first and last reported at each of its stops."""
    times = F.min("ts").alias("arrived_ts"), F.max("ts").alias("left_ts")
    return reports.where("at_stop = 1").groupBy("vehicle_journey_id", "stop_id").agg(*times)


def connection_reliability(timetable: DataFrame, reports: DataFrame, least_s: int = 120, most_s: int = 600) -> DataFrame:
    """How often a planned change between two lines at a stop could be made, and how long the wait was.

    A connection is a call and one of another line at the same stop that is due
    ``least_s`` to ``most_s`` seconds later.  It is caught if the second bus left
    after the first had come.  Calls meet by stop and span of ``most_s`` seconds,
    so a stop's calls are never all compared.
    """
    due = F.unix_micros("due_ts") / 1e6
    calls = timetable.where("due_ts is not null").join(_visits(reports), ["vehicle_journey_id", "stop_id"], "left").select(
        "stop_id", "line_id", due.alias("due"), F.floor(due / most_s).alias("span"), "arrived_ts", "left_ts"
    )
    first = calls.select("stop_id", F.col("line_id").alias("from_line_id"), F.col("due").alias("from_due"), "arrived_ts", F.explode(F.array("span", F.col("span") + 1)).alias("span"))
    second = calls.select("stop_id", F.col("line_id").alias("to_line_id"), F.col("due").alias("to_due"), "left_ts", "span")
    pairs = first.join(second, ["stop_id", "span"]).where(
        (F.col("from_line_id") != F.col("to_line_id")) & (F.col("to_due") - F.col("from_due")).between(least_s, most_s)
    )
    caught = F.col("left_ts") >= F.col("arrived_ts")
    return pairs.groupBy("stop_id", "from_line_id", "to_line_id").agg(
        F.count("*").alias("n_planned"),
        F.count(caught).alias("n_observed"),
        F.count_if(caught).alias("n_caught"),
        F.avg(caught.cast("double")).alias("caught_share"),
        F.avg(F.when(caught, _seconds("left_ts", "arrived_ts"))).alias("avg_wait_s"),
    )


RUN = ["block_id", "vehicle_journey_id"]
RUN_ORDER = ["ts", "stop_id", "at_stop", "delay_s", "lon", "lat", "line_id"]


def run_ledger(clean: DataFrame) -> DataFrame:
    """Each run's delay at its start and end, its distance, and the delay its bus brought over from the run before."""
    report = F.struct(*RUN_ORDER)
    ends = clean.groupBy(*RUN).agg(F.min(report).alias("first"), F.max(report).alias("last"))
    located = clean.where("lon != 0 or lat != 0").withColumn("place", F.struct("lon", "lat"))
    steps = with_previous_value(located, "place", RUN, RUN_ORDER, out="before")
    metres = haversine_m("before.lon", "before.lat", "lon", "lat")
    distances = steps.groupBy(*RUN).agg(F.coalesce(F.sum(metres), F.lit(0.0)).alias("distance_m"))
    duty = Window.partitionBy("block_id").orderBy("first.ts", "vehicle_journey_id")
    return ends.join(distances, RUN, "left").select(
        *RUN,
        "first.line_id",
        F.col("first.ts").alias("start_ts"),
        F.col("last.ts").alias("end_ts"),
        F.col("first.delay_s").alias("start_delay_s"),
        F.col("last.delay_s").alias("end_delay_s"),
        F.coalesce("distance_m", F.lit(0.0)).alias("distance_m"),
        F.lag("last.delay_s").over(duty).alias("carried_delay_s"),
    )


LEG = ["line_id", "direction", "h", "stop_id", "to_stop_id"]


def lateness_ahead(timetable: DataFrame, reports: DataFrame, most: int = 10) -> DataFrame:
    """A run's lateness at each call and at the calls ``h`` = 1 to ``most`` places later, where both are known."""
    calls = timetable.join(left_stop(reports), ["vehicle_journey_id", "stop_id"], "left").withColumn("late_s", _seconds("left_ts", "due_ts"))
    in_run = Window.partitionBy("vehicle_journey_id").orderBy("stop_seq", "stop_id")
    later = F.array(*[F.struct(F.lit(h).alias("h"), F.lead("stop_id", h).over(in_run).alias("to_stop_id"), F.lead("late_s", h).over(in_run).alias("to_late_s")) for h in range(1, most + 1)])
    known = calls.withColumn("later", later).select("service_date", "line_id", "direction", "stop_id", "late_s", F.inline("later"))
    return known.where("late_s is not null and to_late_s is not null")


def mean_changes(cases: DataFrame) -> DataFrame:
    """How much later or earlier buses are by the later stop than they were at the first."""
    return cases.groupBy(*LEG).agg(F.avg(F.col("to_late_s") - F.col("late_s")).alias("change_s"))


def compare_arrival_forecasts(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """Error per line and ``h`` of taking the lateness as it is, and of adding the usual change."""
    missed = F.col("late_s") - F.col("to_late_s")
    errors = cases.join(changes, LEG, "left").groupBy("line_id", "h").agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg(missed * missed)).alias("naive_rmse"),
        F.sqrt(F.avg(F.pow(missed + F.coalesce("change_s", F.lit(0.0)), 2))).alias("history_rmse"),
    )
    return errors.withColumn("best", F.when(F.col("history_rmse") < F.col("naive_rmse"), "history").otherwise("naive"))
