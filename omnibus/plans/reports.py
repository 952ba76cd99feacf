"""Named jobs over a data folder of position reports.

Each job takes a session and the folder that holds the tables (``pings``,
``stops``, ...) and returns its result as a DataFrame.  Jobs whose result is
kept as a file write a headerless CSV folder under a fresh folder of the
shared work root and return the result read back from it, so that the
returned DataFrame does not recompute the analysis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.operators import charts, profiling, sequences, service, timeseries, transit
from omnibus.operators.cleaning import (
    clean_pings, drop_incomplete, filter_lines, filter_operator, filter_operator_contains, with_service_date
)
from omnibus.plans.sql import sql
from omnibus.session import fresh_dir
from omnibus.sources.sinks import write_and_reload, write_table
from omnibus.sources.tables import read_pings, read_stops, read_table, select_first_file_days


def pings_of_lines(spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None) -> DataFrame:
    """Raw reports, of all lines or of some; the choice reaches the Parquet scan."""
    pings = read_pings(spark, data_dir)
    return pings if line_ids is None else filter_lines(pings, line_ids)


def cleaned(spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None) -> DataFrame:
    return clean_pings(pings_of_lines(spark, data_dir, line_ids))


def complete(spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None) -> DataFrame:
    """Complete reports with their service date, copies included.

    For results made of distinct values, minima and maxima, which copies can't
    change: nothing is shuffled to remove them.
    """
    return with_service_date(drop_incomplete(pings_of_lines(spark, data_dir, line_ids)))


def cleaned_by_stop(spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None) -> DataFrame:
    """Cleaned reports clustered for stop sequences."""
    return sequences.clean_for_stop_sequences(pings_of_lines(spark, data_dir, line_ids))


def _kept(spark: SparkSession, df: DataFrame, label: str, single_file: bool = False) -> DataFrame:
    return write_and_reload(df, f"{fresh_dir(spark, label)}/result", single_file=single_file)


# Cleaning and counts


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports, written as a table partitioned by service date and read back."""
    from omnibus.plans.monthly import write_cleaned

    from omnibus.operators.cleaning import clean_pings_for_table

    path = f"{fresh_dir(spark, 'clean_pings')}/cleaned"
    return write_cleaned(clean_pings_for_table(read_pings(spark, data_dir)), path)


def preliminary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preliminary_counts(read_pings(spark, data_dir))


def records_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.records_per_line(read_pings(spark, data_dir))


def active_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.active_lines(read_pings(spark, data_dir))


def operator_record_counts(spark: SparkSession, data_dir: str, code: str = "KV") -> DataFrame:
    return profiling.operator_record_counts(read_pings(spark, data_dir), code)


def column_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_levels(read_pings(spark, data_dir))


def describe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_pings(cleaned(spark, data_dir))


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.delay_correlations(cleaned(spark, data_dir))


def ping_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.ping_counts_by_file(read_pings(spark, data_dir))


def duplicate_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_ping_report(read_pings(spark, data_dir))


def late_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_ping_report(read_pings(spark, data_dir))


def approx_vehicles_per_line_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_vehicles_per_line_day(complete(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_delay_quantiles(cleaned(spark, data_dir))


def earliest_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.earliest_pings(cleaned(spark, data_dir))


# Delay, stop and operator results


def daily_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, transit.daily_line_delay(cleaned(spark, data_dir)), "daily_line_delay")


def first_files_line_delay(spark: SparkSession, data_dir: str, n_days: int = 8) -> DataFrame:
    """Daily line delay from only the feed files of the ``n_days`` earliest file dates."""
    chosen = select_first_file_days(read_pings(spark, data_dir), n_days)
    return transit.daily_line_delay(clean_pings(chosen)).select("line_id", "service_date", "avg_delay")


def day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.day_labels(complete(spark, data_dir))


def line_delay_series(spark: SparkSession, data_dir: str, line_ids: list[int] | None = None) -> DataFrame:
    return transit.line_delay_series(cleaned(spark, data_dir), line_ids)


def ping_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.ping_sequence(cleaned_by_stop(spark, data_dir))


def stop_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.stop_departures(cleaned_by_stop(spark, data_dir))


def stop_departures_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.stop_departures_per_vehicle(cleaned_by_stop(spark, data_dir))


def busy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, transit.busy_lines(cleaned_by_stop(spark, data_dir)), "busy_lines")


def stop_reaching_delay(spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None) -> DataFrame:
    return _kept(spark, transit.stop_reaching_delay(cleaned_by_stop(spark, data_dir, line_ids)), "stop_reaching_delay")


def congestion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, transit.congestion_times(complete(spark, data_dir)), "congestion_times")


def operator_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, transit.operator_influence(complete(spark, data_dir)), "operator_influence", single_file=True)


def operator_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, transit.operator_latency(cleaned(spark, data_dir)), "operator_latency", single_file=True)


def operator_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.operator_daily_report(cleaned(spark, data_dir))


def daily_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, transit.daily_line_features(cleaned_by_stop(spark, data_dir)), "daily_line_features")


def stop_locations(spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None) -> DataFrame:
    return _kept(spark, transit.stop_locations(pings_of_lines(spark, data_dir, line_ids)), "stop_locations")


def stop_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.stop_bounding_box(read_pings(spark, data_dir))


def line_stop_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.line_stop_coverage(complete(spark, data_dir))


def stop_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.stop_delay_report(cleaned_by_stop(spark, data_dir), read_stops(spark, data_dir))


def stop_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.stop_position_check(cleaned(spark, data_dir), read_stops(spark, data_dir))


def unknown_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.unknown_stop_report(cleaned(spark, data_dir), read_stops(spark, data_dir))


# Daily delay series


def delay_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_series(cleaned(spark, data_dir))


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.naive_forecast(delay_series(spark, data_dir))


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.forecast_error(timeseries.naive_forecast(delay_series(spark, data_dir)))


def rolling_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_stats(delay_series(spark, data_dir))


def delay_acf(spark: SparkSession, data_dir: str, max_lag: int = 14) -> DataFrame:
    return timeseries.autocorrelation(delay_series(spark, data_dir), max_lag=max_lag)


def delay_pacf(spark: SparkSession, data_dir: str, max_lag: int = 14) -> DataFrame:
    return timeseries.partial_autocorrelation(delay_series(spark, data_dir), max_lag=max_lag)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.chronological_split(delay_series(spark, data_dir)).select("line_id", "t", "service_date", "y", "split")


def difference_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.difference(delay_series(spark, data_dir))


def drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.drift_forecast(delay_series(spark, data_dir))


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.model_comparison(delay_series(spark, data_dir))


# Regression and ARIMA


def line_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and day features, checkpointed so each model pass reads them once."""
    from omnibus.session import work_root

    work_root(spark)
    return transit.daily_line_features(cleaned_by_stop(spark, data_dir)).checkpoint(eager=True)


def regression_split(spark: SparkSession, data_dir: str, seed: int = 42, test: float = 0.3) -> DataFrame:
    from omnibus.operators.regression import train_test_split

    daily = transit.daily_line_delay(cleaned(spark, data_dir)).select("line_id", "service_date", "avg_delay")
    return train_test_split(daily, test=test, seed=seed)


def linear_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares over all line-days; the fitted model is saved and returned as saved."""
    from omnibus.operators.regression import linear_regression, load_linear_model, save_linear_model

    model = linear_regression(line_day_features(spark, data_dir))
    path = f"{fresh_dir(spark, 'linear_delay_regression')}/model"
    save_linear_model(model, path)
    return load_linear_model(spark, path)


def regression_holdout_score(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    from omnibus.operators.regression import holdout_score

    return holdout_score(line_day_features(spark, data_dir), seed=seed)


def forest_delay_regression(spark: SparkSession, data_dir: str, seed: int = 42, num_trees: int = 100, max_depth: int = 30) -> DataFrame:
    from omnibus.operators.regression import random_forest

    return random_forest(line_day_features(spark, data_dir), seed=seed, num_trees=num_trees, max_depth=max_depth)


def arima_forecast(spark: SparkSession, data_dir: str, order: tuple[int, int, int] = (0, 1, 0)) -> DataFrame:
    from omnibus.operators.forecasting import arima_forecast as fit

    return fit(delay_series(spark, data_dir), order=order)


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    from omnibus.operators.forecasting import arima_order_search as search

    return search(delay_series(spark, data_dir))


def arima_rolling_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order that best forecasts each line's next day, refitted before every test day."""
    from omnibus.operators.forecasting import rolling_order_search

    return rolling_order_search(delay_series(spark, data_dir))


def stationarity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.stationarity(delay_series(spark, data_dir))


def unusual_delay_days(spark: SparkSession, data_dir: str, limit: float = 5.0) -> DataFrame:
    return timeseries.unusual_days(delay_series(spark, data_dir), limit)


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.delay_by_hour(cleaned(spark, data_dir))


def on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit.on_time_share(cleaned(spark, data_dir))


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.stop_dwell_times(cleaned_by_stop(spark, data_dir))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.headway_regularity(cleaned_by_stop(spark, data_dir))


# Records, congestion, and the timetable


def operator_records(spark: SparkSession, data_dir: str, code: str = "KV", match: str = "exact") -> DataFrame:
    """Every raw report whose operator equals ``code`` or, with ``match="contains"``, contains it."""
    choose = {"exact": filter_operator, "contains": filter_operator_contains}[match]
    return choose(read_pings(spark, data_dir), code)


def operator_records_sql(spark: SparkSession, data_dir: str, code: str = "KV") -> DataFrame:
    """The reports of one operator, asked for as SQL text over a named table."""
    return sql(spark, "SELECT * FROM pings WHERE operator = :code", {"code": code}, pings=read_pings(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str, gap_s: int = 300) -> DataFrame:
    return service.congestion_episodes(complete(spark, data_dir), gap_s)


def line_delay_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.comovement(delay_series(spark, data_dir))


def line_stop_map(spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None) -> DataFrame:
    mapped = service.line_stop_map(pings_of_lines(spark, data_dir, line_ids), cleaned_by_stop(spark, data_dir, line_ids))
    return _kept(spark, mapped, "line_stop_map")


def stop_map_levels(spark: SparkSession, data_dir: str, max_zoom: int = charts.MAX_ZOOM) -> DataFrame:
    return charts.map_levels(line_stop_map(spark, data_dir), max_zoom)


def delay_chart_points(spark: SparkSession, data_dir: str, most: int = 200) -> DataFrame:
    return charts.chart_points(cleaned(spark, data_dir), most)


def stop_pair_running_times(spark: SparkSession, data_dir: str, line_ids: Sequence[int] | None = None) -> DataFrame:
    """Running times between neighbouring stops; a line is chosen by the timetable, not by the reports."""
    timetable = read_table(spark, data_dir, "timetable")
    timetable = timetable if line_ids is None else filter_lines(timetable, line_ids)
    return service.stop_pair_running_times(timetable, complete(spark, data_dir))


def timetable_adherence_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the timetable with the reports, keep every call, and sum up each line and day.

    Writes three tables: ``calls`` with their lateness, partitioned by service
    date, ``cancelled_runs``, and ``extra_runs`` that the timetable lacks.
    """
    timetable, reports = read_table(spark, data_dir, "timetable"), complete(spark, data_dir)
    out = fresh_dir(spark, "timetable_adherence")
    calls = service.planned_calls(timetable, reports)
    write_table(calls, f"{out}/calls", ["service_date"])
    kept = spark.read.schema(calls.schema).parquet(f"{out}/calls")
    write_table(kept.where("not ran").select("vehicle_journey_id", "line_id", "service_date").distinct(), f"{out}/cancelled_runs")
    runs = reports.select("vehicle_journey_id", "line_id").distinct()
    write_table(runs.join(timetable, "vehicle_journey_id", "left_anti"), f"{out}/extra_runs")
    return service.adherence(kept)


def connection_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.connection_reliability(read_table(spark, data_dir, "timetable"), complete(spark, data_dir))


def run_delay_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.run_ledger(cleaned(spark, data_dir))


def arrival_forecast(spark: SparkSession, data_dir: str, train_days: int = 22) -> DataFrame:
    """Forecast how late a bus leaves its next ten stops, tested on the days after the first ``train_days``.

    Saves the usual changes of lateness as ``changes``, for use on live reports.
    """
    timetable = read_table(spark, data_dir, "timetable")
    out = fresh_dir(spark, "arrival_forecast")
    cases = service.lateness_ahead(timetable, complete(spark, data_dir))
    write_table(cases, f"{out}/cases")
    cases = spark.read.schema(cases.schema).parquet(f"{out}/cases")
    days = [r["service_date"] for r in timetable.select("service_date").distinct().orderBy("service_date").limit(train_days).collect()]
    known = F.col("service_date").isin(days)
    changes = service.mean_changes(cases.where(known))
    write_table(changes, f"{out}/changes")
    return service.compare_arrival_forecasts(cases.where(~known), spark.read.schema(changes.schema).parquet(f"{out}/changes"))
