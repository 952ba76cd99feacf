"""Summaries that are merged, tables kept by stop, SQL functions, chart points and rolling forecasts."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pings import frame, ping
from test_plans import executed_plan

from omnibus.operators import charts, forecasting, sequences, summaries, timeseries, transit
from omnibus.operators.cleaning import clean_pings
from omnibus.plans import reports, sql_functions, stored, streams
from omnibus.sources.tables import read_pings


def plain_forecast(y: list[float], d: int, p: int, q: int) -> float:
    """The day after ``y`` by least squares over its rows, everything fitted anew."""

    def fit(w: np.ndarray, columns: list[np.ndarray], start: int) -> float | None:
        x = np.column_stack([np.ones(len(w) + 1), *columns])[start:]
        if len(x) - 1 <= x.shape[1] or np.linalg.matrix_rank(x[:-1]) < x.shape[1]:
            return None
        return float(x[-1] @ np.linalg.lstsq(x[:-1], w[start:], rcond=None)[0])

    def lag(values: np.ndarray, i: int) -> np.ndarray:
        return np.concatenate((np.zeros(i), values))[: len(w) + 1] if i <= len(w) else np.zeros(len(w) + 1)

    full, errors = np.diff(np.array(y, float), n=d), []
    for s in range(len(full)):
        w = full[:s]
        ahead = fit(w, [lag(w, i) for i in (1, 2, 3)], 3) if s > 3 else None
        errors.append(full[s] - (ahead if ahead is not None else w.mean() if s else full[0]))
    w = full
    step = w.mean() if not p and not q else fit(w, [lag(w, i + 1) for i in range(p)] + [lag(np.array(errors), i + 1) for i in range(q)], max(p, q))
    return math.nan if step is None else step + {0: 0, 1: y[-1], 2: 2 * y[-1] - y[-2]}[d]


@pytest.mark.parametrize("d", [0, 1, 2])
def test_growing_sums_equal_plain_refits(d):
    rng = np.random.default_rng(4)
    y = (300 + np.cumsum(rng.normal(0, 20, 31))).tolist()
    found = forecasting.one_day_forecasts(y, d, 4, 4)
    for (p, q), forecasts in found.items():
        for t in (22, 26, 30):
            want = plain_forecast(y[:t], d, p, q)
            assert forecasts[t] == pytest.approx(want, rel=1e-5, nan_ok=True), (p, q, t)


def test_rolling_search_finds_the_order_of_known_series(spark):
    rng, start = random.Random(1), dt.date(2025, 1, 1)
    values = {1: [100.0], 2: [50.0] * 31, 3: [float(i * i) for i in range(31)], 4: [1.0] * 22}
    for _ in range(30):
        values[1].append(40 - 0.8 * (values[1][-1] - 40) + rng.gauss(0, 0.5))
    rows = [(k, i + 1, start + dt.timedelta(i), v) for k, series in values.items() for i, v in enumerate(series)]
    series = spark.createDataFrame(rows, "line_id int, t int, service_date date, y double")
    found = forecasting.rolling_order_search(series).collect()
    assert len(found) == 3 * 75 and all(r["n_test"] == 9 for r in found)
    best = {r["line_id"]: r for r in found if r["is_best"]}
    assert len(best) == 3 and best[1]["p"] + best[1]["q"] > 0 and best[1]["rmse"] < 1.0
    assert (best[2]["p"], best[2]["d"], best[2]["q"], best[2]["rmse"]) == (0, 0, 0, 0.0)
    assert best[3]["rmse"] == pytest.approx(0, abs=1e-6) and best[3]["d"] >= 1


def test_a_known_moving_average_is_recovered():
    rng = np.random.default_rng(7)
    noise = rng.normal(0, 1, 4001)
    y = 10 + noise[1:] + 0.6 * noise[:-1]
    fit = forecasting.fit_arima(y.tolist(), 0, 0, 1, 2)
    assert fit["sigma2"] == pytest.approx(1.0, rel=0.06)
    assert fit["forecast"][0] == pytest.approx(10 + 0.6 * noise[-1], abs=0.15)
    assert fit["forecast"][1] == pytest.approx(10, abs=0.1)


def test_stop_summaries_merge_in_any_grouping(spark):
    rng = random.Random(5)
    rows = [ping(rng.randrange(-28_000, 57_000), 3, 10 + i % 2, i % 3, at_stop=rng.randrange(2), delay=i) for i in range(400)]
    clean = clean_pings(frame(spark, rows)).selectExpr("*", "hour(ts) as h")
    counts = {r.stop_id: r.n for r in sequences.stop_departures(clean).groupBy("stop_id").count().withColumnRenamed("count", "n").collect()}
    hours = sequences.summarize_stops(clean, "h")
    at_once = sequences.merge_stop_summaries(hours, "h")
    parts = sequences.merge_stop_summaries(hours.selectExpr("*", "h div 7 as part"), "h", [*sequences.STOP_GROUP, "part"])
    for merged in (at_once, sequences.merge_stop_summaries(parts, "part")):
        assert {r.stop_id: r.n_departures for r in merged.collect()} == counts


def test_results_over_the_table_by_stop_exchange_no_reports(spark, data_root):
    clean = clean_pings(read_pings(spark, os.path.join(data_root, "sf0.001")))
    table = stored.write_stop_table(clean, 4)
    numbered = sequences.ping_sequence(table, slice_seconds=None)
    assert "Exchange" not in executed_plan(numbered)
    for job in (transit.busy_lines, transit.stop_reaching_delay):
        plan = executed_plan(job(table, slice_seconds=None))
        # Nothing but counts and sums, combined before, is exchanged.
        assert "Exchange" not in plan[plan.index("Window") :] and plan.index("HashAggregate") < plan.index("Window")
    assert sorted(map(tuple, numbered.collect())) == sorted(map(tuple, sequences.ping_sequence(clean).collect()))


def test_summaries_of_all_dates_equal_a_full_pass(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = stored.period_delay_summary(spark, data_dir, [(dt.date(2024, 1, 1), dt.date(2026, 1, 1)), (dt.date(2025, 1, 3), dt.date(2025, 1, 3))]).collect()
    found = {r["column_name"]: r for r in rows if r["first_date"].year == 2024}
    corr = {r["column_name"]: r["corr"] for r in reports.delay_correlations(spark, data_dir).collect()}
    for want in reports.describe_pings(spark, data_dir).collect():
        got = found[want["column_name"]]
        assert [got[c] for c in ("n", "mean", "stddev", "min", "max")] == [pytest.approx(want[c], rel=1e-7) for c in ("n", "mean", "stddev", "min", "max")]
        assert got["corr"] == pytest.approx(corr[want["column_name"]], abs=1e-6)


def test_constants_have_no_slope_and_one_report_no_deviation(spark):
    one = clean_pings(frame(spark, [ping(0, 1, 2, 3, delay=5)]))
    days = summaries.daily_moments(one, summaries.origins(one))
    rows = {r["column_name"]: r for r in summaries.merge_moments(days, summaries.calendar_weeks(days)).collect()}
    assert {(r["n"], r["stddev"], r["corr"], r["slope"]) for r in rows.values()} == {(1, None, None, None)}
    assert rows["delay_s"]["mean"] == 5.0


def test_fleet_trend_counts_each_vehicle_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    seen = {}
    for r in clean_pings(read_pings(spark, data_dir)).select("operator", "service_date", "vehicle_id").distinct().collect():
        seen.setdefault((r[0], r[1]), set()).add(r[2])
    rows = {(r[0], r[1]): r[2] for r in stored.operator_fleet_trend(spark, data_dir, days=5).collect()}
    assert set(rows) == set(seen)
    for (operator, day), estimate in rows.items():
        exact = set().union(*(seen.get((operator, day - dt.timedelta(k)), set()) for k in range(5)))
        assert estimate == pytest.approx(len(exact), rel=0.05)


def test_sql_functions_take_lines_and_dates(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    everything = {(r["line_id"], r["weekday"]): r for r in sql_functions.weekday_line_profile(spark, data_dir).collect()}
    line = min(k[0] for k in everything)
    some = sql_functions.weekday_line_profile(spark, data_dir, [line]).collect()
    assert some and all(r == everything[r["line_id"], r["weekday"]] for r in some) and {r["line_id"] for r in some} == {line}
    day = dt.date(2025, 1, 6)
    sql_functions.register(spark, read_pings(spark, data_dir))
    asked = spark.sql("SELECT * FROM line_delays(first_date => DATE'2025-01-06', last_date => DATE'2025-01-06')").collect()
    want = transit.daily_line_delay(reports.cleaned(spark, data_dir)).where("service_date = '2025-01-06'").collect()
    assert {(r["line_id"], r["n_pings"]) for r in asked} == {(r["line_id"], r["n_pings"]) for r in want}
    assert {r["weekday"] for r in sql_functions.weekday_line_profile(spark, data_dir, None, day, day).collect()} <= {"Mon"}


def test_kpss_statistic_of_known_series(spark):
    start = dt.date(2025, 1, 1)
    values = {1: [1, 2, 3, 4, 5], 2: [7, 7, 7], 3: [4]}
    rows = [(k, i + 1, start + dt.timedelta(i), float(v)) for k, series in values.items() for i, v in enumerate(series)]
    series = spark.createDataFrame(rows, "line_id int, t int, service_date date, y double")
    found = {(r["line_id"], r["d"]): r for r in timeseries.stationarity(series).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (2, 2), (3, 0)}
    assert found[1, 0]["statistic"] == pytest.approx(26 / 70) and found[1, 0]["is_stationary"]
    assert found[1, 1]["statistic"] is None and found[2, 0]["is_stationary"] is None and found[3, 0]["m"] == 1


def plain_points(points: list[tuple[float, float]], most: int) -> list[int]:
    n = len(points)
    if n <= most:
        return list(range(n))
    edges = [(i * (n - 2)) // (most - 2) + 1 for i in range(most - 1)]
    buckets = [range(a, b) for a, b in zip(edges[:-1], edges[1:])] + [range(n - 1, n)]
    kept = [0]
    for bucket, following in zip(buckets[:-1], buckets[1:]):
        (ax, ay), cx, cy = points[kept[-1]], np.mean([points[i][0] for i in following]), np.mean([points[i][1] for i in following])
        areas = [abs((cx - ax) * (points[i][1] - ay) - (points[i][0] - ax) * (cy - ay)) for i in bucket]
        kept.append(next(i for i, area in zip(bucket, areas) if area >= max(areas) * (1 - 1e-6)))
    return [*kept, n - 1]


@pytest.mark.parametrize("most", [3, 10, 200])
def test_chart_points_form_the_largest_triangles(spark, most):
    rng, rows = random.Random(6), []
    for line, n in ((1, 150), (2, 7), (3, 1), (4, 202)):
        times = sorted(rng.sample(range(7000), n))
        rows += [ping(t, line, 5, v, delay=rng.randrange(50) if line != 4 else 9) for t in times for v in range(1 + t % 2)]
    clean = clean_pings(frame(spark, rows))
    found = {}
    for r in charts.chart_points(clean, most).orderBy("line_id", "point_no").collect():
        found.setdefault(r["line_id"], []).append((r["point_no"], r["ts"].timestamp(), r["delay"]))
    means = {}
    for r in clean.groupBy("line_id", "ts").agg({"delay_s": "avg"}).orderBy("ts").collect():
        means.setdefault(r["line_id"], []).append((r["ts"].timestamp(), r["avg(delay_s)"]))
    assert found == {k: [(i + 1, *p[j]) for i, j in enumerate(plain_points(p, most))] for k, p in means.items()}


EMPTY_JOBS = [
    streams.stream_line_delay, streams.stream_busy_lines, streams.stream_congestion_times, streams.stream_operator_vehicles,
    streams.stream_vehicle_positions, streams.merge_late_pings, streams.stream_ingest_feed, stored.period_delay_summary, stored.operator_fleet_trend,
    stored.stop_day_report, sql_functions.weekday_line_profile, reports.delay_chart_points, reports.arima_rolling_search, reports.stop_map_levels,
]


@pytest.mark.parametrize("incomplete", [False, True])
@pytest.mark.parametrize("job", EMPTY_JOBS, ids=lambda job: job.__name__)
def test_jobs_take_tables_without_a_complete_report(spark, scratch_dir, job, incomplete):
    from omnibus.schema import FEED_LINE_SCHEMA

    frame(spark, [ping(0, None, 1, 1)] if incomplete else []).write.parquet(f"{scratch_dir}/pings.parquet")
    spark.createDataFrame([("feed.20250101.000.csv", 1, "junk")] if incomplete else [], FEED_LINE_SCHEMA).write.parquet(f"{scratch_dir}/feed_lines.parquet")
    assert job(spark, scratch_dir).count() == 0
