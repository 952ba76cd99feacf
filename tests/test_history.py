"""Delay histories, forecasts of the coming days, and scoring of new feed days."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from omnibus.plans import feeds, history, reports


def test_forecast_goes_on_with_the_better_model(spark):
    start = dt.date(2025, 1, 1)
    lines = {1: range(1, 21), 2: [5, 9, 5, 9, 5, 9, 5, 9, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5], 3: [7], 4: range(10)}
    rows = [(n, i + 1, start + dt.timedelta(i), float(v)) for n, values in lines.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id int, day_index int, service_date date, avg_delay double")
    found = {(r["line_id"], r["h"]): r for r in history.forecast_coming_days(df).collect()}
    assert len(found) == 4 * 9
    assert [found[1, h]["forecast"] for h in range(1, 10)] == [pytest.approx(20 + h) for h in range(1, 10)]
    assert (found[1, 1]["model"], found[1, 1]["backtest_rmse"], found[1, 9]["service_date"]) == ("drift", 0.0, dt.date(2025, 1, 29))
    assert (found[2, 9]["model"], found[2, 9]["forecast"]) == ("naive", 5.0)
    assert (found[3, 1]["forecast"], found[3, 1]["backtest_rmse"]) == (7.0, None)
    assert (found[4, 9]["model"], found[4, 9]["forecast"]) == ("naive", 9.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_joins_all_sources(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = history.delay_history_build(spark, data_dir).collect()
    by_key = {(r["line_id"], r["service_date"]): r for r in rows}
    assert len(by_key) == len(rows)
    for r in reports.daily_line_delay(spark, data_dir).where("service_date < '2025-02-01'").collect():
        assert (by_key[r["line_id"], r["service_date"]]["n_pings"], by_key[r["line_id"], r["service_date"]]["source"]) == (r["n_pings"], "reports")
    saved = {(r["line_id"], r["service_date"]) for r in feeds.reload_saved_daily_delays(spark, data_dir).dropna().collect()}
    assert saved <= set(by_key)
    assert {r["source"] for r in rows} == {"reports", "saved"}


def test_new_days_are_scored_with_the_saved_model(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    model = reports.linear_delay_regression(spark, data_dir).first()
    rows = history.score_new_feed_days(spark, data_dir).collect()
    assert rows and min(r["service_date"] for r in rows) >= dt.date(2025, 1, 31)
    for r in rows:
        want = model["intercept"] + model["coef_congestions"] * r["n_congestions"] + model["coef_stop_events"] * r["n_stop_events"]
        assert r["predicted_delay"] == pytest.approx(want)
