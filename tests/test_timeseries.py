"""Series statistics on small series worked by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from omnibus.operators import forecasting, timeseries


def series(spark, values, line=1):
    start = dt.date(2025, 1, 1)
    rows = [(line, i + 1, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id int, t int, service_date date, y double")


def test_rolling_stats(spark):
    rows = timeseries.rolling_stats(series(spark, range(1, 9))).orderBy("service_date").collect()
    assert [r.rolling_mean for r in rows[:6]] == [None] * 6
    assert [r.rolling_mean for r in rows[6:]] == [4.0, 5.0]
    assert all(r.rolling_std == pytest.approx(math.sqrt(28 / 6)) for r in rows[6:])


def test_naive_forecast_error(spark):
    err = timeseries.forecast_error(timeseries.naive_forecast(series(spark, range(1, 9)))).first()
    assert (err.n_pairs, err.rmse) == (7, 1.0)


def test_acf_and_pacf(spark):
    s = series(spark, [1, 2, 3, 4, 5])
    acf = {r.lag: r.acf for r in timeseries.autocorrelation(s).collect()}
    assert acf[0] == pytest.approx(1.0) and acf[1] == pytest.approx(0.4) and acf[2] == pytest.approx(-0.1)
    assert max(acf) == 4
    pacf = timeseries.partial_autocorrelation(s).collect()
    assert [(r.lag, round(r.pacf, 9)) for r in pacf] == [(1, 0.4)]
    assert pacf[0].band == pytest.approx(1.96 / math.sqrt(5))


def test_pacf_second_lag_by_durbin_levinson(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    s = series(spark, values)
    acf = {r.lag: r.acf for r in timeseries.autocorrelation(s).collect()}
    pacf = {r.lag: r.pacf for r in timeseries.partial_autocorrelation(s).collect()}
    r1, r2 = acf[1], acf[2]
    assert pacf[1] == pytest.approx(r1)
    assert pacf[2] == pytest.approx((r2 - r1 * r1) / (1 - r1 * r1))
    assert max(pacf) == 4


def test_constant_series_gives_nulls(spark):
    s = series(spark, [7, 7, 7, 7, 7, 7])
    assert all(r.acf is None and r.band is None for r in timeseries.autocorrelation(s).collect())
    assert all(r.pacf is None for r in timeseries.partial_autocorrelation(s).collect())
    drift = timeseries.drift_forecast(s).first()
    assert drift.aic is None and drift.sigma2 == 0.0


def test_drift_forecast(spark):
    rows = timeseries.drift_forecast(series(spark, [0, 1, 4, 6])).orderBy("h").collect()
    assert rows[0].drift == 2.0 and rows[0].sigma2 == pytest.approx(2 / 3)
    assert [r.forecast for r in rows[:2]] == [8.0, 10.0]
    assert len(rows) == 9 and all(r.actual is None for r in rows)


def test_differences(spark):
    rows = timeseries.difference(series(spark, [1, 4, 9, 16])).collect()
    got = sorted((r.d, r.service_date.day, r.value) for r in rows)
    assert got == [(1, 2, 3.0), (1, 3, 5.0), (1, 4, 7.0), (2, 3, 2.0), (2, 4, 2.0)]


def test_model_comparison_uses_same_rows(spark):
    values = list(range(31))
    cmp = timeseries.model_comparison(series(spark, values)).first()
    assert cmp.n_test == 9 and cmp.drift_rmse == pytest.approx(0.0) and cmp.naive_rmse == pytest.approx(1.0)
    assert cmp.best == "drift"


def test_chronological_split(spark):
    rows = timeseries.chronological_split(series(spark, range(35))).collect()
    assert len(rows) == 31 and sum(r.split == "test" for r in rows) == 9


def test_arima_010_equals_drift(spark):
    values = [5, 3, 8, 9, 4, 7, 12, 10, 11, 15, 13, 12, 16, 18, 17, 20, 19, 22, 25, 21, 24, 27, 26, 30, 28, 31, 33]
    s = series(spark, values)
    drift = {r.h: r for r in timeseries.drift_forecast(s).collect()}
    arima = {r.h: r for r in forecasting.arima_forecast(s, order=(0, 1, 0)).collect()}
    for h in range(1, 10):
        assert arima[h].forecast == pytest.approx(drift[h].forecast)
    assert arima[1].aic == pytest.approx(drift[1].aic)
    assert arima[1].test_rmse == pytest.approx(drift[1].test_rmse)


def test_arima_recovers_ar1(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    y = [0.0]
    for _ in range(400):
        y.append(0.7 * y[-1] + rng.normal())
    fit = forecasting.fit_arima(y, 1, 0, 0, 3)
    assert fit["status"] == "ok"
    assert fit["forecast"][0] == pytest.approx(0.7 * y[-1], abs=0.2)


def test_order_search_reports_failures_and_a_best(spark):
    short = series(spark, [1, 2, 3], line=2)
    long = series(spark, [((i * 37) % 11) - 5 + 0.5 * i for i in range(31)], line=1)
    result = forecasting.arima_order_search(long.unionByName(short)).collect()
    assert len(result) == 2 * 75
    short_status = {(r.p, r.d, r.q): r.status for r in result if r.line_id == 2}
    assert short_status[(0, 0, 0)] == "ok" and short_status[(4, 2, 4)] == "too_short"
    best = [r for r in result if r.is_best]
    assert len(best) == 1 and best[0].line_id == 1 and best[0].test_rmse is not None


def test_order_search_repeat_first_mode(spark):
    values = [float(v) for v in [5, 3, 8, 9, 4, 7, 12, 10, 11, 15, 13, 12, 16, 18, 17, 20, 19, 22, 25, 21, 24, 27, 26, 30, 28, 31, 33]]
    s = series(spark, values)
    rows = forecasting.arima_order_search(s, p_values=[0], d_values=[1], q_values=[0], mode="repeat_first").collect()
    drift = timeseries.drift_forecast(s).orderBy("h").first()
    one_step = drift.forecast
    test = values[22:31]
    want = math.sqrt(sum((y - one_step) ** 2 for y in test) / len(test))
    assert rows[0].test_rmse == pytest.approx(want)
