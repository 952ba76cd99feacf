"""Model queries on the sample tables, checked against brute-force NumPy
versions of the same computation on the collected (small) inputs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from omnibus.operators import timeseries
from omnibus.plans import reports


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_pacf_equals_yule_walker_solve(spark, data_dir):
    series = reports.delay_series(spark, data_dir)
    got = {(r.line_id, r.lag): r.pacf for r in timeseries.partial_autocorrelation(series).collect()}
    by_line = {}
    for r in series.orderBy("line_id", "t").collect():
        by_line.setdefault(r.line_id, []).append(r.y)
    checked = 0
    for line, ys in by_line.items():
        y = np.asarray(ys)
        n, e = len(y), y - y.mean()
        denom = float(e @ e)
        max_k = min(14, n // 2 - 1)
        if max_k < 1 or denom == 0:
            continue
        r = [float(e[k:] @ e[: n - k]) / denom for k in range(max_k + 1)]
        for k in range(1, max_k + 1):
            toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(toeplitz, np.array(r[1 : k + 1]))
            assert got[(line, k)] == pytest.approx(phi[-1], rel=1e-6, abs=1e-9)
            checked += 1
    assert checked > 10


def test_default_arima_equals_drift_on_data(spark, data_dir):
    arima = {(r.line_id, r.h): r.forecast for r in reports.arima_forecast(spark, data_dir).collect() if r.h is not None}
    drift = {(r.line_id, r.h): r.forecast for r in reports.drift_forecast(spark, data_dir).collect()}
    shared = set(arima) & set(drift)
    assert len(shared) > 100
    assert all(arima[k] == pytest.approx(drift[k], rel=1e-9, abs=1e-6) for k in shared)
