"""Approximate results stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from omnibus.plans import reports


def test_vehicle_estimates_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = {(r.line_id, r.service_date): r.n_vehicles_est for r in reports.approx_vehicles_per_line_day(spark, data_dir).collect()}
    exact_df = reports.cleaned(spark, data_dir).groupBy("line_id", "service_date").agg(F.count_distinct("vehicle_id").alias("n"))
    exact = {(r.line_id, r.service_date): r.n for r in exact_df.collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.line_id: r for r in reports.approx_delay_quantiles(spark, data_dir).collect()}
    delays = {}
    for r in reports.cleaned(spark, data_dir).select("line_id", "delay_s").collect():
        delays.setdefault(r.line_id, []).append(r.delay_s)
    assert set(got) == set(delays)
    for line, values in delays.items():
        values.sort()
        n = len(values)
        row = got[line]
        assert row.n_pings == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert first - 0.01 * n <= target <= last + 0.01 * n
