"""Reloading saved result files: labels, ctime texts, scientific notation."""

from __future__ import annotations

import datetime as dt

import pytest
from omnibus.sources import saved

SCHEMA = "file_name string, line_no bigint, text string"


def test_daily_delay_labels(spark):
    rows = [("avg_delay.csv", 1, "164,-145,Dec  1,Sun"), ("avg_delays_8_days.csv", 1, "14,36.5,Dec 15,Sun"), ("avg_delay.csv", 2, "14,x,Dec 40")]
    got = {(r.file_name, r.line_no): r for r in saved.reload_saved_daily_delays(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[("avg_delay.csv", 1)].service_date == dt.date(2024, 12, 1) and got[("avg_delay.csv", 1)].avg_delay == -145.0
    assert got[("avg_delays_8_days.csv", 1)].service_date == dt.date(2024, 12, 15)
    bad = got[("avg_delay.csv", 2)]
    assert bad.avg_delay is None and bad.service_date is None and bad.weekday is None and bad.line_id == 14


def test_series_and_features_ctime(spark):
    rows = [
        ("average_delays_164.csv", 1, "164,-145.48,Sun Dec  1 00:01:33 2024"),
        ("features_14.csv", 1, "14,215,744,36.52381691,Sun Dec 15 00:02:54 2024\r"),
    ]
    got = {r.file_name: r for r in saved.reload_saved_series(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["average_delays_164.csv"].first_ts == dt.datetime(2024, 12, 1, 0, 1, 33)
    assert got["average_delays_164.csv"].n_congestions is None
    feat = got["features_14.csv"]
    assert (feat.n_congestions, feat.n_stop_events, feat.avg_delay) == (215, 744, 36.52381691)
    assert feat.service_date == dt.date(2024, 12, 15)


def test_congestion_scientific_times(spark):
    rows = [("congestions.csv", 1, "164,1.73302E+15,Dec-01,Sun\r")]
    r = saved.reload_saved_congestions(spark.createDataFrame(rows, SCHEMA)).first()
    assert r.ts == dt.datetime.fromtimestamp(1.73302e9, dt.timezone.utc).replace(tzinfo=None)
    assert r.service_date == dt.date(2024, 12, 1) and r.weekday == "Sun"
