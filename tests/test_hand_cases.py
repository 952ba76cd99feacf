"""Worked examples: each operator on ten hand-built reports."""

from __future__ import annotations

import pytest
from pings import HAND_ROWS, frame, ping

from omnibus.operators import sequences, transit
from omnibus.operators.cleaning import clean_pings


@pytest.fixture(scope="module")
def raw(spark):
    return frame(spark, HAND_ROWS)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_pings(raw)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_cleaning_drops_incomplete_and_repeated(clean):
    assert clean.count() == 8
    assert clean_pings(clean.drop("service_date").withColumn("source_file", clean.ts.cast("string"))).count() == 8


def test_stop_locations_use_earliest_at_stop_report(raw):
    got = {(r.line_id, r.stop_id) for r in transit.stop_locations(raw).collect()}
    assert got == {(747, 100), (1, 300)}


def test_daily_line_delay(clean):
    rows = transit.daily_line_delay(clean).collect()
    assert {r.line_id: r.avg_delay for r in rows} == {747: 20.0, 1: -60.0}
    assert {r.date_label for r in rows} == {"Jan  6"} and {r.weekday for r in rows} == {"Mon"}


@pytest.mark.parametrize("slice_seconds", [None, 15, 3600])
def test_departures_interleave_vehicles(clean, slice_seconds):
    deps = sequences.stop_departures(clean, slice_seconds=slice_seconds).collect()
    assert sorted(r.delay_s for r in deps) == [30, 50]


def test_departures_per_vehicle(clean):
    deps = sequences.stop_departures_per_vehicle(clean).collect()
    assert [r.delay_s for r in deps] == [30]


def test_busy_lines_reports_zero(clean):
    assert as_dict(transit.busy_lines(clean), "line_id", "n_stop_events") == {747: 2, 1: 0}


def test_stop_reaching_delay(clean):
    rows = transit.stop_reaching_delay(clean).collect()
    assert [(r.line_id, r.stop_id, r.avg_delay, r.n_departures) for r in rows] == [(747, 100, 40.0, 2)]


def test_congestion_counts_simultaneous_buses_once(clean):
    rows = transit.congestion_times(clean).collect()
    assert [(r.line_id, r.ts.second) for r in rows] == [(747, 0)]


def test_operators(clean):
    assert as_dict(transit.operator_influence(clean), "operator", "n_vehicles") == {"SL": 2, "RD": 1}
    assert as_dict(transit.operator_latency(clean), "operator", "avg_delay") == {"SL": 20.0, "RD": -60.0}


def test_daily_line_features(clean):
    rows = {r.line_id: (r.n_congestions, r.n_stop_events, r.avg_delay) for r in transit.daily_line_features(clean).collect()}
    assert rows == {747: (1, 2, 20.0), 1: (0, 0, -60.0)}


def test_visit_across_midnight_is_two_days(spark):
    import datetime as dt

    from pings import ping

    late = dt.datetime(2025, 1, 6, 23, 59, 50)
    rows = [
        ping(0, 5, 9, 1, at_stop=1, delay=1, when=late),
        ping(0, 5, 9, 1, at_stop=0, delay=2, when=late + dt.timedelta(seconds=20)),
    ]
    deps = sequences.stop_departures(clean_pings(frame(spark, rows))).collect()
    assert deps == []


def test_run_ledger_by_hand(spark):
    from omnibus.operators.service import run_ledger

    # One duty of two runs; a degree of latitude is 111,195 m, and a report at 0/0 has no place.
    rows = [
        ping(0, 1, 5, 1, journey=1, delay=10, lat=45.0),
        ping(10, 1, 5, 1, journey=1, delay=20, lon=0.0, lat=0.0),
        ping(20, 1, 6, 1, journey=1, delay=30, lat=46.0),
        ping(90, 1, 7, 1, journey=2, delay=5),
    ]
    found = {r.vehicle_journey_id: r for r in run_ledger(clean_pings(frame(spark, rows))).collect()}
    assert (found[1].start_delay_s, found[1].end_delay_s, found[1].carried_delay_s) == (10, 30, None)
    assert round(found[1].distance_m) == 111_195
    assert (found[2].distance_m, found[2].carried_delay_s) == (0.0, 30)
