"""Sliced stop sequences equal the plain window, including on a hot stop."""

from __future__ import annotations

import random

import pytest
from pings import frame, ping

from omnibus.operators import sequences
from omnibus.operators.cleaning import clean_pings


@pytest.fixture(scope="module")
def hot_stop(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Most reports go to one stop of one line; times tie often.
        stop = 1 if i % 3 else rng.choice([2, 3, 4])
        t = rng.randrange(0, 6 * 3600, 5)
        rows.append(ping(t, 9, stop, rng.randrange(1, 6), at_stop=rng.choice([0, 1, 1]), delay=rng.randrange(-50, 50)))
    rows += rows[:40]
    return clean_pings(frame(spark, rows))


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("slice_seconds", [60, 600, 3600])
def test_sliced_departures_equal_plain_window(hot_stop, slice_seconds):
    cols = ["line_id", "stop_id", "service_date", "ts", "vehicle_id", "delay_s"]
    plain = collect(sequences.stop_departures(hot_stop, slice_seconds=None), cols)
    sliced = collect(sequences.stop_departures(hot_stop, slice_seconds=slice_seconds), cols)
    assert sliced == plain and len(plain) > 100


@pytest.mark.parametrize("slice_seconds", [60, 3600])
def test_sliced_numbering_equals_plain_window(hot_stop, slice_seconds):
    cols = ["service_date", "line_id", "stop_id", "seq", "ts", "vehicle_id", "at_stop", "delay_s"]
    plain = collect(sequences.ping_sequence(hot_stop, slice_seconds=None), cols)
    sliced = collect(sequences.ping_sequence(hot_stop, slice_seconds=slice_seconds), cols)
    assert sliced == plain
    per_group = {}
    for row in sliced:
        per_group.setdefault(row[:3], []).append(row[3])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_group.values())


def test_departures_never_exceed_at_stop_rows(hot_stop):
    per_vehicle = sequences.stop_departures_per_vehicle(hot_stop).count()
    assert per_vehicle <= hot_stop.where("at_stop = 1").count()


def test_adjacent_pairs_match_lead(spark):
    rows = [ping(t, 1, 1, 1, at_stop=t % 2, delay=t) for t in range(5)]
    pairs = sequences.adjacent_pairs(clean_pings(frame(spark, rows)), ["line_id"], ["ts"], ["delay_s"]).collect()
    assert sorted((r.delay_s, r.next_delay_s) for r in pairs) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_result_ignores_partitioning(hot_stop):
    cols = ["line_id", "stop_id", "ts", "vehicle_id", "delay_s"]
    a = collect(sequences.stop_departures(hot_stop), cols)
    b = collect(sequences.stop_departures(hot_stop.repartition(13).orderBy("delay_s")), cols)
    assert a == b


def test_departures_from_raw_reports_with_unshuffled_summary(spark):
    rng = random.Random(11)
    rows = [ping(rng.randrange(0, 3 * 3600, 7), 4, rng.choice([1, 2]), rng.randrange(1, 4), at_stop=rng.choice([0, 1])) for _ in range(800)]
    rows += rows[:100]
    raw = frame(spark, rows)
    clean = sequences.clean_for_stop_sequences(raw, slice_seconds=300)
    cols = ["line_id", "stop_id", "service_date", "ts", "vehicle_id", "delay_s"]
    got = collect(sequences.stop_departures(clean, slice_seconds=300), cols)
    want = collect(sequences.stop_departures(clean_pings(raw), slice_seconds=None), cols)
    assert got == want and len(want) > 50


@pytest.mark.parametrize("slice_seconds", [None, 60])
def test_dwell_times_hand_case(spark, slice_seconds):
    # One vehicle: visit 1 from t=10 to t=40, visit 2 from t=100 to t=100.
    rows = [ping(t, 3, 8, 1, at_stop=s) for t, s in [(0, 0), (10, 1), (25, 1), (40, 1), (60, 0), (100, 1), (130, 0)]]
    rows.append(ping(50, 3, 8, 2, at_stop=1))
    got = sequences.stop_dwell_times(clean_pings(frame(spark, rows)), slice_seconds=slice_seconds).first()
    assert (got.n_visits, got.total_dwell_s) == (3, 30.0)


def test_previous_value_sliced_equals_plain(hot_stop):
    cols = ["service_date", "line_id", "stop_id", "ts", "vehicle_id", "at_stop", "delay_s", "previous_value"]
    group, order = sequences.STOP_GROUP, sequences.STOP_ORDER
    plain = collect(sequences.with_previous_value(hot_stop, "delay_s", group, order, slice_seconds=None), cols)
    sliced = collect(sequences.with_previous_value(hot_stop, "delay_s", group, order, slice_seconds=600), cols)
    assert plain == sliced
