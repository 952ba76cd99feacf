"""Restartable loaders: no line loaded twice, none lost, reruns change nothing."""

from __future__ import annotations

import pytest
from pings import frame, ping

from omnibus.operators.cleaning import clean_pings
from omnibus.plans import loading
from omnibus.schema import FEED_LINE_SCHEMA, REPORT_COLUMNS
from omnibus.sources import feed
from omnibus.sources.sinks import path_exists

GOOD = "1738482817000000,402,1,04021001,2025-02-02,200000000012,KV,0,12.709027,45.451606,192,500000100000,30000000,7573,1"


def feed_lines(spark, files):
    rows = []
    for f, n in files:
        for i in range(1, n + 1):
            text = GOOD.replace(",192,", f",{i},") if i % 5 else "broken line"
            rows.append((f, i, text))
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def key_set(df):
    return sorted((r.file_name, r.line_no) for r in df.select("file_name", "line_no").collect())


def test_incremental_load_survives_a_stop(spark, scratch_dir):
    root = f"{scratch_dir}/load"
    first = feed_lines(spark, [("feed.20250202.000.csv", 12), ("feed.20250203.000.csv", 7)])
    everything = feed_lines(spark, [("feed.20250202.000.csv", 12), ("feed.20250203.000.csv", 7), ("feed.20250204.000.csv", 9)])
    loading.load_new_feed_files(spark, first, root)
    with pytest.raises(loading.StopRequested):
        loading.load_new_feed_files(spark, everything, root, stop_before_log=True)
    log = loading.load_new_feed_files(spark, everything, root)
    again = loading.load_new_feed_files(spark, everything, root)
    expected = feed.ingest_feed_files(everything)
    assert key_set(loading.loaded_reports(spark, root)) == key_set(expected)
    assert key_set(loading.loaded_quarantine(spark, root)) == key_set(feed.quarantine_feed_lines(everything))
    counts = {r.file_name: (r.n_loaded, r.n_quarantined) for r in log.collect()}
    assert counts == {"feed.20250202.000.csv": (10, 2), "feed.20250203.000.csv": (6, 1), "feed.20250204.000.csv": (8, 1)}
    assert again.count() == 3


def late_rows():
    rows = [ping(t, 7, 1, 1, delay=t, source_file="feed.20250106.000.csv") for t in range(0, 50, 10)]
    late = ping(99, 7, 1, 2, delay=5, source_file="feed.20250107.000.csv")
    rows += [late, late[:-1] + ("feed.20250108.000.csv",)]
    rows += [ping(30, 7, 1, 1, delay=30, source_file="feed.20250107.000.csv")]
    rows += [ping(10, 7, 1, 1, delay=None, source_file="feed.20250106.000.csv")]
    return rows


@pytest.mark.parametrize("order", [("0106", "0107", "0108"), ("0106", "0107", "0107", "0108", "0106")])
def test_merge_is_idempotent_and_places_late_rows(spark, scratch_dir, order):
    raw = frame(spark, late_rows())
    table = f"{scratch_dir}/merged"
    for day in order:
        loading.merge_reports(spark, raw.where(raw.source_file == f"feed.2025{day}.000.csv"), table)
    merged = loading.merged_table(spark, table)
    expected = clean_pings(raw)
    cols = REPORT_COLUMNS + ["service_date"]
    assert sorted(merged.select(cols).collect()) == sorted(expected.select(cols).collect())
    summary = {r.service_date.day: (r.n_reports, r.n_late) for r in loading.merge_summary(spark, table).collect()}
    assert summary == {6: (6, 1)}


def test_files_merged_in_date_order_leave_nothing_to_correct(spark, scratch_dir):
    table = f"{scratch_dir}/cleaned"
    for name in ("feed.20250106.000.csv", "feed.20250107.000.csv"):
        loading.merge_reports(spark, frame(spark, [ping(0, 1, 1, 1, source_file=name)]), table)
    # Otherwise the summary compares all stored reports with the corrections.
    assert not path_exists(spark, table + loading.EARLIER)
    assert loading.merged_table(spark, table).count() == 1
