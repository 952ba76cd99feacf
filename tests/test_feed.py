"""Parsing raw feed lines: valid lines, quarantine reasons, per-file checks."""

from __future__ import annotations

import os

import pytest

import datetime as dt

from omnibus.schema import FEED_LINE_SCHEMA
from omnibus.sources import feed

GOOD = "1738482817000000,402,1,04021001,2025-02-02,200000000012,KV,0,12.709027,45.451606,192,500000100000,30000000,7573,1"

# Lines made up for the test, with the faults raw feeds carry.
LINES = [
    ("feed.20250202.000.csv", 1, GOOD),
    ("feed.20250202.000.csv", 2, GOOD + "\r"),
    ("feed.20250202.000.csv", 3, GOOD.replace("1738482817000000", "1.73848E+15")),
    ("feed.20250202.000.csv", 4, GOOD.replace(",192,", ",12s,")),
    ("feed.20250202.000.csv", 5, GOOD.rsplit(",", 1)[0]),
    ("feed.20250202.000.csv", 6, GOOD + ",0"),
    ("feed.20250202.000.csv", 7, ""),
    ("feed.20250202.000.csv", 8, "   "),
    ("feed.20250202.000.csv", 9, GOOD.replace(",402,", ",null,").replace(",KV,", ",,")),
    ("feed.20250202.000.csv", 10, GOOD),
    ("feed.20250202.000.csv", 11, GOOD.replace("1738482817000000", "1738395000000000")),
    ("feed.20250202.000.csv", 12, GOOD.replace(",402,", ",99999999999,")),
    ("feed.20250202.000.csv", 13, GOOD + "\r\r"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, FEED_LINE_SCHEMA)


def test_valid_lines_and_values(spark):
    rows = {r.line_no: r for r in feed.ingest_feed_files(lines_df(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 9, 10, 11]
    assert rows[1].ts == dt.datetime(2025, 2, 2, 7, 53, 37) and rows[1].at_stop == 1
    assert rows[3].ts == dt.datetime(2025, 2, 2, 7, 6, 40)
    assert rows[9].line_id is None and rows[9].operator is None and rows[9].delay_s == 192


def test_quarantine_reasons(spark):
    got = {r.line_no: r.reason for r in feed.quarantine_feed_lines(lines_df(spark)).collect()}
    assert got == {4: "bad_value", 5: "field_count", 6: "field_count", 7: "field_count", 8: "field_count", 12: "bad_value", 13: "bad_value"}


def test_quarantine_keeps_text_as_stored(spark):
    rows = {r.line_no: r.text for r in feed.quarantine_feed_lines(lines_df(spark)).collect()}
    assert rows[13].endswith("\r\r")


def test_validate_counts(spark):
    row = feed.validate_feed_files(lines_df(spark)).first()
    assert row.n_lines == 13 and row.n_valid == 6
    assert row.n_valid + row.n_field_count + row.n_bad_value == row.n_lines
    assert (row.n_field_count, row.n_bad_value) == (4, 3)
    assert row.n_repeated == 2
    assert row.n_missing_fields == 2
    assert row.n_late == 1


def test_raw_records_per_line_keeps_spellings_apart(spark):
    rows = [
        ("f.20250101.000.csv", 1, "1,,x"),
        ("f.20250101.000.csv", 2, "1,null,x"),
        ("f.20250101.000.csv", 3, "1,5"),
        ("f.20250101.000.csv", 4, "1,5\r"),
        ("f.20250101.000.csv", 5, "nothing"),
    ]
    got = {r.line_text: r.n_lines for r in feed.raw_records_per_line(spark.createDataFrame(rows, FEED_LINE_SCHEMA)).collect()}
    assert got == {"": 1, "null": 1, "5": 2}


def test_feed_folder_run_reads_every_file_and_never_overwrites(spark, scratch_dir):
    from omnibus.plans.feeds import feed_folder_run
    from omnibus.sources.sinks import ResultExistsError

    # Invented feed files: one report in both, a broken line, an empty file.
    line = "17384828{:02d}000000,402,1,04021001,2025-02-02,2,KV,{},12.7,45.4,192,5,3,7573,{}"
    reports = [line.format(10, 0, 1), line.format(20, 1, 0), line.format(30, 1, 0)]
    files = {"feed.20250202.000.csv": [*reports[:2], "broken", ""], "feed.20250203.000.csv": [reports[1], reports[2]], "feed.20250204.000.csv": []}
    folder = f"{scratch_dir}/feed"
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w") as file:
            file.writelines(text + "\n" for text in lines)
    rows = feed_folder_run(spark, folder, f"{scratch_dir}/out").collect()
    assert [(r.line_id, r.n_pings, r.n_files, r.avg_delay, r.n_congestions, r.n_stop_events) for r in rows] == [(402, 3, 2, 192.0, 2, 1)]
    kept = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert {(r.file_name, r.reason is None) for r in kept} == {("feed.20250202.000.csv", False)}
    with pytest.raises(ResultExistsError):
        feed_folder_run(spark, folder, f"{scratch_dir}/out")
