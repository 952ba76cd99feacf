"""General helpers: grouping, first rows, transitions, file reading and SQL."""

from __future__ import annotations

from pings import frame, ping

from omnibus.operators import grouping
from omnibus.operators.cleaning import clean_pings
from omnibus.plans.sql import sql
from omnibus.sources import feed
from omnibus.sources.files import read_csv, read_feed_files


def test_grouping_helpers(spark):
    df = clean_pings(frame(spark, [ping(t, 1 + t % 2, 5, t % 3, delay=t) for t in range(6)]))
    means = {r.line_id: r.mean for r in grouping.group_mean(df, ["line_id"], "delay_s").collect()}
    assert means == {1: 2.0, 2: 3.0}
    counts = {r.line_id: r.n_distinct for r in grouping.group_distinct_count(df, ["line_id"], "vehicle_id").collect()}
    assert counts == {1: 3, 2: 3}
    first = {r.line_id: r.delay_s for r in grouping.first_per_group(df, ["line_id"], ["ts"], ["delay_s"]).collect()}
    assert first == {1: 0, 2: 1}
    rows = grouping.group_rows(df, ["line_id"], ["ts", "delay_s"]).collect()
    assert all(len(r.rows) == 3 for r in rows)
    assert grouping.union_batches(df, df).count() == 12


def test_state_transitions(spark):
    rows = [ping(t, 1, 1, 1, at_stop=s) for t, s in enumerate([0, 1, 1, 0, 1, 0, 0])]
    df = clean_pings(frame(spark, rows))
    got = grouping.state_transitions(df, ["service_date", "line_id", "stop_id"], ["ts"], "at_stop", 1, 0, slice_seconds=2)
    assert sorted(r.ts.second for r in got.collect()) == [2, 4]


def test_read_feed_files_and_type_fields(spark, scratch_dir):
    # Invented feed file: one good line, one short line, CRLF line ends.
    good = "1738482817000000,402,1,04021001,2025-02-02,2,KV,0,12.7,45.4,192,5,3,7573,1"
    path = f"{scratch_dir}/feed.20250202.000.csv"
    with open(path, "w", newline="") as fh:
        fh.write(good + "\r\n" + "1,2,3\r\n" + good)
    lines = read_feed_files(spark, path)
    parsed = feed.parse_feed_lines(lines).collect()
    assert [r.reason for r in parsed] == [None, "field_count", None]
    assert {r.file_name for r in parsed} == {"feed.20250202.000.csv"}
    raw = spark.createDataFrame([tuple(good.split(","))], [n for n, _ in feed.FIELD_KINDS])
    typed = feed.type_fields(raw).first()
    assert typed.line_id == 402 and typed.lon == 12.7


def test_read_csv_and_sql(spark, scratch_dir):
    path = f"{scratch_dir}/result.csv"
    with open(path, "w") as fh:
        fh.write("747,-93.5,Jan  1,Tue\n1,2.0,Jan  2,Wed\n")
    df = read_csv(spark, path, names=["line", "delay", "label", "weekday"])
    out = sql(spark, "SELECT line FROM results WHERE label = 'Jan  1'", results=df).collect()
    assert [r.line for r in out] == ["747"]


def test_read_first_feed_days_reads_all_files_of_the_first_dates(spark, scratch_dir):
    # Invented feed files over four days, one day in two numbered files.
    names = ["feed.20250103.000.csv", "feed.20250101.000.csv", "feed.20250101.001.csv", "feed.20250102.000.csv", "feed.20250104.000.csv"]
    for n in names:
        with open(f"{scratch_dir}/{n}", "w") as fh:
            fh.write(f"{n}\n")
    from omnibus.sources.files import read_first_feed_days

    got = sorted(r.file_name for r in read_first_feed_days(spark, scratch_dir, n_days=2).collect())
    assert got == ["feed.20250101.000.csv", "feed.20250101.001.csv", "feed.20250102.000.csv"]
