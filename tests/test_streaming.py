"""Streams over files arriving one by one end equal to the batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from pings import frame, ping

from omnibus.operators import transit
from omnibus.operators.cleaning import clean_pings
from omnibus.streaming import jobs


def arrival_rows():
    rows = []
    for day in (6, 7):
        base = dt.datetime(2025, 1, day, 8, 0, 0)
        for i in range(30):
            rows.append(
                ping(0, 3 + i % 2, 10 + i % 3, 1 + i % 4, operator="KV" if i % 3 else "XKV", at_stop=(i // 2) % 2,
                     congestion=i % 5 == 0, delay=i * 3 - 40, when=base + dt.timedelta(seconds=20 * i),
                     source_file=f"feed.202501{day:02d}.000.csv")
            )
    # A report of the 6th delivered late in the 7th's file, and a copy in both.
    late = ping(0, 3, 10, 1, at_stop=0, delay=77, when=dt.datetime(2025, 1, 6, 8, 0, 30), source_file="feed.20250107.000.csv")
    rows.append(late)
    rows.append(rows[0][:-1] + ("feed.20250107.000.csv",))
    return [r[:7] + (int(r[7]),) + r[8:] for r in rows]


@pytest.fixture()
def arriving(spark, scratch_dir):
    rows = arrival_rows()
    df = frame(spark, rows)
    source = f"{scratch_dir}/incoming"
    for name in ("feed.20250106.000.csv", "feed.20250107.000.csv"):
        df.where(df.source_file == name).coalesce(1).write.mode("append").parquet(source)
    return df, source


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_line_delay_matches_batch_and_restarts(spark, scratch_dir, arriving):
    df, source = arriving
    root = f"{scratch_dir}/state"
    run(jobs.stream_line_delay(spark, jobs.read_ping_stream(spark, source, max_files_per_trigger=1), root))
    run(jobs.stream_line_delay(spark, jobs.read_ping_stream(spark, source, max_files_per_trigger=1), root))
    got = sorted((r.line_id, r.service_date, r.n_pings, round(r.avg_delay, 9)) for r in jobs.line_delay_result(spark, root).collect())
    batch = transit.daily_line_delay(clean_pings(df))
    want = sorted((r.line_id, r.service_date, r.n_pings, round(r.avg_delay, 9)) for r in batch.collect())
    assert got == want


def test_stream_busy_lines_matches_batch(spark, scratch_dir, arriving):
    df, source = arriving
    root = f"{scratch_dir}/busy"
    run(jobs.stream_busy_lines(spark, jobs.read_ping_stream(spark, source, max_files_per_trigger=1), root))
    got = sorted(tuple(r) for r in jobs.busy_lines_result(spark, root).select("line_id", "service_date", "n_stop_events").collect())
    want = sorted(tuple(r) for r in transit.busy_lines(clean_pings(df)).select("line_id", "service_date", "n_stop_events").collect())
    assert got == want


def test_stream_congestion_and_operators_match_batch(spark, scratch_dir, arriving):
    df, source = arriving
    clean = clean_pings(df)
    root = f"{scratch_dir}/cong"
    run(jobs.stream_congestion_times(spark, jobs.read_ping_stream(spark, source, max_files_per_trigger=1), root))
    got = sorted(tuple(r) for r in jobs.congestion_result(spark, root).collect())
    assert got == sorted(tuple(r) for r in transit.congestion_times(clean).select("line_id", "ts", "service_date").collect())
    root = f"{scratch_dir}/ops"
    run(jobs.stream_operator_vehicles(spark, jobs.read_ping_stream(spark, source, max_files_per_trigger=1), root))
    got = {r.operator: (r.n_vehicles, round(r.avg_delay, 9)) for r in jobs.operator_vehicles_result(spark, root).collect()}
    vehicles = {r.operator: r.n_vehicles for r in transit.operator_influence(clean).collect()}
    delays = {r.operator: round(r.avg_delay, 9) for r in transit.operator_latency(clean).collect()}
    assert got == {k: (vehicles[k], delays[k]) for k in vehicles}


def test_stream_ingest_matches_batch(spark, scratch_dir):
    from omnibus.schema import FEED_LINE_SCHEMA
    from omnibus.sources import feed

    good = "1738482817000000,402,1,04021001,2025-02-02,200000000012,KV,0,12.7,45.4,192,5,3,7573,1"
    lines = spark.createDataFrame(
        [("feed.20250202.000.csv", i, good if i % 4 else "junk") for i in range(1, 21)]
        + [("feed.20250203.000.csv", i, good) for i in range(1, 6)],
        FEED_LINE_SCHEMA,
    )
    source = f"{scratch_dir}/lines"
    lines.where("file_name like '%0202%'").coalesce(1).write.parquet(source)
    lines.where("file_name like '%0203%'").coalesce(1).write.mode("append").parquet(source)
    root = f"{scratch_dir}/ingest"
    run(jobs.stream_ingest_feed(spark, jobs.read_feed_stream(spark, source, max_files_per_trigger=1), root))
    run(jobs.stream_ingest_feed(spark, jobs.read_feed_stream(spark, source, max_files_per_trigger=1), root))
    got = sorted((r.file_name, r.line_no) for r in jobs.ingested_reports(spark, root).collect())
    want = sorted((r.file_name, r.line_no) for r in feed.ingest_feed_files(lines).collect())
    assert got == want and len(got) == 20


def test_silences_are_corrected_by_late_reports(spark, scratch_dir):
    # Silent from 60 s to 400 s and over the full hour; then a late report splits the first silence.
    first = [ping(t, 3, 10, 1) for t in (0, 60, 400, 450, 3700)] + [ping(60, 3, 12, 1), ping(500, None, 9, 1)]
    source, root = f"{scratch_dir}/incoming", f"{scratch_dir}/silent"
    seen = []
    for rows in (first, [ping(250, 3, 11, 1), ping(0, 3, 10, 1)]):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(source)
        run(jobs.stream_silent_runs(spark, jobs.read_ping_stream(spark, source), root))
        seen.append(sorted((r.silent_s, r.stop_id) for r in jobs.silent_runs_result(spark, root).collect()))
    assert seen == [[(340.0, 12), (3250.0, 10)], [(150.0, 11), (190.0, 12), (3250.0, 10)]]
    assert jobs.silent_runs_result(spark, root, gap_s=200).count() == 1


def test_silences_of_touched_runs_come_from_one_pass_over_their_hours(spark, scratch_dir, monkeypatch):
    source, root = f"{scratch_dir}/incoming", f"{scratch_dir}/silent"
    frame(spark, [ping(0, 3, 10, 1), ping(90, 3, 10, 1), ping(0, 3, 10, 2)]).coalesce(1).write.parquet(source)
    run(jobs.stream_silent_runs(spark, jobs.read_ping_stream(spark, source), root))
    stored = []
    monkeypatch.setattr(jobs, "_append_changes", lambda hours, path, tag: stored.append(hours))
    frame(spark, [ping(200, 3, 10, 1)]).coalesce(1).write.mode("append").parquet(source)
    run(jobs.stream_silent_runs(spark, jobs.read_ping_stream(spark, source), root))
    assert [(r.vehicle_id, len(r.silences)) for r in stored[0].collect()] == [(1, 2)]
    plan = stored[0]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Join" not in plan and plan.count(" Exchange ") == 1
