"""Values that must survive cleaning, saving and scoring exactly."""

from __future__ import annotations

import math
import random

import pytest
from pings import frame, ping

from omnibus.operators import forecasting, sequences, timeseries
from omnibus.operators.cleaning import clean_pings
from omnibus.plans import loading
from omnibus.plans.monthly import monthly_analysis_run, write_cleaned
from omnibus.sources.sinks import ResultExistsError, write_and_reload

TEXTS = ["KV", " KV", "KV ", "", None, 'a, "b"\nc', "null", "\t", "\\"]


def test_saved_texts_come_back_as_they_were(spark, scratch_dir):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "n int, s string")
    assert sorted(write_and_reload(df, f"{scratch_dir}/texts").collect()) == list(enumerate(TEXTS))


def test_nan_is_a_value_and_null_is_not(spark, scratch_dir):
    rows = [ping(0, 1, 1, 1), ping(1, 1, 1, 1, lon=math.nan), ping(2, 1, 1, 1, lon=None)]
    assert clean_pings(frame(spark, rows)).count() == 2
    loading.merge_reports(spark, frame(spark, rows), f"{scratch_dir}/merged")
    assert loading.merged_table(spark, f"{scratch_dir}/merged").count() == 2


def test_no_reports_give_an_empty_table(spark, scratch_dir):
    clean = clean_pings(frame(spark, []))
    assert write_cleaned(clean, f"{scratch_dir}/cleaned").collect() == []


def test_a_monthly_folder_belongs_to_one_range(spark, scratch_dir):
    pings = frame(spark, [ping(t, 1, 1, 1, at_stop=t % 2) for t in range(9)])
    monthly_analysis_run(spark, pings, f"{scratch_dir}/month", "2025-01-06", "2025-01-07")
    with pytest.raises(ResultExistsError):
        monthly_analysis_run(spark, pings, f"{scratch_dir}/month", "2025-01-06", "2025-01-08")


def test_cleaned_table_has_few_files_a_day(spark, scratch_dir):
    import glob

    pings = frame(spark, [ping(t * 3600, t % 7, t % 5, 1) for t in range(24 * 10)])
    write_cleaned(clean_pings(pings).repartition(40), f"{scratch_dir}/cleaned")
    files = glob.glob(f"{scratch_dir}/cleaned/service_date=*/*.parquet")
    assert len(files) <= 2 * 11


def test_files_merged_out_of_order_count_late_reports_alike(spark, scratch_dir):
    own, next_day = "feed.20250106.000.csv", "feed.20250107.000.csv"
    for order in ([own, next_day], [next_day, own]):
        table = f"{scratch_dir}/{order[0]}"
        for name in order:
            loading.merge_reports(spark, frame(spark, [ping(0, 1, 1, 1, source_file=name)]), table)
        assert [tuple(r)[1:] for r in loading.merge_summary(spark, table).collect()] == [(1, 0)]


def test_one_bus_leaving_while_another_approaches_departs_once(spark):
    rows = [ping(t, 1, 1, 1, at_stop=int(10 <= t < 70)) for t in range(0, 80, 10)]
    rows += [ping(t + 5, 1, 1, 2, at_stop=0) for t in range(0, 80, 10)]
    row = sequences.headway_regularity(clean_pings(frame(spark, rows))).first()
    assert (row["n_departures"], row["n_gaps"], row["mean_headway_s"]) == (1, 0, None)


def series(spark, values, line=1):
    rows = [(line, t + 1, f"2025-01-{t + 1:02d}", float(v)) for t, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id int, t int, d string, y double").selectExpr("line_id", "t", "date(d) service_date", "y")


def test_constant_series_have_no_correlogram(spark):
    constant = series(spark, [0.1] * 6)
    assert {r["acf"] for r in timeseries.autocorrelation(constant).collect()} == {None}
    assert {r["pacf"] for r in timeseries.partial_autocorrelation(constant).collect()} == {None}


def test_series_are_aligned_by_date(spark):
    left, right = series(spark, [1, 2, 3]), series(spark, [5, 6]).selectExpr("line_id", "t", "service_date + 1 service_date", "y")
    rows = timeseries.align_series(left, right).orderBy("t").collect()
    assert [(r["y"], r["other_y"]) for r in rows] == [(2.0, 5.0), (3.0, 6.0)]


def test_aic_covers_the_same_days_for_every_order():
    rng = random.Random(5)
    noise = [rng.gauss(0, 1) for _ in range(4000)]
    y = [0.0]
    for before, now in zip(noise, noise[1:]):
        y.append(0.5 * y[-1] + now + 0.4 * before)
    fits = {(p, q): forecasting.fit_arima(y, p, 0, q, 1, score_from=12) for p in range(3) for q in range(3)}
    assert fits[1, 1]["sigma2"] == pytest.approx(1, abs=0.08)
    # The true order beats those that are too small, and larger ones gain next to nothing.
    assert fits[1, 1]["aic"] < min(fits[0, 0]["aic"], fits[1, 0]["aic"], fits[0, 1]["aic"])
    assert fits[1, 1]["aic"] < fits[2, 2]["aic"] + 8
