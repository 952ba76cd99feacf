"""The monthly run writes every daily result for its range, equal to the
single queries over the same dates, and a rerun changes nothing."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from compare import diff
from pyspark.sql import functions as F

from omnibus.plans import reports
from omnibus.plans.monthly import monthly_analysis_run
from omnibus.sources.sinks import ResultExistsError, read_result, write_result


def test_monthly_results_equal_single_queries(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    pings = spark.read.parquet(os.path.join(data_dir, "pings.parquet"))
    out = f"{scratch_dir}/month"
    first = monthly_analysis_run(spark, pings, out, "2025-01-05", "2025-01-12").collect()
    second = monthly_analysis_run(spark, pings, out, "2025-01-05", "2025-01-12").collect()
    assert sorted(first) == sorted(second)
    in_range = (F.col("service_date") >= "2025-01-05") & (F.col("service_date") <= "2025-01-12")
    for name in ["daily_line_delay", "busy_lines", "stop_reaching_delay", "congestion_times"]:
        want = getattr(reports, name)(spark, data_dir).where(in_range)
        got = read_result(spark, f"{out}/{name}", want.schema)
        problem = diff(got, pd.DataFrame([r.asDict() for r in want.collect()], columns=want.columns))
        assert problem is None, (name, problem)
    cleaned = spark.read.parquet(f"{out}/cleaned")
    assert "is_departure" in cleaned.columns
    assert cleaned.select(F.min("service_date"), F.max("service_date")).first() == (
        pd.Timestamp("2025-01-05").date(),
        pd.Timestamp("2025-01-12").date(),
    )


def test_result_folders_are_never_overwritten(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    path = f"{scratch_dir}/result"
    write_result(df, path)
    with pytest.raises(ResultExistsError):
        write_result(df, path)
    assert read_result(spark, path, df.schema).collect() == df.collect()
