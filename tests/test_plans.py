"""Physical plans: one shuffle of the reports for stop sequences, filters at
the scan, no Python evaluation outside the ARIMA fits, no single-partition
windows over reports."""

from __future__ import annotations

import os

import pytest

from omnibus.operators import sequences, transit
from omnibus.operators.cleaning import clean_pings, filter_ts_range
from omnibus.plans import reports
from omnibus.sources.tables import read_pings


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df`` (the initial plan left out)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [transit.busy_lines, sequences.ping_sequence, sequences.stop_departures, sequences.headway_regularity])
def test_stop_sequences_combine_copies_then_cluster_once(spark, data_root, job):
    plan = executed_plan(job(reports.cleaned_by_stop(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("FileScan") == 1
    # The clustering shuffle is written once and read again by the per-slice summary.
    assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") == 1
    below = plan[plan.index("REPARTITION_BY_COL") :]
    aggregates = [below.index("HashAggregate"), below.index("HashAggregate", below.index("ENSURE_REQUIREMENTS"))]
    assert aggregates[0] < below.index("ENSURE_REQUIREMENTS") < aggregates[1] < below.index("FileScan")


def test_chosen_lines_reach_the_scan(spark, data_root):
    df = reports.cleaned_by_stop(spark, os.path.join(data_root, "sf0.001"), line_ids=[3, 5])
    assert "In(line_id, [3,5])" in df._jdf.queryExecution().executedPlan().toString()


def test_time_range_reaches_the_scan(spark, data_root):
    pings = read_pings(spark, os.path.join(data_root, "sf0.001"))
    plan = filter_ts_range(pings, "2025-01-03", "2025-01-04")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_no_python_evaluation_in_report_queries(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (reports.daily_line_delay, reports.delay_pacf, reports.drift_forecast, reports.stop_delay_report):
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_cleaning_combines_copies_before_the_shuffle(spark, data_root):
    clean = clean_pings(read_pings(spark, os.path.join(data_root, "sf0.001")))
    plan = executed_plan(clean)
    exchange = plan.index("Exchange hashpartitioning")
    assert plan.index("HashAggregate") < exchange < plan.index("HashAggregate", exchange) < plan.index("FileScan")
