"""Every query with reference SQL returns what its SQL returns.

Runs on the smallest scale and on the odd copy of the tables (nulls, repeated
rows, repeated keys).  DuckDB reads the same Parquet files as views named
like the tables.
"""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_result

from omnibus.operators import sql as report_sql
from omnibus.plans import feeds, reports, sql_functions, stored, streams
from omnibus.sources import sql as feed_sql

RENAMED = {"clean_pings": reports.clean_reports}


def job(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in (reports, feeds, streams, stored, sql_functions):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


CASES = [(n, report_sql) for n in report_sql.names()] + [(n, feed_sql) for n in feed_sql.names()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,package", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, package):
    data_dir = os.path.join(data_root, folder)
    result = job(name)(spark, data_dir)
    problem = diff(result, duckdb_result(data_dir, package.load(name)))
    assert problem is None, problem
