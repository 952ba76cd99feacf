"""Helpers to compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("pings", "feed_lines", "stops", "saved_results", "timetable")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp) or (hasattr(v, "hour") and hasattr(v, "date")):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        try:
            v = v.replace(tzinfo=None)
        except TypeError:
            pass
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(x) -> str:
    if isinstance(x, float):
        return f"{x:.4e}"
    if isinstance(x, (int, bool)):
        return f"{float(x):.4e}"
    return str(x)


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def diff(spark_df, duck_df: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """None when equal up to float tolerance, else a short description."""
    cols = list(spark_df.columns)
    s = spark_rows(spark_df)
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return f"columns missing in SQL result: {missing}"
    a, b = rows_of(s, cols), rows_of(duck_df, cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > rel * max(1.0, abs(x), abs(y)):
                    return f"value differs: {ra} vs {rb}"
            elif x != y and not (float in (type(x), type(y)) and None not in (x, y) and abs(x - y) <= rel * max(1.0, abs(x))):
                return f"row differs: {ra} vs {rb}"
    return None
