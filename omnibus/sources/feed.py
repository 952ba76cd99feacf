"""Parsing raw feed lines into typed position reports.

A feed line is 15 comma-separated fields with no header and no quoting.  One
trailing carriage return is removed, the text is split on every comma, and
each field is checked against its type.  A field may be empty or the text
``null`` (both become NULL).  Times are epoch microseconds, plain or in
scientific notation (``1.73848E+15``), rounded to the microsecond.

A line is *valid* when it has exactly 15 fields and every typed field parses.
Invalid lines are never dropped silently: they are set aside with a reason,
``field_count`` (not 15 fields, empty and blank lines included) or
``bad_value`` (a typed field that does not parse).  Parsing is one projection
over the lines, so it runs where the lines are read, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.functions.timefmt import file_date, parse_epoch_micros, utc_date
from omnibus.schema import REPORT_COLUMNS

# Kind of each report field, in feed order.
FIELD_KINDS: list[tuple[str, str]] = [
    ("ts", "epoch"),
    ("line_id", "int"),
    ("direction", "int"),
    ("journey_pattern_id", "text"),
    ("timeframe", "text"),
    ("vehicle_journey_id", "bigint"),
    ("operator", "text"),
    ("congestion", "int"),
    ("lon", "double"),
    ("lat", "double"),
    ("delay_s", "int"),
    ("block_id", "bigint"),
    ("vehicle_id", "bigint"),
    ("stop_id", "int"),
    ("at_stop", "int"),
]

N_FIELDS = len(FIELD_KINDS)
# Whole-text patterns; \z (not $) so that a trailing line break never passes.
INTEGER_RE = r"^-?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def strip_carriage_return(text: Column) -> Column:
    """Remove one trailing carriage return, if there is one (no pattern matching)."""
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def _typed(raw: Column, kind: str) -> Column:
    """The field's typed value; NULL when missing or unparseable."""
    present = ~(raw.isNull() | (raw == F.lit("")) | (raw == F.lit("null")))
    if kind == "text":
        return F.when(present, raw)
    if kind in ("int", "bigint"):
        return F.when(present & raw.rlike(INTEGER_RE), raw.try_cast(kind))
    if kind == "double":
        value = raw.try_cast("double")
        finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
        return F.when(present & raw.rlike(DECIMAL_RE) & finite, value)
    if kind == "epoch":
        return F.when(present & raw.rlike(DECIMAL_RE), parse_epoch_micros(raw))
    raise ValueError(kind)


def _missing(raw: Column) -> Column:
    return raw.isNull() | (raw == F.lit("")) | (raw == F.lit("null"))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its typed fields, validity and reason.

    Output: ``file_name, line_no, text`` as read, the 15 typed report fields
    (NULL where missing or bad), ``n_fields``, ``n_missing`` (empty or null
    fields), ``is_valid`` and ``reason`` (NULL for a valid line).
    """
    stripped = strip_carriage_return(F.col("text"))
    fields = F.split(stripped, ",", -1)
    base = lines.select("file_name", "line_no", "text", fields.alias("_f"))
    raws = [F.get(F.col("_f"), i) for i in range(N_FIELDS)]
    values = [_typed(raw, kind) for raw, (_, kind) in zip(raws, FIELD_KINDS)]
    missing = [_missing(raw) for raw in raws]
    # Counts of missing fields and of present fields that do not parse.  Each
    # typed value is one expression used twice, which Spark evaluates once.
    n_missing = sum((m.cast("int") for m in missing), F.lit(0))
    n_bad = sum(((~m & v.isNull()).cast("int") for m, v in zip(missing, values)), F.lit(0))
    typed = base.select(
        "file_name",
        "line_no",
        "text",
        *[v.alias(name) for v, (name, _) in zip(values, FIELD_KINDS)],
        F.size("_f").alias("n_fields"),
        n_missing.alias("_n_missing"),
        n_bad.alias("_n_bad"),
    )
    # A one-row generator over the parsed row: a later filter on validity
    # stays above it instead of being rewritten onto the raw text, which would
    # parse every line again for each field test.
    row = F.inline(F.array(F.struct(*[F.col(c) for c in typed.columns])))
    out = typed.select(row)
    right_count = F.col("n_fields") == N_FIELDS
    reason = F.when(~right_count, F.lit(FIELD_COUNT)).when(F.col("_n_bad") > 0, F.lit(BAD_VALUE))
    return out.select(
        "file_name",
        "line_no",
        "text",
        *REPORT_COLUMNS,
        "n_fields",
        F.when(right_count, F.col("_n_missing")).alias("n_missing"),
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


def valid_reports(parsed: DataFrame) -> DataFrame:
    """Typed reports of valid lines: ``file_name, line_no`` and the 15 fields."""
    return parsed.where("is_valid").select("file_name", "line_no", *REPORT_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid lines as stored, with their reason."""
    return parsed.where(~F.col("is_valid")).select("file_name", "line_no", "text", "reason")


def ingest_feed_files(lines: DataFrame) -> DataFrame:
    """One typed row per valid feed line, repeated lines included."""
    return valid_reports(parse_feed_lines(lines))


def quarantine_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line that cannot be parsed, with the reason."""
    return quarantined(parse_feed_lines(lines))


def validate_feed_files(lines: DataFrame) -> DataFrame:
    """Per feed file: lines, valid, wrong field count, bad value, repeated,
    missing fields (over valid lines) and late lines (valid, dated before the file).

    Repeats are counted by first grouping lines per (file, text), so a text
    repeated many times is combined before the per-file shuffle.
    """
    parsed = parse_feed_lines(lines)
    late = F.col("is_valid") & F.col("ts").isNotNull() & (utc_date("ts") < file_date("file_name"))
    per_text = parsed.groupBy("file_name", strip_carriage_return(F.col("text")).alias("_t")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_valid").alias("n_valid"),
        F.count_if(F.col("reason") == FIELD_COUNT).alias("n_field_count"),
        F.count_if(F.col("reason") == BAD_VALUE).alias("n_bad_value"),
        F.sum(F.when(F.col("is_valid"), F.col("n_missing")).otherwise(0)).alias("n_missing"),
        F.count_if(late).alias("n_late"),
    )
    out = per_text.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        F.sum("n_valid").alias("n_valid"),
        F.sum("n_field_count").alias("n_field_count"),
        F.sum("n_bad_value").alias("n_bad_value"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("n_missing").alias("n_missing_fields"),
        F.sum("n_late").alias("n_late"),
    )
    return out.select(
        "file_name",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_valid").cast("bigint").alias("n_valid"),
        F.col("n_field_count").cast("bigint").alias("n_field_count"),
        F.col("n_bad_value").cast("bigint").alias("n_bad_value"),
        (F.col("n_lines") - F.col("_distinct")).cast("bigint").alias("n_repeated"),
        F.col("n_missing_fields").cast("bigint").alias("n_missing_fields"),
        F.col("n_late").cast("bigint").alias("n_late"),
    )


def raw_records_per_line(lines: DataFrame) -> DataFrame:
    """Lines per exact text of the second field; empty, ``null`` and numbers stay apart."""
    fields = F.split(strip_carriage_return(F.col("text")), ",", -1)
    with_line = lines.select(fields.alias("_f")).where(F.size("_f") >= 2)
    return with_line.groupBy(F.get(F.col("_f"), 1).alias("line_text")).agg(F.count(F.lit(1)).alias("n_lines"))


def type_fields(raw: DataFrame) -> DataFrame:
    """Type 15 text columns named like the report fields, as the parser does.

    Empty text and ``null`` become NULL; text that does not parse becomes
    NULL too (use :func:`parse_feed_lines` to keep such lines apart).
    """
    return raw.withColumns({name: _typed(F.col(name), kind) for name, kind in FIELD_KINDS})
