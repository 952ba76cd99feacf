"""The position report record.

A report is 15 fields in a fixed order, as the daily feed files carry them.
``source_file`` records the feed file a report came from and is not part of
the report itself: two reports equal in the 15 fields are the same report even
when they came from different files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 report fields in feed order.
REPORT_COLUMNS: list[str] = [
    "ts",
    "line_id",
    "direction",
    "journey_pattern_id",
    "timeframe",
    "vehicle_journey_id",
    "operator",
    "congestion",
    "lon",
    "lat",
    "delay_s",
    "block_id",
    "vehicle_id",
    "stop_id",
    "at_stop",
]

REPORT_TYPES: dict[str, T.DataType] = {
    "ts": T.TimestampType(),
    "line_id": T.IntegerType(),
    "direction": T.IntegerType(),
    "journey_pattern_id": T.StringType(),
    "timeframe": T.StringType(),
    "vehicle_journey_id": T.LongType(),
    "operator": T.StringType(),
    "congestion": T.IntegerType(),
    "lon": T.DoubleType(),
    "lat": T.DoubleType(),
    "delay_s": T.IntegerType(),
    "block_id": T.LongType(),
    "vehicle_id": T.LongType(),
    "stop_id": T.IntegerType(),
    "at_stop": T.IntegerType(),
}

REPORT_SCHEMA = T.StructType([T.StructField(c, REPORT_TYPES[c], True) for c in REPORT_COLUMNS])

PING_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])

# Report columns a summary or correlation treats as numbers.
NUMERIC_COLUMNS: list[str] = [
    "line_id",
    "direction",
    "vehicle_journey_id",
    "congestion",
    "lon",
    "lat",
    "delay_s",
    "block_id",
    "vehicle_id",
    "stop_id",
    "at_stop",
]

# The feed's raw text record: one line of a feed file.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)

STOPS_SCHEMA = T.StructType(
    [
        T.StructField("stop_id", T.IntegerType(), False),
        T.StructField("stop_name", T.StringType(), True),
        T.StructField("lon", T.DoubleType(), False),
        T.StructField("lat", T.DoubleType(), False),
        T.StructField("fare_zone", T.StringType(), False),
    ]
)
