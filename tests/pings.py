"""Small hand-built position reports for the tests.

All rows are invented for the tests.  ``t`` is seconds after 08:00 UTC on
2025-01-06 unless a row gives its own time.
"""

from __future__ import annotations

import datetime as dt

from omnibus.schema import PING_SCHEMA

BASE = dt.datetime(2025, 1, 6, 8, 0, 0)


def ping(
    t: float,
    line: int | None,
    stop: int | None,
    vehicle: int,
    operator: str = "KV",
    at_stop: int = 0,
    congestion: int = 0,
    delay: int = 0,
    source_file: str = "feed.20250106.000.csv",
    journey: int = 1,
    lon: float = 12.5,
    lat: float = 45.4,
    when: dt.datetime | None = None,
) -> tuple:
    ts = when if when is not None else BASE + dt.timedelta(seconds=t)
    return (
        ts,
        line,
        0,
        "00010001",
        ts.date().isoformat(),
        journey,
        operator,
        congestion,
        lon,
        lat,
        delay,
        7,
        vehicle,
        stop,
        at_stop,
        source_file,
    )


# The worked example: expected results are computed by hand in the tests.
HAND_ROWS = [
    ping(0, 747, 100, 1, "SL", at_stop=0, congestion=1, delay=0),
    ping(0, 747, 200, 2, "SL", at_stop=0, congestion=1, delay=20),
    ping(10, 747, 100, 1, "SL", at_stop=1, congestion=1, delay=10),
    ping(20, 747, 100, 1, "SL", at_stop=1, congestion=0, delay=30),
    ping(30, 747, 100, 1, "SL", at_stop=0, congestion=0, delay=40),
    ping(40, 747, 100, 1, "SL", at_stop=1, congestion=0, delay=50),
    ping(50, 747, 100, 2, "SL", at_stop=0, congestion=0, delay=-10),
    ping(60, 1, 300, 3, "RD", at_stop=1, congestion=0, delay=-60),
    ping(20, 747, 100, 1, "SL", at_stop=1, congestion=0, delay=30),
    ping(70, 1, None, 4, "RD", at_stop=0, congestion=0, delay=999),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, PING_SCHEMA)
