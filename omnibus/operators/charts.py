"""Data for maps and charts, reduced so that a whole network stays readable."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnibus.operators.sequences import number_rows
from omnibus.session import ship_package

MAX_ZOOM = 16
#: Triangles this close to the largest count as equally large.
TIE = 1e-6


def _cell(share: Column, zoom: int) -> Column:
    return F.floor(share * (1 << zoom)).cast("int")


def map_levels(stop_map: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Stops and departure delay per web map cell at every zoom from 0 to ``max_zoom``.

    ``stop_map`` has a row a line and stop.  A stop's cell is found once, at the
    closest zoom; each cell lies in the one with half its numbers a level up.
    Stops outside the map, beyond 85 degrees of latitude, are left out.
    """
    on_map = stop_map.where((F.col("lon") >= -180) & (F.col("lon") < 180) & F.col("lat").between(-85, 85))
    down = (1 - F.asinh(F.tan(F.radians("lat"))) / F.lit(np.pi)) / 2
    placed = on_map.select(
        "stop_id", "n_departures", "avg_delay", _cell((F.col("lon") + 180) / 360, max_zoom).alias("x"), _cell(down, max_zoom).alias("y")
    )
    levels = placed.withColumn("z", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = F.lit(max_zoom) - F.col("z")
    cells = levels.withColumns({c: F.call_function("shiftright", F.col(c), up) for c in "xy"})
    delay = F.sum(F.col("n_departures") * F.col("avg_delay"))
    return cells.groupBy("z", "x", "y").agg(
        F.count_distinct("stop_id").alias("n_stops"),
        F.count("*").alias("n_line_stops"),
        F.sum("n_departures").alias("n_departures"),
        F.try_divide(delay, F.nullif(F.sum("n_departures"), F.lit(0))).alias("avg_delay"),
    )


def chart_points(clean: DataFrame, most: int = 200) -> DataFrame:
    """At most ``most`` points of each line's course of delay that keep its shape.

    A line's points are its mean delays at each distinct time.  The first and last
    are kept, and one of each bucket between them: the one with the largest
    triangle between the point kept before it and the mean of the next bucket.
    Buckets are built in Spark, so a task holds one bucket of a line at a time.
    """
    if most < 3:
        raise ValueError("a chart needs at least 3 points")
    points = clean.groupBy("line_id", "ts").agg(F.avg(F.col("delay_s").cast("double")).alias("delay"))
    numbered = number_rows(points, ["line_id"], ["ts"], "i")
    counted = numbered.join(points.groupBy("line_id").agg(F.count("*").alias("n")), "line_id")
    inner = F.expr(f"((i - 1) * {most - 2} - 1) div (n - 2) + 1")
    bucket = F.when((F.col("n") <= most) | (F.col("i") == 1), F.col("i") - 1).when(F.col("i") == F.col("n"), most - 1).otherwise(inner)
    seconds = F.unix_micros("ts") / 1e6
    buckets = counted.groupBy("line_id", bucket.cast("int").alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("ts", "delay"))).alias("points"), F.avg(seconds).alias("x"), F.avg("delay").alias("y")
    )
    in_order = Window.partitionBy("line_id").orderBy("bucket")
    following = buckets.select("line_id", "bucket", F.lead("x").over(in_order).alias("next_x"), F.lead("y").over(in_order).alias("next_y"))
    rows = buckets.join(following, ["line_id", "bucket"]).select(
        "line_id", "bucket", F.transform("points", lambda p: F.unix_micros(p["ts"])).alias("micros"), F.col("points.delay").alias("delays"), "next_x", "next_y"
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, x, y = None, 0.0, 0.0
        for batch in batches:
            kept = []
            for row in batch.to_pylist():
                micros, delays, at = np.array(row["micros"]), np.array(row["delays"]), 0
                if row["line_id"] == line and row["next_x"] is not None:
                    areas = np.abs((row["next_x"] - x) * (delays - y) - (micros / 1e6 - x) * (row["next_y"] - y))
                    at = int(np.argmax(areas >= areas.max() * (1 - TIE)))
                line, x, y = row["line_id"], micros[at] / 1e6, delays[at]
                kept.append((line, row["bucket"] + 1, int(micros[at]), float(y)))
            types = [pa.int32(), pa.int32(), pa.int64(), pa.float64()]
            columns = zip(*kept) if kept else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["line_id", "point_no", "micros", "delay"])

    ship_package(clean.sparkSession)
    lines = rows.repartition("line_id").sortWithinPartitions("line_id", "bucket")
    chosen = lines.mapInArrow(choose, "line_id int, point_no int, micros long, delay double")
    return chosen.select("line_id", "point_no", F.timestamp_micros("micros").alias("ts"), "delay")
