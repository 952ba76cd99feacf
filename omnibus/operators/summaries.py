"""Daily summaries that answer questions about any period without its reports.

A summary of one day is small and can be merged with those of other days in any
order: counts, means and centred products give statistics, correlations and
slopes, and sketches of vehicle ids give the number of different vehicles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnibus.schema import NUMERIC_COLUMNS

#: Sketches of 2**14 registers: a standard error of under one percent.
SKETCH_BITS = 14
PERIOD = ["first_date", "last_date"]


def origins(reports: DataFrame, cols: list[str] | None = None) -> dict[str, float]:
    """The smallest value of each numeric column: one row, whatever the number of reports."""
    cols = list(dict.fromkeys([*(cols or NUMERIC_COLUMNS), "delay_s"]))
    lowest = reports.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: lowest[c] or 0.0 for c in cols}


def daily_moments(clean: DataFrame, origin: dict[str, float]) -> DataFrame:
    """Per day and numeric column: count, mean, range, and centred squares and products with the delay.

    Means are kept as their distance from ``origin`` (see :func:`origins`), since
    ids of a dozen digits would leave a mean too few digits after the point.
    Summaries with different origins can be merged.
    """
    n, delay = F.count(F.lit(1)), F.col("delay_s").cast("double") - origin["delay_s"]

    def moments(name: str) -> list[Column]:
        x = F.col(name).cast("double") - origin[name]
        return [
            F.avg(x).alias(f"{name}__mean"),
            (F.var_pop(x) * n).alias(f"{name}__squares"),
            (F.covar_pop(x, delay) * n).alias(f"{name}__products"),
            F.min(F.col(name).cast("double")).alias(f"{name}__min"),
            F.max(F.col(name).cast("double")).alias(f"{name}__max"),
            F.lit(origin[name]).alias(f"{name}__origin"),
        ]

    wide = clean.groupBy("service_date").agg(n.alias("n"), *[m for name in origin for m in moments(name)])
    parts = ["origin", "mean", "squares", "products", "min", "max"]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                *[F.col(f"{name}__{part}").alias(part) for part in parts],
                *[F.col(f"delay_s__{part}").alias(f"delay_{part}") for part in ("origin", "mean", "squares", "min", "max")],
            )
            for name in origin
        ]
    )
    return wide.select("service_date", "n", F.inline(rows))


def calendar_weeks(moments: DataFrame) -> DataFrame:
    """The weeks, Monday to Sunday, that have a summarized day."""
    monday = F.to_date(F.date_trunc("week", "service_date"))
    return moments.select(monday.alias("first_date"), F.date_add(monday, 6).alias("last_date")).distinct()


def merge_moments(moments: DataFrame, periods: DataFrame) -> DataFrame:
    """Statistics of every column over each period of ``first_date`` to ``last_date``, from :func:`daily_moments`.

    ``corr`` and ``slope`` relate the delay to the column; they are NULL where a
    constant leaves them undefined.
    """
    days = periods.distinct().select(*PERIOD, F.explode(F.sequence("first_date", "last_date")).alias("service_date"))
    keys = [*PERIOD, "column_name"]
    whole = Window.partitionBy(*keys)

    def pooled(mean: str) -> Column:
        return F.sum(F.col("n") * F.col(mean)).over(whole) / F.sum("n").over(whole)

    joined = days.join(moments, "service_date").withColumns({"base": F.min("origin").over(whole), "delay_base": F.min("delay_origin").over(whole)})
    joined = joined.withColumns({m: F.col(m) + (F.col(o) - F.col(b)) for m, o, b in (("mean", "origin", "base"), ("delay_mean", "delay_origin", "delay_base"))})
    joined = joined.withColumns({"at": pooled("mean"), "delay_at": pooled("delay_mean")})
    off, delay_off = F.col("mean") - F.col("at"), F.col("delay_mean") - F.col("delay_at")
    sums = joined.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.first(F.col("at") + F.col("base")).alias("mean"),
        F.sum(F.col("squares") + F.col("n") * off * off).alias("squares"),
        F.sum(F.col("delay_squares") + F.col("n") * delay_off * delay_off).alias("delay_squares"),
        F.sum(F.col("products") + F.col("n") * off * delay_off).alias("products"),
        *[F.min(c).alias(c) for c in ("min", "delay_min")],
        *[F.max(c).alias(c) for c in ("max", "delay_max")],
    )
    varies, delay_varies = F.col("min") < F.col("max"), F.col("delay_min") < F.col("delay_max")
    corr = F.try_divide(F.col("products"), F.sqrt(F.col("squares")) * F.sqrt(F.col("delay_squares")))
    return sums.select(
        *keys,
        "n",
        F.when(varies, F.col("mean")).otherwise(F.col("min")).alias("mean"),
        F.when(F.col("n") > 1, F.when(varies, F.sqrt(F.try_divide(F.col("squares"), F.col("n") - 1))).otherwise(0.0)).alias("stddev"),
        "min",
        "max",
        F.when(varies & delay_varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"),
        F.when(varies, F.try_divide("products", "squares")).alias("slope"),
    )


def daily_vehicle_sketches(reports: DataFrame) -> DataFrame:
    """Per operator and day, a sketch of its vehicles; repeated reports don't change it."""
    return reports.groupBy("operator", "service_date").agg(F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"))


def fleet_trend(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Different vehicles of each operator in the ``days`` up to each of its dates, from :func:`daily_vehicle_sketches`."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    counted = sketches.select("operator", "service_date", "vehicles", ahead)
    up_to = counted.groupBy("operator", F.date_add("service_date", F.col("ahead")).alias("service_date")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).cast("double").alias("n_vehicles_est"), F.min("ahead").alias("nearest")
    )
    return up_to.where("nearest = 0").drop("nearest")
