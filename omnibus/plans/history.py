"""Jobs that combine saved results, stored reports and newly arrived feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omnibus.operators import transit
from omnibus.operators.cleaning import clean_pings
from omnibus.operators.regression import linear_regression, load_linear_model, save_linear_model
from omnibus.operators.sequences import clean_for_stop_sequences
from omnibus.plans.feeds import write_parsed
from omnibus.plans.loading import feed_report_schema
from omnibus.schema import REPORT_COLUMNS
from omnibus.session import fresh_dir, work_root
from omnibus.sources import feed, saved
from omnibus.sources.sinks import write_table
from omnibus.sources.tables import read_feed_lines, read_pings, read_saved_results

STEPS_AHEAD = 9


def new_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Typed reports of the feed files; invalid lines go to ``out_dir/quarantine`` with their reason."""
    work_root(spark)
    path, _ = write_parsed(feed.parse_feed_lines(read_feed_lines(spark, data_dir)), out_dir)
    return spark.read.schema(feed_report_schema()).parquet(path).select(*REPORT_COLUMNS)


def saved_daily_delays(lines: DataFrame) -> DataFrame:
    """One saved mean delay per line and day: from the longest series first, then by file name and line."""
    series = saved.reload_saved_series(lines).where(F.col("file_name").startswith(saved.SERIES_PREFIX))
    columns = ["line_id", "service_date", "avg_delay", "file_name", "line_no"]
    rows = series.select(*columns).union(saved.reload_saved_daily_delays(lines).select(*columns))
    rank = F.when(F.col("file_name").startswith(saved.SERIES_PREFIX), 0).when(F.col("file_name") == "avg_delays_8_days.csv", 1).otherwise(2)
    first = F.min(F.struct(rank.alias("rank"), "file_name", "line_no", "avg_delay"))["avg_delay"]
    return rows.dropna(subset=columns[:3]).groupBy("line_id", "service_date").agg(first.alias("saved_delay"))


def delay_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's daily mean delays from saved results, stored reports and new feed files, as one table.

    Reports come before saved values.  ``day_index`` numbers a line's days.
    """
    out_dir = fresh_dir(spark, "delay_history")
    reports = read_pings(spark, data_dir).select(*REPORT_COLUMNS).union(new_reports(spark, data_dir, out_dir))
    daily = transit.daily_line_delay(clean_pings(reports)).select("line_id", "service_date", "n_pings", "avg_delay")
    both = daily.join(saved_daily_delays(read_saved_results(spark, data_dir)), ["line_id", "service_date"], "full")
    history = both.select(
        "line_id",
        F.row_number().over(Window.partitionBy("line_id").orderBy("service_date")).alias("day_index"),
        "service_date",
        F.coalesce("avg_delay", "saved_delay").alias("avg_delay"),
        "n_pings",
        F.when(F.col("n_pings").isNotNull(), "reports").otherwise("saved").alias("source"),
    )
    write_table(history, f"{out_dir}/history")
    return spark.read.schema(history.schema).parquet(f"{out_dir}/history")


def forecast_coming_days(history: DataFrame, steps: int = STEPS_AHEAD) -> DataFrame:
    """Forecast each line's next days with the simple model that did better on its last ``steps`` days.

    The naive model repeats the last value; the drift model goes on with the mean
    daily change.  With fewer than ``steps + 2`` days there is no backtest, and
    the naive model is taken.
    """
    in_order, whole = Window.partitionBy("line_id").orderBy("day_index"), Window.partitionBy("line_id")
    n, t, y = F.col("n"), F.col("day_index"), F.col("avg_delay")
    first = history.withColumns({"n": F.count("*").over(whole), "first": F.first("avg_delay").over(in_order)})
    origin = first.withColumn("origin", F.max(F.when(t == n - steps, y)).over(whole))
    drift = F.try_divide(F.col("origin") - F.col("first"), n - steps - 1)
    tested, ahead = t > n - steps, t - (n - steps)
    error = lambda forecast: F.sqrt(F.avg(F.when(tested, F.pow(y - forecast, 2))))
    lines = origin.groupBy("line_id").agg(
        F.max("n").alias("n"),
        F.max("service_date").alias("last_date"),
        F.max("first").alias("first"),
        F.max_by("avg_delay", "day_index").alias("last"),
        error(F.col("origin")).alias("naive"),
        error(F.col("origin") + ahead * drift).alias("drift"),
    )
    enough = F.col("n") >= steps + 2
    model = F.when(enough & (F.col("drift") < F.col("naive")), "drift").otherwise("naive")
    change = F.when(F.col("model") == "drift", F.try_divide(F.col("last") - F.col("first"), F.col("n") - 1)).otherwise(0.0)
    return lines.withColumn("model", model).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("h")
    ).select(
        "line_id",
        "h",
        F.date_add("last_date", F.col("h")).alias("service_date"),
        "model",
        (F.col("last") + F.col("h") * change).alias("forecast"),
        F.when(enough, F.least("naive", "drift")).alias("backtest_rmse"),
    )


def coming_days_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_coming_days(delay_history_build(spark, data_dir))


def score_new_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the delay model on the stored reports, save it, and apply it to the days of the new feed files."""
    out_dir = fresh_dir(spark, "score_new_feed_days")
    work_root(spark)
    known = transit.daily_line_features(clean_for_stop_sequences(read_pings(spark, data_dir)))
    save_linear_model(linear_regression(known.checkpoint(eager=True)), f"{out_dir}/model")
    model = load_linear_model(spark, f"{out_dir}/model").first()
    new = transit.daily_line_features(clean_for_stop_sequences(new_reports(spark, data_dir, out_dir)))
    predicted = (
        F.lit(model["intercept"])
        + F.lit(model["coef_congestions"]) * F.col("n_congestions")
        + F.lit(model["coef_stop_events"]) * F.col("n_stop_events")
    )
    return new.select(
        "line_id", "service_date", "n_congestions", "n_stop_events",
        predicted.cast("double").alias("predicted_delay"), F.col("avg_delay").alias("actual_delay"),
    )
