"""Daily delay series and the statistics used to model them.

A series is a long table ``(line_id, t, service_date, y)``: for each line, its
mean delay on each day with cleaned reports, numbered ``t = 1..n`` in date
order with date gaps ignored.  Every statistic here runs for all lines at once
as windows and grouped aggregates over that table.  A series has one row per
day, so a line's window holds at most as many rows as there are days.

Definitions follow Box and Jenkins: autocorrelation uses the whole-series mean
and denominator, partial autocorrelation solves the Yule-Walker equations by
the Durbin-Levinson recursion, and the drift model is ARIMA(0,1,0) with a
constant.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["line_id"]


def daily_series(clean: DataFrame, line_ids: list[int] | None = None, keys: list[str] | None = None) -> DataFrame:
    """``(keys..., t, service_date, y)``: mean delay per day in date order."""
    keys = list(keys or KEYS)
    src = clean if line_ids is None else clean.where(F.col("line_id").isin([int(x) for x in line_ids]))
    daily = src.groupBy(*keys, "service_date").agg(F.avg(F.col("delay_s").cast("double")).alias("y"))
    w = Window.partitionBy(*keys).orderBy("service_date")
    return daily.withColumn("t", F.row_number().over(w)).select(*keys, "t", "service_date", "y")


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("t")


def naive_forecast(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Previous row's value as the forecast; each series' first row is dropped."""
    keys = list(keys or KEYS)
    out = series.withColumn("forecast", F.lag("y").over(_w(keys)))
    return out.where(F.col("t") >= 2).select(*keys, "service_date", F.col("y").alias("actual"), "forecast")


def forecast_error(pairs: DataFrame, keys: list[str] | None = None, actual: str = "actual", predicted: str = "forecast") -> DataFrame:
    """Pair count, mean squared error and its root, per series."""
    keys = list(keys or KEYS)
    sq = F.pow(F.col(actual) - F.col(predicted), 2)
    out = pairs.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(sq).alias("mse")
    )
    return out.withColumn("rmse", F.sqrt("mse"))


def rolling_stats(series: DataFrame, keys: list[str] | None = None, window: int = 7) -> DataFrame:
    """Trailing mean and sample deviation over ``window`` rows; NULL until the frame is full."""
    keys = list(keys or KEYS)
    frame = _w(keys).rowsBetween(-(window - 1), 0)
    full = F.count("y").over(frame) == window
    return series.select(
        *keys,
        "service_date",
        "y",
        F.when(full, F.avg("y").over(frame)).alias("rolling_mean"),
        F.when(full, F.stddev_samp("y").over(frame)).alias("rolling_std"),
    )


def chronological_split(series: DataFrame, n_train: int = 22, n_test: int = 9) -> DataFrame:
    """First ``n_train`` positions train, next ``n_test`` test; later positions are dropped."""
    kept = series.where(F.col("t") <= n_train + n_test)
    return kept.withColumn("split", F.when(F.col("t") <= n_train, "train").otherwise("test"))


def difference(series: DataFrame, keys: list[str] | None = None, orders: tuple[int, ...] = (1, 2)) -> DataFrame:
    """First and second differences: ``y_t - y_(t-1)`` and ``y_t - 2y_(t-1) + y_(t-2)``."""
    keys = list(keys or KEYS)
    w = _w(keys)
    lagged = series.withColumns({"_lag1": F.lag("y", 1).over(w), "_lag2": F.lag("y", 2).over(w)})
    exprs = {1: F.col("y") - F.col("_lag1"), 2: F.col("y") - 2 * F.col("_lag1") + F.col("_lag2")}
    parts = F.array(*[F.struct(F.lit(d).alias("d"), exprs[d].alias("value")) for d in orders])
    out = lagged.select(*keys, "t", "service_date", F.explode(parts).alias("_d"))
    out = out.select(*keys, "t", "service_date", "_d.d", "_d.value")
    return out.where(F.col("t") > F.col("d")).select(*keys, "d", "service_date", "value")


def _centered(series: DataFrame, keys: list[str]) -> DataFrame:
    by_key = Window.partitionBy(*keys)
    constant = F.min("y").over(by_key) == F.max("y").over(by_key)  # rounding can move the mean off the value
    centered = F.when(constant, 0.0).otherwise(F.col("y") - F.avg("y").over(by_key))
    return series.withColumn("_n", F.count(F.lit(1)).over(by_key)).withColumn("_e", centered)


def autocorrelation(series: DataFrame, keys: list[str] | None = None, max_lag: int = 14) -> DataFrame:
    """Per series and lag ``k = 0..min(max_lag, n-1)``: the autocorrelation ``acf``
    and its 95% band ``1.96 sqrt((1 + 2 sum_{j<k} r_j^2) / n)`` (NULL at lag 0).

    One grouped pass: each row contributes ``e_t e_(t-k)`` for every lag.
    A constant series has a zero denominator and gives NULL.
    """
    keys = list(keys or KEYS)
    c = _centered(series, keys)
    w = _w(keys)
    products = F.array(*[F.col("_e") * F.lag("_e", k).over(w) for k in range(max_lag + 1)])
    rows = c.select(*keys, "_n", products.alias("_p"))
    sums = rows.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        *[F.sum(F.col("_p")[k]).alias(f"s{k}") for k in range(max_lag + 1)],
    )
    per_lag = sums.select(
        *keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("lag"), F.try_divide(F.col(f"s{k}"), F.nullif(F.col("s0"), F.lit(0.0))).alias("acf"))
                    for k in range(max_lag + 1)
                ]
            )
        ).alias("_r"),
    ).select(*keys, "n", "_r.lag", "_r.acf")
    per_lag = per_lag.where(F.col("lag") <= F.col("n") - 1)
    wl = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.pow("acf", 2))).over(wl), F.lit(0.0))
    band = F.when(F.col("lag") >= 1, 1.96 * F.sqrt((1 + 2 * prior) / F.col("n")))
    return per_lag.select(*keys, F.col("lag").cast("int").alias("lag"), "acf", F.when(F.col("acf").isNotNull(), band).alias("band"))


def _durbin_levinson(r: str, n_lags: str) -> Column:
    """Partial autocorrelations ``phi_kk`` for ``k = 1..n_lags`` from array column
    ``r = [r_1, r_2, ...]``.

    The state is ``(phi, pacf)``: the order-k coefficients and the values so
    far.  ``phi_kk = (r_k - sum_j phi_j r_(k-j)) / (1 - sum_j phi_j r_j)`` and
    ``phi_j <- phi_j - phi_kk phi_(k-j)``.  Written as Spark's ``aggregate``
    over the lag numbers, so it runs in the JVM for every series at once.
    ``get`` is 0-based (``get(r, i)`` is ``r_(i+1)``) and gives NULL rather
    than an error out of bounds.
    """
    numerator = f"(get({r}, k - 1) - aggregate(transform(acc.phi, (q, i) -> q * get({r}, k - i - 2)), 0D, (s, x) -> s + x))"
    denominator = f"(1D - aggregate(transform(acc.phi, (q, i) -> q * get({r}, i)), 0D, (s, x) -> s + x))"
    phi_kk = f"try_divide({numerator}, {denominator})"
    expr = f"""
    aggregate(
      if({n_lags} >= 1, sequence(1, {n_lags}), cast(array() as array<int>)),
      named_struct('phi', cast(array() as array<double>), 'pacf', cast(array() as array<double>)),
      (acc, k) -> named_struct(
        'phi', concat(transform(acc.phi, (p, j) -> p - {phi_kk} * get(acc.phi, k - j - 2)), array({phi_kk})),
        'pacf', concat(acc.pacf, array({phi_kk}))
      ),
      acc -> acc.pacf
    )
    """
    return F.expr(expr)


def partial_autocorrelation(series: DataFrame, keys: list[str] | None = None, max_lag: int = 14, adjusted: bool = False) -> DataFrame:
    """Per series and lag ``k = 1..min(max_lag, floor(n/2) - 1)``: the partial
    autocorrelation ``pacf`` (Yule-Walker, by Durbin-Levinson) and its band
    ``1.96 / sqrt(n)``.  ``adjusted`` scales ``r_k`` by ``n / (n - k)`` first.
    A constant series gives NULL.
    """
    keys = list(keys or KEYS)
    acf = autocorrelation(series, keys, max_lag=max_lag)
    counts = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    lagged = acf.where(F.col("lag") >= 1).join(counts, keys)
    r = F.col("acf") * (F.col("n") / (F.col("n") - F.col("lag"))) if adjusted else F.col("acf")
    arrays = lagged.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("lag").alias("lag"), r.alias("r")))), lambda s: s["r"]).alias("_r_arr"),
    )
    n_lags = F.least(F.lit(max_lag), F.floor(F.col("n") / 2).cast("int") - 1)
    arrays = arrays.withColumn("_n_lags", F.greatest(n_lags, F.lit(0)))
    arrays = arrays.where(F.col("_n_lags") >= 1)
    solved = arrays.withColumn("_pacf", _durbin_levinson("_r_arr", "_n_lags"))
    out = solved.select(*keys, "n", F.posexplode("_pacf").alias("_pos", "pacf"))
    pacf = F.when(F.isnan("pacf") | (F.abs("pacf") == math.inf), None).otherwise(F.col("pacf"))
    return out.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("lag"),
        pacf.alias("pacf"),
        (F.lit(1.96) / F.sqrt(F.col("n").cast("double"))).alias("band"),
    )


def drift_forecast(series: DataFrame, keys: list[str] | None = None, n_train: int = 22, steps: int = 9) -> DataFrame:
    """Random walk with drift fitted on the first ``n_train`` rows, ``steps`` ahead.

    With ``N = n1 - 1`` training differences: drift ``c = (y_n1 - y_1) / N``,
    ``sigma2 = sum (dy - c)^2 / N`` and ``aic = N (ln(2 pi sigma2) + 1) + 4``.
    Forecast ``y_n1 + h c`` is compared with position ``n_train + h``.
    """
    keys = list(keys or KEYS)
    w = _w(keys)
    train = series.where(F.col("t") <= n_train).withColumn("_dy", F.col("y") - F.lag("y").over(w))
    fit = train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n1"),
        F.max_by("y", "t").alias("y_last"),
        F.min_by("y", "t").alias("y_first"),
        F.sum("_dy").alias("_sum_dy"),
        F.sum(F.pow("_dy", 2)).alias("_sum_dy2"),
    ).where(F.col("n1") >= 2)
    big_n = (F.col("n1") - 1).cast("double")
    fit = fit.withColumn("drift", (F.col("y_last") - F.col("y_first")) / big_n)
    # sum (dy - c)^2 = sum dy^2 - 2 c sum dy + N c^2, with sum dy = N c.
    sigma2 = F.greatest(F.lit(0.0), (F.col("_sum_dy2") - big_n * F.pow("drift", 2)) / big_n)
    fit = fit.withColumn("sigma2", sigma2)
    aic = F.when(F.col("sigma2") > 0, big_n * (F.log(2 * math.pi * F.col("sigma2")) + 1) + 4)
    fit = fit.withColumn("aic", aic)
    horizon = fit.select(*keys, "n1", "y_last", "drift", "sigma2", "aic", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("h"))
    horizon = horizon.withColumn("forecast", F.col("y_last") + F.col("h") * F.col("drift"))
    actuals = series.where((F.col("t") > n_train) & (F.col("t") <= n_train + steps)).select(
        *keys, (F.col("t") - n_train).alias("h"), "service_date", F.col("y").alias("actual")
    )
    joined = horizon.join(actuals, keys + ["h"], "left")
    by_key = Window.partitionBy(*keys)
    rmse = F.sqrt(F.avg(F.pow(F.col("actual") - F.col("forecast"), 2)).over(by_key))
    return joined.select(
        *keys,
        F.col("h").cast("int").alias("h"),
        "service_date",
        "actual",
        "forecast",
        "drift",
        "sigma2",
        "aic",
        rmse.alias("test_rmse"),
    )


def model_comparison(series: DataFrame, keys: list[str] | None = None, n_train: int = 22, n_test: int = 9) -> DataFrame:
    """Previous-day and drift forecasts scored on the same test positions.

    Series with at least ``n_train + 1`` rows only; ``best`` is ``naive`` when
    its error is not larger.
    """
    keys = list(keys or KEYS)
    w = _w(keys)
    by_key = Window.partitionBy(*keys)
    y1 = F.first(F.when(F.col("t") == 1, F.col("y")), ignorenulls=True).over(by_key)
    yk = F.first(F.when(F.col("t") == n_train, F.col("y")), ignorenulls=True).over(by_key)
    scored = series.withColumns(
        {"_prev": F.lag("y").over(w), "_y1": y1, "_yk": yk, "_n": F.count(F.lit(1)).over(by_key)}
    )
    drift = (F.col("_yk") - F.col("_y1")) / (n_train - 1)
    scored = scored.withColumn("_drift_fc", F.col("_yk") + (F.col("t") - n_train) * drift)
    test = scored.where((F.col("_n") >= n_train + 1) & (F.col("t") > n_train) & (F.col("t") <= n_train + n_test))
    out = test.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("_prev"), 2))).alias("naive_rmse"),
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("_drift_fc"), 2))).alias("drift_rmse"),
    )
    return out.withColumn("best", F.when(F.col("naive_rmse") <= F.col("drift_rmse"), "naive").otherwise("drift"))


def align_series(left: DataFrame, right: DataFrame, keys: list[str] | None = None, how: str = "inner") -> DataFrame:
    """Align two series on their keys and date, then drop incomplete rows.

    The right series' other columns come back as ``other_<name>``.
    """
    on = list(KEYS if keys is None else keys) + ["service_date"]
    renamed = right.withColumnsRenamed({c: f"other_{c}" for c in right.columns if c not in on})
    return left.join(renamed, on, how).na.drop()


def comovement(series: DataFrame) -> DataFrame:
    """How closely the daily delays of every two lines move together, over the dates both have.

    One row per pair ``line_a < line_b`` with a common date: the number of such
    dates, the correlation, and the root mean squared difference.  The
    correlation is NULL for fewer than two dates or if either line's values are
    all the same on them.  The series have one row a line and day, so pairs are
    bounded by lines squared times days, whatever the number of reports.
    """
    a, b = (series.select(F.col("line_id").alias(f"line_{s}"), "service_date", F.col("y").alias(s)) for s in "ab")
    pairs = align_series(a, b, keys=[]).withColumnsRenamed({"other_line_b": "line_b", "other_b": "b"}).where("line_a < line_b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return pairs.groupBy("line_a", "line_b").agg(
        F.count("*").alias("n_days"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("a", "b")))).alias("corr"),
        F.sqrt(F.avg(F.pow(F.col("a") - F.col("b"), 2))).alias("rmse"),
    )


#: Largest KPSS statistic of a series that counts as stationary around a level, at the 5% level.
KPSS_LIMIT = 0.463


def stationarity(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """KPSS test for a constant level of each series and of its first and second differences ``d``.

    The statistic compares the running sums of the deviations from the mean with
    their long-run variance, for which autocovariances up to a lag that grows with
    the length ``m`` are weighed down linearly.  Both results are NULL for a
    constant.  A series has a value a day, so one row holds it.
    """
    keys = list(keys or KEYS)
    level = series.select(*keys, F.lit(0).alias("d"), "service_date", F.col("y").alias("value"))
    values = level.union(difference(series, keys)).groupBy(*keys, "d").agg(
        F.sort_array(F.collect_list(F.struct("service_date", "value")))["value"].alias("w"), F.avg("value").alias("mean")
    )
    centred = values.withColumns({"m": F.size("w"), "e": F.transform("w", lambda x: x - F.col("mean"))})
    running = """aggregate(e, named_struct('s', 0D, 'squares', 0D),
        (acc, x) -> named_struct('s', acc.s + x, 'squares', acc.squares + (acc.s + x) * (acc.s + x)), acc -> acc.squares)"""
    lags = F.floor(4 * F.pow(F.col("m") / 100, 0.25)).cast("int")
    covariance = """transform(sequence(0, lags), j -> if(j = 0, 1D, 2D * (1 - j / (lags + 1))) * if(j < m,
        aggregate(zip_with(slice(e, j + 1, m - j), slice(e, 1, m - j), (a, b) -> a * b), 0D, (s, x) -> s + x), 0D))"""
    tested = centred.withColumn("lags", lags).withColumns(
        {"sums": F.expr(running), "variance": F.expr(f"aggregate({covariance}, 0D, (s, x) -> s + x) / m")}
    )
    varies = F.array_max("w") - F.array_min("w") > 1e-9
    statistic = F.when(varies, F.try_divide("sums", F.col("variance") * F.col("m") * F.col("m")))
    return tested.select(*keys, "d", "m", statistic.alias("statistic")).withColumn("is_stationary", F.col("statistic") <= KPSS_LIMIT)


def unusual_days(series: DataFrame, limit: float = 5.0) -> DataFrame:
    """Days on which a line was far later or earlier than usual, and how many lines were so that day.

    A day's ``score`` is its distance from the line's median in medians of such
    distances, so that the disruptions themselves don't move the measure.
    """
    line, day = Window.partitionBy("line_id"), Window.partitionBy("service_date")
    usual = series.withColumn("usual_delay", F.median("y").over(line))
    spread = F.median(F.abs(F.col("y") - F.col("usual_delay"))).over(line)
    score = F.try_divide(F.col("y") - F.col("usual_delay"), F.nullif(spread, F.lit(0.0)))
    judged = usual.withColumn("score", score).withColumn("is_unusual", F.coalesce(F.abs("score") > limit, F.lit(False)))
    return judged.select(
        "line_id", "service_date", F.col("y").alias("avg_delay"), "usual_delay", "score", "is_unusual", F.count_if("is_unusual").over(day).alias("n_lines_unusual")
    )


# The usual short names of the correlogram functions.
acf = autocorrelation
pacf = partial_autocorrelation
