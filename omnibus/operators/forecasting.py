"""ARIMA(p, d, q) forecasts for every series, and the search over orders.

Spark has no ARIMA estimator, so each (series, order) pair is fitted by a
small NumPy routine inside an Arrow-batched pandas UDF: Spark spreads the
pairs over tasks, and each task fits its pairs independently.  A series is
bounded (its first ``n_train + steps`` days), so one pair is always small;
scale comes from the number of series and orders.

The fit is Hannan-Rissanen (Biometrika 69, 1982): difference ``d`` times,
fit a long autoregression to estimate the innovations, then regress the
differenced series on a constant, ``p`` own lags and ``q`` lagged
innovations.  Without moving-average terms this is conditional least
squares; for (0, 1, 0) it is exactly the random walk with drift.  Orders that
the training days cannot support return a status instead of raising.

:func:`rolling_order_search` refits every order before each test day.  Its sums
grow by one day at a time, so no fit starts over.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnibus.session import ship_package

FIT_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("aic", T.DoubleType()),
        T.StructField("sigma2", T.DoubleType()),
        T.StructField("forecast", T.ArrayType(T.DoubleType())),
    ]
)


def _ols(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    if x.shape[0] <= x.shape[1] or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta, y - x @ beta


def _lagged(series: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([series[start - i : len(series) - i] for i in range(1, lags + 1)]) if lags else np.empty((len(series) - start, 0))


def fit_arima(y: list[float], p: int, d: int, q: int, steps: int, score_from: int = 0) -> dict:
    """Fit ARIMA(p, d, q) with a constant to ``y`` and forecast ``steps`` ahead.

    The AIC covers the differenced rows from ``score_from`` on, so that orders
    which need different numbers of earlier rows can be compared.
    """
    y = np.asarray([v for v in y if v is not None], dtype=float)
    failed = {"status": None, "aic": None, "sigma2": None, "forecast": None}
    if len(y) <= d + 1:
        return {**failed, "status": "too_short"}
    w = np.diff(y, n=d) if d else y.copy()
    n = len(w)
    resid_full = np.zeros(n)
    if q > 0:
        long_order = max(p + q, 3)
        if n - long_order <= long_order + 2:
            return {**failed, "status": "too_short"}
        x_long = np.column_stack([np.ones(n - long_order), _lagged(w, long_order, long_order)])
        fit = _ols(x_long, w[long_order:])
        if fit is None:
            return {**failed, "status": "singular"}
        resid_full[long_order:] = fit[1]
        start = long_order + q
    else:
        start = p
    rows = n - start
    k = 1 + p + q
    if rows <= k + 1:
        return {**failed, "status": "too_short"}
    x = np.column_stack([np.ones(rows), _lagged(w, p, start), _lagged(resid_full, q, start)])
    fit = _ols(x, w[start:])
    if fit is None:
        return {**failed, "status": "singular"}
    beta, resid = fit
    sigma2 = float(np.mean(resid**2))
    scored = resid[max(0, score_from - start) :]
    variance = float(np.mean(scored**2)) if len(scored) else 0.0
    aic = len(scored) * (math.log(2 * math.pi * variance) + 1) + 2 * (k + 1) if variance > 0 else None
    const, phi, theta = beta[0], beta[1 : 1 + p], beta[1 + p :]
    hist_w = list(w)
    hist_e = list(resid_full[:start]) + list(resid)
    future = []
    for _ in range(steps):
        value = const
        value += sum(phi[i] * hist_w[-1 - i] for i in range(p))
        value += sum(theta[j] * hist_e[-1 - j] for j in range(q))
        hist_w.append(value)
        hist_e.append(0.0)
        future.append(value)
    forecast = np.asarray(future)
    for level in range(d, 0, -1):
        base = np.diff(y, n=level - 1)[-1] if level > 1 else y[-1]
        forecast = base + np.cumsum(forecast)
    if not np.all(np.isfinite(forecast)):
        return {**failed, "status": "non_finite"}
    return {"status": "ok", "aic": aic, "sigma2": sigma2, "forecast": [float(v) for v in forecast]}


def _fit_udf(steps: int, score_from: int):
    @F.pandas_udf(FIT_TYPE)
    def fit(train: pd.Series, p: pd.Series, d: pd.Series, q: pd.Series) -> pd.DataFrame:
        out = [fit_arima(list(tr), int(pp), int(dd), int(qq), steps, score_from) for tr, pp, dd, qq in zip(train, p, d, q)]
        return pd.DataFrame(out, columns=["status", "aic", "sigma2", "forecast"])

    return fit


def _series_arrays(series: DataFrame, keys: list[str], n_train: int, steps: int) -> DataFrame:
    """Per series: training values and test (date, value) pairs, both bounded."""
    kept = series.where(F.col("t") <= n_train + steps)
    grouped = kept.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("t", "service_date", "y"))).alias("_pts"))
    return grouped.select(
        *keys,
        F.transform(F.filter("_pts", lambda s: s["t"] <= n_train), lambda s: s["y"]).alias("train"),
        F.filter("_pts", lambda s: s["t"] > n_train).alias("test"),
    )


def _orders(p_values, d_values, q_values):
    return F.array(
        *[
            F.struct(F.lit(p).alias("p"), F.lit(d).alias("d"), F.lit(q).alias("q"))
            for p in p_values
            for d in d_values
            for q in q_values
        ]
    )


def _fit_orders(arrays: DataFrame, keys: list[str], orders, steps: int, score_from: int = 0) -> DataFrame:
    ship_package(arrays.sparkSession)
    pairs = arrays.select(*keys, "train", "test", F.explode(orders).alias("_o")).select(
        *keys, "train", "test", "_o.p", "_o.d", "_o.q"
    )
    pairs = pairs.repartition(*[F.col(k) for k in keys], "p", "d", "q")
    fitted = pairs.withColumn("_fit", _fit_udf(steps, score_from)(F.col("train"), F.col("p"), F.col("d"), F.col("q")))
    return fitted.select(*keys, "p", "d", "q", "test", "_fit.*")


def _with_test_error(fitted: DataFrame, keys: list[str]) -> DataFrame:
    errs = F.transform(
        F.col("test"),
        lambda s, i: F.pow(s["y"] - F.get(F.col("forecast"), i), 2),
    )
    n_scored = F.size(F.filter(errs, lambda e: e.isNotNull()))
    total = F.aggregate(F.filter(errs, lambda e: e.isNotNull()), F.lit(0.0), lambda acc, e: acc + e)
    return fitted.withColumn("n_test", F.when(F.col("forecast").isNotNull(), n_scored).otherwise(F.lit(0))).withColumn(
        "test_rmse", F.when(F.col("n_test") > 0, F.sqrt(total / F.col("n_test")))
    )


def arima_forecast(
    series: DataFrame,
    order: tuple[int, int, int] = (0, 1, 0),
    keys: list[str] | None = None,
    n_train: int = 22,
    steps: int = 9,
) -> DataFrame:
    """Fit one order to every series' first ``n_train`` rows and forecast ``steps`` ahead.

    One row per series and horizon ``h``: forecast, the actual value of
    position ``n_train + h`` (NULL if absent), AIC, innovation variance, the
    series' test error and the fit status.  A failed fit gives one row with
    ``h`` NULL and its status.
    """
    keys = list(keys or ["line_id"])
    arrays = _series_arrays(series, keys, n_train, steps)
    fitted = _with_test_error(_fit_orders(arrays, keys, _orders([order[0]], [order[1]], [order[2]]), steps), keys)
    exploded = fitted.select(
        *keys, "p", "d", "q", "status", "aic", "sigma2", "test_rmse", "test",
        F.posexplode_outer("forecast").alias("_i", "forecast"),
    )
    actual = F.filter("test", lambda s: s["t"] == F.col("_i") + n_train + 1)
    return exploded.select(
        *keys,
        "p",
        "d",
        "q",
        (F.col("_i") + 1).cast("int").alias("h"),
        F.get(actual, 0)["service_date"].alias("service_date"),
        F.get(actual, 0)["y"].alias("actual"),
        "forecast",
        "aic",
        "sigma2",
        "test_rmse",
        "status",
    )


def arima_order_search(
    series: DataFrame,
    keys: list[str] | None = None,
    p_values=range(0, 5),
    d_values=range(0, 3),
    q_values=range(0, 5),
    n_train: int = 22,
    steps: int = 9,
    mode: str = "multi_step",
) -> DataFrame:
    """Fit every order (p, q in 0-4, d in 0-2 by default) to every series and
    rank them by test error.

    One row per series and order with status, AIC, test error, ``rank`` (1 is
    the least test error among fits that could be scored) and ``is_best``.  The
    AIC of all orders with the same ``d`` covers the same days.
    ``mode="multi_step"`` scores the ``steps``-ahead forecast; ``"repeat_first"``
    scores the one-step forecast repeated over every test day, the score of a
    search that refits the same training days for each test day.
    """
    if mode not in ("multi_step", "repeat_first"):
        raise ValueError(f"unknown mode {mode!r}")
    keys = list(keys or ["line_id"])
    arrays = _series_arrays(series, keys, n_train, steps)
    first_rows = [max(p + q, 3) + q if q else p for p in p_values for q in q_values]
    fits = _fit_orders(arrays, keys, _orders(p_values, d_values, q_values), steps, score_from=max(first_rows))
    if mode == "repeat_first":
        fits = fits.withColumn("forecast", F.array_repeat(F.get(F.col("forecast"), 0), F.size("forecast")))
    fitted = _with_test_error(fits, keys)
    scored = fitted.select(*keys, "p", "d", "q", "status", "aic", "test_rmse", "n_test")
    w = Window.partitionBy(*keys).orderBy(F.col("test_rmse").asc_nulls_last(), "p", "d", "q")
    ranked = scored.withColumn("rank", F.when(F.col("test_rmse").isNotNull(), F.row_number().over(w)))
    return ranked.withColumn("is_best", F.coalesce(F.col("rank") == 1, F.lit(False)))


# Rolling origin: every order refitted before each test day

#: Lags of the autoregression whose one-day errors stand for a series' innovations.
INNOVATION_LAGS = 3


def _growing_fits(x: np.ndarray, w: np.ndarray, start: int, columns: list[int], sums: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """For each row, the prediction of ``w`` by least squares over rows ``start`` to the one before it.

    ``sums`` are running sums of the rows' products.  A row's fit takes a
    difference of two of them, so refitting costs the same whatever the length.
    Where the rows can't determine the ``columns``, the prediction is NaN.
    """
    gram, moment = sums or _running_sums(x, w)
    rows = np.arange(start + len(columns) + 1, len(w))
    predicted = np.full(len(w), np.nan)
    if len(rows):
        a = (gram[rows] - gram[start])[:, columns][:, :, columns]
        b = (moment[rows] - moment[start])[:, columns]
        solvable = np.linalg.cond(a) < 1e12
        beta = np.linalg.solve(a[solvable], b[solvable][..., None])[..., 0]
        predicted[rows[solvable]] = np.sum(beta * x[rows[solvable]][:, columns], axis=1)
    return predicted


def _running_sums(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``x x'`` and ``x w`` over the rows before each row."""
    products = np.concatenate((np.zeros((1, x.shape[1], x.shape[1])), x[:, :, None] * x[:, None, :]))
    return np.cumsum(products, axis=0), np.cumsum(np.concatenate((np.zeros((1, x.shape[1])), x * w[:, None])), axis=0)


def _lag_columns(values: np.ndarray, lags: int) -> np.ndarray:
    """The value 1, 2, ... ``lags`` rows earlier; 0 where there is none."""
    return np.column_stack([np.concatenate((np.zeros(min(i, len(values))), values[: max(0, len(values) - i)])) for i in range(1, lags + 1)])


def one_day_forecasts(y: list[float], d: int, max_p: int, max_q: int) -> dict[tuple[int, int], np.ndarray]:
    """Per order ``(p, q)``, a forecast of every value from those before it alone; NaN where no fit is possible.

    The series is differenced ``d`` times.  Its innovations are the one-day errors
    of a short autoregression, refitted every day as well, so that no later day
    changes them.  An order is then a regression on a constant, ``p`` own lags and
    ``q`` lagged innovations.  Without both it forecasts the mean.
    """
    y = np.asarray(y, float)
    w = np.diff(y, n=d)
    if not len(w):
        return {(p, q): np.full(len(y), np.nan) for p in range(max_p + 1) for q in range(max_q + 1)}
    level, w = w[0], w - w[0]  # a constant takes any shift, and small numbers keep the sums exact
    n = len(w)
    mean = np.concatenate(([0.0], np.cumsum(w)[:-1] / np.arange(1, n)))
    lags = np.column_stack((np.ones(n), _lag_columns(w, INNOVATION_LAGS)))
    ahead = _growing_fits(lags, w, INNOVATION_LAGS, list(range(INNOVATION_LAGS + 1)))
    innovations = w - np.where(np.isnan(ahead), mean, ahead)
    x = np.column_stack([np.ones(n)] + ([_lag_columns(w, max_p)] if max_p else []) + ([_lag_columns(innovations, max_q)] if max_q else []))
    sums = _running_sums(x, w)
    carried = {0: np.zeros(n), 1: y[:-1], 2: 2 * y[1:-1] - y[:-2]}[d][:n]
    found = {}
    for p in range(max_p + 1):
        for q in range(max_q + 1):
            columns = [0, *range(1, p + 1), *range(max_p + 1, max_p + q + 1)]
            predicted = _growing_fits(x, w, max(p, q), columns, sums) if p or q else np.where(np.arange(n) > 0, mean, np.nan)
            found[p, q] = np.concatenate((np.full(d, np.nan), predicted + level + carried))
    return found


ROLLING_TYPE = "array<struct<p:int,q:int,n_test:int,n_forecasts:int,rmse:double>>"


def _rolling_udf(n_train: int, max_p: int, max_q: int):
    @F.pandas_udf(ROLLING_TYPE)
    def score(series: pd.Series, d: pd.Series) -> pd.Series:
        results = []
        for y, degree in zip(series, d):
            rows = []
            for (p, q), forecast in one_day_forecasts(y, int(degree), max_p, max_q).items():
                errors = (np.asarray(y, float) - forecast)[n_train:]
                scored = errors[np.isfinite(errors)]
                rmse = float(np.sqrt(np.mean(scored**2))) if len(scored) else None
                rows.append({"p": p, "q": q, "n_test": len(errors), "n_forecasts": len(scored), "rmse": rmse})
            results.append(rows)
        return pd.Series(results)

    return score


def rolling_order_search(
    series: DataFrame, keys: list[str] | None = None, max_p: int = 4, max_d: int = 2, max_q: int = 4, n_train: int = 22, n_test: int = 9
) -> DataFrame:
    """Score every order by one-day forecasts, refitted before each of the ``n_test`` days after the first ``n_train``.

    One row per series and order: test days, those forecast, the root mean
    squared error over these, and whether the order is the best of those that
    forecast every test day.  Series without a test day are left out.
    """
    keys = list(keys or ["line_id"])
    ship_package(series.sparkSession)
    days = F.sort_array(F.collect_list(F.struct("t", "y")))
    bounded = series.where(F.col("t") <= n_train + n_test).groupBy(*keys).agg(F.transform(days, lambda s: s["y"]).alias("y"))
    tried = bounded.where(F.size("y") > n_train).withColumn("d", F.explode(F.sequence(F.lit(0), F.lit(max_d))))
    scores = _rolling_udf(n_train, max_p, max_q)(F.col("y"), F.col("d"))
    orders = tried.repartition(*keys, "d").select(*keys, "d", F.inline(scores))
    complete = F.col("n_forecasts") == F.col("n_test")
    rank = F.row_number().over(Window.partitionBy(*keys, complete).orderBy(F.col("rmse").asc_nulls_last(), "d", "p", "q"))
    return orders.select(*keys, "p", "d", "q", "n_test", "n_forecasts", "rmse", (complete & (rank == 1)).alias("is_best"))


# The search over orders is also known as a grid search.
arima_grid_search = arima_order_search
