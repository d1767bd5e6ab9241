"""Daily demand forecasting with an additive trend + seasonality model, fitted per series.

The model is y(t) = piecewise-linear trend + yearly Fourier terms (order 10) + weekly Fourier
terms (order 3). The trend has 25 potential changepoints spread over the first 80% of the history;
their slope changes are shrunk towards zero, as far as the series itself suggests. The 80% interval
covers the noise, what the fit leaves unsure, and changes of the trend that may still come. These are
simulated as often and as large as those of the history, so the interval widens with the horizon.

Spark aggregates the lines into daily series first; each series (one per product, or the single
shop-wide series) has one row per day, so its size is bounded by the calendar, not by the number
of order lines. Series are fitted in parallel with ``groupBy(...).applyInPandas``. Forecast errors
are aggregated back in Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from kassa.operators.values import with_values

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
CHANGEPOINT_PENALTY = 10.0  # to begin with
PENALTY_RANGE = (1e-4, 1e4)
PENALTY_STEPS = 30
SEASONAL_PENALTY = 0.01
INTERVAL_Z = 1.2815515655446004  # standard normal 90% quantile: an 80% central interval
SIMULATIONS = 1000
SIMULATION_SEED = 7
MACHINE_EPS = float(np.finfo(float).eps)


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angles = 2.0 * np.pi * np.outer(days, np.arange(1, order + 1)) / period
    return np.hstack([np.sin(angles), np.cos(angles)])


class AdditiveModel:
    """Least-squares fit of trend, changepoints and yearly / weekly seasonality to a daily series."""

    def fit(self, ds: np.ndarray, y: np.ndarray) -> "AdditiveModel":
        self.start = ds.min()
        span = (ds.max() - self.start) / np.timedelta64(1, "D")
        self.span = max(float(span), 1.0)
        self.scale = max(float(np.abs(y).max()), 1.0)
        n = len(ds)
        k = min(N_CHANGEPOINTS, max(n - 1, 0))
        hist_t = self._t(ds)
        if k > 0:
            idx = np.linspace(0, int(np.floor(n * CHANGEPOINT_RANGE)) - 1 if n > 1 else 0, k + 1).round().astype(int)[1:]
            self.changepoints = np.sort(hist_t)[np.clip(idx, 0, n - 1)]
        else:
            self.changepoints = np.array([])
        x = self._design(ds)
        k = len(self.changepoints)
        penalty = np.concatenate([[0.0, 0.0], np.full(k, CHANGEPOINT_PENALTY), np.full(x.shape[1] - 2 - k, SEASONAL_PENALTY)])
        target, products = y / self.scale, x.T @ x
        for _ in range(PENALTY_STEPS):
            self.spread = np.linalg.pinv(products + np.diag(penalty), hermitian=True)
            self.beta = self.spread @ (x.T @ target)
            # The fit takes up some of the noise: as many days' worth as the model has free parameters.
            free = max(n - float(np.trace(self.spread @ products)), 1.0)
            self.noise = float(np.sqrt(np.sum((target - x @ self.beta) ** 2) / free))
            if not k or not self.noise:
                self.change = 0.0
                break
            # The typical change of slope, and with it how far changes are shrunk, comes from the series itself.
            changes = slice(2, 2 + k)
            self.change = float(np.sqrt(np.mean(self.beta[changes] ** 2 + self.noise ** 2 * np.diag(self.spread)[changes])))
            penalty[changes] = np.clip((self.noise / self.change) ** 2, *PENALTY_RANGE) if self.change else PENALTY_RANGE[1]
        return self

    def interval(self, ds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What to add to the forecast of each day for its 10% and its 90% quantile."""
        x, ahead = self._design(ds), np.maximum(0.0, self._t(ds) - 1.0)
        unsure = self.noise * np.sqrt(1.0 + np.einsum("ij,jk,ik->i", x, self.spread, x))
        if not ahead.any() or not self.change:
            return -INTERVAL_Z * unsure * self.scale, INTERVAL_Z * unsure * self.scale
        rng = np.random.default_rng(SIMULATION_SEED)  # the same interval in every run
        paths = rng.normal(0.0, 1.0, (SIMULATIONS, len(ds))) * unsure
        rate = len(self.changepoints) / max(float(self.changepoints.max()), 1.0 / self.span)
        for path, n in zip(paths, rng.poisson(rate * ahead.max(), SIMULATIONS)):
            at, size = rng.uniform(0.0, ahead.max(), n), rng.laplace(0.0, self.change / 2 ** 0.5, n)
            path += np.maximum(0.0, ahead[:, None] - at) @ size
        low, high = np.quantile(paths, [0.1, 0.9], axis=0) * self.scale
        known = INTERVAL_Z * unsure * self.scale
        return np.where(ahead > 0, np.minimum(low, 0.0), -known), np.where(ahead > 0, np.maximum(high, 0.0), known)

    def _t(self, ds: np.ndarray) -> np.ndarray:
        return ((ds - self.start) / np.timedelta64(1, "D")).astype(float) / self.span

    def _design(self, ds: np.ndarray) -> np.ndarray:
        t = self._t(ds)
        days = ((ds - np.datetime64("1970-01-01")) / np.timedelta64(1, "D")).astype(float)
        hinge = np.maximum(0.0, t[:, None] - self.changepoints[None, :]) if len(self.changepoints) else np.zeros((len(t), 0))
        return np.hstack([np.ones((len(t), 1)), t[:, None], hinge,
                          _fourier(days, 365.25, YEARLY_ORDER), _fourier(days, 7.0, WEEKLY_ORDER)])

    def predict(self, ds: np.ndarray) -> np.ndarray:
        return self._design(ds) @ self.beta * self.scale


def _as_days(values: pd.Series) -> np.ndarray:
    return pd.to_datetime(values).to_numpy().astype("datetime64[D]")


def _forecast_group(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = _as_days(pdf["ds"])
        y = pdf["y"].astype(float).to_numpy()
        known = np.isfinite(y)  # days without a value are forecast, but teach nothing
        model = AdditiveModel().fit(ds[known], y[known]) if known.any() else None
        future = ds.max() + np.arange(1, horizon + 1).astype("timedelta64[D]")
        all_ds = np.concatenate([ds, future])
        yhat = model.predict(all_ds) if model else np.zeros(len(all_ds))
        low, high = model.interval(all_ds) if model else (0.0, 0.0)
        return pd.DataFrame({"series": pdf["series"].iloc[0], "ds": all_ds.astype("datetime64[s]").astype(object),
                             "yhat": yhat, "yhat_lower": yhat + low, "yhat_upper": yhat + high})
    return run


def forecast(series: DataFrame, horizon: int = 7, key: str = "series") -> DataFrame:
    """Fit each ``(key, ds, y)`` series on all its days; return fitted history and ``horizon`` future
    days with an 80% interval."""
    prepared = series.select(F.col(key).cast("string").alias("series"), F.to_date("ds").alias("ds"),
                             F.col("y").cast("double").alias("y"))
    out = prepared.groupBy("series").applyInPandas(
        _forecast_group(horizon), "series string, ds timestamp_ntz, yhat double, yhat_lower double, yhat_upper double")
    return out.select(F.col("series").alias(key), F.to_date("ds").alias("ds"), "yhat", "yhat_lower", "yhat_upper")


def _backtest_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    train = pdf[(pdf["is_test"] == 0) & pdf["y"].notna()]
    test = pdf[pdf["is_test"] == 1]
    if train.empty or test.empty:
        return pd.DataFrame({"product_id": pd.Series([], dtype="int64"), "ds": pd.Series([], dtype="object"),
                             "actual": pd.Series([], dtype="float64"), "yhat": pd.Series([], dtype="float64")})
    model = AdditiveModel().fit(_as_days(train["ds"]), train["y"].astype(float).to_numpy())
    test_ds = _as_days(test["ds"])
    return pd.DataFrame({"product_id": test["product_id"].to_numpy(), "ds": test_ds.astype("datetime64[s]").astype(object),
                         "actual": test["y"].astype(float).to_numpy(), "yhat": model.predict(test_ds)})


def backtest(filled: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Per product of ``filled`` (product_id, ds, y): fit on days ≤ cutoff, forecast the later days.

    ``cutoff`` is a one-row table with column ``cutoff`` (a date)."""
    marked = filled.transform(with_values, cutoff).select(
        "product_id", F.col("ds").cast("timestamp_ntz").alias("ds"), F.col("y").cast("double").alias("y"),
        (F.col("ds") > F.col("cutoff")).cast("int").alias("is_test"))
    return marked.groupBy("product_id").applyInPandas(
        _backtest_group, "product_id long, ds timestamp_ntz, actual double, yhat double") \
        .withColumn("ds", F.to_date("ds"))


def forecast_errors(forecasts: DataFrame, products: DataFrame, test_days: DataFrame) -> DataFrame:
    """RMSE, MAE, MAPE over positive actuals, and MAPE with zero actuals as machine epsilon."""
    err = F.abs(F.col("actual") - F.col("yhat"))
    metrics = forecasts.groupBy("product_id").agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("mae"),
        F.avg(F.when(F.col("actual") > 0, err / F.col("actual"))).alias("mape"),
        F.avg(err / F.when(F.col("actual") == 0, F.lit(MACHINE_EPS)).otherwise(F.col("actual"))).alias("mape_all"))
    return products.select("product_id").join(test_days, "product_id", "left").join(metrics, "product_id", "left") \
        .select("product_id", F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
                "rmse", "mae", "mape", "mape_all")
