"""The trend + seasonality model recovers a planted series and beats a constant forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np

from kassa.operators import forecast


def _planted(days: int = 900, seed: int = 2):
    rng = np.random.default_rng(seed)
    ds = np.arange(np.datetime64("2022-01-01"), np.datetime64("2022-01-01") + days).astype("datetime64[D]")
    t = np.arange(days)
    y = 20 + 0.02 * t + 5 * np.sin(2 * np.pi * t / 7) + 8 * np.sin(2 * np.pi * t / 365.25) + rng.normal(0, 1, days)
    return ds, y


def test_model_beats_constant_on_held_out_days():
    ds, y = _planted()
    model = forecast.AdditiveModel().fit(ds[:-30], y[:-30])
    pred = model.predict(ds[-30:])
    model_err = np.sqrt(np.mean((pred - y[-30:]) ** 2))
    const_err = np.sqrt(np.mean((y[:-30].mean() - y[-30:]) ** 2))
    assert model_err < 2.0 < const_err


def test_forecast_job_adds_future_days_with_ordered_interval(spark):
    ds, y = _planted(200)
    rows = [("total", dt.date.fromisoformat(str(d)), float(v)) for d, v in zip(ds, y)]
    series = spark.createDataFrame(rows, "series string, ds date, y double")
    out = forecast.forecast(series, 7).orderBy("ds").collect()
    assert len(out) == 207
    assert out[-1]["ds"] == dt.date.fromisoformat(str(ds[-1])) + dt.timedelta(days=7)
    assert all(r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in out)


def test_backtest_errors_agree_with_forecasts(spark):
    ds, y = _planted(120)
    rows = [(7, dt.date.fromisoformat(str(d)), float(max(v, 0))) for d, v in zip(ds, y)]
    rows[-1] = (7, rows[-1][1], 0.0)                      # an odd row: a zero actual in the test days
    filled = spark.createDataFrame(rows, "product_id long, ds date, y double")
    cutoff = spark.createDataFrame([(rows[-31][1],)], "cutoff date")
    fc = forecast.backtest(filled, cutoff)
    products = spark.createDataFrame([(7,), (8,)], "product_id long")
    test_days = spark.createDataFrame([(7, 30)], "product_id long, n_test long")
    got = {r["product_id"]: r for r in forecast.forecast_errors(fc, products, test_days).collect()}
    f = fc.toPandas()
    err = (f["actual"] - f["yhat"]).abs()
    assert got[7]["n_test"] == 30 == len(f)
    assert np.isclose(got[7]["rmse"], np.sqrt((err ** 2).mean()))
    assert np.isclose(got[7]["mape"], (err / f["actual"])[f["actual"] > 0].mean())
    assert got[7]["mape_all"] > 1e10
    assert got[8]["n_test"] == 0 and got[8]["rmse"] is None


def test_interval_widens_and_covers_about_four_fifths_of_the_days_to_come():
    """Series whose trend keeps changing, as often after the fitted days as before."""
    rng = np.random.default_rng(11)
    inside, near, far = [], [], []
    for _ in range(60):
        days, horizon = 700, 90
        slope = np.cumsum(rng.laplace(0, 0.03, days + horizon) * (rng.random(days + horizon) < 1 / 25))
        t = np.arange(days + horizon)
        y = 50 + np.cumsum(slope) + 4 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 2, days + horizon)
        ds = np.datetime64("2022-01-01") + t.astype("timedelta64[D]")
        model = forecast.AdditiveModel().fit(ds[:days], y[:days])
        low, high = model.interval(ds[days:])
        error = y[days:] - model.predict(ds[days:])
        inside.append(np.mean((low <= error) & (error <= high)))
        near.append(high[0] - low[0])
        far.append(high[-1] - low[-1])
    assert 0.7 < np.mean(inside) < 0.9
    assert np.mean(far) > 1.5 * np.mean(near)
