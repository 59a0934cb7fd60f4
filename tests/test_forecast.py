import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailyseries.operators import forecast as M
from dailyseries.operators import regression as R
from dailyseries.operators import windows as W

SERIES_SCHEMA = (
    "split string, start timestamp_ntz, target array<float>, feat_static_cat array<bigint>, "
    "feat_static_real array<float>, item_id string"
)


def ar_series(n_items=12, n=900, phi=0.8, seed=0):
    """Made-up series: AR(1) noise around a constant level, so only lag 1 carries signal."""
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n_items):
        e = np.zeros(n)
        for t in range(1, n):
            e[t] = phi * e[t - 1] + rng.normal(0, 2)
        coords = [45.0 + k, 25.0 + 0.7 * k, 100.0 + 37.0 * k]
        rows.append(("train", dt.datetime(2018, 1, 1), [float(x) for x in 20 + e], [k], coords, f"I{k:02d}"))
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    series = spark.createDataFrame(ar_series(), SERIES_SCHEMA)
    cfg = M.ForecastConfig(lags_sequence=(1, 2, 7), context_length=30, prediction_length=10)
    origins = W.sample_train_origins(series, cfg.prediction_length, passes=20, seed=1)
    windows = W.cut_windows(series, origins, past=cfg.past_length, future=cfg.prediction_length, with_future_values=True)
    return series, cfg, M.fit_forecaster(windows, cfg)


def test_fit_recovers_a_dominant_first_lag(fitted):
    _, cfg, model = fitted
    coef = model.coefficients
    lag_w = coef[1:4]
    assert lag_w[0] == pytest.approx(0.8, abs=0.1)
    assert abs(lag_w[1]) < 0.15 and abs(lag_w[2]) < 0.15
    assert 0 < model.sigma < 1


def _end_windows(series, cfg):
    origins = series.select("item_id", F.size("target").alias("origin"))
    return W.cut_windows(series, origins, past=cfg.past_length, future=cfg.prediction_length)


def test_paths_are_seeded_and_partition_free(spark, fitted):
    series, cfg, model = fitted
    w = _end_windows(series, cfg)
    a = sorted(M.sample_paths(model, w, samples=20, seed=3).collect())
    b = sorted(M.sample_paths(model, w.repartition(5), samples=20, seed=3).collect())
    c = sorted(M.sample_paths(model, w, samples=20, seed=4).collect())
    assert a == b and a != c
    assert all(np.isfinite(r["value"]) for r in a)


def test_save_and_load_give_identical_forecasts(spark, fitted, scratch_dir):
    series, cfg, model = fitted
    path = os.path.join(scratch_dir, "model")
    model.save(spark, path)
    loaded = M.Forecaster.load(spark, path)
    assert loaded.config.to_dict() == cfg.to_dict()
    w = _end_windows(series, cfg)
    a = sorted(M.sample_paths(model, w, samples=5, seed=0).collect())
    b = sorted(M.sample_paths(loaded, w, samples=5, seed=0).collect())
    assert a == b


def test_values_after_the_origin_do_not_change_the_forecast(spark, fitted):
    series, cfg, model = fitted
    origins = series.select("item_id", (F.size("target") - 10).alias("origin"))
    changed = series.withColumn("target", F.transform("target", lambda x, i: F.when(i >= 890, x + 100).otherwise(x)))
    a = sorted(M.sample_paths(model, W.cut_windows(series, origins, past=cfg.past_length, future=10), samples=0).collect())
    b = sorted(M.sample_paths(model, W.cut_windows(changed, origins, past=cfg.past_length, future=10), samples=0).collect())
    assert a == b


def test_median_follows_the_past(spark, fitted):
    series, cfg, model = fitted
    up = series.withColumn("target", F.transform("target", lambda x: x + 15))
    lo = M.sample_paths(model, _end_windows(series, cfg), samples=0).agg(F.avg("value")).first()[0]
    hi = M.sample_paths(model, _end_windows(up, cfg), samples=0).agg(F.avg("value")).first()[0]
    assert hi > lo + 5


def test_loss_is_finite_and_grouped(spark, fitted):
    series, cfg, model = fitted
    origins = W.backtest_origins(series, cfg.prediction_length)
    w = W.cut_windows(series, origins, past=cfg.past_length, future=cfg.prediction_length, with_future_values=True)
    overall = M.forecast_loss(model, w).first()
    assert np.isfinite(overall["nll"]) and overall["n_targets"] == 12 * 10
    assert M.forecast_loss(model, w, by=("item_id",)).count() == 12


def test_held_out_accuracy_beats_naive_forecasts(spark, fitted):
    series, cfg, _ = fitted
    h = cfg.prediction_length
    # Fit only on the days before the held-out ones.
    train = series.withColumn("target", F.slice("target", 1, F.size("target") - h))
    origins = W.sample_train_origins(train, h, passes=20, seed=2)
    model = M.fit_forecaster(
        W.cut_windows(train, origins, past=cfg.past_length, future=h, with_future_values=True), cfg
    )
    ends = train.select("item_id", F.size("target").alias("origin"))
    windows = W.cut_windows(train, ends, past=cfg.past_length, future=h)
    fc = {(r["item_id"], r["step"]): r["value"] for r in M.sample_paths(model, windows, samples=0).collect()}
    err_model, err_last, err_mean = [], [], []
    for r in series.collect():
        y = np.asarray(r["target"], dtype=float)
        hist, test = y[:-h], y[-h:]
        pred = np.array([fc[(r["item_id"], s)] for s in range(h)])
        err_model.append(np.abs(pred - test).mean())
        err_last.append(np.abs(hist[-1] - test).mean())
        err_mean.append(np.abs(hist.mean() - test).mean())
    assert np.mean(err_model) < np.mean(err_last)
    assert np.mean(err_model) < np.mean(err_mean) * 1.05


def test_model_and_paths_are_the_same_however_few_windows_a_task_holds_at_once(spark, fitted):
    series, cfg, model = fitted
    origins = W.sample_train_origins(series, cfg.prediction_length, passes=3, seed=2)
    windows = W.cut_windows(series, origins, past=cfg.past_length, future=cfg.prediction_length, with_future_values=True)
    few, many = (R.collect_sums(windows.coalesce(1), cfg.lags_sequence, cfg.context_length, at_once=n) for n in (4, 10_000))
    assert (few.products == many.products).all() and few.n_windows == many.n_windows
    assert sorted(few.items.collect()) == sorted(many.items.collect())
    ends = _end_windows(series, cfg).coalesce(1)
    few, many = (sorted(M.sample_paths(model, ends, samples=5, at_once=n).collect()) for n in (2, 10_000))
    assert few == many and len(few) == 12 * 5 * 10


def test_python_workers_get_only_the_context_of_a_mask(spark, fitted):
    series, cfg, _ = fitted
    windows = W.cut_windows(series, W.backtest_origins(series), past=cfg.past_length, future=cfg.prediction_length)
    mask = windows.select("past_observed_mask", R.context_mask(cfg.context_length).alias("short")).first()
    assert len(mask[0]) == cfg.past_length and mask["short"] == mask[0][-cfg.context_length :]


def test_the_number_of_drawing_tasks_grows_with_the_paths(fitted, monkeypatch):
    series, cfg, model = fitted
    ends = _end_windows(series, cfg).coalesce(1)
    together = M.sample_paths(model, ends, samples=5)
    monkeypatch.setattr(M, "VALUES_PER_TASK", 200)
    dealt = M.sample_paths(model, ends, samples=5)
    assert together.rdd.getNumPartitions() == 1
    # 12 windows that read 37 days and draw five paths of ten
    assert dealt.rdd.getNumPartitions() == 1 + 12 * (37 + 5 * 10) // 200
    assert sorted(dealt.collect()) == sorted(together.collect())
