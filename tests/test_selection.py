"""Regression from sums, and the jobs that train and score their own forecasters."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_forecast import SERIES_SCHEMA, ar_series

from conftest import tables
from dailyseries.operators import forecast as M
from dailyseries.operators import regression as R
from dailyseries.operators import windows as W
from dailyseries.plans import selection, training
from dailyseries.sources import dataset as D
from dailyseries.sources import outputs

RUNS = "run_id string, target_column string, freq string, prediction_length int, context_length int, lags_sequence array<int>, num_samples int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up series with nested splits, and three settings, two of them equal."""
    folder = str(tmp_path_factory.mktemp("archive"))
    rows = []
    for _, start, target, cat, real, item in ar_series(n_items=5, n=420, seed=3):
        rows += [(s, start, target[: 420 - k * 10], cat, real, item) for s, k in (("train", 2), ("validation", 1), ("test", 0))]
    spark.createDataFrame(rows, SERIES_SCHEMA).write.parquet(os.path.join(folder, "series_archive.parquet"))
    runs = [("b", [1, 2, 7]), ("a", [1, 2, 7]), ("c", [5])]
    spark.createDataFrame([(r, "TMAX", "D", 10, 20, lags, 30) for r, lags in runs], RUNS).write.parquet(os.path.join(folder, "model_runs.parquet"))
    return folder


def test_sums_give_least_squares_for_any_subset_of_lags(spark):
    series = spark.createDataFrame(ar_series(n_items=6, n=300), SERIES_SCHEMA)
    origins = W.sample_train_origins(series, 10, passes=8, seed=1)
    windows = W.cut_windows(series, origins, past=40, future=10, with_future_values=True)
    sums = R.collect_sums(windows, [1, 3, 9], 20)
    again = R.collect_sums(windows.repartition(7), [1, 3, 9], 20)
    assert np.array_equal(sums.products, again.products)
    coefficients, bias, sigma = sums.solve([1, 9], 0.0)
    same, _, same_sigma = again.solve([1, 9], 0.0)
    assert np.array_equal(coefficients, same) and sigma == same_sigma

    cfg = M.ForecastConfig(lags_sequence=(1, 9), context_length=20, prediction_length=10)
    rows = M.step_rows(W.cut_windows(series, origins, past=cfg.past_length, future=10, with_future_values=True), cfg).where("w > 0").collect()
    x, y = np.array([[1.0, *r["features"]] for r in rows]), np.array([r["y"] for r in rows])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    assert x @ coefficients == pytest.approx(x @ want, abs=1e-3)
    left = {}
    for r, e in zip(rows, y - x @ coefficients):
        left.setdefault(r["item_id"], []).append(e)
    assert {r["item_id"]: r["bias"] for r in bias.collect()} == pytest.approx({i: np.mean(e) for i, e in left.items()}, abs=1e-4)
    assert sigma == pytest.approx(np.sqrt(np.mean(np.concatenate([np.array(e) - np.mean(e) for e in left.values()]) ** 2)), rel=1e-3)


def test_constant_and_repeated_columns_are_left_out():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 500))
    columns = np.stack([a, np.full(500, 3.0), b, 2 * a - b, a + 0.01 * rng.normal(size=500)])
    assert R.independent_columns(np.cov(columns)) == [0, 2, 4]


def test_one_series_has_constant_coordinates(spark):
    """Latitude, longitude and elevation of a single station can't be told from the intercept."""
    series = spark.createDataFrame(ar_series(n_items=1, n=300), SERIES_SCHEMA)
    cfg = M.ForecastConfig(lags_sequence=(1, 2), context_length=20, prediction_length=5)
    model = M.fit_forecaster(training.training_windows(series, cfg), cfg)
    assert list(model.coefficients[-3:]) == [0.0] * 3 and np.isfinite(model.coefficients).all()


def test_selection_saves_the_best_setting_and_ignores_the_test_split(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = {r["run_id"]: r for r in selection.select_forecaster(spark, folder, out_dir=out).collect()}
    assert rows["a"][1:4] == rows["b"][1:4] and rows["a"]["n_items"] == 5
    assert [r for r in rows if rows[r]["chosen"]] == [min(rows, key=lambda r: (round(rows[r]["mean_mase"], 9), r))]
    saved = outputs.run_path(os.path.join(out, "model"), outputs.latest_run(spark, os.path.join(out, "model")))
    model = M.Forecaster.load(spark, saved)
    assert model.config.lags_sequence == (1, 2, 7) and "station_index" in model.station_bias.columns

    other = str(tmp_path / "other")
    records = spark.read.parquet(os.path.join(folder, "series_archive.parquet")).where("split != 'test'")
    records.repartition(3).write.parquet(os.path.join(other, "series_archive.parquet"))
    spark.read.parquet(os.path.join(folder, "model_runs.parquet")).write.parquet(os.path.join(other, "model_runs.parquet"))
    for r in selection.select_forecaster(spark, other, out_dir=str(tmp_path / "o2")).collect():
        assert r[1:] == pytest.approx(rows[r["run_id"]][1:], rel=1e-9)


def test_seasonal_backtest_scores_the_last_year(spark, folder):
    """Twelve origins of ten days score 120 days; a series needs 60 more before them."""
    rows = selection.seasonal_backtest(spark, folder, "a", samples=10).collect()
    test = spark.read.parquet(os.path.join(folder, "series_archive.parquet")).where("split = 'test'")
    last = F.explode(F.sequence(F.lit(300), F.lit(419)))
    days = test.select("item_id", last.alias("i"), "start").select("item_id", (F.month(F.date_add(F.to_date("start"), F.col("i"))) % 12 / 3).cast("int").alias("s"))
    want = {(r["item_id"], r["s"] + 1): r["count"] for r in days.groupBy("item_id", "s").count().collect()}
    assert {(r["item_id"], r["season"]): r["n_days"] for r in rows} == want
    assert all(r["mase"] >= 0 and 0 <= r["smape"] <= 2 for r in rows)


def test_covariate_reaches_windows_and_model(spark, folder, tmp_path):
    def signal(shift):
        value = lambda p: (F.pmod(p, F.lit(9)) + shift).cast("double")
        return lambda series, h: series.withColumn("feat_dynamic_real", F.array(F.transform(F.sequence(F.lit(0), F.size("target") + h - 1), value)))

    run = lambda name, add: {
        r["item_id"]: r
        for r in selection.backtest_with_covariates(spark, folder, "a", 20, out_dir=str(tmp_path / name), add_covariates=add, names=("signal",)).collect()
    }
    found = run("one", signal(0))
    assert found["I00"]["future_covariate"] == [float(p % 9) for p in range(410, 420)]
    late = lambda series, h: signal(0)(series, h).withColumn(
        "feat_dynamic_real", F.transform("feat_dynamic_real", lambda c: F.transform(c, lambda x, i: F.when(i >= 410, x + 50).otherwise(x)))
    )
    changed = run("two", late)
    assert all(changed[i]["mase"] != r["mase"] and changed[i]["plain_mase"] == r["plain_mase"] for i, r in found.items())


def test_raw_records_to_scores(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = selection.backtest_from_raw(spark, tables("sf0.001"), samples=10, out_dir=out).collect()
    tests = {r["item_id"]: r for r in D.read_dataset(spark, os.path.join(out, "dataset"), "test").collect()}
    assert {r["station"] for r in rows} == set(tests)
    for r in rows:
        actual, filled = np.array(tests[r["station"]]["target"], dtype=float), tests[r["station"]]["target_imputed"]
        history = actual[:-30]
        naive = np.abs(np.diff(history)).mean()
        error = np.abs(np.array(r["forecast"]) - actual[-30:])
        seen = ~np.array(filled[-30:])
        assert r["n_observed"] == seen.sum() >= 1
        assert r["mase"] == pytest.approx(error.mean() / naive) and r["mase_observed"] == pytest.approx(error[seen].mean() / naive)
        assert 0 <= r["smape"] <= 2 and 0 <= r["smape_observed"] <= 2


def test_the_raw_backtest_keeps_its_scores_between_the_joins(spark, tmp_path, monkeypatch):
    """Every sort of a plan holds memory until its stage ends, so no part that is kept may need many."""
    days = "substr(date_add(DATE'2020-01-01', CAST(id AS INT)), 1, 10) AS date, CAST(100 + id % 17 * 10 AS STRING) AS tmax, s AS station"
    place = "'made up' AS name, '45.0' AS latitude, '25.0' AS longitude, '100.0' AS elevation, 'a.csv' AS source_file, id AS line_no"
    spark.sql(f"SELECT {days}, {place} FROM range(500), VALUES ('A'), ('B') t(s)").write.parquet(str(tmp_path / "observations.parquet"))
    sorts, keep = [], selection.keep_table

    def counted(df):
        sorts.append(len(re.findall(r"\bSort \[", df._jdf.queryExecution().executedPlan().toString())))
        return keep(df)

    monkeypatch.setattr(selection, "keep_table", counted)
    # as for tables that are too large to send to every task
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = selection.backtest_from_raw(spark, str(tmp_path), samples=10, out_dir=str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [r["station"] for r in sorted(rows)] == ["A", "B"]
    assert max(sorts) <= 8
