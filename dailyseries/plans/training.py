"""Training, forecasting and backtest jobs of the forecaster over a saved split dataset.

Settings (target, frequency, horizon, context and lags) come from the
``model_runs`` table, never from constants in the code. A model is saved with
its manifest and the dataset's station index. Every job that needs one loads
the newest saved model fitted with the same settings on the same train split,
and trains one only where there is none.
"""

from __future__ import annotations

import json
import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.operators import evaluate as E
from dailyseries.operators import forecast as M
from dailyseries.operators import windows as W
from dailyseries.plans.archive import archive
from dailyseries.sources import outputs
from dailyseries.sources.tables import read_table

DEFAULT_RUN = "fc-2026-0007"
SAMPLES = 100
# Passes over the origin sampler used for training, like epochs over the series.
TRAIN_PASSES = 40

MANIFEST_SCHEMA = (
    "run_id string, target_column string, freq string, prediction_length int, context_length int, "
    "lags_sequence array<int>, cardinality bigint, n_train_windows bigint"
)


def config_of(row) -> M.ForecastConfig:
    """The settings in a row of ``model_runs``."""
    return M.ForecastConfig(
        target_column=row["target_column"],
        freq=row["freq"],
        prediction_length=row["prediction_length"],
        context_length=row["context_length"],
        lags_sequence=row["lags_sequence"],
    )


def run_config(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> M.ForecastConfig:
    """The settings of one row of ``model_runs``."""
    row = read_table(spark, tables_dir, "model_runs").where(F.col("run_id") == run_id).first()
    if row is None:
        raise ValueError(f"no model run {run_id!r}")
    return config_of(row)


def training_mark(series: DataFrame, cfg: M.ForecastConfig) -> str:
    """A short text that changes with the training series or the settings."""
    row = series.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*sorted(series.columns))).alias("x")).first()
    settings = zlib.crc32(json.dumps(cfg.to_dict(), sort_keys=True).encode())
    return f"series {row['n']} {row['x']} settings {settings}"


def models_path(spark: SparkSession, run_id: str) -> str:
    return outputs.default_output(spark, os.path.join("forecasters", run_id))


def training_windows(
    series: DataFrame, cfg: M.ForecastConfig, per_series: float = 1.0, passes: int = TRAIN_PASSES, seed: int = 0
) -> DataFrame:
    """Windows with future values at sampled origins of the training series."""
    origins = W.sample_train_origins(series, cfg.prediction_length, per_series, passes, seed)
    return W.cut_windows(series, origins, past=cfg.past_length, future=cfg.prediction_length, with_future_values=True)


def station_index(series: DataFrame) -> DataFrame:
    return series.select("item_id", F.get("feat_static_cat", F.lit(0)).alias("station_index"))


def save_model(
    spark: SparkSession, model: M.Forecaster, base: str, run_id: str, seed: int = 0, trained_on: str = ""
) -> tuple[str, dict]:
    """Save a forecaster as a new committed run under ``base``; returns its path and manifest."""
    cfg = model.config
    manifest = {
        "run_id": run_id,
        "target_column": cfg.target_column,
        "freq": cfg.freq,
        "prediction_length": cfg.prediction_length,
        "context_length": cfg.context_length,
        "lags_sequence": list(cfg.lags_sequence),
        "cardinality": model.station_bias.count(),
        "n_train_windows": model.n_windows,
        "seed": int(seed),
    }
    run = outputs.new_run_id()
    path = outputs.run_path(base, run)
    model.save(spark, path, extra=manifest)
    outputs.commit_run(spark, base, run, {"trained_on": trained_on})
    return path, manifest


def train(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = DEFAULT_RUN,
    out_dir: str | None = None,
    per_series: float = 1.0,
    passes: int = TRAIN_PASSES,
    seed: int = 0,
) -> tuple[str, dict]:
    """Fit the forecaster on training windows of the train split and save it; returns path and manifest.

    Origins are drawn by ``sample_train_origins``: about ``per_series`` per
    series and pass, ``passes`` passes, longer series more often.
    """
    cfg = run_config(spark, tables_dir, run_id)
    base = out_dir or models_path(spark, run_id)
    series = archive(spark, tables_dir, "train")
    model = M.fit_forecaster(training_windows(series, cfg, per_series, passes, seed), cfg, station_index(series))
    # only a model with the usual sampling may stand in for a new one
    usual = (per_series, passes, seed) == (1.0, TRAIN_PASSES, 0)
    return save_model(spark, model, base, run_id, seed, training_mark(series, cfg) if usual else "")


def train_forecaster(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Whole training job; returns the manifest row of the saved model."""
    _, m = train(spark, tables_dir, run_id)
    row = (
        m["run_id"], m["target_column"], m["freq"], m["prediction_length"], m["context_length"],
        m["lags_sequence"], m["cardinality"], m["n_train_windows"],
    )
    return spark.createDataFrame([row], MANIFEST_SCHEMA)


def trained_model(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> M.Forecaster:
    """The saved forecaster of a run for this train split, trained first where there is none."""
    base = models_path(spark, run_id)
    mark = training_mark(archive(spark, tables_dir, "train"), run_config(spark, tables_dir, run_id))
    saved = outputs.latest_run(spark, base, trained_on=mark)
    path = outputs.run_path(base, saved) if saved else train(spark, tables_dir, run_id)[0]
    return M.Forecaster.load(spark, path)


def hold_out_draws(
    model: M.Forecaster, series: DataFrame, samples: int = SAMPLES, seed: int = 0, run_id: str = DEFAULT_RUN
) -> DataFrame:
    """Sample paths of the last horizon of every series, from the values before it only."""
    cfg = model.config
    origins = W.backtest_origins(series, cfg.prediction_length)
    windows = W.cut_windows(series, origins, past=cfg.past_length, future=cfg.prediction_length)
    return M.sample_paths(model, windows, samples, seed).withColumn("run_id", F.lit(run_id))


def _origins_at_end(series: DataFrame) -> DataFrame:
    n = F.size("target")
    return series.where(n >= 1).select("item_id", n.cast("int").alias("origin"))


def fit_forecaster(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Point forecast for the days after each train series ends, for items with a validation row."""
    model = trained_model(spark, tables_dir, run_id)
    cfg = model.config
    train_split = archive(spark, tables_dir, "train")
    has_validation = archive(spark, tables_dir, "validation").select("item_id")
    series = train_split.join(has_validation, "item_id", "left_semi")
    windows = W.cut_windows(series, _origins_at_end(series), past=cfg.past_length, future=cfg.prediction_length)
    paths = M.sample_paths(model, windows, samples=0)
    return paths.select("item_id", "date", F.col("value").alias("forecast"))


def _backtest_windows(spark: SparkSession, tables_dir: str, cfg: M.ForecastConfig, with_future: bool = False):
    series = archive(spark, tables_dir, "test")
    origins = W.backtest_origins(series, cfg.prediction_length)
    return W.cut_windows(
        series, origins, past=cfg.past_length, future=cfg.prediction_length, with_future_values=with_future
    )


def sample_forecasts(
    spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Sample paths of the last horizon of every test series, from its past only."""
    model = trained_model(spark, tables_dir, run_id)
    return M.sample_paths(model, _backtest_windows(spark, tables_dir, model.config), samples, seed)


def forecast_loss(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, by=()) -> DataFrame:
    """Mean negative log-likelihood of the observed held-out targets of the test split."""
    model = trained_model(spark, tables_dir, run_id)
    windows = _backtest_windows(spark, tables_dir, model.config, with_future=True)
    return M.forecast_loss(model, windows, by)


def evaluate_backtest(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = DEFAULT_RUN,
    samples: int = SAMPLES,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Whole evaluation job: forecast each test series' last horizon from its past and score it.

    Sample paths and the per-series scores are written as new runs under the
    output folder, with the mean MASE and sMAPE in the scores' commit record.
    """
    out = out_dir or outputs.default_output(spark, os.path.join("evaluate_backtest", run_id))
    model = trained_model(spark, tables_dir, run_id)
    h = model.config.prediction_length
    paths = M.sample_paths(model, _backtest_windows(spark, tables_dir, model.config), samples, seed)
    paths_path = outputs.write_run(spark, paths, os.path.join(out, "samples"))
    draws = outputs.read_run(spark, paths_path, paths.schema).withColumn("run_id", F.lit(run_id))
    tests = E.test_records(archive(spark, tables_dir, "test"))
    aligned = E.align_forecast(E.forecast_median(draws), tests, h)
    scores = E.backtest_scores(aligned, tests, h).select("item_id", "mase", "smape").persist()
    summary = scores.agg(F.avg("mase").alias("mean_mase"), F.avg("smape").alias("mean_smape")).first()
    scores_path = outputs.write_run(
        spark,
        scores,
        os.path.join(out, "scores"),
        manifest={"mean_mase": summary["mean_mase"], "mean_smape": summary["mean_smape"]},
    )
    return outputs.read_run(spark, scores_path, scores.schema)


def forecast_next_30_days(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = DEFAULT_RUN,
    samples: int = SAMPLES,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """True forecast past the end of each test series: median and band of sample paths per step."""
    out = out_dir or outputs.default_output(spark, os.path.join("forecast_next_30_days", run_id))
    model = trained_model(spark, tables_dir, run_id)
    cfg = model.config
    series = archive(spark, tables_dir, "test")
    observed = F.size(F.filter("target", lambda x: x.isNotNull() & ~F.isnan(x))) > 0
    series = series.where(observed)
    windows = W.cut_windows(series, _origins_at_end(series), past=cfg.past_length, future=cfg.prediction_length)
    paths = M.sample_paths(model, windows, samples, seed).withColumn("run_id", F.lit(run_id))
    stats = E.sample_stats(paths).select(
        "item_id", "step", "date", "median", "mean", "std"
    )
    path = outputs.write_run(spark, stats, out)
    return outputs.read_run(spark, path, stats.schema)
