"""One probabilistic forecaster fitted across all series, and its sample paths.

The model predicts the next day's value divided by the window's context scale
(the mean absolute observed value of the ``context`` days before the origin)
from the scaled lagged values, the time features, any dynamic covariates and the
station's coordinates, with a linear regression (see ``regression``). Station identity
enters as each station's mean residual, and the residual spread gives the scale of
Student-t noise. Steps whose target is missing carry no weight, and windows whose
context holds no observed value are left out.

Training rows come from windows (one per sampled origin and horizon step),
with every lag read from the window's own arrays, so nothing outside a window
is touched. Sample paths are drawn window by window in ``mapInArrow``: each
step's draw becomes the next steps' lag, and each window has its own random
generator seeded from the seed, its series and its first day, so results do not depend on
partitioning.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.operators.features import DAILY_LAGS, SCALE_FLOOR
from dailyseries.operators.regression import COORD_SCALE, WINDOWS_AT_ONCE, Sums, collect_sums, context_mask, coordinates
from dailyseries.operators.windows import CONTEXT, HORIZON, past_length
from dailyseries.sources.shared import keep_table

# Values that a task reads and draws for sample paths, on average.
VALUES_PER_TASK = 1_000_000


class ForecastConfig:
    """Settings of a forecaster: target, frequency, horizon, context, lags, noise and names of dynamic covariates."""

    def __init__(
        self,
        target_column: str = "TMAX",
        freq: str = "D",
        prediction_length: int = HORIZON,
        context_length: int = CONTEXT,
        lags_sequence=DAILY_LAGS,
        degrees_of_freedom: float = 5.0,
        reg_param: float = 1e-4,
        covariates=(),
    ):
        self.target_column = target_column
        self.freq = freq
        self.prediction_length = int(prediction_length)
        self.context_length = int(context_length)
        self.lags_sequence = tuple(int(x) for x in lags_sequence)
        self.degrees_of_freedom = float(degrees_of_freedom)
        self.reg_param = float(reg_param)
        self.covariates = tuple(covariates)

    @property
    def past_length(self) -> int:
        return past_length(self.context_length, self.lags_sequence)

    def to_dict(self) -> dict:
        return {
            "target_column": self.target_column,
            "freq": self.freq,
            "prediction_length": self.prediction_length,
            "context_length": self.context_length,
            "lags_sequence": list(self.lags_sequence),
            "degrees_of_freedom": self.degrees_of_freedom,
            "reg_param": self.reg_param,
            "covariates": list(self.covariates),
        }

    @classmethod
    def from_dict(cls, d: dict) -> "ForecastConfig":
        return cls(**{k: d[k] for k in cls().to_dict() if k in d})


def context_scale(past_values: Column, past_mask: Column, context: int) -> Column:
    """Mean absolute observed value of the last ``context`` past positions, floored at 1e-10."""
    vals = F.slice(past_values, -context, context)
    mask = F.slice(past_mask, -context, context)
    pairs = F.arrays_zip(vals.alias("v"), mask.alias("m"))
    total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.abs(p["v"]) * p["m"])
    weight = F.aggregate(mask, F.lit(0.0), lambda acc, m: acc + m)
    return F.greatest(total / F.greatest(weight, F.lit(1.0)), F.lit(SCALE_FLOOR))


def step_rows(windows: DataFrame, config: ForecastConfig) -> DataFrame:
    """One row per window and horizon step with the model's features, target and weight.

    Lags read the window's past and, for steps past the origin, its future
    values (the actual values, as in training). ``windows`` comes from
    ``cut_windows`` with future values.
    """
    past = config.past_length
    lags = F.array(*[F.lit(k) for k in config.lags_sequence])
    staged = windows.withColumn(
        "_scale", context_scale(F.col("past_values"), F.col("past_observed_mask"), config.context_length)
    ).withColumn("_full", F.concat("past_values", "future_values"))
    coords = coordinates(F.col("static_real_features"))

    def step(s):
        lag_vals = F.transform(lags, lambda k: F.element_at("_full", past + s - k + 1).cast("double") / F.col("_scale"))
        tf = F.element_at("future_time_features", s + 1)
        feats = F.concat(
            lag_vals,
            F.transform(tf, lambda x: x.cast("double")),
            coords,
        )
        return F.struct(
            s.alias("step"),
            feats.alias("x"),
            (F.element_at("future_values", s + 1).cast("double") / F.col("_scale")).alias("y"),
            F.element_at("future_observed_mask", s + 1).cast("double").alias("w"),
        )

    steps = F.transform(F.sequence(F.lit(0), F.lit(config.prediction_length - 1)), step)
    return (
        staged.where(F.col("_scale") > SCALE_FLOOR)
        .select("item_id", "forecast_start", "_scale", F.explode(steps).alias("r"))
        .select(
            "item_id",
            "forecast_start",
            F.col("r.step").alias("step"),
            F.col("_scale").alias("scale"),
            F.col("r.x").alias("features"),
            F.col("r.y").alias("y"),
            F.col("r.w").alias("w"),
        )
    )


class Forecaster:
    """A fitted forecaster: coefficients, per-station bias, noise scale and settings.

    ``coefficients`` holds the intercept and one number per lag, time feature, covariate and coordinate;
    ``n_windows`` is the number of windows it was fitted on, if known.
    """

    def __init__(
        self, config: ForecastConfig, coefficients: np.ndarray, station_bias: DataFrame, sigma: float, n_windows: int | None = None
    ):
        self.config = config
        self.coefficients = np.asarray(coefficients, dtype=np.float64)
        self.station_bias = station_bias
        self.sigma = float(sigma)
        self.n_windows = n_windows

    def save(self, spark: SparkSession, path: str, extra: dict | None = None) -> None:
        """Save station table and manifest (settings and coefficients) together under ``path``."""
        self.station_bias.write.mode("errorifexists").parquet(os.path.join(path, "stations"))
        fitted = {"sigma": self.sigma, "coefficients": self.coefficients.tolist(), "n_train_windows": self.n_windows}
        manifest = {**self.config.to_dict(), **fitted, **(extra or {})}
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode(
            "errorifexists"
        ).text(os.path.join(path, "manifest"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        manifest = json.loads(spark.read.text(os.path.join(path, "manifest")).first()[0])
        config = ForecastConfig.from_dict(manifest)
        stations = spark.read.parquet(os.path.join(path, "stations"))
        return cls(config, manifest["coefficients"], stations, manifest["sigma"], manifest["n_train_windows"])


def solve_forecaster(sums: Sums, config: ForecastConfig, station_index: DataFrame | None = None) -> Forecaster:
    """The forecaster of one setting, from sums that hold at least its lags."""
    coefficients, bias, sigma = sums.solve(config.lags_sequence, config.reg_param)
    if station_index is not None:
        bias = station_index.join(bias, "item_id", "left").select(
            "item_id", "station_index", F.coalesce("bias", F.lit(0.0)).alias("bias")
        )
    return Forecaster(config, coefficients, keep_table(bias), sigma, sums.n_windows)


def fit_forecaster(windows: DataFrame, config: ForecastConfig, station_index: DataFrame | None = None) -> Forecaster:
    """Fit the regression on the window steps with observed targets, then bias and noise scale."""
    return solve_forecaster(collect_sums(windows, config.lags_sequence, config.context_length), config, station_index)


def _simulator(coef, sigma, df_t, lags, context, past_len, horizon, samples, seed):
    """A function drawing one window's paths (or its noise-free path when ``samples`` is 0)."""
    lags = np.asarray(lags, dtype=int)
    intercept, w = coef[0], coef[1:]
    n_lag = len(lags)
    t_scale = sigma * math.sqrt((df_t - 2.0) / df_t) if df_t > 2 else sigma

    n_time = len(w) - n_lag - len(COORD_SCALE)
    max_lag = int(lags.max())

    def simulate(item, origin, past, mask, tf, coords, bias):
        past = np.asarray(past, dtype=float)
        mask = np.asarray(mask, dtype=float)
        ctx, cm = past[-context:], mask[-context:]
        scale = max(float(np.sum(np.abs(ctx) * cm) / max(1.0, float(cm.sum()))), SCALE_FLOOR)
        n_paths = samples if samples > 0 else 1
        rng = np.random.default_rng([int(seed), zlib.crc32(f"{item} {origin}".encode("utf-8"))])
        # One row per path: the last ``max_lag`` past values, then the steps drawn so far.
        buf = np.empty((n_paths, max_lag + horizon))
        buf[:, :max_lag] = past[past_len - max_lag:]
        fixed = intercept + float(np.dot(w[n_lag + n_time:], coords)) + bias
        tf_part = np.asarray(tf, dtype=float) @ w[n_lag:n_lag + n_time]
        w_lag = w[:n_lag] / scale
        for s in range(horizon):
            mu = fixed + buf[:, max_lag + s - lags] @ w_lag + tf_part[s]
            if samples > 0:
                mu = mu + rng.standard_t(df_t, size=n_paths) * t_scale
            buf[:, max_lag + s] = mu * scale
        return buf[:, max_lag:]

    return simulate


def sample_paths(
    model: Forecaster,
    windows: DataFrame,
    samples: int = 100,
    seed: int = 0,
    at_once: int = WINDOWS_AT_ONCE,
) -> DataFrame:
    """Sample paths ``(item_id, sample_id, step, date, value)`` from each window.

    With ``samples=0`` the single noise-free path is returned as sample 0. A task holds the paths of
    ``at_once`` windows at a time. Windows are counted and dealt out first: their paths are many times
    larger, and what sorts or gathers the paths next would else hold more of them the more series there are.
    """
    cfg = model.config
    coef = model.coefficients
    sigma = model.sigma
    one = _simulator(
        coef,
        sigma,
        cfg.degrees_of_freedom,
        cfg.lags_sequence,
        cfg.context_length,
        cfg.past_length,
        cfg.prediction_length,
        samples,
        seed,
    )
    coords = coordinates(F.col("static_real_features"))
    staged = windows.join(model.station_bias.select("item_id", "bias"), "item_id", "left").select(
        "item_id",
        "forecast_start",
        F.col("past_values"),
        context_mask(cfg.context_length),
        F.col("future_time_features"),
        coords.alias("coords"),
        F.coalesce("bias", F.lit(0.0)).alias("bias"),
    )
    horizon = cfg.prediction_length
    tasks = 1 + windows.count() * (cfg.past_length + samples * horizon) // VALUES_PER_TASK
    staged = staged.repartition(tasks, "item_id", "forecast_start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                blocks = []
                for r in part.to_pandas().itertuples(index=False):
                    tf = np.asarray([np.asarray(v, dtype=float) for v in r.future_time_features])
                    blocks.append(one(r.item_id, r.forecast_start, r.past_values, r.past_observed_mask, tf, np.asarray(r.coords, dtype=float), r.bias))
                n_paths = blocks[0].shape[0]
                window = pa.array(np.repeat(np.arange(len(blocks)), n_paths * horizon))
                columns = {
                    "item_id": part.column("item_id").take(window),
                    "sample_id": np.tile(np.repeat(np.arange(n_paths, dtype=np.int32), horizon), len(blocks)),
                    "step": np.tile(np.arange(horizon, dtype=np.int32), n_paths * len(blocks)),
                    "forecast_start": part.column("forecast_start").take(window),
                    "value": np.concatenate([b.reshape(-1) for b in blocks]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "item_id string, sample_id int, step int, forecast_start date, value double"
    return staged.mapInArrow(run, schema).select(
        "item_id",
        "sample_id",
        "step",
        F.date_add("forecast_start", F.col("step")).alias("date"),
        "value",
    )


def forecast_loss(model: Forecaster, windows: DataFrame, by=()) -> DataFrame:
    """Mean negative log-likelihood of the observed targets of the windows, overall or per group.

    The likelihood is the model's Student-t at each step, with the window's
    actual earlier values as lags; the log-gamma terms are one constant.
    """
    cfg = model.config
    nu = cfg.degrees_of_freedom
    t_scale = model.sigma * math.sqrt((nu - 2.0) / nu) if nu > 2 else model.sigma
    const = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(nu * math.pi) - math.log(t_scale)
    rows = step_rows(windows, cfg).where(F.col("w") > 0)
    pred = rows.join(model.station_bias.select("item_id", "bias"), "item_id", "left")
    weights = F.array(*[F.lit(float(c)) for c in model.coefficients[1:]])
    products = F.zip_with("features", weights, lambda x, c: x * c)
    prediction = F.aggregate(products, F.lit(float(model.coefficients[0])), lambda total, x: total + x)
    z = (F.col("y") - prediction - F.coalesce("bias", F.lit(0.0))) / t_scale
    nll = -(F.lit(const) - (nu + 1) / 2 * F.log1p(z * z / nu)) + F.log(F.col("scale"))
    scored = pred.withColumn("_nll", nll)
    keys = list(by)
    agg = [F.avg("_nll").alias("nll"), F.count(F.lit(1)).alias("n_targets")]
    return scored.groupBy(*keys).agg(*agg) if keys else scored.agg(*agg)
