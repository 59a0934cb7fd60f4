"""Forecast origins and model input windows, cut from packed series.

A window is cut from one packed record with ``slice`` and higher-order
functions: the record (one row per series) is joined to its few origins on
``item_id``, and each window reads only its own positions. Nothing is
exploded per day, and no frame spans a whole series.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailyseries.functions.calendar import time_features
from dailyseries.operators.features import DAILY_LAGS
from dailyseries.operators.series import dense_index

CONTEXT = 60
HORIZON = 30
N_TIME_FEATURES = 4


def past_length(context: int = CONTEXT, lags=DAILY_LAGS) -> int:
    """Positions a window reads before its origin: the context plus the largest lag."""
    return int(context) + int(max(lags))


def _clean(x: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x).cast("float")


def _mask(x: Column) -> Column:
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(F.lit(1.0)).cast("float")


def _features_at(start: Column, positions: Column, covariates: Column | None = None) -> Column:
    """Time features at each position, then the covariates' values there; zeros before the series starts."""
    zero = F.lit(0.0).cast("float")
    zeros = F.array(*[zero] * N_TIME_FEATURES)

    def at(p: Column) -> Column:
        features = F.when(p < 0, zeros).otherwise(time_features(F.date_add(start, p), p))
        if covariates is None:
            return features
        known = F.transform(covariates, lambda c: F.when(p < 0, zero).otherwise(_clean(F.get(c, F.greatest(p, F.lit(0))))))
        return F.concat(features, known)

    return F.transform(positions, at)


def backtest_origins(series: DataFrame, h: int = HORIZON) -> DataFrame:
    """One origin per series at ``n - h``; series shorter than ``h`` get none."""
    n = F.size("target")
    return series.where(n >= h).select(
        "item_id",
        (n - h).cast("int").alias("origin"),
        F.date_add(F.to_date("start"), (n - h).cast("int")).alias("forecast_start"),
    )


def _draw_origins(p: float, seed: int):
    """Per series: Binomial(k, p) origins, distinct and uniform among its ``k`` candidates."""

    def draw(batches):
        for pdf in batches:
            items, origins = [], []
            for item, k in zip(pdf["item_id"].to_numpy(), pdf["_k"].to_numpy()):
                rng = np.random.default_rng([int(seed), zlib.crc32(str(item).encode("utf-8"))])
                c = int(rng.binomial(int(k), p))
                if c:
                    chosen = np.sort(rng.choice(int(k), size=c, replace=False))
                    items.append(np.repeat(item, c))
                    origins.append(chosen.astype(np.int32))
            if items:
                yield pd.DataFrame({"item_id": np.concatenate(items), "origin": np.concatenate(origins)})

    return draw


def sample_train_origins(
    series: DataFrame,
    h: int = HORIZON,
    per_series: float = 1.0,
    passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Seeded random origins, about ``per_series * passes`` per series, longer series more often.

    A series of length ``n`` has candidates ``0 .. n - h``. Each is kept with
    probability ``per_series * passes / m`` (at most 1), ``m`` being the mean
    candidate count. Instead of a draw per candidate, each series draws how
    many it keeps (binomial) and then that many distinct candidates, which has
    the same distribution and costs work in proportion to the origins kept,
    not to the length of the series. The generator is seeded by the seed and
    the series id, so the same seed gives the same origins whatever the
    partitioning.
    """
    n = F.size("target")
    candidates = series.where(n >= h).select("item_id", F.to_date("start").alias("_start"), (n - h + 1).alias("_k"))
    candidates = candidates.persist()
    mean_k = candidates.agg(F.avg("_k")).first()[0]
    if not mean_k:
        return series.sparkSession.createDataFrame([], "item_id string, origin int, forecast_start date")
    p = min(1.0, float(per_series) * int(passes) / float(mean_k))
    drawn = candidates.select("item_id", "_k").mapInPandas(_draw_origins(p, seed), "item_id string, origin int")
    return drawn.join(candidates.select("item_id", "_start"), "item_id").select(
        "item_id", "origin", F.date_add("_start", F.col("origin")).alias("forecast_start")
    )


def cut_windows(
    series: DataFrame,
    origins: DataFrame,
    past: int = past_length(),
    future: int = HORIZON,
    with_future_values: bool = False,
    keep=(),
) -> DataFrame:
    """Model input windows at the given origins, with the columns of ``origins`` named in ``keep``.

    Past positions ``origin - past .. origin - 1``: an existing position gives
    its value (0 if missing), mask, pad flag 0 and time features; a position
    before the series start gives 0, 0, pad 1 and zero features. Future time
    features cover ``origin .. origin + future - 1``. With
    ``with_future_values`` the future values and mask are added.

    A series may carry dynamic covariates in ``feat_dynamic_real``: one array per covariate with its value at each
    position, known beyond the end of the target. Their values follow the time features of each day.
    """
    covariates = F.col("feat_dynamic_real") if "feat_dynamic_real" in series.columns else None
    rec = origins.select("item_id", "origin", *keep).join(series, "item_id")
    i = F.col("origin")
    pad = F.greatest(F.lit(past) - i, F.lit(0))
    n_real = F.lit(past) - pad
    real = F.slice("target", i - n_real + 1, n_real)
    start = F.to_date("start")
    out = [
        "item_id",
        F.date_add(start, i).alias("forecast_start"),
        F.col("feat_static_cat").cast("array<bigint>").alias("static_categorical_features"),
        F.col("feat_static_real").cast("array<float>").alias("static_real_features"),
        F.concat(F.array_repeat(F.lit(0.0).cast("float"), pad), F.transform(real, _clean)).alias("past_values"),
        F.concat(F.array_repeat(F.lit(0.0).cast("float"), pad), F.transform(real, _mask)).alias(
            "past_observed_mask"
        ),
        F.concat(
            F.array_repeat(F.lit(1.0).cast("float"), pad), F.array_repeat(F.lit(0.0).cast("float"), n_real)
        ).alias("past_is_pad"),
        _features_at(start, F.sequence(i - past, i - 1), covariates).alias("past_time_features"),
        _features_at(start, F.sequence(i, i + future - 1), covariates).alias("future_time_features"),
    ]
    if with_future_values:
        ahead = F.slice("target", i + 1, F.lit(future))
        out += [
            F.transform(ahead, _clean).alias("future_values"),
            F.transform(ahead, _mask).alias("future_observed_mask"),
        ]
    return rec.select(*out, *keep)


def future_origins(series: DataFrame, h: int = HORIZON) -> DataFrame:
    """Steps just past each series' end, with time features extended ``h`` days ahead."""
    n = F.size("target")
    return (
        series.where(n >= 1)
        .select("item_id", F.to_date("start").alias("_start"), n.alias("_n"), F.explode(F.sequence(F.lit(0), F.lit(h - 1))).alias("step"))
        .select(
            "item_id",
            F.col("step").cast("int").alias("step"),
            (F.col("_n") + F.col("step")).cast("int").alias("pos"),
            F.date_add("_start", F.col("_n") + F.col("step")).alias("date"),
        )
        .withColumn("time_features", time_features(F.col("date"), F.col("pos")))
    )


def export_batches(
    windows: DataFrame,
    batch_size: int = 64,
    batches_per_epoch: int | None = None,
    seed: int | None = None,
    keys=("item_id", "forecast_start"),
) -> DataFrame:
    """Number windows densely and group them into batches of ``batch_size``; the last holds the rest.

    Without ``seed`` windows are numbered in key order; with it, in the order
    of a seeded hash of the keys, which shuffles them the same way on every
    run. With ``batches_per_epoch`` an ``epoch`` column numbers consecutive
    groups of that many batches; no window is dropped.
    """
    keyed = windows.select(*keys)
    order = list(keys)
    if seed is not None:
        keyed = keyed.withColumn("_shuffle", F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys]))
        order = ["_shuffle", *keys]
    index = dense_index(keyed, order, out="_index")
    out = windows.join(index.select(*keys, "_index"), list(keys)).withColumns(
        {
            "batch_id": F.floor(F.col("_index") / batch_size).cast("bigint"),
            "slot": F.pmod(F.col("_index"), F.lit(batch_size)).cast("int"),
        }
    )
    if batches_per_epoch:
        out = out.withColumn("epoch", F.floor(F.col("batch_id") / int(batches_per_epoch)).cast("bigint"))
    return out.drop("_index")
