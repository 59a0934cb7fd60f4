"""Backtest jobs that train their own forecasters: from raw records, over a year, over settings, with covariates."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.functions.calendar import season
from dailyseries.operators import evaluate as E
from dailyseries.operators import forecast as M
from dailyseries.operators import regression as R
from dailyseries.operators import windows as W
from dailyseries.plans import training as T
from dailyseries.plans.archive import archive
from dailyseries.plans.prepare import HORIZON, packed_target
from dailyseries.sources import dataset as D
from dailyseries.sources import outputs
from dailyseries.sources.shared import keep_table
from dailyseries.sources.tables import read_table

YEAR_ORIGINS = 12


def _trained(spark: SparkSession, series: DataFrame, cfg: M.ForecastConfig, base: str, name: str, seed: int = 0) -> M.Forecaster:
    """A forecaster fitted on the series, saved and loaded back."""
    model = M.fit_forecaster(T.training_windows(series, cfg, seed=seed), cfg, T.station_index(series))
    return M.Forecaster.load(spark, T.save_model(spark, model, base, name, seed)[0])


def backtest_from_raw(
    spark: SparkSession, tables_dir: str, h: int = HORIZON, samples: int = T.SAMPLES, seed: int = 0, out_dir: str | None = None
) -> DataFrame:
    """Raw records to forecast scores in one job, with and without the days that cleaning filled in.

    The output folder holds the dataset (whose records mark filled days), the station index, the model
    and the scores, whose commit record has the mean scores over all stations.
    """
    out = out_dir or outputs.default_output(spark, "backtest_from_raw")
    packed, index = packed_target(spark, tables_dir, h, imputed="tmax_imputed")
    dataset = os.path.join(out, "dataset")
    D.write_dataset(spark, packed, dataset, prediction_length=h)
    outputs.write_run(spark, index, os.path.join(out, "station_index"))

    manifest = D.read_manifest(spark, dataset)
    cfg = M.ForecastConfig(manifest["target_column"], manifest["freq"], manifest["prediction_length"])
    model = _trained(spark, D.read_dataset(spark, dataset, "train"), cfg, os.path.join(out, "model"), "from-raw", seed)
    tests = D.read_dataset(spark, dataset, "test")
    medians = keep_table(E.forecast_median(T.hold_out_draws(model, tests, samples, seed)))

    n = F.size("target")
    days = tests.select(
        "item_id", F.date_add(F.to_date("start"), n - h).alias("first"), F.posexplode(F.slice("target_imputed", n - h + 1, h)).alias("step", "filled")
    ).select("item_id", "step", "first", "filled")
    # Kept between the joins: every sort of a stage holds memory of its own until the stage ends.
    aligned = keep_table(E.align_forecast(medians, tests, h).join(days, ["item_id", "step"]))
    # the same steps are scored twice: all of them, and those with an observed value
    both = aligned.withColumn("run_id", F.lit("all")).unionByName(aligned.where(~F.col("filled")).withColumn("run_id", F.lit("observed")))
    scores = keep_table(E.backtest_scores(both, tests, h))
    value = lambda c, run: F.max(F.when(F.col("run_id") == run, F.col(c)))
    by_station = scores.groupBy("item_id").agg(
        F.coalesce(value("n_steps", "observed"), F.lit(0)).alias("n_observed"),
        *[value(c, run).alias(c + suffix) for run, suffix in (("all", ""), ("observed", "_observed")) for c in ("mase", "smape")],
    )
    forecasts = aligned.groupBy("item_id").agg(
        F.min("first").alias("forecast_start"),
        F.transform(F.array_sort(F.collect_list(F.struct("step", "forecast"))), lambda s: s["forecast"]).alias("forecast"),
    )
    result = keep_table(
        forecasts.join(by_station, "item_id").select(
            F.col("item_id").alias("station"), "forecast_start", "forecast", "n_observed", "mase", "smape", "mase_observed", "smape_observed"
        )
    )
    means = result.agg(*[F.avg(c).alias(f"mean_{c}") for c in ("mase", "smape", "mase_observed", "smape_observed")]).first()
    path = outputs.write_run(spark, result, os.path.join(out, "scores"), manifest=means.asDict())
    return outputs.read_run(spark, path, result.schema)


def seasonal_backtest(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = T.DEFAULT_RUN,
    samples: int = T.SAMPLES,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast the last year of every series from twelve successive origins, and score it by season.

    Series need a context before that year. The forecaster is trained on all series without their last year.
    """
    out = out_dir or outputs.default_output(spark, os.path.join("seasonal_backtest", run_id))
    cfg = T.run_config(spark, tables_dir, run_id)
    h = cfg.prediction_length
    year = YEAR_ORIGINS * h
    series = archive(spark, tables_dir, "test")
    n = F.size("target")
    earlier = series.withColumn("target", F.slice("target", 1, F.greatest(n - year, F.lit(0))))
    model = _trained(spark, earlier, cfg, os.path.join(out, "model"), run_id, seed)

    long_enough = series.where(n >= year + W.CONTEXT)
    origins = long_enough.select("item_id", F.explode(F.sequence(n - year, n - h, F.lit(h))).alias("origin"))
    windows = W.cut_windows(long_enough, origins, past=cfg.past_length, future=h)
    # each origin is a run of its own
    draws = M.sample_paths(model, windows, samples, seed).withColumn("run_id", F.date_sub("date", F.col("step")).cast("string"))
    medians = E.forecast_median(draws)
    path = outputs.write_run(spark, medians.withColumnRenamed("run_id", "forecast_start"), os.path.join(out, "medians"))
    written = spark.read.parquet(path).withColumnRenamed("forecast_start", "run_id")
    aligned = E.align_forecast(written, long_enough, year)
    by_season = aligned.withColumn("run_id", season(F.month("date")))
    return E.backtest_scores(by_season, long_enough, year).select(
        "item_id",
        F.col("run_id").cast("int").alias("season"),
        F.col("n_steps").alias("n_days"),
        "mase",
        "smape",
    )


def select_forecaster(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Train a forecaster for each row of ``model_runs``, score all on the validation split and save the best.

    Settings with the same context and horizon share their training windows: one pass sums the terms of all
    their lags, and each is solved from those sums. Only the train and validation splits are read.
    """
    out = out_dir or outputs.default_output(spark, "select_forecaster")
    runs = sorted(read_table(spark, tables_dir, "model_runs").collect(), key=lambda r: r["run_id"])
    settings = {r["run_id"]: T.config_of(r) for r in runs}
    paths_of = {r["run_id"]: r["num_samples"] for r in runs}
    train, validation = archive(spark, tables_dir, "train"), archive(spark, tables_dir, "validation")
    index = T.station_index(train)

    alike: dict[tuple[int, int], list[str]] = {}
    for name, cfg in settings.items():
        alike.setdefault((cfg.context_length, cfg.prediction_length), []).append(name)
    models, scores = {}, None
    for (context, h), names in alike.items():
        lags = sorted({k for name in names for k in settings[name].lags_sequence})
        widest = M.ForecastConfig(prediction_length=h, context_length=context, lags_sequence=lags)
        sums = R.collect_sums(T.training_windows(train, widest, seed=seed), lags, context)
        draws = None
        for name in names:
            models[name] = M.solve_forecaster(sums, settings[name], index)
            found = T.hold_out_draws(models[name], validation, paths_of[name], seed, name)
            draws = found if draws is None else draws.unionByName(found)
        scored = E.backtest_scores(E.align_forecast(E.forecast_median(draws), validation, h), validation, h)
        scores = scored if scores is None else scores.unionByName(scored)

    scored = keep_table(scores.where(F.col("mase").isNotNull()))
    everywhere = scored.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(runs)).select("item_id")
    # decimals add up to the same sum in any order, so equal settings get equal means
    mean = lambda c: F.sum(F.col(c).cast("decimal(38,15)")).cast("double") / F.count(c)
    common = scored.join(everywhere, "item_id", "left_semi").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_items"), mean("mase").alias("mean_mase"), mean("smape").alias("mean_smape")
    )
    found = {r["run_id"]: r for r in common.collect()}
    # means are compared to nine digits: the last ones depend on the order of adding
    means = {name: float(f"{found[name]['mean_mase']:.9g}") if name in found else math.inf for name in settings}
    best = min(settings, key=lambda name: (means[name], name), default=None)
    if best is not None:
        T.save_model(spark, models[best], os.path.join(out, "model"), best, seed)
    rows = [
        (name, *((found[name][c] for c in ("n_items", "mean_mase", "mean_smape")) if name in found else (0, None, None)), name == best)
        for name in settings
    ]
    return spark.createDataFrame(rows, "run_id string, n_items bigint, mean_mase double, mean_smape double, chosen boolean")


def day_length(latitude, day_of_year):
    """Hours between sunrise and sunset; 12 where the latitude is missing."""
    tilt = -math.radians(23.44) * F.cos(2 * math.pi * (day_of_year + 10) / 365)
    x = -F.tan(F.radians(latitude)) * F.tan(tilt)
    hours = 24 / math.pi * F.acos(F.greatest(F.least(x, F.lit(1.0)), F.lit(-1.0)))
    return F.when(latitude.isNull() | F.isnan(latitude), F.lit(12.0)).otherwise(hours)


def with_day_length(series: DataFrame, h: int) -> DataFrame:
    """Series with the day length as their dynamic covariate, known ``h`` days past the end."""
    latitude = F.get("feat_static_real", F.lit(0)).cast("double")
    positions = F.sequence(F.lit(0), F.size("target") + h - 1)
    hours = F.transform(positions, lambda p: day_length(latitude, F.dayofyear(F.date_add(F.to_date("start"), p))))
    return series.withColumn("feat_dynamic_real", F.array(hours))


def backtest_with_covariates(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = T.DEFAULT_RUN,
    samples: int = T.SAMPLES,
    seed: int = 0,
    out_dir: str | None = None,
    add_covariates=with_day_length,
    names=("day_length",),
) -> DataFrame:
    """Scores of a forecaster with a covariate known into the future, next to one without it.

    ``add_covariates(series, h)`` adds ``feat_dynamic_real``; the series are saved with it as a dataset, from which both
    forecasters are trained and tested.
    """
    out = out_dir or outputs.default_output(spark, os.path.join("backtest_with_covariates", run_id))
    plain = T.run_config(spark, tables_dir, run_id)
    h = plain.prediction_length
    dataset = os.path.join(out, "dataset")
    D.write_dataset(spark, add_covariates(archive(spark, tables_dir), h), dataset, plain.target_column, plain.freq, h)
    informed = M.ForecastConfig.from_dict({**plain.to_dict(), "covariates": names})
    train, tests = (D.read_dataset(spark, dataset, split) for split in ("train", "test"))

    draws = None
    for name, cfg, drop in (("informed", informed, ()), ("plain", plain, ("feat_dynamic_real",))):
        model = _trained(spark, train.drop(*drop), cfg, os.path.join(out, name), run_id, seed)
        found = T.hold_out_draws(model, tests.drop(*drop), samples, seed, name)
        draws = found if draws is None else draws.unionByName(found)
    scores = E.backtest_scores(E.align_forecast(E.forecast_median(draws), tests, h), tests, h)
    value = lambda c, run: F.max(F.when(F.col("run_id") == run, F.col(c)))
    pairs = scores.groupBy("item_id").agg(
        *[value(c, run).alias(prefix + c) for run, prefix in (("informed", ""), ("plain", "plain_")) for c in ("mase", "smape")]
    )
    n = F.size("target")
    ahead = W.backtest_origins(tests, h).select("item_id", "forecast_start").join(
        tests.select("item_id", F.slice(F.get("feat_dynamic_real", F.lit(0)), n - h + 1, h).cast("array<double>").alias("future_covariate")),
        "item_id",
    )
    return ahead.join(pairs, "item_id", "left").select(
        "item_id", "forecast_start", "future_covariate", "mase", "smape", "plain_mase", "plain_smape"
    )
