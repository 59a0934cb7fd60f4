"""Queries over a saved split dataset of packed series: unpacking, audits, features and windows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dailyseries.operators import audit as A
from dailyseries.operators import features as Fe
from dailyseries.operators import series as S
from dailyseries.operators import windows as W
from dailyseries.sources import dataset as D
from dailyseries.sources.outputs import default_output, read_run, write_run
from dailyseries.sources.tables import table_path


def archive(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """The saved dataset ``series_archive`` of the folder, one record per split and item."""
    return D.read_dataset(spark, table_path(tables_dir, "series_archive"), split)


def read_dataset(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """Stored records of one split or all splits, identical repeats collapsed."""
    return archive(spark, tables_dir, split)


def write_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the archive's records as a new dataset partitioned by split; returns its manifest."""
    out = out_dir or default_output(spark, "write_dataset")
    records = D.read_dataset(spark, table_path(tables_dir, "series_archive"))
    return D.write_dataset(spark, records, out)


def unpack_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split and series in long form: one dated value per position."""
    return S.unpack_series(archive(spark, tables_dir))


def select_model_fields(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """The fields a forecaster reads from the records of one split."""
    return S.select_model_fields(archive(spark, tables_dir, split))


def nan_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series with missing targets: count, length and percentage missing."""
    return A.nan_details(archive(spark, tables_dir))


def nan_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing-value audit of all splits in one run; the per-series detail is written beside it."""
    out = out_dir or default_output(spark, "nan_audit")
    records = archive(spark, tables_dir)
    detail_path = write_run(spark, A.nan_details(records), os.path.join(out, "details"))
    summary = A.nan_summary(records)
    summary_path = write_run(spark, summary, os.path.join(out, "summary"), manifest={"details": detail_path})
    return read_run(spark, summary_path, summary.schema)


def check_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of the archive whose splits are missing or do not nest."""
    return A.split_problems(archive(spark, tables_dir))


def split_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, length and first added day of every split of every series."""
    return A.split_timeline(archive(spark, tables_dir))


def _long(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    return S.unpack_series(archive(spark, tables_dir, split), keep=("item_id",))


def add_observed_mask(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Values with missing targets set to 0 and the observed mask, per series position."""
    return Fe.add_observed_mask(_long(spark, tables_dir, split)).select(
        "item_id", "pos", "date", "value", "observed_mask"
    )


def add_time_features(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Scaled day-of-week, day-of-month and day-of-year features per series position."""
    return Fe.add_time_features(_long(spark, tables_dir, split)).select(
        "item_id", "pos", "date", "day_of_week", "day_of_month", "day_of_year"
    )


def add_age_feature(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """Log-scaled age of each series position."""
    return Fe.add_age_feature(_long(spark, tables_dir, split)).select("item_id", "pos", "age")


def stack_features(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    """The stacked time-feature vector of each series position."""
    df = Fe.add_age_feature(Fe.add_time_features(_long(spark, tables_dir, split)))
    return Fe.stack_features(df).select("item_id", "pos", "date", "time_features")


def add_lags(spark: SparkSession, tables_dir: str, split: str = "train", lags=Fe.DAILY_LAGS) -> DataFrame:
    """Lagged target values of each series position, 0 before the series starts."""
    df = Fe.add_observed_mask(_long(spark, tables_dir, split))
    return Fe.add_lags(df, lags).select("item_id", "pos", "lag_values")


def add_context_scale(spark: SparkSession, tables_dir: str, split: str = "train", context: int = 60) -> DataFrame:
    """Mean absolute observed value over the preceding context of each position."""
    df = Fe.add_observed_mask(_long(spark, tables_dir, split))
    return Fe.add_context_scale(df, context).select("item_id", "pos", "scale")


def backtest_origins(spark: SparkSession, tables_dir: str, split: str = "test", h: int = 30) -> DataFrame:
    """One hold-out origin per series at its last horizon."""
    return W.backtest_origins(archive(spark, tables_dir, split), h)


def future_origins(spark: SparkSession, tables_dir: str, split: str = "test", h: int = 30) -> DataFrame:
    """Steps just past each series' end with their time features."""
    return W.future_origins(archive(spark, tables_dir, split), h)


def sample_train_origins(
    spark: SparkSession,
    tables_dir: str,
    h: int = 30,
    per_series: float = 1.0,
    passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Seeded random training origins of the train split."""
    return W.sample_train_origins(archive(spark, tables_dir, "train"), h, per_series, passes, seed)


def cut_windows(spark: SparkSession, tables_dir: str, split: str = "test", h: int = 30) -> DataFrame:
    """Model input windows at the backtest origins of a split."""
    series = archive(spark, tables_dir, split)
    return W.cut_windows(series, W.backtest_origins(series, h), future=h)


def export_batches(
    spark: SparkSession, tables_dir: str, batch_size: int = 64, out_dir: str | None = None
) -> DataFrame:
    """Backtest windows grouped into batches of 64 and written as one file per batch."""
    out = out_dir or default_output(spark, "export_batches")
    series = archive(spark, tables_dir, "test")
    origins = W.backtest_origins(series)
    numbered = W.export_batches(origins, batch_size)
    windows = W.cut_windows(series, numbered, keep=("batch_id", "slot"))
    path = write_run(spark, windows.repartition("batch_id"), out, partition_by=("batch_id",))
    return read_run(spark, path, windows.schema).select("item_id", "forecast_start", "batch_id", "slot")


def export_training_windows(
    spark: SparkSession,
    tables_dir: str,
    h: int = 30,
    per_series: float = 1.0,
    passes: int = 1,
    seed: int = 0,
    batch_size: int = 256,
    out_dir: str | None = None,
) -> DataFrame:
    """Sample training origins, cut past and future windows, batch them and write them."""
    out = out_dir or default_output(spark, "export_training_windows")
    series = archive(spark, tables_dir, "train")
    origins = W.sample_train_origins(series, h, per_series, passes, seed)
    numbered = W.export_batches(origins, batch_size)
    windows = W.cut_windows(series, numbered, future=h, with_future_values=True, keep=("batch_id",))
    path = write_run(spark, windows.repartition("batch_id"), out, partition_by=("batch_id",))
    return read_run(spark, path, windows.schema)
