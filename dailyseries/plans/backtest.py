"""Backtest queries over saved sample paths (``forecast_draws``) and the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailyseries.operators import evaluate as E
from dailyseries.sources.tables import read_table

HORIZON = 30


def draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_draws")


def tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One test record per item; two differing test records of an item stop the query."""
    return E.test_records(read_table(spark, tables_dir, "series_archive"))


def forecast_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median over sample paths per run, series and step."""
    return E.forecast_median(draws(spark, tables_dir))


def forecast_band(spark: SparkSession, tables_dir: str, k: float = 1.0) -> DataFrame:
    """Mean plus and minus k population standard deviations per run, series and step."""
    return E.forecast_band(draws(spark, tables_dir), k)


def approx_forecast_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-step median from quantile sketches."""
    return E.approx_forecast_median(draws(spark, tables_dir))


def align_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point forecasts paired with the actual values of the held-out days."""
    return E.align_forecast(forecast_median(spark, tables_dir), tests(spark, tables_dir), HORIZON)


def mase(spark: SparkSession, tables_dir: str, periodicity: int = 1) -> DataFrame:
    """Mean absolute scaled error per run and series."""
    t = tests(spark, tables_dir)
    aligned = E.align_forecast(forecast_median(spark, tables_dir), t, HORIZON)
    return E.mase(aligned, t, HORIZON, periodicity)


def smape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric mean absolute percentage error per run and series."""
    return E.smape(align_forecast(spark, tables_dir))


def backtest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MASE, sMAPE and steps scored per run and series."""
    t = tests(spark, tables_dir)
    aligned = E.align_forecast(forecast_median(spark, tables_dir), t, HORIZON)
    return E.backtest_scores(aligned, t, HORIZON)


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean MASE and sMAPE per run."""
    return E.backtest_summary(backtest_scores(spark, tables_dir))


def forecast_accuracy_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error, bias, band coverage and probabilistic score of each run by horizon step."""
    return E.accuracy_by_step(draws(spark, tables_dir), tests(spark, tables_dir), HORIZON)


def forecast_vs_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scores of each run next to those of a persistence forecast on the same steps."""
    t = tests(spark, tables_dir)
    return E.against_persistence(E.align_forecast(forecast_median(spark, tables_dir), t, HORIZON), t, HORIZON)


def forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 60 actual days of every scored series with median and band on forecast days."""
    t = tests(spark, tables_dir)
    stats = E.sample_stats(draws(spark, tables_dir))
    aligned = E.align_forecast(stats, t, HORIZON)
    keys = aligned.select("run_id", "item_id").distinct()
    return E.forecast_report(keys, stats, t, HORIZON)
