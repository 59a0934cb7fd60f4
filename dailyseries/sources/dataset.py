"""Saved split datasets: packed series partitioned by split, plus a manifest.

A dataset folder written here holds committed runs (see ``outputs``); each
run stores the records partitioned by ``split`` and the manifest (target
column, frequency, horizon) in its commit record. A plain Parquet file or
folder of packed series reads as a dataset too, with the default manifest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.operators.series import SPLITS, distinct_records
from dailyseries.sources import outputs

DEFAULT_MANIFEST = {"target_column": "TMAX", "freq": "D", "prediction_length": 30}
RECORD_COLUMNS = ("split", "start", "target", "feat_static_cat", "feat_static_real", "item_id")
# Kept where a dataset has them: dynamic covariates, and which target values were filled in.
OPTIONAL_COLUMNS = ("feat_dynamic_real", "target_imputed")


def _record_columns(records: DataFrame) -> list[str]:
    return [*RECORD_COLUMNS, *(c for c in OPTIONAL_COLUMNS if c in records.columns)]


def _records_path(spark: SparkSession, path: str) -> str:
    run_id = outputs.latest_run(spark, path)
    if run_id is not None:
        return outputs.run_path(path, run_id)
    if outputs.path_exists(spark, outputs.run_path(path, "*")):
        raise FileNotFoundError(f"no run of the dataset under {path} was completed")
    return path


def read_manifest(spark: SparkSession, path: str) -> dict:
    """Target column, frequency and horizon of a saved dataset; defaults when it has none."""
    run_id = outputs.latest_run(spark, path)
    manifest = dict(DEFAULT_MANIFEST)
    if run_id is None:
        return manifest
    rec = spark.read.json(os.path.join(path, "commits", run_id)).first().asDict()
    for k in manifest:
        if rec.get(k) is not None:
            manifest[k] = type(manifest[k])(rec[k])
    return manifest


def read_dataset(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Records of one split, or of all splits when ``split`` is None, repeats collapsed.

    The split filter reaches the scan: a partitioned dataset reads only the
    chosen folder. An unknown split name is an error.
    """
    if split is not None and split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")
    records = spark.read.parquet(_records_path(spark, path))
    if split is None:
        return distinct_records(records).select(*_record_columns(records))
    # within one split the id alone is the key, so later steps by id need no further shuffle
    records = records.where(F.col("split") == split).dropDuplicates(["item_id"])
    return records.select(*_record_columns(records))


def write_dataset(
    spark: SparkSession,
    series: DataFrame,
    path: str,
    target_column: str = "TMAX",
    freq: str = "D",
    prediction_length: int = 30,
) -> DataFrame:
    """Write packed series as a new run partitioned by split; returns the one-row manifest.

    Identical repeated records are written once. The run becomes visible to
    readers only when complete, replacing the earlier output as a whole.
    """
    records = distinct_records(series).select(*_record_columns(series))
    manifest = {"target_column": target_column, "freq": freq, "prediction_length": int(prediction_length)}
    written = outputs.write_run(spark, records, path, partition_by=("split",), manifest=manifest)
    # Counts come from the written run: only the split folders and item ids are read.
    counts = {
        r["split"]: r["n"]
        for r in outputs.read_run(spark, written, records.schema)
        .groupBy("split")
        .agg(F.count_distinct("item_id").alias("n"))
        .collect()
    }
    row = dict(manifest)
    row.update({f"n_{s}": int(counts.get(s, 0)) for s in SPLITS})
    return spark.createDataFrame(
        [row],
        "target_column string, freq string, prediction_length int, "
        "n_train bigint, n_validation bigint, n_test bigint",
    )
