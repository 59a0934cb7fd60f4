import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_forecast import SERIES_SCHEMA, ar_series

from dailyseries.operators import windows as W
from dailyseries.plans import archive, training

RUN = "short"


def write_tables(spark, folder, seed=0):
    """A folder with made-up train and test series and the settings of one model run."""
    rows = ar_series(n_items=6, n=400, seed=seed)
    rows = [(split, r[1], r[2], [r[3][0] + 10], *r[4:]) for r in rows for split in ("train", "test")]
    spark.createDataFrame(rows, SERIES_SCHEMA).write.parquet(os.path.join(folder, "series_archive.parquet"))
    spark.createDataFrame(
        [(RUN, "TMAX", "D", 5, 20, [1, 2, 7])],
        "run_id string, target_column string, freq string, prediction_length int, context_length int, lags_sequence array<int>",
    ).write.parquet(os.path.join(folder, "model_runs.parquet"))
    return folder


@pytest.fixture()
def folder(spark, scratch_dir):
    return write_tables(spark, scratch_dir)


def saved_models(spark):
    return len(glob.glob(os.path.join(training.models_path(spark, RUN), "commits", "*")))


def test_saved_model_is_reused_until_the_series_change(spark, folder, tmp_path):
    before = saved_models(spark)
    first = training.trained_model(spark, folder, RUN)
    again = training.trained_model(spark, folder, RUN)
    assert saved_models(spark) == before + 1
    assert np.array_equal(first.coefficients, again.coefficients) and first.n_windows == again.n_windows
    other = training.trained_model(spark, write_tables(spark, str(tmp_path / "other"), seed=5), RUN)
    assert saved_models(spark) == before + 2 and not np.array_equal(first.coefficients, other.coefficients)
    assert np.array_equal(training.trained_model(spark, folder, RUN).coefficients, first.coefficients)


def test_model_keeps_station_index_and_counts_used_windows(spark, folder):
    model = training.trained_model(spark, folder, RUN)
    index = {r["item_id"]: r["station_index"] for r in model.station_bias.collect()}
    assert index == {f"I{k:02d}": k + 10 for k in range(6)}
    origins = W.sample_train_origins(archive.archive(spark, folder, "train"), 5, passes=training.TRAIN_PASSES)
    assert model.n_windows == origins.where(F.col("origin") > 0).count()  # without a past there is no scale


def test_each_batch_is_one_file(spark, folder, tmp_path):
    out = str(tmp_path / "batches")
    rows = archive.export_batches(spark, folder, batch_size=4, out_dir=out).collect()
    files = glob.glob(os.path.join(out, "runs", "*", "batch_id=*", "*.parquet"))
    assert len(rows) == 6 and sorted(f.split("batch_id=")[1][0] for f in files) == ["0", "1"]
