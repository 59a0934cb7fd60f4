import datetime as dt
import os

import pytest

from dailyseries.plans import backtest
from dailyseries.sources import dataset as D
from dailyseries.sources import outputs

SCHEMA = (
    "split string, start timestamp_ntz, target array<float>, feat_static_cat array<bigint>, "
    "feat_static_real array<float>, item_id string"
)


def records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def norm(rows):
    """Rows or tuples in record order, compared as text so NaN equals NaN."""
    return sorted((r[0], r[5], str(list(r[2])), str(list(r[4]))) for r in rows)


def test_dataset_round_trip_collapses_repeats_and_keeps_nan(spark, scratch_dir):
    rows = [
        ("train", dt.datetime(2020, 1, 1), [1.0, float("nan")], [0], [1.0, 2.0, float("nan")], "A"),
        ("test", dt.datetime(2020, 1, 1), [1.0, float("nan"), None, 3.0], [0], [1.0, 2.0, float("nan")], "A"),
        ("test", dt.datetime(2020, 1, 1), [1.0, float("nan"), None, 3.0], [0], [1.0, 2.0, float("nan")], "A"),
    ]
    path = os.path.join(scratch_dir, "ds")
    manifest = D.write_dataset(spark, records(spark, rows), path).first()
    assert (manifest["n_train"], manifest["n_validation"], manifest["n_test"]) == (1, 0, 1)
    back = D.read_dataset(spark, path).collect()
    assert norm(back) == norm(rows[:2])
    assert D.read_manifest(spark, path) == {"target_column": "TMAX", "freq": "D", "prediction_length": 30}
    assert [r["item_id"] for r in D.read_dataset(spark, path, "train").collect()] == ["A"]
    with pytest.raises(ValueError):
        D.read_dataset(spark, path, "holdout")


def test_a_rerun_replaces_the_output_as_a_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ds")
    first = [("test", dt.datetime(2020, 1, 1), [1.0], [0], [1.0, 2.0, 3.0], "A")]
    second = [("test", dt.datetime(2021, 1, 1), [2.0], [0], [1.0, 2.0, 3.0], "B")]
    D.write_dataset(spark, records(spark, first), path)
    D.write_dataset(spark, records(spark, second), path)
    assert [r["item_id"] for r in D.read_dataset(spark, path).collect()] == ["B"]


def test_uncommitted_runs_are_never_read(spark, scratch_dir):
    base = os.path.join(scratch_dir, "out")
    done = outputs.write_run(spark, spark.range(3), base)
    # A run whose data is written but whose commit record is missing, as after a stop.
    spark.range(10).write.parquet(outputs.run_path(base, "99999999T000000000000-stopped"))
    assert outputs.latest_run(spark, base) == os.path.basename(done)
    assert outputs.read_latest(spark, base).count() == 3


def test_empty_runs_read_back_with_their_schema(spark, scratch_dir):
    df = spark.range(0).selectExpr("id", "CAST(id AS STRING) AS s")
    path = outputs.write_run(spark, df, os.path.join(scratch_dir, "empty"), partition_by=("s",))
    back = outputs.read_run(spark, path, df.schema)
    assert back.count() == 0 and set(back.columns) == {"id", "s"}


def test_an_unfinished_run_is_not_a_dataset(spark, scratch_dir):
    row = [("test", dt.datetime(2020, 1, 1), [1.0], [0], [0.0, 0.0, 0.0], "a")]
    df = spark.createDataFrame(row, SCHEMA)
    df.write.parquet(outputs.run_path(scratch_dir, "stopped"))
    with pytest.raises(FileNotFoundError):
        D.read_dataset(spark, scratch_dir)


def test_differing_test_records_stop_the_alignment(spark, scratch_dir):
    rows = [("test", dt.datetime(2020, 1, 1), [float(v)] * 40, [0], [0.0, 0.0, 0.0], "a") for v in (1, 2)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch_dir, "series_archive.parquet"))
    draw = [("r", "a", 0, 0, dt.date(2020, 1, 11), 1.0)]
    spark.createDataFrame(draw, "run_id string, item_id string, sample_id int, step int, date date, value double").write.parquet(os.path.join(scratch_dir, "forecast_draws.parquet"))
    with pytest.raises(Exception, match="two differing test records"):
        backtest.align_forecast(spark, scratch_dir).collect()
