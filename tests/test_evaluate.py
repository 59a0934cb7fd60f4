import datetime as dt

import pytest

from dailyseries.operators import evaluate as E

DRAW_SCHEMA = "run_id string, item_id string, sample_id int, step int, date date, value double"


def test_median_band_from_samples_with_repeats_and_nan(spark):
    rows = [("r", "A", i, 0, dt.date(2020, 1, 1), v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])]
    rows += [rows[0], ("r", "A", 9, 0, dt.date(2020, 1, 1), float("nan"))]
    s = E.sample_stats(spark.createDataFrame(rows, DRAW_SCHEMA)).first()
    assert s["n_samples"] == 4 and s["median"] == 2.5 and s["mean"] == 4.0
    assert s["std"] == pytest.approx(3.535534, abs=1e-6)
    band = E.forecast_band(spark.createDataFrame(rows, DRAW_SCHEMA)).first()
    assert band["lower"] == pytest.approx(4 - 3.535534, abs=1e-6)


def test_all_missing_samples_give_nulls(spark):
    rows = [("r", "A", 0, 0, dt.date(2020, 1, 1), float("nan"))]
    s = E.sample_stats(spark.createDataFrame(rows, DRAW_SCHEMA)).first()
    assert s["median"] is None and s["mean"] is None and s["std"] is None


def held_out_frame(spark, target, start=dt.datetime(2020, 1, 1)):
    return spark.createDataFrame([("A", start, target)], "item_id string, start timestamp_ntz, target array<float>")


def test_mase_and_smape_example(spark):
    tests = held_out_frame(spark, [1.0, 3.0, 2.0, 6.0, 5.0, 7.0])
    medians = spark.createDataFrame(
        [("r", "A", 0, dt.date(2020, 1, 5), 6.0), ("r", "A", 1, dt.date(2020, 1, 6), 6.0), ("r", "A", 2, dt.date(2020, 1, 2), 1.0)],
        "run_id string, item_id string, step int, date date, median double",
    )
    aligned = E.align_forecast(medians, tests, h=2)
    assert aligned.count() == 2
    score = E.backtest_scores(aligned, tests, h=2).first()
    assert score["mase"] == pytest.approx(0.428571, abs=1e-6)
    assert score["smape"] == pytest.approx(0.167832, abs=1e-6)
    assert score["n_steps"] == 2
    assert E.mase(aligned, tests, h=2).first()["mase"] == pytest.approx(0.428571, abs=1e-6)


def test_smape_of_zero_forecast_and_actual(spark):
    aligned = spark.createDataFrame([("r", "A", 0.0, 0.0)], "run_id string, item_id string, forecast double, actual double")
    assert E.smape(aligned).first()["smape"] == 0.0


def test_differing_test_records_are_an_error(spark):
    df = spark.createDataFrame(
        [("test", dt.datetime(2020, 1, 1), [1.0], [0], [1.0], "A"), ("test", dt.datetime(2020, 1, 1), [2.0], [0], [1.0], "A")],
        "split string, start timestamp_ntz, target array<float>, feat_static_cat array<bigint>, feat_static_real array<float>, item_id string",
    )
    with pytest.raises(Exception, match="differing"):
        E.test_records(df).collect()


def test_no_history_pair_gives_null_mase(spark):
    day = dt.date(2020, 1, 2)
    aligned = spark.createDataFrame([("r", "a", 0, day, 1.0, 2.0)], "run_id string, item_id string, step int, date date, forecast double, actual double")
    tests = spark.createDataFrame([("a", dt.datetime(2020, 1, 1), [1.0, 2.0])], "item_id string, start timestamp_ntz, target array<float>")
    assert E.mase(aligned, tests, h=1).first()["mase"] is None
    scores = E.backtest_scores(aligned, tests, h=1)
    assert scores.first()["mase"] is None and E.backtest_summary(scores).first()["mean_mase"] is None
