import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailyseries.operators import audit as A
from dailyseries.operators import features as Fe
from dailyseries.operators import series as S
from dailyseries.operators import windows as W

SERIES_SCHEMA = (
    "split string, start timestamp_ntz, target array<float>, feat_static_cat array<bigint>, "
    "feat_static_real array<float>, item_id string"
)


def packed(spark, rows):
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def rec(split, item, target, start=dt.datetime(2020, 1, 1)):
    return (split, start, target, [0], [50.0, 30.0, float("nan")], item)


def test_split_lengths_nest(spark):
    spans = spark.createDataFrame(
        [("S", dt.date(2020, 1, 1), dt.date(2020, 12, 30)), ("T", dt.date(2020, 1, 1), dt.date(2020, 2, 29))],
        "station string, first_date date, last_date date",
    )
    out = {(r["station"], r["split"]): r["n_days"] for r in S.split_spans(spans, 30).collect()}
    assert out == {("S", "train"): 305, ("S", "validation"): 335, ("S", "test"): 365}


def test_dense_index_is_code_point_order_without_gaps(spark):
    names = ["b", "B", "a", "Z", "é", "a"] + [f"k{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(n,) for n in names], "station string").repartition(5)
    out = {r["station"]: r["station_index"] for r in S.dense_index(df, "station").collect()}
    assert sorted(out, key=lambda s: out[s]) == sorted(set(names))
    assert sorted(out.values()) == list(range(len(set(names))))


def test_pack_then_unpack_round_trips(spark):
    days = [("S", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i), 50.0, 30.0, None) for i in range(70)]
    panel = spark.createDataFrame(
        days, "station string, date date, tmax double, latitude double, longitude double, elevation double"
    )
    splits = S.split_spans(
        spark.createDataFrame([("S", dt.date(2020, 1, 1), dt.date(2020, 3, 10))], "station string, first_date date, last_date date"),
        h=30,
    )
    index = spark.createDataFrame([("S", 0)], "station string, station_index bigint")
    series = S.pack_series(panel, splits, index).orderBy("split").collect()
    by = {r["split"]: r for r in series}
    assert len(by["test"]["target"]) == 70 and len(by["validation"]["target"]) == 40 and len(by["train"]["target"]) == 10
    assert by["test"]["feat_static_real"][2] is None and by["test"]["feat_static_cat"] == [0]
    long = S.unpack_series(S.pack_series(panel, splits, index)).where("split = 'test'").orderBy("pos").collect()
    assert [(r["date"], r["value"]) for r in long] == [(d[1], d[2]) for d in days]


def test_unpack_maps_nan_and_null_to_null(spark):
    df = packed(spark, [rec("test", "A", [1.0, float("nan"), None, 4.0]), rec("test", "E", [])])
    out = S.unpack_series(df).orderBy("pos").collect()
    assert [r["value"] for r in out] == [1.0, None, None, 4.0]
    assert out[3]["date"] == dt.date(2020, 1, 4)


def test_nan_details_and_summary(spark):
    df = packed(spark, [rec("test", "A", [1.0, float("nan"), None, 4.0]), rec("test", "B", [1.0]), rec("train", "A", [1.0])])
    details = A.nan_details(df).collect()
    assert [(r["item_id"], r["nan_count"], r["total_length"], r["nan_pct"]) for r in details] == [("A", 2, 4, 50.0)]
    summary = {r["split"]: (r["total_series"], r["series_with_nans"], r["total_nans"]) for r in A.nan_summary(df).collect()}
    assert summary == {"test": (2, 1, 2), "train": (1, 0, 0)}


def test_split_timeline_added_days(spark):
    df = packed(spark, [rec("train", "A", [1.0] * 3), rec("validation", "A", [1.0] * 5), rec("test", "A", [1.0] * 7), rec("test", "B", [])])
    out = {(r["item_id"], r["split"]): r for r in A.split_timeline(df).collect()}
    assert out[("A", "validation")]["added_from"] == dt.date(2020, 1, 4)
    assert out[("A", "test")]["added_from"] == dt.date(2020, 1, 6)
    assert out[("A", "test")]["end_date"] == dt.date(2020, 1, 7)
    assert out[("B", "test")]["end_date"] is None and out[("B", "test")]["added_from"] is None


def test_select_model_fields_rejects_nested_targets(spark):
    df = spark.createDataFrame([("A", [[1.0]])], "item_id string, target array<array<double>>")
    with pytest.raises(TypeError):
        S.select_model_fields(df)


def long_frame(spark, values, start=dt.date(2020, 1, 1), item="A"):
    rows = [(item, i, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "item_id string, pos int, date date, value double")


def test_observed_mask(spark):
    out = Fe.add_observed_mask(long_frame(spark, [4.0, None])).orderBy("pos").collect()
    assert [(r["value"], r["observed_mask"]) for r in out] == [(4.0, 1.0), (0.0, 0.0)]


def test_time_and_age_features(spark):
    df = long_frame(spark, [1.0] * 9, start=dt.date(2020, 12, 23))
    out = Fe.add_age_feature(Fe.add_time_features(df)).orderBy("pos").collect()
    last = out[8]
    assert last["date"] == dt.date(2020, 12, 31)
    assert (last["day_of_week"], last["day_of_month"], last["day_of_year"]) == pytest.approx((0.0, 0.5, 0.5))
    assert out[0]["age"] == pytest.approx(0.301030, abs=1e-6) and last["age"] == pytest.approx(1.0)


def test_lags_match_brute_force(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(0, 1, 50)
    lags = (1, 3, 7, 40, 60)
    out = Fe.add_lags(long_frame(spark, [float(x) for x in v]), lags).orderBy("pos").collect()
    for r in out:
        want = [v[r["pos"] - k] if r["pos"] - k >= 0 else 0.0 for k in lags]
        assert r["lag_values"] == pytest.approx(want)


def test_context_scale_matches_brute_force(spark):
    vals = [3.0, None, -5.0, 0.0, None, 2.0, 8.0]
    df = Fe.add_observed_mask(long_frame(spark, vals))
    out = Fe.add_context_scale(df, context=3).orderBy("pos").collect()
    for r in out:
        p = r["pos"]
        ctx = [vals[j] for j in range(max(0, p - 3), p) if vals[j] is not None]
        want = max(sum(abs(x) for x in ctx) / max(1, len(ctx)), 1e-10)
        assert r["scale"] == pytest.approx(want)


def test_backtest_origin_and_window_padding(spark):
    df = packed(spark, [rec("test", "A", [1.0, 2.0, 3.0, 4.0, 5.0]), rec("test", "B", [1.0])])
    origins = W.backtest_origins(df, h=2)
    assert [(r["item_id"], r["origin"]) for r in origins.collect()] == [("A", 3)]
    win = W.cut_windows(df, origins, past=4, future=2, with_future_values=True).first()
    assert win["past_values"] == [0.0, 1.0, 2.0, 3.0]
    assert win["past_is_pad"] == [1.0, 0.0, 0.0, 0.0]
    assert win["past_observed_mask"] == [0.0, 1.0, 1.0, 1.0]
    assert win["future_values"] == [4.0, 5.0]
    assert win["past_time_features"][0] == [0.0, 0.0, 0.0, 0.0]
    assert win["forecast_start"] == dt.date(2020, 1, 4)
    assert len(win["future_time_features"]) == 2


def test_future_origins_extend_time_features(spark):
    df = packed(spark, [rec("test", "A", [1.0] * 9)])
    out = W.future_origins(df, h=3).orderBy("step").collect()
    assert [r["pos"] for r in out] == [9, 10, 11]
    assert out[0]["date"] == dt.date(2020, 1, 10)
    assert out[0]["time_features"][3] == pytest.approx(math.log10(11))


def test_sampled_origins_are_seeded_and_partition_free(spark):
    rows = [rec("train", f"I{i}", [1.0] * (40 + 17 * i)) for i in range(30)]
    df = packed(spark, rows)
    a = sorted(W.sample_train_origins(df, h=30, passes=3, seed=4).collect())
    b = sorted(W.sample_train_origins(df.repartition(9), h=30, passes=3, seed=4).collect())
    c = sorted(W.sample_train_origins(df, h=30, passes=3, seed=5).collect())
    assert a == b and a != c
    candidates = sum(40 + 17 * i - 30 + 1 for i in range(30))
    expected = 3 * 30
    sd = math.sqrt(expected * (1 - expected / candidates))
    assert abs(len(a) - expected) < 5 * sd


def test_export_batches_are_full_except_the_last(spark):
    origins = spark.createDataFrame([(f"I{i:03d}", dt.date(2020, 1, 1)) for i in range(150)], "item_id string, forecast_start date")
    out = W.export_batches(origins.repartition(4), batch_size=64).collect()
    sizes = {}
    for r in out:
        sizes.setdefault(r["batch_id"], set()).add(r["slot"])
    assert sorted(sizes) == [0, 1, 2]
    assert [len(sizes[b]) for b in (0, 1, 2)] == [64, 64, 22]


def test_seeded_batches_shuffle_and_number_epochs(spark):
    origins = spark.createDataFrame([(f"I{i:03d}", dt.date(2020, 1, 1)) for i in range(300)], "item_id string, forecast_start date")
    a = W.export_batches(origins, batch_size=64, batches_per_epoch=2, seed=1)
    b = W.export_batches(origins.repartition(3), batch_size=64, batches_per_epoch=2, seed=1)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert sorted({r["epoch"] for r in rows}) == [0, 1, 2]
    first_batch = sorted(r["item_id"] for r in rows if r["batch_id"] == 0)
    assert first_batch != [f"I{i:03d}" for i in range(64)]


def test_the_number_of_packing_tasks_grows_with_the_days(spark, monkeypatch, capsys):
    monkeypatch.setattr(S, "PACKED_PER_TASK", 60)
    days = spark.sql("SELECT station, date_add(DATE'2020-01-01', CAST(id AS INT)) AS date, CAST(id AS DOUBLE) AS tmax FROM range(40), VALUES ('A'), ('B'), ('C') t(station)")
    panel = days.selectExpr("*", "1.0 AS latitude", "2.0 AS longitude", "3.0 AS elevation")
    splits = S.split_spans(panel.groupBy("station").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")), h=5)
    packed = S.pack_series(panel, splits, S.dense_index(splits, "station"))
    packed.explain()
    # 30, 35 and 40 days of each station
    assert f", {1 + 3 * 105 // 60}), REPARTITION_BY_NUM" in capsys.readouterr().out
    want = [(s, [float(i) for i in range(n)]) for s in "ABC" for n in (30, 35, 40)]
    assert sorted((r["item_id"], r["target"]) for r in packed.collect()) == want


def test_a_large_panel_is_dealt_out_to_packing_tasks_without_a_sort(spark, monkeypatch, capsys):
    monkeypatch.setattr(S, "PACKED_PER_TASK", 1)
    panel = spark.sql("SELECT 'A' AS station, date_add(DATE'2020-01-01', CAST(id AS INT)) AS date, 1.5 AS tmax, 1.0 AS latitude, 2.0 AS longitude, 3.0 AS elevation FROM range(90)")
    splits = S.split_spans(panel.groupBy("station").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")), h=5)
    packed = S.pack_series(panel, splits, S.dense_index(splits, "station"))
    packed.explain()
    # 80, 85 and 90 days would make 256 tasks
    assert f", {S.UNSORTED_TASKS}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(len(r["target"]) for r in packed.collect()) == [80, 85, 90]
