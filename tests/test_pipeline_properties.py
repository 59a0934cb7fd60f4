"""Properties of the whole preparation chain on the odd tables (nulls, repeated rows and keys)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import tables
from dailyseries.operators import observations as O
from dailyseries.plans import cleaning, panel, prepare


@pytest.fixture(scope="module")
def odd():
    return tables("odd")


def test_grid_is_dense_and_unique(spark, odd):
    grid = cleaning.resample_daily(spark, odd)
    per = grid.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("date").alias("d"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("span"),
    )
    assert per.where("n != d OR n != span").count() == 0


def test_fills_leave_observed_values_alone(spark, odd):
    grid = cleaning.resample_daily(spark, odd).alias("g")
    filled = cleaning.fill_station_median(spark, odd).alias("f")
    joined = grid.join(filled, ["station", "date"])
    for c in O.MEASURES:
        changed = joined.where(F.col(f"g.{c}").isNotNull() & (F.col(f"g.{c}") != F.col(f"f.{c}")))
        if c == "prcp":
            # Precipitation is floored at zero by the spline step; nothing else may change.
            changed = changed.where(F.col(f"g.{c}") >= 0)
        assert changed.count() == 0, c


def test_clean_panel_has_no_missing_target_and_flags_imputation(spark, odd):
    panel_df = panel.clean_panel(panel.observations(spark, odd))
    assert panel_df.where(F.col("tmax").isNull()).count() == 0
    grid = cleaning.resample_daily(spark, odd)
    observed = grid.where(F.col("tmax").isNotNull()).count()
    assert panel_df.where(~F.col("tmax_imputed")).count() == observed
    assert panel_df.where(F.col("prcp") < 0).count() == 0


def test_splits_nest_and_differ_by_the_horizon(spark, odd):
    splits = prepare.split_series(spark, odd)
    wide = splits.groupBy("station").pivot("split", ["train", "validation", "test"]).agg(F.first("n_days"))
    assert wide.where("validation != train + 30 OR test != validation + 30").count() == 0
    assert splits.where("n_days <= 0").count() == 0


def test_results_do_not_depend_on_partition_count(spark, odd):
    def summary():
        return sorted(tuple(r) for r in cleaning.seasonal_tmax_summary(spark, odd).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = summary()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = summary()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and x[4] == y[4] and x[3] == pytest.approx(y[3], rel=1e-12)


def _rows(spark, days):
    """Made-up station rows: one value per day, a repeated first day with another value."""
    rows = []
    for i, (t, p) in enumerate(days):
        rows.append(("S", dt.date(2020, 1, 1) + dt.timedelta(days=i), "N", 1.0, 2.0, 3.0, p, t, t - 5.0, t - 2.0, "s.csv", i + 2))
    rows.append(("S", dt.date(2020, 1, 1), "N", 1.0, 2.0, 3.0, 9.0, 99.0, 94.0, 97.0, "s.csv", 10_000))
    schema = (
        "station string, date date, name string, latitude double, longitude double, elevation double, "
        "prcp double, tmax double, tmin double, tavg double, source_file string, line_no bigint"
    )
    return spark.createDataFrame(rows, schema)


def test_both_cleaning_modes(spark):
    days = [(10.0 + (i % 7), float(i % 3)) for i in range(400)]
    days[50] = (200.0, 0.0)  # made-up spike
    rows = _rows(spark, days)
    default = panel.clean_panel_from_rows(rows).orderBy("date").collect()
    assert len(default) == 400
    assert default[0]["tmax"] == 10.0  # the first delivery of the repeated day is kept
    assert default[50]["tmax"] == 13.0  # the spike takes the observed median of tmax
    assert default[1]["prcp"] == 1.0
    written = panel.clean_panel_from_rows(rows, as_written=True).collect()
    assert written == []  # a repeated day rejects the station
    single = rows.where("line_no != 10000")
    as_written = panel.clean_panel_from_rows(single, as_written=True).orderBy("date").collect()
    assert as_written[50]["tmax"] == 5.0  # the spike takes the observed median of tmax - tmin
    assert as_written[1]["prcp"] == pytest.approx(1.01)
