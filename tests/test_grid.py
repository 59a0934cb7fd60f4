import datetime as dt

from pyspark.sql import functions as F

from dailyseries.operators import grid as G
from dailyseries.plans import panel as P

DAY_SCHEMA = "station string, date date, tmax double, source_file string, line_no bigint"


def test_dedupe_keeps_first_in_source_order(spark):
    rows = [
        ("S", dt.date(2020, 1, 1), 20.0, "b.csv", 1),
        ("S", dt.date(2020, 1, 1), 10.0, "a.csv", 9),
        ("S", dt.date(2020, 1, 2), 5.0, "a.csv", 10),
        ("s", dt.date(2020, 1, 1), 7.0, "a.csv", 1),
    ]
    out = G.dedupe_days(spark.createDataFrame(rows, DAY_SCHEMA)).orderBy("station", "date").collect()
    assert [(r["station"], r["tmax"], r["line_no"]) for r in out] == [("S", 10.0, 9), ("S", 5.0, 10), ("s", 7.0, 1)]


def test_dedupe_reject_removes_stations_with_a_repeated_day(spark):
    rows = [
        ("A", dt.date(2020, 1, 1), 10.0, "a.csv", 1),
        ("A", dt.date(2020, 1, 1), 20.0, "a.csv", 2),
        ("B", dt.date(2020, 1, 1), 1.0, "b.csv", 1),
    ]
    out = G.dedupe_days(spark.createDataFrame(rows, DAY_SCHEMA), on_duplicate="reject").collect()
    assert [r["station"] for r in out] == ["B"]


def test_dedupe_does_not_depend_on_row_order_or_partitions(spark):
    rows = [("S", dt.date(2020, 1, 1 + i % 5), float(i), f"f{i % 3}.csv", i) for i in range(60)]
    df = spark.createDataFrame(rows, DAY_SCHEMA)
    a = sorted(G.dedupe_days(df).collect())
    b = sorted(G.dedupe_days(df.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b and len(a) == 5


def test_dedupe_by_tasks_keeps_the_same_rows_and_deals_rows_out_before_it_sorts(spark):
    # one day with far more copies than there are tasks, and nine with a few
    rows = [("S", dt.date(2020, 1, 1 + (i % 10 if i % 7 == 0 else 0)), float(i), f"f{i % 3}.csv", i) for i in range(400)]
    df = spark.createDataFrame(rows, DAY_SCHEMA).coalesce(1)
    for rule in ("first", "reject"):
        dealt = G.dedupe_days(df, on_duplicate=rule, copies_col="copies", tasks=3)
        assert sorted(dealt.collect()) == sorted(G.dedupe_days(df, on_duplicate=rule, copies_col="copies").collect())
    plan = G.dedupe_days(df, tasks=3)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.rpartition("Exchange ")[2]


def test_attrs_come_from_the_earliest_row_even_if_null(spark):
    rows = [
        ("S", dt.date(2020, 1, 2), "LATER", 2.0, 100.0),
        ("S", dt.date(2020, 1, 1), "FIRST ", 1.0, None),
    ]
    df = spark.createDataFrame(rows, "station string, date date, name string, latitude double, elevation double")
    out = G.attach_station_attrs(df, attrs=("name", "latitude", "elevation")).collect()
    assert {(r["name"], r["latitude"], r["elevation"]) for r in out} == {("FIRST ", 1.0, None)}


def test_resample_fills_every_day_once_and_flags_added_days(spark):
    rows = [("S", dt.date(2020, 1, 1), 1.0), ("S", dt.date(2020, 1, 4), 4.0), ("T", dt.date(2021, 3, 1), 9.0)]
    df = spark.createDataFrame(rows, "station string, date date, tmax double")
    out = G.resample_daily(df, measures=("tmax",)).orderBy("station", "date").collect()
    assert [(r["station"], r["date"].day, r["tmax"], r["observed"]) for r in out] == [
        ("S", 1, 1.0, True),
        ("S", 2, None, False),
        ("S", 3, None, False),
        ("S", 4, 4.0, True),
        ("T", 1, 9.0, True),
    ]


def test_resample_spans_empty_months(spark):
    rows = [("S", dt.date(2019, 12, 31), 1.0), ("S", dt.date(2020, 3, 1), 2.0)]
    df = spark.createDataFrame(rows, "station string, date date, tmax double")
    out = G.resample_daily(df, measures=("tmax",))
    assert out.count() == 62
    assert out.select("date").distinct().count() == 62


def test_the_number_of_tasks_grows_with_the_days(spark, monkeypatch):
    monkeypatch.setattr(G, "DAYS_PER_TASK", 25)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=3 * i) for i in range(14)]
    # every third day of three stations: grids of 40 days
    rows = [(s, d, "f.csv", i, 5.0 * (i % 4), 10.0 + i, None, None, s, 1.0, 2.0, 3.0) for s in "ABC" for i, d in enumerate(days)]
    names = "source_file string, line_no int, prcp double, tmax double, tmin double, tavg double, name string, latitude double, longitude double, elevation double"
    frame = spark.createDataFrame(rows, f"station string, date date, {names}")
    for rule in ("first", "reject"):
        grid = P.grid_from_rows(frame, min_rows=10, on_duplicate=rule, with_attrs=True)
        assert grid.rdd.getNumPartitions() == 1 + 3 * 40 // 25
    panel = P.fill_chain(grid)
    assert panel.rdd.getNumPartitions() == 5 and panel.where("tmax IS NOT NULL").count() == 120
