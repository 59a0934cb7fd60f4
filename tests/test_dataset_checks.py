"""Checks of saved datasets, station moves, CSV layouts and forecast comparisons on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_forecast import SERIES_SCHEMA

from dailyseries.operators import audit as A
from dailyseries.operators import evaluate as E
from dailyseries.operators import grid as G
from dailyseries.operators import impute as I
from dailyseries.sources import station_csv as C

NAN = float("nan")


def test_split_problems(spark):
    """Made-up bad splits: each item but the first has the problems named in its id."""
    start, later = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    full = [float(i) for i in range(10)] + [NAN, None]
    record = lambda split, item, target, start=start, cat=1, place=(1.0, 2.0, NAN): (split, start, target, [cat], list(place), item)
    rows = [record("test", i, full) for i in ("sound", "no train", "start", "length", "values", "static")]
    rows += [record("train", "sound", full[:8]), record("validation", "sound", full[:10], place=(1.0, 2.0, None))]
    rows += [record("validation", "no train", full[:10])]
    rows += [record("train", "start", full[:8], start=later), record("validation", "start", full[:10])]
    rows += [record("train", "length", full[:7]), record("validation", "length", full)]
    rows += [record("train", "values", [0.0, None, *full[2:8]]), record("validation", "values", full[:9] + [NAN])]
    rows += [record("train", "static", full[:8], cat=2), record("validation", "static", full[:10], place=(1.0, 2.0, 3.0))]
    rows += [record("train", "no test", full[:8])]
    found = {tuple(r) for r in A.split_problems(spark.createDataFrame(rows, SERIES_SCHEMA), h=2).collect()}
    assert found == {
        ("no train", "train", "missing"),
        ("start", "train", "start"),
        ("length", "train", "length"),
        ("length", "validation", "length"),
        ("values", "train", "values"),
        ("values", "validation", "values"),
        ("static", "train", "station_index"),
        ("static", "validation", "attributes"),
        ("no test", "validation", "missing"),
        ("no test", "test", "missing"),
    }


def test_station_moves(spark):
    rows = [
        ("A", "2019-12-30", None, 5.0),
        ("A", "2019-12-31", 1.0, NAN),
        ("A", "2021-01-01", None, None),  # nothing known in this year
        ("A", "2022-03-01", 2.0, 5.0),  # moved, against values of 2019
        ("A", "2022-03-02", None, 5.0),
        ("A", "2022-03-03", 1.0, 6.0),  # and back
        ("B", "2020-01-01", 1.0, None),
        ("B", "2020-01-02", 1.0, 7.0),  # the first known elevation is no change
    ]
    days = spark.createDataFrame(rows, "station string, day string, lat double, elev double").withColumn("date", F.to_date("day"))
    found = sorted(tuple(r) for r in G.station_moves(days, attrs=("lat", "elev")).collect())
    assert found == [("A", dt.date(2022, 3, 1), 1.0, 5.0, 2.0, 5.0), ("A", dt.date(2022, 3, 3), 2.0, 5.0, 1.0, 6.0)]


def test_header_layouts(spark):
    lines = [
        ("a", 1, '﻿"STATION","DATE"'),
        ("a", 2, "STATION,DATE,TMAX"),
        ("b", 1, "STATION,DATE"),
        ("c", 1, "DATE,STATION"),
        ("d", 1, ""),
        ("e", 2, "no first line"),
    ]
    table = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    found = {tuple(r.column_names): r.n_files for r in C.header_layouts(table).collect()}
    assert found == {("STATION", "DATE"): 2, ("DATE", "STATION"): 1, (): 2}


def test_probabilistic_score(spark):
    samples = [[1.0, 2.0, 3.0, 10.0], [4.0], [2.0, 2.0, 7.0]]
    rows = spark.createDataFrame([(s, 4.0) for s in samples], "samples array<double>, actual double")
    found = [r[0] for r in rows.select(E.ranked_probability_score(F.col("samples"), F.col("actual"))).collect()]
    pairs = lambda s: sum(abs(x - y) for x in s for y in s) / len(s) ** 2
    assert found == pytest.approx([sum(abs(x - 4) for x in s) / len(s) - pairs(s) / 2 for s in samples])
    assert found[0] == pytest.approx(1.25)


def test_comparison_with_persistence(spark):
    """Two series with two held-out days; the second has no step to score."""
    tests = spark.createDataFrame([("A", [1.0, 3.0, 2.0, NAN, 5.0, 6.0]), ("B", [1.0, 2.0, NAN, NAN])], "item_id string, target array<double>")
    aligned = spark.createDataFrame(
        [("r", "A", 4.0, 5.0), ("r", "A", None, 6.0), ("r", "B", 1.0, None), ("r", "B", 1.0, None)],
        "run_id string, item_id string, forecast double, actual double",
    )
    row = E.against_persistence(aligned, tests, h=2).first()
    naive = (2 + 1) / 2  # |3 - 1| and |2 - 3|
    expected = ("r", 1, 1 / naive, 2 * 1 / 9, 3 / naive, 2 * 3 / 7, 1.0)
    assert row[:2] == expected[:2] and tuple(row)[2:] == pytest.approx(expected[2:])


def test_outliers_are_marked_beyond_the_fences(spark):
    values = [0.0, 1.0, 2.0, 3.0, 4.0, 7.0, 100.0, None]  # quartiles 1.5 and 5.5, fences -4.5 and 11.5
    rows = spark.createDataFrame([("A", v) for v in values], "station string, t double")
    assert [r.t for r in I.mark_outliers(rows, cols=("t",)).where("t_outlier").collect()] == [100.0]
