import datetime as dt

import pytest

from dailyseries.operators import observations as O

RAW_SCHEMA = (
    "station string, date string, latitude double, longitude double, elevation double, name string, "
    "prcp string, tmax string, tmin string, tavg string, source_file string, line_no bigint"
)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_parse_coerces_junk_and_keeps_sentinels(spark):
    texts = ["  100", "n/a", "***", "M", "12d", "NaN", "", "   ", None, "-9999", "9999", "+5", "-3.5", "1e3"]
    rows = [("S", "2020-01-01", 1.0, 2.0, 3.0, "N", None, t, None, None, "f", i) for i, t in enumerate(texts)]
    out = {r["line_no"]: r["tmax"] for r in O.parse_observations(raw(spark, rows)).collect()}
    assert [out[i] for i in range(len(texts))] == [
        100.0, None, None, None, None, None, None, None, None, -9999.0, 9999.0, 5.0, -3.5, None,
    ]


def test_parse_keeps_only_real_iso_days(spark):
    dates = ["2020-02-29", "2019-02-30", "31/12/1999", "", "1999-13-01", "1781-01-01", "2019-2-01", " 2020-01-01"]
    rows = [("S", d, None, None, None, None, "1", "1", "1", "1", "f", i) for i, d in enumerate(dates)]
    kept = sorted(r["line_no"] for r in O.parse_observations(raw(spark, rows)).collect())
    assert kept == [0, 5]
    bad = sorted(r["raw_date"] for r in O.quarantined_dates(raw(spark, rows)).collect())
    assert bad == sorted(d for i, d in enumerate(dates) if i not in (0, 5))


def test_missing_measure_is_added_as_null(spark):
    df = spark.createDataFrame([("S", "2020-01-01", "10")], "station string, date string, tmax string")
    row = O.parse_observations(df).first()
    assert row["prcp"] is None and row["tmin"] is None and row["tavg"] is None and row["tmax"] == 10.0


def test_scale_units_divides_exactly(spark):
    df = spark.createDataFrame([(100.0, 7.0, -35.0, 5.0)], "tmax double, tmin double, tavg double, prcp double")
    row = O.scale_units(df).first()
    assert row["tmax"] == 10.0 and row["tmin"] == 0.7 and row["tavg"] == -3.5 and row["prcp"] == 5.0


def test_temp_range_is_null_when_either_is_missing_and_may_be_negative(spark):
    df = spark.createDataFrame([(10.0, 12.0), (None, 1.0), (3.0, None)], "tmax double, tmin double")
    assert [r["temp_range"] for r in O.add_temp_range(df).collect()] == [-2.0, None, None]


def test_seasons_follow_meteorological_rule(spark):
    months = [12, 1, 2, 3, 6, 9, 11]
    df = spark.createDataFrame([(dt.date(2020, m, 15),) for m in months], "date date")
    out = O.add_calendar(df).orderBy("date").collect()
    by_month = {r["month"]: r["season"] for r in out}
    assert [by_month[m] for m in months] == [1, 1, 1, 2, 3, 4, 4]
    dec = [r for r in out if r["month"] == 12][0]
    assert dec["year"] == 2020 and dec["day_of_year"] == 350


def test_day_of_year_counts_leap_days_before_1900(spark):
    df = spark.createDataFrame([(dt.date(1796, 12, 31),), (dt.date(1800, 12, 31),)], "date date")
    assert [r["day_of_year"] for r in O.add_calendar(df).orderBy("date").collect()] == [366, 365]


def test_min_history_is_a_row_count(spark):
    rows = [("A", f"r{i}") for i in range(364)] + [("B", f"r{i}") for i in range(365)]
    df = spark.createDataFrame(rows, "station string, x string")
    kept = O.filter_min_history(df, 365)
    assert {r["station"] for r in kept.select("station").distinct().collect()} == {"B"}
    assert kept.count() == 365


def test_no_station_kept_is_an_error(spark):
    df = spark.createDataFrame([("A", 1)], "station string, x int")
    with pytest.raises(O.NoStationKept):
        O.filter_min_history(df, 365)


def test_drop_missing_target_removes_whole_rows(spark):
    df = spark.createDataFrame([(None, 5.0), (1.0, None)], "tmax double, prcp double")
    out = O.drop_missing_target(df).collect()
    assert len(out) == 1 and out[0]["tmax"] == 1.0


def test_conform_columns_order(spark):
    df = spark.createDataFrame(
        [("S", dt.date(2020, 1, 1), 1.0, 2.0, 3.0, "N", 0.0, 10.0, 2.0, 6.0, ",,E")],
        "station string, date date, latitude double, longitude double, elevation double, name string, "
        "prcp double, tmax double, tmin double, tavg double, tmax_attributes string",
    )
    out = O.conform_columns(df)
    assert tuple(out.columns) == O.CANONICAL_COLUMNS
    assert out.first()["temp_range"] == 8.0
