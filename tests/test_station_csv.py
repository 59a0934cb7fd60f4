import os

import pytest

from dailyseries.operators import observations as O
from dailyseries.plans.ingest import typed_csv_rows
from dailyseries.sources import station_csv as C

# Two made-up station files with different layouts, quoted commas, padding and junk.
FILE_A = [
    '"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","PRCP","TMAX","TMAX_ATTRIBUTES","TMIN"',
    '"A","2020-01-01","50.4","30.5","166.0","NORTH, XX","    5","  100",",,E","  -20"',
    '"A","2020-01-03","50.4","30.5","166.0","NORTH, XX",,"n/a",",,E","  -35"',
]
FILE_B = [
    '﻿"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","TMAX","PRCP","WESD"',
    '"B","1881-01-01","46.4","30.7",,"SOUTH, XX","  200","    7",1',
    '"STATION","DATE","LATITUDE","LONGITUDE","ELEVATION","NAME","TMAX","PRCP","WESD"',
    '"B","1881-01-02","46.4","30.7",,"SAY ""HI"", XX","  210","    8",1',
    '"B","1881-01-03","46.4","30.7",,"BROKEN, XX',
    '"B","1881-01-04","46.4"',
    "",
    '"B","31/12/1999","46.4","30.7",,"SOUTH, XX","  200","    7",1',
]


def lines_frame(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_columns_bind_by_each_files_header(spark):
    loaded, quarantine = C.read_station_csv(lines_frame(spark))
    typed = {(r["source_file"], r["line_no"]): r for r in O.scale_units(O.parse_observations(loaded)).collect()}
    assert (typed[("a.csv", 2)]["prcp"], typed[("a.csv", 2)]["tmax"], typed[("a.csv", 2)]["tmin"]) == (5, 10, -2)
    assert (typed[("a.csv", 3)]["prcp"], typed[("a.csv", 3)]["tmax"], typed[("a.csv", 3)]["tmin"]) == (None, None, -3.5)
    assert (typed[("b.csv", 2)]["prcp"], typed[("b.csv", 2)]["tmax"], typed[("b.csv", 2)]["tmin"]) == (7, 20, None)
    assert typed[("b.csv", 2)]["elevation"] is None
    assert typed[("b.csv", 4)]["name"] == 'SAY "HI", XX'
    raw = {(r["source_file"], r["line_no"]): r for r in loaded.collect()}
    assert raw[("a.csv", 2)]["tmax"] == "  100" and raw[("a.csv", 2)]["tmax_attributes"] == ",,E"
    reasons = {(r["source_file"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert reasons == {
        ("b.csv", 3): "header_repeat",
        ("b.csv", 5): "malformed_quotes",
        ("b.csv", 6): "field_count",
        ("b.csv", 7): "blank",
    }


def test_file_report(spark):
    lines = lines_frame(spark)
    loaded, _ = C.read_station_csv(lines)
    report = {r["file_path"]: r for r in C.csv_file_report(lines, loaded).collect()}
    assert (report["a.csv"]["n_lines"], report["a.csv"]["n_loaded"], report["a.csv"]["n_quarantined"]) == (3, 2, 0)
    assert report["a.csv"]["missing_columns"] == [
        "PRCP_ATTRIBUTES", "TMIN_ATTRIBUTES", "TAVG", "TAVG_ATTRIBUTES", "SNWD", "SNWD_ATTRIBUTES",
    ]
    assert report["a.csv"]["extra_columns"] == []
    assert report["b.csv"]["extra_columns"] == ["WESD"]
    assert (report["b.csv"]["n_lines"], report["b.csv"]["n_loaded"], report["b.csv"]["n_quarantined"]) == (8, 3, 4)


def test_ingest_drops_invalid_dates_and_keeps_canonical_order(spark):
    loaded, _ = C.read_station_csv(lines_frame(spark))
    typed = typed_csv_rows(loaded)
    assert typed.columns[:2] == ["source_file", "line_no"]
    assert {r["line_no"] for r in typed.where("source_file = 'b.csv'").collect()} == {2, 4}


def test_reading_files_from_disk_numbers_lines(spark, scratch_dir):
    for name, content in (("a.csv", FILE_A), ("b.csv", FILE_B)):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(content) + "\n")
    lines = C.read_csv_lines(spark, os.path.join(scratch_dir, "*.csv"))
    counts = {os.path.basename(r["file_path"]): r["count"] for r in lines.groupBy("file_path").count().collect()}
    assert counts == {"a.csv": len(FILE_A), "b.csv": len(FILE_B)}
    first = lines.where("line_no = 2 AND file_path LIKE '%a.csv'").first()
    assert first["line"] == FILE_A[1]


@pytest.mark.parametrize("line,n", [('a,"b,c",d', 3), (",,", 3), (",a", 2), ('"x""y"', 1), ("", 1)])
def test_field_split(spark, line, n):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(C._fields(df["line"]).alias("f")).first()["f"]
    assert len(got) == n
