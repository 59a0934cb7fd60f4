"""Ingest of raw daily-summary CSV lines: header-bound fields, file report, typed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.operators import observations as O
from dailyseries.sources import station_csv as C
from dailyseries.sources.outputs import default_output, read_run, write_run
from dailyseries.sources.shared import keep_table
from dailyseries.sources.tables import read_table

INGEST_COLUMNS = (
    "source_file", "line_no", "station", "date", "latitude", "longitude", "elevation", "name",
    "prcp", "tmax", "tmin", "tavg", "temp_range", "month", "day", "year", "day_of_year", "season",
)


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of the CSV files, as stored in the ``station_csv_lines`` table."""
    return read_table(spark, tables_dir, "station_csv_lines")


def read_station_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text fields of every loadable CSV line, columns bound by each file's header."""
    loaded, _ = C.read_station_csv(csv_lines(spark, tables_dir))
    return loaded


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines that could not be bound, with file, line and reason."""
    _, quarantine = C.read_station_csv(csv_lines(spark, tables_dir))
    return quarantine


def csv_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV file: layout against the declared columns, and lines loaded or quarantined."""
    lines = csv_lines(spark, tables_dir)
    loaded, _ = C.read_station_csv(lines)
    return C.csv_file_report(lines, loaded)


def csv_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of CSV files per header layout."""
    return C.header_layouts(csv_lines(spark, tables_dir))


def typed_csv_rows(loaded: DataFrame) -> DataFrame:
    """Typed, unit-scaled rows of loaded CSV fields in the canonical order, valid dates only."""
    typed = O.scale_units(O.parse_observations(loaded))
    return O.add_calendar(O.add_temp_range(typed)).select(*INGEST_COLUMNS)


def ingest_station_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest job: raw CSV lines to typed observations, written as a new table run.

    Lines that fail binding and rows with an invalid date are written to a
    quarantine beside the table. A rerun writes a new run with the same rows.
    """
    out = out_dir or default_output(spark, "ingest_station_csv")
    lines = csv_lines(spark, tables_dir)
    # the classified lines are written once, since both outputs come from them
    loaded, bad_lines = C.split_lines(keep_table(C.classify_lines(lines, C.file_headers(lines))))
    bad_dates = O.quarantined_dates(loaded).select(
        "source_file", "line_no", F.col("raw_date").alias("line"), "reason"
    )
    write_run(spark, bad_lines.unionByName(bad_dates), os.path.join(out, "quarantine"))
    typed = typed_csv_rows(loaded)
    path = write_run(spark, typed, os.path.join(out, "observations"))
    return read_run(spark, path, typed.schema)
