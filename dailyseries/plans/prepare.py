"""The preparation job: raw daily records to a cleaned, split and packed dataset.

``prepare_dataset`` reads both raw sources (field-split observations and raw
CSV lines), cleans every kept station into the daily panel, writes the panel
(which also cuts the lineage of the long cleaning plan), then derives the
split lengths, the station index and the packed series from the written
panel and saves them as a dataset with its manifest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.operators import observations as O
from dailyseries.operators import series as S
from dailyseries.plans import panel as P
from dailyseries.plans.ingest import csv_lines
from dailyseries.sources import dataset as D
from dailyseries.sources import station_csv as C
from dailyseries.sources.outputs import default_output, read_run, write_run
from dailyseries.sources.shared import keep_table

HORIZON = 30


def clean_stations(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_written: bool = False
) -> DataFrame:
    """The whole cleaning job on the observations table, written as a new table run."""
    name = "clean_stations_as_written" if as_written else "clean_stations"
    out = out_dir or default_output(spark, name)
    P.require_kept_station(P.observations(spark, tables_dir))
    panel = P.clean_panel(P.observations(spark, tables_dir), as_written=as_written)
    path = write_run(spark, panel.sortWithinPartitions("station", "date"), out)
    return read_run(spark, path, panel.schema)


def clean_stations_as_written(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job as an earlier version of the rules ran it: repeated days reject a station,
    outliers take the temperature-range median, precipitation rises by 0.01."""
    return clean_stations(spark, tables_dir, out_dir, as_written=True)


def station_spans(rows: DataFrame, target: str = P.TARGET, min_rows: int = P.MIN_ROWS) -> DataFrame:
    """First and last grid day of every kept station, from typed rows without building the grid."""
    kept = O.filter_min_history(O.drop_missing_target(rows, target), min_rows, require_any=False)
    return kept.groupBy("station").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def split_series(spark: SparkSession, tables_dir: str, h: int = HORIZON) -> DataFrame:
    """Nested train, validation and test spans of every kept station."""
    spans = station_spans(P.scaled_rows(P.observations(spark, tables_dir)))
    return S.split_spans(spans, h)


def index_stations(spark: SparkSession, tables_dir: str, h: int = HORIZON) -> DataFrame:
    """Dense 0-based index of the stations that enter the dataset, in code-point order."""
    return S.dense_index(split_series(spark, tables_dir, h), "station")


def packed_target(
    spark: SparkSession, tables_dir: str, h: int = HORIZON, target: str = P.TARGET, imputed: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Packed series of one measure of the observations table, and the station index.

    The clean panel of that measure is written once, so the raw table is read once; spans, index and
    series come from the written rows.
    """
    rows = P.scaled_rows(P.observations(spark, tables_dir))
    panel = keep_table(P.clean_panel_from_rows(rows, target=target, measures=(target,)))
    spans = panel.groupBy("station").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    splits = keep_table(S.split_spans(spans, h))
    index = S.dense_index(splits, "station")
    return S.pack_series(panel, splits, index, target=target, imputed=imputed), index


def pack_series(spark: SparkSession, tables_dir: str, h: int = HORIZON, target: str = P.TARGET) -> DataFrame:
    """One packed record per split and kept station of the observations table."""
    return packed_target(spark, tables_dir, h, target)[0]


def all_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, scaled rows of both raw sources: field-split observations and CSV lines."""
    from_table = P.scaled_rows(P.observations(spark, tables_dir))
    loaded, _ = C.read_station_csv(csv_lines(spark, tables_dir))
    from_csv = P.scaled_rows(loaded)
    keep = ["source_file", "line_no", "station", "date", *O.STATION_ATTRS, *O.MEASURES]
    return from_table.select(*keep).unionByName(from_csv.select(*keep))


def prepare_dataset(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    h: int = HORIZON,
    target: str = P.TARGET,
) -> DataFrame:
    """Whole preparation job; returns the manifest of the dataset it wrote.

    Output folders: ``panel`` (the clean daily panel), ``station_index`` and
    ``dataset`` (packed series partitioned by split, with the manifest of
    target, frequency and horizon). Each is a new committed run, so a rerun
    replaces the earlier output as a whole.
    """
    P.require_kept_station(P.observations(spark, tables_dir))
    out = out_dir or default_output(spark, "prepare_dataset")
    rows = all_raw_rows(spark, tables_dir)
    clean = P.clean_panel_from_rows(rows, target=target)
    panel_path = write_run(spark, clean, os.path.join(out, "panel"))
    panel = read_run(spark, panel_path, clean.schema)
    spans = panel.groupBy("station").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    splits = S.split_spans(spans, h).persist()
    index = S.dense_index(splits, "station")
    index_path = write_run(spark, index, os.path.join(out, "station_index"))
    index = read_run(spark, index_path, index.schema)
    packed = S.pack_series(panel, splits, index, target=target)
    return D.write_dataset(
        spark, packed, os.path.join(out, "dataset"), target_column=target.upper(), freq="D", prediction_length=h
    )
