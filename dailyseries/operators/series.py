"""Splits, station index, and packing of the daily panel into per-station series.

A packed series is one row per split and station: ``start``, a date-ordered
float ``target`` array, ``feat_static_cat`` (the station index),
``feat_static_real`` (latitude, longitude, elevation) and ``item_id``. Dates
are implied by position: element ``i`` is day ``start + i``.

Splits are nested prefixes of one panel. They are described by their
lengths and cut from one packed array with ``slice``, never by copying the
panel once per split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailyseries.functions.parsing import nan_to_null
from dailyseries.operators.grid import UNSORTED_TASKS
from dailyseries.operators.observations import COORDINATES

SPLITS = ("train", "validation", "test")
RECORD_KEY = ("split", "item_id")
# Positions that a task packs, all splits together, on average.
PACKED_PER_TASK = 1_000_000


def distinct_records(series: DataFrame) -> DataFrame:
    """Collapse identical repeated records; records equal in split and item are copies."""
    return series.dropDuplicates(list(RECORD_KEY))


def split_spans(spans: DataFrame, h: int = 30, key: str = "station") -> DataFrame:
    """Nested train, validation and test spans from each station's first and last grid day.

    A station with ``n`` grid days gets train ``n - 2h``, validation ``n - h``
    and test ``n`` days, all from its first day; a station with ``n <= 2h``
    gets none. ``spans`` has ``key``, ``first_date`` and ``last_date``.
    """
    n = F.datediff("last_date", "first_date") + 1
    lengths = F.array(
        *[
            F.struct(F.lit(s).alias("split"), (n - F.lit(k * h)).alias("n_days"))
            for s, k in (("train", 2), ("validation", 1), ("test", 0))
        ]
    )
    return (
        spans.where(n > 2 * h)
        .select(key, "first_date", F.explode(lengths).alias("s"))
        .select(
            key,
            "s.split",
            "first_date",
            F.date_add("first_date", F.col("s.n_days").cast("int") - 1).alias("last_date"),
            F.col("s.n_days").cast("bigint").alias("n_days"),
        )
    )


def dense_index(df: DataFrame, keys, out: str = "station_index") -> DataFrame:
    """Dense 0-based rank of the distinct values of ``keys`` in ascending order.

    Strings compare by code point. The keys are range-partitioned and numbered
    within each partition; the partition offsets, one number per partition,
    come from a small running sum. No step gathers all keys into one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ranged = (
        df.select(*keys)
        .distinct()
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    within = Window.partitionBy("_part").orderBy(*keys)
    return (
        ranged.join(offsets, "_part")
        .select(
            *keys,
            (F.coalesce("_offset", F.lit(0)) + F.row_number().over(within) - 1).cast("bigint").alias(out),
        )
    )


def pack_series(
    panel: DataFrame,
    splits: DataFrame,
    index: DataFrame,
    target: str = "tmax",
    key: str = "station",
    time: str = "date",
    imputed: str | None = None,
) -> DataFrame:
    """One packed record per split and station from the clean panel.

    ``panel`` holds the cleaned target and the station attributes per day,
    ``splits`` the split lengths (``split_spans``), ``index`` the station index.
    The station's days are collected once, in date order, and each split
    takes its prefix of that one array. ``imputed`` names a flag of the panel that is
    packed beside the values as ``target_imputed``.
    """
    day = [F.col(time), F.col(target).cast("float").alias("v"), *([F.col(imputed).alias("filled")] if imputed else [])]
    tasks = 1 + (splits.agg(F.sum("n_days")).first()[0] or 0) // PACKED_PER_TASK
    # With more tasks Spark sorts each piece of the panel to deal it out, and a piece of a large panel is large.
    tasks = min(tasks, UNSORTED_TASKS)
    packed = panel.select(key, time, *dict.fromkeys([target, *COORDINATES, *([imputed] if imputed else [])])).repartition(tasks, key).groupBy(key).agg(
        F.min(time).alias("_first"),
        F.sort_array(F.collect_list(F.struct(*day))).alias("_days"),
        F.first(F.struct(F.col("latitude"), F.col("longitude"), F.col("elevation"))).alias("_pos"),
    )
    n_days = F.col("n_days").cast("int")
    flags = F.slice(F.transform("_days", lambda d: d["filled"]), 1, n_days).alias("target_imputed")
    return (
        packed.join(splits.select(key, "split", "n_days"), key)
        .join(index, key)
        .select(
            "split",
            F.col("_first").cast("timestamp_ntz").alias("start"),
            F.slice(F.transform("_days", lambda d: d["v"]), 1, n_days).alias("target"),
            F.array(F.col("station_index").cast("bigint")).alias("feat_static_cat"),
            F.array(
                F.col("_pos.latitude").cast("float"),
                F.col("_pos.longitude").cast("float"),
                F.col("_pos.elevation").cast("float"),
            ).alias("feat_static_real"),
            F.col(key).alias("item_id"),
            *([flags] if imputed else []),
        )
    )


def unpack_series(series: DataFrame, keep=("split", "item_id")) -> DataFrame:
    """One dated value per series position: ``date = start + pos``; NaN and null give null."""
    return series.select(
        *keep,
        F.to_date("start").alias("_start"),
        F.posexplode("target").alias("pos", "_v"),
    ).select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.date_add("_start", F.col("pos").cast("int")).alias("date"),
        nan_to_null(F.col("_v").cast("double")).alias("value"),
    )


def select_model_fields(series: DataFrame) -> DataFrame:
    """The fields a forecaster reads, renamed, with the target's type and rank checked."""
    target_type = series.schema["target"].dataType
    if not (
        isinstance(target_type, T.ArrayType)
        and isinstance(target_type.elementType, T.NumericType)
    ):
        raise TypeError(f"target must be a flat numeric array, not {target_type.simpleString()}")
    return series.select(
        "item_id",
        F.to_date("start").alias("start"),
        F.col("target").cast("array<float>").alias("values"),
        F.col("feat_static_cat").cast("array<bigint>").alias("static_categorical_features"),
        F.col("feat_static_real").cast("array<float>").alias("static_real_features"),
    )


def series_tail(series: DataFrame, length: int, keep=("item_id",)) -> DataFrame:
    """The last ``length`` elements of each target (all if shorter) with their first position."""
    n = F.size("target")
    first = F.greatest(n - length, F.lit(0))
    return series.select(
        *keep,
        F.to_date("start").alias("start"),
        n.alias("n"),
        first.alias("tail_first"),
        F.slice("target", first + 1, n - first).alias("tail"),
    )
