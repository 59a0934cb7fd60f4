"""Put each station on a dense daily grid.

``dedupe_days`` aggregates on ``(station, date)``: copies of a day are reduced
before a station's days meet in one task, and the hash on both columns spreads a
station that holds a large share of all rows over many tasks. After it, a station has
at most one row per calendar day, so every later window over one station is
bounded by the length of its calendar span, not by how often its files were
re-delivered. ``attach_station_attrs`` and ``resample_daily`` then share one
shuffle by station and one sort by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.functions.parsing import nan_to_null
from dailyseries.operators.observations import MEASURES, SOURCE_ORDER, STATION_ATTRS


# Grid days in one task, on average. A station's days stay together; the longest records have about 90,000.
DAYS_PER_TASK = 50_000
# Tasks that may share the copies of one day.
COPY_GROUPS = 8
# Up to this many tasks, Spark writes the rows of a shuffle straight to files (``spark.shuffle.sort.bypassMergeThreshold``).
UNSORTED_TASKS = 200


def tasks_for_stations(df: DataFrame, min_rows: int = 1, key: str = "station", time: str = "date") -> int:
    """Number of tasks for the daily grid of the stations with ``min_rows`` rows or more.

    A task gets ``DAYS_PER_TASK`` days, or as many rows of ``df`` where days have many copies.
    """
    spans = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), (F.datediff(F.max(time), F.min(time)) + 1).alias("days"))
    days, rows = spans.agg(F.sum(F.when(F.col("n") >= min_rows, F.col("days"))), F.sum("n")).first()
    return 1 + max(days or 0, rows or 0) // DAYS_PER_TASK


def dedupe_days(
    df: DataFrame,
    key: str = "station",
    time: str = "date",
    order_by=SOURCE_ORDER,
    on_duplicate: str = "first",
    copies_col: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per station and day: the first row in source order, unchanged.

    ``on_duplicate="reject"`` instead removes every station that has any day
    delivered more than once. ``copies_col`` names an optional output column
    with the number of input rows of the day. ``tasks`` deals the stations out to that many tasks.
    The rows are dealt out by day before, so that no task sorts a large piece of the input.
    """
    if on_duplicate not in ("first", "reject"):
        raise ValueError(f"on_duplicate must be 'first' or 'reject', not {on_duplicate!r}")
    rest = [c for c in df.columns if c not in (key, time) and c not in order_by]
    fields = list(order_by) + rest
    # The smallest struct led by the source order is the first row in source order.
    first, copies = F.min(F.struct(*fields)).alias("_first"), F.count(F.lit(1)).alias("_copies")
    if tasks:
        day = [key, time, "_group"]
        grouped = df.withColumn("_group", F.pmod(F.xxhash64(*order_by), F.lit(COPY_GROUPS)))
        reduced = grouped.repartition(min(tasks, UNSORTED_TASKS), *day).groupBy(*day).agg(first, copies).repartition(tasks, key)
        agg = reduced.groupBy(key, time).agg(F.min("_first").alias("_first"), F.sum("_copies").alias("_copies"))
    else:
        agg = df.groupBy(key, time).agg(first, copies)
    out = agg.select(
        key, time, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c not in (key, time)], "_copies"
    )
    if on_duplicate == "reject":
        out = out.withColumn("_worst", F.max("_copies").over(Window.partitionBy(key)))
        out = out.where(F.col("_worst") == 1).drop("_worst")
    if copies_col:
        return out.withColumnRenamed("_copies", copies_col)
    return out.drop("_copies")


def attach_station_attrs(
    df: DataFrame, attrs=STATION_ATTRS, key: str = "station", time: str = "date"
) -> DataFrame:
    """Copy name and position of each station's earliest row to all its rows, nulls included.

    The input holds one row per station and day, as ``dedupe_days`` returns it,
    so the earliest row is the first delivery of the station's first day.
    """
    w = Window.partitionBy(key).orderBy(time).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first = F.first(F.struct(*attrs)).over(w)
    return df.withColumn("_attrs", first).withColumns(
        {a: F.col(f"_attrs.{a}") for a in attrs}
    ).drop("_attrs")


def station_moves(
    days: DataFrame, attrs=("latitude", "longitude", "elevation"), key: str = "station", time: str = "date"
) -> DataFrame:
    """Days on which a known attribute differs from its last known value, with the values before and after.

    ``days`` holds one row per station and day; null or NaN is unknown. Each station year is searched alone and
    starts from the values known at the end of earlier years, so a long record is not one task.
    """
    known = days.select(key, time, F.year(time).alias("_year"), *[nan_to_null(F.col(a).cast("double")).alias(a) for a in attrs])
    at_end = known.groupBy(key, "_year").agg(*[F.max_by(a, F.when(F.col(a).isNotNull(), F.col(time))).alias(f"_end_{a}") for a in attrs])
    before_year = Window.partitionBy(key).orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)
    carried = at_end.select(key, "_year", *[F.last(f"_end_{a}", ignorenulls=True).over(before_year).alias(f"_carried_{a}") for a in attrs])
    before = Window.partitionBy(key, "_year").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    staged = known.withColumns({f"_last_{a}": F.last(a, ignorenulls=True).over(before) for a in attrs}).join(carried, [key, "_year"])
    old = {a: F.coalesce(f"_last_{a}", f"_carried_{a}") for a in attrs}
    moved = F.lit(False)
    for a in attrs:
        moved = moved | F.coalesce(F.col(a) != old[a], F.lit(False))
    return staged.where(moved).select(
        key, time, *[old[a].alias(f"old_{a}") for a in attrs], *[F.coalesce(F.col(a), old[a]).alias(a) for a in attrs]
    )


def resample_daily(
    df: DataFrame,
    measures=MEASURES,
    carry=(),
    key: str = "station",
    time: str = "date",
) -> DataFrame:
    """Every calendar day from a station's first to last date, added days empty.

    Input has one row per station and day. A day with an input row keeps its
    measures and gets ``observed = true``; an added day has null measures and
    ``observed = false``. ``carry`` columns are copied from the preceding input
    row, which suits values that are constant per station.
    """
    w = Window.partitionBy(key).orderBy(time)
    staged = df.withColumn("_next", F.lead(time).over(w))
    last_day = F.greatest(F.col(time), F.coalesce(F.date_sub(F.col("_next"), 1), F.col(time)))
    spread = staged.select(
        key,
        F.col(time).alias("_src"),
        *measures,
        *carry,
        F.explode(F.sequence(F.col(time), last_day)).alias(time),
    )
    observed = F.col(time) == F.col("_src")
    return spread.select(
        key,
        time,
        *[F.when(observed, F.col(m)).alias(m) for m in measures],
        observed.alias("observed"),
        *carry,
    )
