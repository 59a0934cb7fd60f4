"""Gap filling and outlier repair on the daily grid.

Each step fills only values that are still null, unless it says otherwise.
Steps that need the values as first observed (the month and station medians,
the outlier replacement) read the ``<col>_obs`` copies that ``keep_observed``
adds right after ``resample_daily``.

Every step is a window over one station, or over one station and calendar
month. The grid is hash-partitioned by station once; windows partitioned by
``(station, month)`` reuse that partitioning, so the whole chain runs after a
single shuffle. Windows only look a bounded number of rows ahead, or read
ahead through a descending running frame, never a frame that runs to the end
of the partition. Only the spline step uses Python, and only for stations
that still have an inner precipitation gap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.operators.observations import MEASURES, TEMPERATURES
from dailyseries.operators.spline import spline_at
from dailyseries.sources.shared import keep

UNBOUNDED_PRECEDING = Window.unboundedPreceding


def obs(c: str) -> str:
    """Name of the column holding the observed values of ``c``."""
    return f"{c}_obs"


def keep_observed(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Keep a copy of each measure as observed, for medians taken before any filling."""
    return df.withColumns({obs(c): F.col(c) for c in cols})


MONTH = "_month"


def with_month(df: DataFrame, time: str = "date") -> DataFrame:
    """Add the calendar month once, so every month window shares one partitioning and sort."""
    return df if MONTH in df.columns else df.withColumn(MONTH, F.month(time))


def _month_parts(key: str, within: str | None):
    if within == "month":
        return [F.col(key), F.col(MONTH)]
    if within is None:
        return [F.col(key)]
    raise ValueError(f"within must be 'month' or None, not {within!r}")


def interpolate_linear(
    df: DataFrame,
    cols=MEASURES,
    limit: int = 7,
    within: str | None = "month",
    key: str = "station",
    time: str = "date",
) -> DataFrame:
    """Linear interpolation by row position, within one calendar month across years.

    Rows of a station and month are numbered by date, so 31 January sits next
    to 1 January of the next year. A null at position ``i`` with previous
    observation ``(pi, pv)`` and next ``(ni, nv)`` becomes
    ``(nv - pv) / (ni - pi) * (i - pi) + pv``; it stays null if there is no
    previous one or ``i - pi > limit``, and takes ``pv`` if there is no next one.
    ``within=None`` interpolates along the whole station.
    """
    parts = _month_parts(key, within)
    df = with_month(df, time)
    w = Window.partitionBy(*parts).orderBy(time)
    back = Window.partitionBy(*parts).orderBy(F.col(time).desc())
    running = w.rowsBetween(UNBOUNDED_PRECEDING, 0)
    running_back = back.rowsBetween(UNBOUNDED_PRECEDING, 0)
    staged = df.withColumn("_pos", F.row_number().over(w))

    def point(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v")))

    staged = staged.withColumns(
        {f"_prev_{c}": F.last(point(c), ignorenulls=True).over(running) for c in cols}
    ).withColumns(
        {f"_next_{c}": F.last(point(c), ignorenulls=True).over(running_back) for c in cols}
    )
    pos = F.col("_pos")
    filled = {}
    for c in cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        slope = (nxt["v"] - prev["v"]) / (nxt["p"] - prev["p"])
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev.isNull() | (pos - prev["p"] > limit), F.lit(None))
            .when(nxt.isNull(), prev["v"])
            .otherwise(slope * (pos - prev["p"]) + prev["v"])
        )
    drop = ["_pos"] + [f"_prev_{c}" for c in cols] + [f"_next_{c}" for c in cols]
    return staged.withColumns(filled).drop(*drop)


def fill_month_median(
    df: DataFrame, cols=MEASURES, key: str = "station", time: str = "date"
) -> DataFrame:
    """Fill nulls with the median of the station's observed values in that calendar month."""
    wm = Window.partitionBy(F.col(key), F.col(MONTH))
    return with_month(df, time).withColumns(
        {c: F.coalesce(F.col(c), F.percentile(F.col(obs(c)), 0.5).over(wm)) for c in cols}
    )


def fill_rolling_median(
    df: DataFrame, cols=TEMPERATURES, window: int = 15, key: str = "station", time: str = "date"
) -> DataFrame:
    """Fill nulls with the median of the non-null inputs in a centred window, in one pass."""
    half = window // 2
    w = Window.partitionBy(key).orderBy(time).rowsBetween(-half, half)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.percentile(F.col(c), 0.5).over(w)) for c in cols}
    )


def _spline_group(col: str, key: str, time: str):
    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        values = pdf[col].to_numpy(dtype=float, na_value=np.nan)
        logs = np.full(len(values), np.nan)  # a value of -1.01 or less has no logarithm and is no knot
        logs[values > -1.01] = np.log1p(values[values > -1.01] + 0.01)
        return pd.DataFrame({key: pdf[key].iloc[:1], "_fills": [spline_at(logs, np.flatnonzero(pdf["_gap"]))]})

    return fill


def interpolate_log_cubic(
    df: DataFrame,
    col: str = "prcp",
    limit: int = 10,
    offset: float = 0.0,
    key: str = "station",
    time: str = "date",
) -> DataFrame:
    """Fill precipitation gaps with a cubic spline through ``log(1 + x + 0.01)``.

    Per station, the known points are the non-null values by row number. With
    four or more of them, the first ``limit`` rows of each run of nulls lying
    between known points take ``exp(g) - 1 - 0.01 + offset``, where ``g`` is the
    not-a-knot spline; leading and trailing nulls stay null. Then ``offset`` is
    added to known values and every value is floored at 0. Only station, date and
    the measure go to Python, for stations that have such a gap; one row of fills
    per station comes back, so the panel keeps its partitioning by station. The
    panel is written to the shared folder once for the two uses, and keeps its number of tasks.
    """
    w = Window.partitionBy(key).orderBy(time)
    past, whole = w.rowsBetween(UNBOUNDED_PRECEDING, 0), Window.partitionBy(key)
    known = F.col(col).isNotNull()
    staged = df.withColumn("_row", F.row_number().over(w)).withColumns(
        {"_last": F.max(F.when(known, F.col("_row"))).over(past), "_end": F.max(F.when(known, F.col("_row"))).over(whole)}
    )
    gap = ~known & (F.col("_row") < F.col("_end")) & (F.col("_row") - F.col("_last") <= limit)
    staged = staged.withColumn("_gap", F.coalesce(gap, F.lit(False))).drop("_row", "_last", "_end")
    staged = keep(staged.withColumn("_nth", F.sum(F.col("_gap").cast("int")).over(past)))
    staged = staged.repartition(staged.rdd.getNumPartitions(), key)
    gappy = F.max("_nth").over(whole) > 0
    fills = (
        staged.select(key, time, col, "_gap", gappy.alias("_solve"))
        .where("_solve")
        .groupBy(key)
        .applyInPandas(_spline_group(col, key, time), schema=f"{key} string, _fills array<double>")
    )
    spline = F.when(F.col("_gap"), F.try_element_at("_fills", F.col("_nth").cast("int")))
    value = F.coalesce(
        F.col(col) + F.lit(float(offset)),
        F.expm1(F.when(~F.isnan(spline), spline)) - F.lit(0.01) + F.lit(float(offset)),
    )
    joined = staged.join(fills, key, "left")
    return joined.withColumn(col, F.when(value < 0, F.lit(0.0)).otherwise(value)).drop("_fills", "_gap", "_nth")


def fill_forward_backward(
    df: DataFrame, cols=MEASURES, limit: int = 60, key: str = "station", time: str = "date"
) -> DataFrame:
    """Carry the last value forward up to ``limit`` rows, then the next value back up to ``limit``."""
    w = Window.partitionBy(key).orderBy(time)
    forward = df.withColumns(
        {c: F.last(c, ignorenulls=True).over(w.rowsBetween(-limit, 0)) for c in cols}
    )
    return forward.withColumns(
        {c: F.first(c, ignorenulls=True).over(w.rowsBetween(0, limit)) for c in cols}
    )


def fill_station_median(df: DataFrame, cols=MEASURES, key: str = "station") -> DataFrame:
    """Fill nulls with the median of the station's observed values; a never observed column stays null."""
    whole = Window.partitionBy(key)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.percentile(F.col(obs(c)), 0.5).over(whole)) for c in cols}
    )


def replace_iqr_outliers(
    df: DataFrame,
    cols=TEMPERATURES,
    k: float = 1.5,
    replace_with: str = "column_median",
    key: str = "station",
) -> DataFrame:
    """Replace values strictly outside ``[q1 - k*iqr, q3 + k*iqr]`` of the station's filled values.

    The replacement is the station's observed median of the column. With
    ``replace_with="temp_range_median"`` it is the observed median of
    ``tmax - tmin``, falling back to the column's median where that is null.
    """
    if replace_with not in ("column_median", "temp_range_median"):
        raise ValueError(f"unknown replace_with {replace_with!r}")
    whole = Window.partitionBy(key)
    staged = df.withColumns(
        {f"_q_{c}": F.percentile(F.col(c), F.array(F.lit(0.25), F.lit(0.75))).over(whole) for c in cols}
    ).withColumns({f"_m_{c}": F.percentile(F.col(obs(c)), 0.5).over(whole) for c in cols})
    if replace_with == "temp_range_median":
        staged = staged.withColumn(
            "_m_range", F.percentile(F.col(obs("tmax")) - F.col(obs("tmin")), 0.5).over(whole)
        )
    out = {}
    for c in cols:
        q1, q3 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        iqr = q3 - q1
        outside = (F.col(c) < q1 - k * iqr) | (F.col(c) > q3 + k * iqr)
        repl = F.col(f"_m_{c}")
        if replace_with == "temp_range_median":
            repl = F.coalesce(F.col("_m_range"), repl)
        out[c] = F.when(outside, repl).otherwise(F.col(c))
    helpers = [f"_q_{c}" for c in cols] + [f"_m_{c}" for c in cols]
    if replace_with == "temp_range_median":
        helpers.append("_m_range")
    return staged.withColumns(out).drop(*helpers)


def mark_outliers(df: DataFrame, cols=TEMPERATURES, k: float = 1.5, key: str = "station") -> DataFrame:
    """Add ``<col>_outlier``: whether a filled value lies outside the station's fences.

    The fences are those of ``replace_iqr_outliers``; a value within 1e-9 of a fence is on it.
    """
    whole = Window.partitionBy(key)
    staged = df.withColumns({f"_q_{c}": F.percentile(F.col(c), F.array(F.lit(0.25), F.lit(0.75))).over(whole) for c in cols})
    flags = {}
    for c in cols:
        q1, q3 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        beyond = F.greatest(q1 - k * (q3 - q1) - F.col(c), F.col(c) - q3 - k * (q3 - q1))
        flags[f"{c}_outlier"] = F.coalesce(beyond > 1e-9, F.lit(False))
    return staged.withColumns(flags).drop(*[f"_q_{c}" for c in cols])


def clamp_non_negative(df: DataFrame, col: str = "prcp") -> DataFrame:
    """Floor a column at 0; null stays null."""
    return df.withColumn(col, F.when(F.col(col) < 0, F.lit(0.0)).otherwise(F.col(col)))


def credit_sources(df: DataFrame, step: str, cols=MEASURES) -> DataFrame:
    """Record ``step`` as the source of values that became non-null since the last record."""
    out = {}
    for c in cols:
        src = f"{c}_source"
        if src in df.columns:
            out[src] = F.coalesce(F.col(src), F.when(F.col(c).isNotNull(), F.lit(step)))
        else:
            out[src] = F.when(F.col(c).isNotNull(), F.lit(step))
    return df.withColumns(out)
