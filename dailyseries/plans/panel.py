"""Shared stages of the preparation job: raw observations to the daily grid and the clean panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.operators import grid as G
from dailyseries.operators import impute as I
from dailyseries.operators import observations as O
from dailyseries.sources.tables import read_table

TARGET = "tmax"
MIN_ROWS = 365


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def scaled_rows(raw: DataFrame) -> DataFrame:
    """Rows with a valid date, measures typed and temperatures in degrees."""
    return O.scale_units(O.parse_observations(raw))


def target_rows(raw: DataFrame, target: str = TARGET) -> DataFrame:
    return O.drop_missing_target(scaled_rows(raw), target)


def require_kept_station(raw: DataFrame, target: str = TARGET, min_rows: int = MIN_ROWS) -> None:
    """Stop with ``NoStationKept`` when no station has enough rows for the panel."""
    O.filter_min_history(target_rows(raw, target).select("station"), min_rows)


def kept_rows(raw: DataFrame, target: str = TARGET, min_rows: int = MIN_ROWS) -> DataFrame:
    return O.filter_min_history(target_rows(raw, target), min_rows, require_any=False)


def grid_from_rows(
    rows: DataFrame,
    target: str = TARGET,
    min_rows: int = MIN_ROWS,
    on_duplicate: str = "first",
    measures=O.MEASURES,
    with_attrs: bool = False,
) -> DataFrame:
    """The dense daily grid of the kept stations from typed, scaled rows.

    The grid carries ``observed`` and the ``<col>_obs`` copies, and with
    ``with_attrs`` the name and position of each station's earliest row.
    """
    carry = O.STATION_ATTRS if with_attrs else ()
    # Only the columns the grid needs go into the shuffle, so the scan reads only those.
    needed = ["station", "date", *O.SOURCE_ORDER, *carry, *dict.fromkeys([target, *measures])]
    # Counting each day's copies gives the station's row count without a join.
    valid = O.drop_missing_target(rows.select(*needed), target)
    # Every later step sorts whole stations, so the number of tasks grows with the days, not a task's memory.
    tasks = G.tasks_for_stations(valid, min_rows)
    days = G.dedupe_days(valid, on_duplicate=on_duplicate, copies_col="_copies", tasks=tasks)
    days = days.withColumn("_rows", F.sum("_copies").over(Window.partitionBy("station")))
    days = days.where(F.col("_rows") >= min_rows).drop("_copies", "_rows")
    if with_attrs:
        days = G.attach_station_attrs(days)
    grid = G.resample_daily(days, measures=measures, carry=carry)
    return I.keep_observed(grid, measures)


def daily_grid(
    raw: DataFrame,
    target: str = TARGET,
    min_rows: int = MIN_ROWS,
    on_duplicate: str = "first",
    measures=O.MEASURES,
    with_attrs: bool = False,
) -> DataFrame:
    """The dense daily grid of the kept stations of a raw observations table."""
    return grid_from_rows(scaled_rows(raw), target, min_rows, on_duplicate, measures, with_attrs)


def fill_chain(
    grid: DataFrame,
    measures=O.MEASURES,
    until: str = "fill_station_median",
    offset: float = 0.0,
    track_sources: bool = False,
) -> DataFrame:
    """Run the gap-filling steps in order on ``measures``, stopping after ``until``.

    Temperatures take the rolling median, precipitation the log-cubic spline.
    With ``track_sources`` a ``<col>_source`` column names the step that first
    supplied each value.
    """
    temps = tuple(c for c in measures if c in O.TEMPERATURES)
    steps = [
        ("interpolate_linear", lambda g: I.interpolate_linear(g, measures)),
        ("fill_month_median", lambda g: I.fill_month_median(g, measures)),
        ("fill_rolling_median", lambda g: I.fill_rolling_median(g, temps) if temps else g),
        (
            "interpolate_log_cubic",
            lambda g: I.interpolate_log_cubic(g, offset=offset) if "prcp" in measures else g,
        ),
        ("fill_forward_backward", lambda g: I.fill_forward_backward(g, measures)),
        ("fill_station_median", lambda g: I.fill_station_median(g, measures)),
    ]
    names = [s for s, _ in steps]
    if until not in names:
        raise ValueError(f"unknown step {until!r}")
    g = I.credit_sources(grid, "observed", measures) if track_sources else grid
    for name, step in steps[: names.index(until) + 1]:
        g = step(g)
        if track_sources:
            source = name
            if name in ("fill_rolling_median", "interpolate_log_cubic"):
                # Each of the two steps serves only its own columns.
                cols = temps if name == "fill_rolling_median" else ("prcp",)
                g = I.credit_sources(g, source, tuple(c for c in cols if c in measures))
            else:
                g = I.credit_sources(g, source, measures)
    return g


def clean_panel_from_rows(
    rows: DataFrame, as_written: bool = False, target: str = TARGET, measures=O.MEASURES
) -> DataFrame:
    """The whole per-station cleaning cascade from typed, scaled rows to the clean daily panel.

    Default mode keeps the first delivery of a repeated day, replaces outliers
    by the column's observed median and adds nothing to precipitation.
    ``as_written=True`` rejects stations with a repeated day, replaces outliers
    by the observed median of the temperature range, and raises precipitation
    by 0.01. The output has the station columns, the cleaned ``measures``, and
    one ``<col>_imputed`` flag per measure, true where the value was not
    observed on that day. With all four measures it also has the canonical
    temperature range and calendar columns.
    """
    grid = grid_from_rows(
        rows, target, on_duplicate="reject" if as_written else "first", measures=measures, with_attrs=True
    )
    g = fill_chain(grid, measures=measures, offset=0.01 if as_written else 0.0)
    temps = tuple(c for c in measures if c in O.TEMPERATURES)
    if temps:
        g = I.replace_iqr_outliers(
            g, cols=temps, replace_with="temp_range_median" if as_written else "column_median"
        )
    if "prcp" in measures:
        g = I.clamp_non_negative(g)
    flags = [F.col(I.obs(c)).isNull().alias(f"{c}_imputed") for c in measures]
    if tuple(measures) != O.MEASURES:
        return g.select("station", "date", *O.STATION_ATTRS, *measures, *flags)
    # A last fill by the station median would only reach temp_range, and only where
    # tmin was never observed, where its observed median is null too; it is omitted.
    g = O.add_calendar(O.add_temp_range(g))
    return g.select(*O.CANONICAL_COLUMNS, *flags)


def clean_panel(raw: DataFrame, as_written: bool = False, target: str = TARGET) -> DataFrame:
    """The clean daily panel of a raw observations table; see ``clean_panel_from_rows``."""
    return clean_panel_from_rows(scaled_rows(raw), as_written, target)
