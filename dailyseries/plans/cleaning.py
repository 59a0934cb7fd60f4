"""Queries of the preparation job: typed rows, the daily grid, each filling step, and reports.

Every function takes the SparkSession and the folder holding
``observations.parquet`` and returns the rows of one stage or report.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.operators import grid as G
from dailyseries.operators import impute as I
from dailyseries.operators import observations as O
from dailyseries.plans import panel as P

LINEAGE = ("source_file", "line_no")
GRID_KEY = ("station", "date")


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observation rows with a valid date, measures in source units."""
    rows = O.parse_observations(P.observations(spark, tables_dir))
    return rows.select(*LINEAGE, "station", "date", *O.MEASURES)


def date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows set aside for an invalid date, with file, line and the raw date."""
    return O.quarantined_dates(P.observations(spark, tables_dir))


def scale_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows with temperatures in degrees Celsius."""
    rows = P.scaled_rows(P.observations(spark, tables_dir))
    return rows.select(*LINEAGE, "station", "date", *O.MEASURES)


def add_temp_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature range of every typed row."""
    rows = O.add_temp_range(P.scaled_rows(P.observations(spark, tables_dir)))
    return rows.select(*LINEAGE, "station", "date", "tmax", "tmin", "temp_range")


def add_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts and meteorological season of every typed row."""
    rows = O.add_calendar(O.parse_observations(P.observations(spark, tables_dir)))
    return rows.select(*LINEAGE, "station", "date", "month", "day", "year", "day_of_year", "season")


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows in the canonical 16-column order."""
    return O.conform_columns(P.scaled_rows(P.observations(spark, tables_dir)))


def drop_missing_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows whose maximum temperature is present."""
    rows = P.target_rows(P.observations(spark, tables_dir))
    return rows.select(*LINEAGE, "station", "date", *O.MEASURES)


def filter_min_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows of the stations with at least 365 of them."""
    rows = P.kept_rows(P.observations(spark, tables_dir))
    return rows.select(*LINEAGE, "station", "date", *O.MEASURES)


def dedupe_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept station and day, the first in source order."""
    days = G.dedupe_days(P.kept_rows(P.observations(spark, tables_dir)))
    return days.select("station", "date", *O.MEASURES, *LINEAGE)


def resample_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense daily grid of every kept station."""
    grid = P.daily_grid(P.observations(spark, tables_dir))
    return grid.select(*GRID_KEY, *O.MEASURES, "observed")


def attach_station_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid day with the name and position of the station's earliest row."""
    grid = P.daily_grid(P.observations(spark, tables_dir), with_attrs=True, measures=())
    return grid.select(*GRID_KEY, *O.STATION_ATTRS)


def _step(spark: SparkSession, tables_dir: str, until: str, measures=O.MEASURES) -> DataFrame:
    grid = P.daily_grid(P.observations(spark, tables_dir), measures=measures)
    return P.fill_chain(grid, measures=measures, until=until)


def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid values after linear interpolation along each calendar month."""
    return _step(spark, tables_dir, "interpolate_linear").select(*GRID_KEY, *O.MEASURES)


def fill_month_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid values after the calendar-month median fill."""
    return _step(spark, tables_dir, "fill_month_median").select(*GRID_KEY, *O.MEASURES)


def fill_rolling_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid values after the centred 15-day rolling median fill of temperatures."""
    return _step(spark, tables_dir, "fill_rolling_median").select(*GRID_KEY, *O.MEASURES)


def interpolate_log_cubic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation after the log-cubic spline fill and the floor at zero."""
    out = _step(spark, tables_dir, "interpolate_log_cubic", measures=("prcp",))
    return out.select(*GRID_KEY, "prcp")


def fill_forward_backward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid values after carrying values forward, then back, up to 60 days."""
    return _step(spark, tables_dir, "fill_forward_backward").select(*GRID_KEY, *O.MEASURES)


def fill_station_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid values after the last fill, by the station's observed median."""
    return _step(spark, tables_dir, "fill_station_median").select(*GRID_KEY, *O.MEASURES)


def replace_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled temperatures with values outside the station's IQR fences replaced."""
    filled = _step(spark, tables_dir, "fill_station_median", measures=O.MEASURES)
    return I.replace_iqr_outliers(filled).select(*GRID_KEY, *O.TEMPERATURES)


def clamp_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled precipitation floored at zero."""
    filled = _step(spark, tables_dir, "fill_station_median", measures=("prcp",))
    return I.clamp_non_negative(filled).select(*GRID_KEY, "prcp")


def seasonal_tmax_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's gap-free daily maximum temperature averaged by calendar year and season.

    Only ``tmax`` runs through the filling steps; outliers are not repaired.
    Stops with an error when no station has enough history.
    """
    P.require_kept_station(P.observations(spark, tables_dir))
    filled = _step(spark, tables_dir, "fill_station_median", measures=("tmax",))
    return (
        O.add_calendar(filled)
        .groupBy("station", "year", "season")
        .agg(F.avg("tmax").alias("avg_tmax"), F.count(F.lit(1)).alias("n_days"))
    )


def imputed_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every grid day and measure, whether the value was missing before filling."""
    grid = P.daily_grid(P.observations(spark, tables_dir))
    return grid.select(*GRID_KEY, *[F.col(c).isNull().alias(f"{c}_imputed") for c in O.MEASURES])


TEMP_SOURCES = (
    "observed", "interpolate_linear", "fill_month_median", "fill_rolling_median",
    "fill_forward_backward", "fill_station_median", "still_null",
)
PRCP_SOURCES = (
    "observed", "interpolate_linear", "fill_month_median", "interpolate_log_cubic",
    "fill_forward_backward", "fill_station_median", "still_null",
)


def imputation_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many grid values each filling step supplied, per measure, and how many stay missing."""
    grid = P.daily_grid(P.observations(spark, tables_dir))
    traced = P.fill_chain(grid, track_sources=True)
    stacked = traced.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.coalesce(F.col(f"{c}_source"), F.lit("still_null")).alias("source"),
                    )
                    for c in O.MEASURES
                ]
            )
        ).alias("s")
    ).select("s.*")
    counts = stacked.groupBy("column_name", "source").agg(F.count(F.lit(1)).alias("n_values"))
    cells = [(c, s) for c in O.MEASURES for s in (PRCP_SOURCES if c == "prcp" else TEMP_SOURCES)]
    frame = spark.createDataFrame(cells, "column_name string, source string")
    return (
        frame.join(F.broadcast(counts), ["column_name", "source"], "left")
        .select("column_name", "source", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"))
    )


def grid_missing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and measure: grid days, observed days and the share missing before filling.

    The grid spans a station's first to last day, so its length and the
    observed counts come from the one-row-per-day table without building it.
    """
    days = G.dedupe_days(P.kept_rows(P.observations(spark, tables_dir)))
    per_station = days.groupBy("station").agg(
        (F.datediff(F.max("date"), F.min("date")) + 1).cast("bigint").alias("grid_days"),
        *[F.count(c).alias(c) for c in O.MEASURES],
    )
    stacked = per_station.select(
        "station",
        "grid_days",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("observed")) for c in O.MEASURES])
        ).alias("s"),
    ).select("station", "s.column_name", "grid_days", "s.observed")
    missing = F.col("grid_days") - F.col("observed")
    return stacked.select(
        "station",
        "column_name",
        "grid_days",
        "observed",
        missing.alias("missing"),
        (F.lit(100.0) * missing / F.col("grid_days")).alias("missing_pct"),
    )


def duplicate_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days delivered more than once, how many versions disagree, and the kept copy."""
    rows = P.scaled_rows(P.observations(spark, tables_dir))
    return (
        rows.groupBy("station", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*O.MEASURES)).alias("n_versions"),
            F.min(F.struct("source_file", "line_no", "tmax")).alias("kept"),
            F.min("tmax").alias("min_tmax"),
            F.max("tmax").alias("max_tmax"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "station",
            "date",
            "n_rows",
            "n_versions",
            F.col("kept.source_file").alias("kept_file"),
            F.col("kept.line_no").alias("kept_line"),
            F.col("kept.tmax").alias("kept_tmax"),
            "min_tmax",
            "max_tmax",
        )
    )


def station_profile(raw: DataFrame, target: str = P.TARGET) -> DataFrame:
    """Per station of the raw table: raw, valid-date and target rows, first and last target day.

    One pass over the raw rows with map-side partial aggregation, so a station
    holding a large share of the rows costs no more than any other. The daily
    grid of a kept station runs from its first to its last target day, so its
    length needs no grid.
    """
    typed = O.scale_units(O.type_observations(raw))
    has_target = F.col("date").isNotNull() & F.col(target).isNotNull()
    return typed.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_raw_rows"),
        F.count("date").alias("n_valid_rows"),
        F.count_if(has_target).alias("n_target_rows"),
        F.min(F.when(has_target, F.col("date"))).alias("first_date"),
        F.max(F.when(has_target, F.col("date"))).alias("last_date"),
    )


def station_status(spark: SparkSession, tables_dir: str, min_rows: int = P.MIN_ROWS) -> DataFrame:
    """Every station reported as kept, with its grid day count, or rejected with a reason.

    Stops with an error when no station is kept.
    """
    profile = station_profile(P.observations(spark, tables_dir))
    kept = F.col("n_target_rows") >= min_rows
    status = profile.select(
        "station",
        F.when(kept, "kept").otherwise("rejected").alias("status"),
        F.when(kept, F.lit(None).cast("string"))
        .when(F.col("n_target_rows") == 0, "no_target_rows")
        .otherwise("short_history")
        .alias("reason"),
        F.col("n_target_rows").cast("bigint").alias("n_target_rows"),
        F.when(kept, F.datediff("last_date", "first_date") + 1).cast("bigint").alias("n_days"),
    ).persist()
    if status.where(F.col("status") == "kept").isEmpty():
        raise O.NoStationKept(f"no station has {min_rows} or more rows with the target")
    return status


def stage_counts(spark: SparkSession, tables_dir: str, h: int = 30, min_rows: int = P.MIN_ROWS) -> DataFrame:
    """Row and series counts at each stage of the preparation job, from one pass over the raw rows."""
    profile = station_profile(P.observations(spark, tables_dir))
    kept = F.col("n_target_rows") >= min_rows
    grid_days = F.datediff("last_date", "first_date") + 1
    totals = profile.agg(
        F.sum("n_raw_rows").alias("raw_rows"),
        F.sum("n_valid_rows").alias("valid_date_rows"),
        F.sum("n_target_rows").alias("target_rows"),
        F.sum(F.when(kept, F.col("n_target_rows"))).alias("kept_station_rows"),
        F.sum(F.when(kept, grid_days)).alias("grid_rows"),
        F.count_if(kept & (grid_days > 2 * h)).alias("split_series"),
    )
    stages = [
        ("raw_rows", "raw_rows"),
        ("valid_date_rows", "valid_date_rows"),
        ("target_rows", "target_rows"),
        ("kept_station_rows", "kept_station_rows"),
        ("grid_rows", "grid_rows"),
        ("train_series", "split_series"),
        ("validation_series", "split_series"),
        ("test_series", "split_series"),
    ]
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("stage"),
                        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n"),
                    )
                    for s, c in stages
                ]
            )
        ).alias("s")
    ).select("s.stage", "s.n")


def station_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of each station's position or elevation within its record, whatever its measures."""
    dated = O.type_observations(P.observations(spark, tables_dir)).where(F.col("date").isNotNull())
    place = ("latitude", "longitude", "elevation")
    return G.station_moves(G.dedupe_days(dated.select("station", "date", *O.SOURCE_ORDER, *place)), place)


def clean_panel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: grid days, days with a value that filling supplied, and days with an outlying temperature."""
    filled = _step(spark, tables_dir, "fill_station_median")
    marked = I.mark_outliers(filled)
    any_of = lambda flags: F.count_if(functools.reduce(operator.or_, flags)).alias
    return marked.groupBy("station").agg(
        F.count(F.lit(1)).alias("grid_days"),
        # a measure the station never observed is still null after the last fill
        any_of([F.col(I.obs(c)).isNull() & F.col(c).isNotNull() for c in O.MEASURES])("imputed_days"),
        any_of([F.col(f"{c}_outlier") for c in O.TEMPERATURES])("outlier_days"),
    )


def approx_iqr_fences(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and outlier fences of each station's filled temperatures.

    Quantile sketches are built map-side and merged, so a very long record
    costs one pass and bounded memory; ranks are within ``n / accuracy``.
    """
    filled = _step(spark, tables_dir, "fill_station_median", measures=O.TEMPERATURES)
    stacked = filled.select(
        "station",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in O.TEMPERATURES])
        ).alias("s"),
    ).select("station", "s.column_name", "s.v")
    q = (
        stacked.where(F.col("v").isNotNull())
        .groupBy("station", "column_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", [0.25, 0.75], accuracy).alias("q"),
        )
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(
        "station",
        "column_name",
        "n",
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - 1.5 * (q3 - q1)).alias("lower_fence"),
        (q3 + 1.5 * (q3 - q1)).alias("upper_fence"),
    )
