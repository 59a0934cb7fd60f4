"""Row-level operators on raw and typed daily observations.

Raw observations carry every measure as text. These operators type them,
convert units, derive the temperature range and calendar parts, put the
columns in the canonical order, and drop rows and stations that cannot feed a
forecast. All are narrow transformations except ``filter_min_history``, whose
per-station counts are a partial-plus-final aggregate joined back by a
size-checked broadcast, so a station holding a large share of the rows is
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.functions.calendar import season
from dailyseries.functions.parsing import as_double, parse_iso_date

MEASURES = ("prcp", "tmax", "tmin", "tavg")
TEMPERATURES = ("tmax", "tmin", "tavg")
COORDINATES = ("latitude", "longitude", "elevation")
STATION_ATTRS = ("name", "latitude", "longitude", "elevation")
SOURCE_ORDER = ("source_file", "line_no")

# The 16 columns a daily-summary file declares, in declared order.
DECLARED_COLUMNS = (
    "station", "date", "latitude", "longitude", "elevation", "name",
    "prcp", "prcp_attributes", "tmax", "tmax_attributes", "tmin", "tmin_attributes",
    "tavg", "tavg_attributes", "snwd", "snwd_attributes",
)

# The canonical order of typed and cleaned observations.
CANONICAL_COLUMNS = (
    "station", "date", "latitude", "longitude", "elevation", "name",
    "prcp", "tmax", "tmin", "tavg", "temp_range",
    "month", "day", "year", "day_of_year", "season",
)


def _dtype(df: DataFrame, name: str) -> str:
    return dict(df.dtypes)[name]


def type_observations(raw: DataFrame, measures=MEASURES, date_col: str = "date") -> DataFrame:
    """Type raw observations; an invalid date becomes null, every row is kept.

    The date must be exactly YYYY-MM-DD and a real day. Measures parse when the
    trimmed text is a signed decimal number, else they become null; a measure
    absent from the input is added as null. Values stay in source units.
    Coordinates are typed the same way. Other columns pass through unchanged.
    """
    cols = []
    for name in raw.columns:
        if name == date_col:
            cols.append(parse_iso_date(F.col(name)).alias(name))
        elif name in measures or name in COORDINATES:
            cols.append(as_double(F.col(name), _dtype(raw, name)).alias(name))
        else:
            cols.append(F.col(name))
    for name in measures:
        if name not in raw.columns:
            cols.append(F.lit(None).cast("double").alias(name))
    return raw.select(*cols)


def parse_observations(raw: DataFrame, measures=MEASURES, date_col: str = "date") -> DataFrame:
    """Typed observations with a valid date; rows with an invalid date are left out."""
    return type_observations(raw, measures, date_col).where(F.col(date_col).isNotNull())


def quarantined_dates(raw: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows whose date is not a valid YYYY-MM-DD day, with file, line and the raw text."""
    keep = [c for c in ("source_file", "line_no", "station") if c in raw.columns]
    return raw.where(parse_iso_date(F.col(date_col)).isNull()).select(
        *keep, F.col(date_col).alias("raw_date"), F.lit("invalid_date").alias("reason")
    )


def scale_units(df: DataFrame, cols=TEMPERATURES, divisor: float = 10.0) -> DataFrame:
    """Tenths of a degree to degrees by a division, so 100 gives exactly 10.0."""
    return df.withColumns({c: F.col(c) / F.lit(float(divisor)) for c in cols if c in df.columns})


def add_temp_range(df: DataFrame) -> DataFrame:
    """Daily range ``tmax - tmin``, null when either is null, never clipped."""
    return df.withColumn("temp_range", F.col("tmax") - F.col("tmin"))


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Month, day, year, day of year and meteorological season of each day."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "year": F.year(d),
            "day_of_year": F.dayofyear(d),
            "season": season(F.month(d)),
        }
    )


def conform_columns(df: DataFrame) -> DataFrame:
    """The canonical 16 columns in order; quality flags, snow depth and lineage are dropped."""
    if "temp_range" not in df.columns:
        df = add_temp_range(df)
    if "season" not in df.columns:
        df = add_calendar(df)
    return df.select(*CANONICAL_COLUMNS)


def drop_missing_target(df: DataFrame, target: str = "tmax") -> DataFrame:
    """Remove whole rows whose target is null, together with that day's other measures."""
    return df.where(F.col(target).isNotNull())


def station_row_counts(df: DataFrame, key: str = "station") -> DataFrame:
    """Rows per station; map-side partial counts keep a dominant station cheap."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


class NoStationKept(ValueError):
    """Raised when no station has enough history to enter the panel."""


def filter_min_history(
    df: DataFrame, min_rows: int = 365, key: str = "station", require_any: bool = True
) -> DataFrame:
    """Keep every row of the stations with at least ``min_rows`` rows (a row count, not a span).

    Every row counts, repeated rows and repeated days included. With
    ``require_any`` the job stops with ``NoStationKept`` when no station qualifies.
    """
    kept = station_row_counts(df, key).where(F.col("n_rows") >= min_rows).select(key)
    if require_any and not kept.head(1):
        raise NoStationKept(f"no station has {min_rows} or more rows with the target")
    return df.join(kept, key, "left_semi")
