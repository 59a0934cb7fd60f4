"""Model features on the long form of one split: one row per series position.

Each feature is one window over a series ordered by position, with a bounded
frame or a fixed offset, so all lags share one sort and every window is
bounded by the length of one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.functions.calendar import (
    age_feature,
    day_of_month_feature,
    day_of_week_feature,
    day_of_year_feature,
)

# The daily lag set: 1-8, 13-15, 20-22, 27-31, 56, 84, 363-365, 727-729 and 1091-1093 days.
DAILY_LAGS = (
    1, 2, 3, 4, 5, 6, 7, 8, 13, 14, 15, 20, 21, 22, 27, 28, 29, 30, 31,
    56, 84, 363, 364, 365, 727, 728, 729, 1091, 1092, 1093,
)
SCALE_FLOOR = 1e-10


def add_observed_mask(df: DataFrame, value: str = "value") -> DataFrame:
    """Mask 1.0 where the value is present; a missing value becomes 0.0 with mask 0.0."""
    present = F.col(value).isNotNull()
    return df.withColumns(
        {
            "observed_mask": present.cast("double"),
            value: F.coalesce(F.col(value), F.lit(0.0)),
        }
    )


def add_time_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Day of week, day of month and day of year, each scaled to [-0.5, 0.5]."""
    d = F.col(date)
    return df.withColumns(
        {
            "day_of_week": day_of_week_feature(d),
            "day_of_month": day_of_month_feature(d),
            "day_of_year": day_of_year_feature(d),
        }
    )


def add_age_feature(df: DataFrame, pos: str = "pos") -> DataFrame:
    """Log-scaled age ``log10(2 + pos)`` of each position."""
    return df.withColumn("age", age_feature(F.col(pos)))


def stack_features(df: DataFrame, dynamic_cols=()) -> DataFrame:
    """One float vector per day: the three calendar features, age, then any dynamic covariates."""
    parts = ["day_of_week", "day_of_month", "day_of_year", "age", *dynamic_cols]
    return df.withColumn("time_features", F.array(*[F.col(c).cast("float") for c in parts]))


def add_lags(
    df: DataFrame, lags=DAILY_LAGS, key: str = "item_id", pos: str = "pos", value: str = "value"
) -> DataFrame:
    """The values ``lags`` positions earlier in the same series, 0 before the series starts."""
    w = Window.partitionBy(key).orderBy(pos)
    return df.withColumn(
        "lag_values", F.array(*[F.lag(F.col(value), int(k), 0.0).over(w) for k in lags])
    )


def add_context_scale(
    df: DataFrame,
    context: int = 60,
    key: str = "item_id",
    pos: str = "pos",
    value: str = "value",
    mask: str = "observed_mask",
) -> DataFrame:
    """Mean absolute observed value over the ``context`` preceding positions, floored at 1e-10."""
    w = Window.partitionBy(key).orderBy(pos).rowsBetween(-context, -1)
    total = F.coalesce(F.sum(F.abs(F.col(value)) * F.col(mask)).over(w), F.lit(0.0))
    weight = F.coalesce(F.sum(F.col(mask)).over(w), F.lit(0.0))
    scale = total / F.greatest(weight, F.lit(1.0))
    return df.withColumn("scale", F.greatest(scale, F.lit(SCALE_FLOOR)))
