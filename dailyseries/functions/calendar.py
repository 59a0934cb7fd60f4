"""Calendar parts and model time features of a day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def season(month: Column) -> Column:
    """Meteorological season: December to February 1, March to May 2, and so on."""
    return (F.pmod(month, F.lit(12)) / 3).cast("int") + 1


def day_of_week_feature(d: Column) -> Column:
    """Day of week scaled to [-0.5, 0.5], Monday first."""
    return F.weekday(d) / 6.0 - 0.5


def day_of_month_feature(d: Column) -> Column:
    """Day of month scaled to [-0.5, 0.5]."""
    return (F.dayofmonth(d) - 1) / 30.0 - 0.5


def day_of_year_feature(d: Column) -> Column:
    """Day of year scaled to [-0.5, 0.5]; 31 December of a leap year gives 0.5."""
    return (F.dayofyear(d) - 1) / 365.0 - 0.5


def age_feature(pos: Column) -> Column:
    """Log-scaled age of a series position counted from 0."""
    return F.log10(pos + 2.0)


def time_features(d: Column, pos: Column) -> Column:
    """The stacked daily feature vector [day_of_week, day_of_month, day_of_year, age] in float."""
    return F.array(
        day_of_week_feature(d).cast("float"),
        day_of_month_feature(d).cast("float"),
        day_of_year_feature(d).cast("float"),
        age_feature(pos).cast("float"),
    )
