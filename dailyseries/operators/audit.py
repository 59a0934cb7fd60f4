"""Missing-value audits and split timelines of packed series.

All of them read each target array once with higher-order functions, so a
series of any length is one row of work and nothing is exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailyseries.operators.series import SPLITS


def missing_count(target: str = "target"):
    """Number of null or NaN elements of an array column."""
    return F.size(F.filter(F.col(target), lambda x: x.isNull() | F.isnan(x)))


def nan_details(series: DataFrame) -> DataFrame:
    """For every series with missing targets: split, id, missing count, length and percentage."""
    n = F.size("target")
    return (
        series.select("split", "item_id", missing_count().alias("nan_count"), n.alias("total_length"))
        .where(F.col("nan_count") > 0)
        .select(
            "split",
            "item_id",
            F.col("nan_count").cast("bigint").alias("nan_count"),
            F.col("total_length").cast("bigint").alias("total_length"),
            (F.lit(100.0) * F.col("nan_count") / F.col("total_length")).alias("nan_pct"),
        )
    )


def nan_summary(series: DataFrame) -> DataFrame:
    """Per split: series, series with missing targets, and total missing elements.

    Expects one record per split and item, as ``distinct_records`` returns them.
    """
    missing = missing_count()
    return series.groupBy("split").agg(
        F.count(F.lit(1)).alias("total_series"),
        F.count_if(missing > 0).alias("series_with_nans"),
        F.coalesce(F.sum(missing), F.lit(0)).cast("bigint").alias("total_nans"),
    )


def split_problems(records: DataFrame, h: int = 30) -> DataFrame:
    """Series whose splits are missing or don't nest, one row per item, split and problem.

    In a sound series the train split holds all but the last ``2h`` values of the test split, the validation split all
    but the last ``h``, and start and static features agree. Null and NaN are the same missing value.
    """
    missing_as_null = lambda a: F.transform(a, lambda x: F.when(~F.isnan(x), x))
    record = F.struct(
        "start",
        missing_as_null(F.col("target")).alias("target"),
        "feat_static_cat",
        missing_as_null(F.col("feat_static_real")).alias("feat_static_real"),
    )
    # an item has at most one record per split, so a group holds three at most
    items = records.groupBy("item_id").agg(*[F.max_by(F.when(F.col("split") == s, record), F.when(F.col("split") == s, 1)).alias(s) for s in SPLITS])
    found = [F.when(F.col(s).isNull(), F.struct(F.lit(s).alias("split"), F.lit("missing").alias("problem"))) for s in SPLITS]
    for s, held_out in (("train", 2 * h), ("validation", h)):
        here, test = F.col(s), F.col("test")
        shared = F.least(F.size(here["target"]), F.size(test["target"]))
        sound = {
            "start": here["start"].eqNullSafe(test["start"]),
            "length": F.size(here["target"]) == F.size(test["target"]) - held_out,
            "values": F.slice(here["target"], 1, shared).eqNullSafe(F.slice(test["target"], 1, shared)),
            "station_index": here["feat_static_cat"].eqNullSafe(test["feat_static_cat"]),
            "attributes": here["feat_static_real"].eqNullSafe(test["feat_static_real"]),
        }
        present = here.isNotNull() & test.isNotNull()
        found += [F.when(present & ~ok, F.struct(F.lit(s).alias("split"), F.lit(p).alias("problem"))) for p, ok in sound.items()]
    problems = F.explode(F.filter(F.array(*found), lambda p: p.isNotNull()))
    return items.select("item_id", problems.alias("p")).select("item_id", "p.split", "p.problem")


def split_timeline(series: DataFrame) -> DataFrame:
    """Start, end and length of every split of every series, and the first day it adds.

    Validation adds the days beyond train, test the days beyond validation
    (or beyond train when validation is absent); train adds all of its days.
    """
    n = F.size("target")
    start = F.to_date("start")
    per_item = Window.partitionBy("item_id")
    rows = series.select("item_id", "split", start.alias("start_date"), n.alias("n_values"))
    n_train = F.max(F.when(F.col("split") == "train", F.col("n_values"))).over(per_item)
    n_val = F.max(F.when(F.col("split") == "validation", F.col("n_values"))).over(per_item)
    base = (
        F.when(F.col("split") == "train", F.lit(0))
        .when(F.col("split") == "validation", F.coalesce(n_train, F.lit(0)))
        .otherwise(F.coalesce(n_val, n_train, F.lit(0)))
    )
    return rows.withColumn("_base", base).select(
        "item_id",
        "split",
        "start_date",
        F.when(F.col("n_values") > 0, F.date_add("start_date", F.col("n_values") - 1)).alias("end_date"),
        F.col("n_values").cast("int").alias("n_values"),
        F.when(F.col("n_values") > F.col("_base"), F.date_add("start_date", F.col("_base"))).alias("added_from"),
    )
