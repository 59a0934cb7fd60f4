"""Backtest evaluation: sample summaries, alignment with actuals, MASE, sMAPE, reports.

Sample paths arrive in long form, one row per run, item, sample and step.
Each ``(run, item, step)`` group holds one value per sample path, so its size
is bounded by the number of paths a forecaster draws; the set of paths is
collected once per group (repeats collapse) and the median, mean and
deviation are read from that one sorted array. Actual values are read from the
tail of each packed test series, so only the last days of a series are
shuffled, never its whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailyseries.functions.parsing import nan_to_null
from dailyseries.operators.series import distinct_records, series_tail

EPS = 2.220446049250313e-16
STEP_KEY = ("run_id", "item_id", "step")


def _median_of_sorted(a: Column, k: Column) -> Column:
    """Median of a sorted array with ``k`` elements: the middle one or the mean of the two middle."""
    lower = F.try_element_at(a, F.greatest(F.floor((k + 1) / 2).cast("int"), F.lit(1)))
    upper = F.try_element_at(a, F.floor(k / 2).cast("int") + 1)
    return F.when(k == 0, F.lit(None)).when(F.pmod(k, F.lit(2)) == 1, lower).otherwise((lower + upper) / 2.0)


def sample_stats(draws: DataFrame, keys=STEP_KEY, with_values: bool = False) -> DataFrame:
    """Per run, item and step: count, median, mean and population deviation of the sample values.

    Rows repeated for the same sample count once; NaN values are missing. ``with_values`` adds the
    sorted values themselves as ``samples``.
    """
    sets = draws.groupBy(*keys).agg(
        F.collect_set(F.struct("sample_id", nan_to_null("value").alias("v"))).alias("_s"),
        F.max("date").alias("date"),
    )
    vals = F.array_sort(F.filter(F.transform("_s", lambda s: s["v"]), lambda v: v.isNotNull()))
    staged = sets.select(*keys, "date", vals.alias("_v")).withColumn("_k", F.size("_v"))
    k = F.col("_k")
    mean = F.aggregate("_v", F.lit(0.0), lambda acc, v: acc + v) / k
    staged = staged.withColumn("mean", F.when(k > 0, mean))
    var = F.aggregate("_v", F.lit(0.0), lambda acc, v: acc + (v - F.col("mean")) * (v - F.col("mean"))) / k
    return staged.select(
        *keys,
        "date",
        k.cast("bigint").alias("n_samples"),
        _median_of_sorted(F.col("_v"), k).alias("median"),
        "mean",
        F.when(k > 0, F.sqrt(var)).alias("std"),
        *([F.col("_v").alias("samples")] if with_values else []),
    )


def forecast_median(draws: DataFrame) -> DataFrame:
    """Point forecast: the median over sample paths per run, series and step."""
    return sample_stats(draws).select(*STEP_KEY, "date", "median")


def forecast_band(draws: DataFrame, k: float = 1.0) -> DataFrame:
    """Mean plus and minus ``k`` population standard deviations per run, series and step."""
    s = sample_stats(draws)
    return s.select(
        *STEP_KEY,
        "mean",
        "std",
        (F.col("mean") - k * F.col("std")).alias("lower"),
        (F.col("mean") + k * F.col("std")).alias("upper"),
    )


def approx_forecast_median(draws: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median per run, series and step from mergeable quantile sketches."""
    once = draws.dropDuplicates(["run_id", "item_id", "sample_id", "step"])
    v = nan_to_null("value")
    return once.groupBy(*STEP_KEY).agg(
        F.count(v).alias("n_samples"),
        F.percentile_approx(v, 0.5, accuracy).alias("median_approx"),
    )


def test_records(series: DataFrame, split: str = "test") -> DataFrame:
    """One record per item of a split; an item with two differing records stops the query."""
    recs = series.where(F.col("split") == split)
    fingerprint = F.hash("start", "target", "feat_static_cat", "feat_static_real")
    versions = recs.groupBy("item_id").agg(
        F.min(fingerprint).alias("_lo"),
        F.max(fingerprint).alias("_hi"),
        F.first(F.struct("start", "target")).alias("_r"),
    )
    checked = F.when(
        F.col("_lo") != F.col("_hi"),
        F.raise_error(F.concat(F.lit("two differing test records for item "), F.col("item_id"))),
    )
    return versions.select(
        "item_id",
        F.coalesce(checked.cast("timestamp_ntz"), F.col("_r.start")).alias("start"),
        F.col("_r.target").alias("target"),
    )


def align_forecast(medians: DataFrame, tests: DataFrame, h: int = 30, keep=()) -> DataFrame:
    """Pair each point forecast with the actual value of its day among the last ``h`` days.

    ``keep`` names further columns of ``medians`` to carry along.
    """
    tail = series_tail(tests, h)
    joined = medians.join(tail, "item_id")
    pos = F.datediff("date", "start")
    held_out = (pos >= F.col("n") - h) & (pos <= F.col("n") - 1) & (pos >= 0)
    actual = F.try_element_at("tail", (pos - F.col("tail_first") + 1).cast("int"))
    return joined.where(held_out).select(
        "run_id",
        "item_id",
        "step",
        "date",
        F.col("median").alias("forecast"),
        nan_to_null(actual.cast("double")).alias("actual"),
        *keep,
    )


def naive_error(tests: DataFrame, h: int = 30, periodicity: int = 1) -> DataFrame:
    """Per item: mean absolute ``m``-step change over the history before the last ``h`` days."""
    n = F.size("target")
    hist = F.greatest(n - h, F.lit(0))
    m = int(periodicity)

    def ok(x):
        return x.isNotNull() & ~F.isnan(x)

    pairs = F.filter(
        F.transform(
            F.sequence(F.lit(m), hist - 1) if m > 0 else F.array(),
            lambda t: F.struct(
                F.element_at("target", t + 1).cast("double").alias("a"),
                F.element_at("target", t - m + 1).cast("double").alias("b"),
            ),
        ),
        lambda p: ok(p["a"]) & ok(p["b"]),
    )
    staged = tests.select("item_id", F.when(hist > m, pairs).otherwise(F.array()).alias("_p"))
    total = F.aggregate("_p", F.lit(0.0), lambda acc, p: acc + F.abs(p["a"] - p["b"]))
    k = F.size("_p")
    return staged.select("item_id", F.when(k > 0, total / k).alias("naive"))


def _paired(aligned: DataFrame) -> DataFrame:
    return aligned.where(F.col("forecast").isNotNull() & F.col("actual").isNotNull())


def mase(aligned: DataFrame, tests: DataFrame, h: int = 30, periodicity: int = 1) -> DataFrame:
    """Mean absolute scaled error per run and series; null without a step pair or history pair."""
    keys = aligned.select("run_id", "item_id").distinct()
    mae = _paired(aligned).groupBy("run_id", "item_id").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae")
    )
    naive = naive_error(tests, h, periodicity)
    return (
        keys.join(mae, ["run_id", "item_id"], "left")
        .join(naive, "item_id", "left")
        .select(
            "run_id",
            "item_id",
            F.when(F.col("naive").isNotNull(), F.col("mae") / F.greatest("naive", F.lit(EPS))).alias("mase"),
        )
    )


def smape_term(f: Column, y: Column) -> Column:
    """One step's symmetric error, between 0 and 2; 0 when both are 0."""
    return 2.0 * F.abs(f - y) / (F.greatest(F.abs(y), F.lit(EPS)) + F.greatest(F.abs(f), F.lit(EPS)))


def smape(aligned: DataFrame) -> DataFrame:
    """Symmetric mean absolute percentage error per run and series; null without a step pair."""
    both = F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    return aligned.groupBy("run_id", "item_id").agg(
        F.avg(F.when(both, smape_term(F.col("forecast"), F.col("actual")))).alias("smape")
    )


def backtest_scores(aligned: DataFrame, tests: DataFrame, h: int = 30) -> DataFrame:
    """MASE and sMAPE side by side per run and series, with the number of steps scored."""
    both = F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    per = aligned.groupBy("run_id", "item_id").agg(
        F.avg(F.when(both, F.abs(F.col("forecast") - F.col("actual")))).alias("mae"),
        F.avg(F.when(both, smape_term(F.col("forecast"), F.col("actual")))).alias("smape"),
        F.count_if(both).alias("n_steps"),
    )
    return per.join(naive_error(tests, h), "item_id", "left").select(
        "run_id",
        "item_id",
        F.when(F.col("naive").isNotNull(), F.col("mae") / F.greatest("naive", F.lit(EPS))).alias("mase"),
        "smape",
        F.col("n_steps").cast("bigint").alias("n_steps"),
    )


def backtest_summary(scores: DataFrame) -> DataFrame:
    """Unweighted mean MASE and sMAPE over each run's scored series."""
    return scores.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.avg("mase").alias("mean_mase"),
        F.avg("smape").alias("mean_smape"),
    )


def ranked_probability_score(samples: Column, actual: Column) -> Column:
    """Continuous ranked probability score of sorted sample values: 0 is best, in the unit of the values.

    It is the mean distance to the actual value less half the mean distance between two samples. In sorted order the
    value at place ``i`` of ``k`` enters the sum of all distances ``2i - k - 1`` times, so no pairs are formed.
    """
    k = F.size(samples)
    to_actual = F.aggregate(samples, F.lit(0.0), lambda total, x: total + F.abs(x - actual))
    weighted = F.transform(samples, lambda x, i: x * (2 * i - k + 1))
    between = F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x)
    return to_actual / k - between / (k * k)


def accuracy_by_step(draws: DataFrame, tests: DataFrame, h: int = 30) -> DataFrame:
    """Per run and step: scored items, error, bias, coverage of the band and probabilistic score."""
    stats = sample_stats(draws, with_values=True)
    aligned = _paired(align_forecast(stats, tests, h, keep=("mean", "std", "samples")))
    error = F.col("forecast") - F.col("actual")
    inside = F.col("actual").between(F.col("mean") - F.col("std"), F.col("mean") + F.col("std"))
    return aligned.groupBy("run_id", "step").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(ranked_probability_score(F.col("samples"), F.col("actual"))).alias("crps"),
    )


def last_observed(tests: DataFrame, h: int = 30) -> DataFrame:
    """Per item the last value before the held-out days, null if there is none."""
    earlier = F.slice("target", 1, F.greatest(F.size("target") - h, F.lit(0)))
    known = F.filter(earlier, lambda x: x.isNotNull() & ~F.isnan(x))
    return tests.select("item_id", F.try_element_at(known, F.lit(-1)).cast("double").alias("last_value"))


def against_persistence(aligned: DataFrame, tests: DataFrame, h: int = 30) -> DataFrame:
    """Per run: mean scores of its forecasts and of the last observed value repeated, on the same steps.

    ``win_share`` is the share of the scored series where the run's MASE is the smaller one.
    """
    both = F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    steps = aligned.join(last_observed(tests, h), "item_id", "left")
    means = {}
    for prefix, forecast in (("", F.col("forecast")), ("persistence_", F.col("last_value"))):
        means[f"{prefix}mae"] = F.abs(forecast - F.col("actual"))
        means[f"{prefix}smape"] = smape_term(forecast, F.col("actual"))
    per_item = steps.groupBy("run_id", "item_id").agg(*[F.avg(F.when(both, c)).alias(name) for name, c in means.items()])
    naive = F.greatest("naive", F.lit(EPS))
    scored = per_item.join(naive_error(tests, h), "item_id", "left").withColumn("counts", F.col("naive").isNotNull() & F.col("mae").isNotNull())
    mean = lambda c: F.avg(F.when(F.col("counts"), c))
    return scored.groupBy("run_id").agg(
        F.count_if("counts").alias("n_items"),
        mean(F.col("mae") / naive).alias("mean_mase"),
        mean(F.col("smape")).alias("mean_smape"),
        mean(F.col("persistence_mae") / naive).alias("persistence_mase"),
        mean(F.col("persistence_smape")).alias("persistence_smape"),
        mean((F.col("mae") / naive < F.col("persistence_mae") / naive).cast("double")).alias("win_share"),
    )


def forecast_report(
    aligned_keys: DataFrame, stats: DataFrame, tests: DataFrame, h: int = 30, k: float = 1.0
) -> DataFrame:
    """The last ``2h`` actual days of each scored series with median and band where forecast."""
    tail = series_tail(tests, 2 * h).select(
        "item_id",
        F.posexplode("tail").alias("_i", "_v"),
        "start",
        "tail_first",
    )
    days = tail.select(
        "item_id",
        F.date_add("start", (F.col("tail_first") + F.col("_i")).cast("int")).alias("date"),
        nan_to_null(F.col("_v").cast("double")).alias("actual"),
    )
    band = stats.select(
        "run_id",
        "item_id",
        "date",
        "median",
        "mean",
        (F.col("mean") - k * F.col("std")).alias("lower"),
        (F.col("mean") + k * F.col("std")).alias("upper"),
    )
    return (
        aligned_keys.join(days, "item_id")
        .join(band, ["run_id", "item_id", "date"], "left")
        .select("run_id", "item_id", "date", "actual", "median", "mean", "lower", "upper")
    )
