import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import column, series_frame
from dailyseries.operators import impute as I
from dailyseries.operators.spline import evaluate_spline, not_a_knot_moments, spline_at


def test_linear_interpolation_limit_and_trailing_values(spark):
    values = [None, 0] + [None] * 9 + [10] + [None] * 8
    df = series_frame(spark, values)
    out = column(I.interpolate_linear(df, ("tmax",), limit=7, within=None))
    expected = [None, 0, 1, 2, 3, 4, 5, 6, 7, None, None, 10, 10, 10, 10, 10, 10, 10, 10, None]
    assert [None if e is None else pytest.approx(e) for e in expected] == out


def test_linear_interpolation_links_the_same_month_across_years(spark):
    rows = []
    start = dt.date(2020, 1, 30)
    for i in range((dt.date(2021, 1, 2) - start).days + 1):
        d = start + dt.timedelta(days=i)
        v = 0.0 if d == start else 9.0 if d == dt.date(2021, 1, 2) else None
        rows.append(("S", d, v))
    df = spark.createDataFrame(rows, "station string, date date, tmax double")
    out = {r["date"]: r["tmax"] for r in I.interpolate_linear(df, ("tmax",)).collect()}
    assert out[dt.date(2020, 1, 31)] == pytest.approx(3.0)
    assert out[dt.date(2021, 1, 1)] == pytest.approx(6.0)


def test_linear_interpolation_matches_pandas_per_month(spark):
    rng = np.random.default_rng(7)
    n = 900
    values = rng.normal(10, 5, n)
    values[rng.random(n) < 0.35] = np.nan
    values[100:140] = np.nan  # made-up long outage
    df = series_frame(spark, [None if np.isnan(v) else v for v in values], start="2018-01-01")
    got = np.array([np.nan if v is None else v for v in column(I.interpolate_linear(df, ("tmax",)))])
    s = pd.Series(values, index=pd.date_range("2018-01-01", periods=n, freq="D"))
    want = s.groupby(s.index.month).transform(lambda g: g.interpolate(method="linear", limit=7)).to_numpy()
    np.testing.assert_allclose(got, want, rtol=0, atol=1e-9, equal_nan=True)


def test_month_median_uses_values_as_first_observed(spark):
    df = series_frame(spark, [1, None, 2, None, 10, None], start="2020-03-01")
    # An earlier step filled one value; the median still comes from 1, 2 and 10.
    interpolated = df.withColumn("tmax", F.when(F.col("date") == "2020-03-02", 50.0).otherwise(F.col("tmax")))
    out = column(I.fill_month_median(interpolated, ("tmax",)))
    assert out == [1, 50, 2, 2, 10, 2]


def test_rolling_median_window_three(spark):
    df = series_frame(spark, [1, None, 5, None, None, None, 9])
    out = column(I.fill_rolling_median(df, ("tmax",), window=3))
    assert out == [1, 3, 5, 5, None, 9, 9]


def test_rolling_median_matches_pandas(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 3, 400)
    values[rng.random(400) < 0.4] = np.nan
    df = series_frame(spark, [None if np.isnan(v) else v for v in values])
    got = np.array([np.nan if v is None else v for v in column(I.fill_rolling_median(df, ("tmax",)))])
    s = pd.Series(values)
    want = s.fillna(s.rolling(window=15, center=True, min_periods=1).median()).to_numpy()
    np.testing.assert_allclose(got, want, atol=1e-12, equal_nan=True)


def test_forward_then_backward_fill_limit_two(spark):
    df = series_frame(spark, [1, None, None, None, None, None, 7])
    out = column(I.fill_forward_backward(df, ("tmax",), limit=2))
    assert out == [1, 1, 1, None, 7, 7, 7]


def test_forward_backward_matches_pandas(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(0, 1, 600)
    values[rng.random(600) < 0.5] = np.nan
    values[200:400] = np.nan
    df = series_frame(spark, [None if np.isnan(v) else v for v in values])
    got = np.array([np.nan if v is None else v for v in column(I.fill_forward_backward(df, ("tmax",)))])
    want = pd.Series(values).ffill(limit=60).bfill(limit=60).to_numpy()
    np.testing.assert_allclose(got, want, equal_nan=True)


def test_station_median_and_never_observed_column(spark):
    df = series_frame(spark, [1, None, 3, 10], extra={"tmin": None})
    df = df.withColumn("tmin_obs", df["tmin"])
    out = I.fill_station_median(df, ("tmax", "tmin")).orderBy("date").collect()
    assert [r["tmax"] for r in out] == [1, 3, 3, 10]
    assert all(r["tmin"] is None for r in out)


def test_iqr_outliers_replaced_by_column_median_or_range_median(spark):
    df = series_frame(spark, [1, 2, 3, 4, 100])
    assert column(I.replace_iqr_outliers(df, ("tmax",))) == [1, 2, 3, 4, 3]
    with_min = series_frame(spark, [1, 2, 3, 4, 100], extra={"tmin": 0.0})
    with_min = with_min.withColumn("tmin_obs", with_min["tmin"]).withColumn(
        "tmax_obs", with_min["tmax_obs"] * 0 + 8.0
    )
    # Observed range median is 8 - 0 = 8 here; fences come from the filled values.
    out = column(I.replace_iqr_outliers(with_min, ("tmax",), replace_with="temp_range_median"))
    assert out == [1, 2, 3, 4, 8]


def test_values_on_a_fence_stay(spark):
    # q1 = 2, q3 = 4, fences -1 and 7: 7 stays.
    df = series_frame(spark, [1, 2, 3, 4, 7])
    assert column(I.replace_iqr_outliers(df, ("tmax",))) == [1, 2, 3, 4, 7]


def test_clamp_non_negative_keeps_nulls(spark):
    df = series_frame(spark, [-1, None, 2], col="prcp")
    assert column(I.clamp_non_negative(df), "prcp") == [0, None, 2]


def test_spline_reproduces_a_cubic():
    x = np.array([0.0, 1.0, 2.0, 5.0, 6.0])
    y = x**3
    m = not_a_knot_moments(x, y)
    assert evaluate_spline(x, y, m, np.array([3.0, 4.0])) == pytest.approx([27.0, 64.0])


def _dense_not_a_knot(x, y):
    """Brute force: solve the full (n x n) system of moments, with both end conditions."""
    n = len(x)
    h = np.diff(x)
    a = np.zeros((n, n))
    b = np.zeros(n)
    a[0, 0], a[0, 1], a[0, 2] = h[1], -(h[0] + h[1]), h[0]
    a[-1, -3], a[-1, -2], a[-1, -1] = h[-1], -(h[-2] + h[-1]), h[-2]
    for i in range(1, n - 1):
        a[i, i - 1], a[i, i], a[i, i + 1] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
        b[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    return np.linalg.solve(a, b)


def test_spline_moments_match_a_dense_solve():
    rng = np.random.default_rng(5)
    x = np.sort(rng.choice(np.arange(200), 40, replace=False)).astype(float)
    y = rng.normal(0, 1, 40)
    np.testing.assert_allclose(not_a_knot_moments(x, y), _dense_not_a_knot(x, y), rtol=1e-8, atol=1e-8)


def test_spline_stays_between_known_points():
    v = np.array([np.nan, 1, 2, np.nan, np.nan, 3, 4, np.nan])
    out = spline_at(v, np.array([0, 3, 4, 7]))
    assert list(np.isnan(out)) == [True, False, False, True]


def test_log_cubic_fills_only_inner_gap_heads(spark):
    values = [None, 1, 2, None, None, 3, 4] + [None] * 12 + [5, None]
    out = column(I.interpolate_log_cubic(series_frame(spark, values, col="prcp")), "prcp")
    assert [i for i, v in enumerate(out) if v is None] == [0, 17, 18, 20]


def test_log_cubic_counts_the_gap_from_a_value_without_logarithm(spark):
    values = [1, 2, 3, -5] + [None] * 12 + [4, 5]  # -5 has no logarithm but is no gap
    out = column(I.interpolate_log_cubic(series_frame(spark, values, col="prcp")), "prcp")
    assert out[3] == 0 and [i for i, v in enumerate(out) if v is None] == [14, 15]


def test_log_cubic_step_on_spark(spark):
    values = [0, 1, 8, None, None, 125, 216, 343]
    df = series_frame(spark, values, col="prcp")
    out = column(I.interpolate_log_cubic(df), "prcp")
    logs = np.log1p(np.array([0, 1, 8, 125, 216, 343], dtype=float) + 0.01)
    x = np.array([0, 1, 2, 5, 6, 7], dtype=float)
    m = not_a_knot_moments(x, logs)
    fill = np.expm1(evaluate_spline(x, logs, m, np.array([3.0, 4.0]))) - 0.01
    assert out[:3] == [0, 1, 8] and out[5:] == [125, 216, 343]
    assert out[3:5] == pytest.approx(list(np.maximum(fill, 0)))


def test_log_cubic_without_gaps_and_as_written_offset(spark):
    df = series_frame(spark, [0, 5], col="prcp")
    assert column(I.interpolate_log_cubic(df), "prcp") == [0, 5]
    assert column(I.interpolate_log_cubic(df, offset=0.01), "prcp") == pytest.approx([0.01, 5.01])


def test_log_cubic_floors_known_negatives(spark):
    df = series_frame(spark, [-1, 2, None], col="prcp")
    assert column(I.interpolate_log_cubic(df), "prcp") == [0, 2, None]


def test_iqr_replacement_matches_pandas_quantiles(spark):
    rng = np.random.default_rng(9)
    values = rng.normal(15, 6, 500)
    values[rng.choice(500, 12, replace=False)] += 90  # made-up spikes
    df = series_frame(spark, list(map(float, values)))
    got = np.array(column(I.replace_iqr_outliers(df, ("tmax",))))
    s = pd.Series(values)
    q1, q3 = s.quantile([0.25, 0.75])
    iqr = q3 - q1
    want = np.where((s < q1 - 1.5 * iqr) | (s > q3 + 1.5 * iqr), s.median(), s)
    np.testing.assert_allclose(got, want, rtol=0, atol=1e-9)
