"""Laws of the queries that have no exact reference SQL, checked on the odd tables."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables
from dailyseries.operators import grid as G
from dailyseries.operators import observations as O
from dailyseries.plans import archive, backtest, cleaning, panel, prepare
from dailyseries.streaming import intake


@pytest.fixture(scope="module")
def odd():
    return tables("odd")


def test_approx_fences_are_within_the_rank_bound(spark, odd):
    approx = {(r["station"], r["column_name"]): r for r in cleaning.approx_iqr_fences(spark, odd).collect()}
    filled = cleaning.fill_station_median(spark, odd).toPandas()
    for (station, col), r in approx.items():
        v = np.sort(filled.loc[filled.station == station, col].dropna().to_numpy())
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.25, r["q1"]), (0.75, r["q3"])):
            ranks = np.flatnonzero(v == got)
            assert len(ranks) and np.min(np.abs(ranks - q * (n - 1))) <= 0.01 * n
        assert r["lower_fence"] == pytest.approx(r["q1"] - 1.5 * (r["q3"] - r["q1"]))


def test_approx_median_is_within_the_rank_bound(spark, odd):
    approx = backtest.approx_forecast_median(spark, odd).toPandas()
    draws = backtest.draws(spark, odd).dropDuplicates(["run_id", "item_id", "sample_id", "step"]).toPandas()
    draws = draws[~draws.value.isna()]
    groups = draws.groupby(["run_id", "item_id", "step"]).value
    for (run, item, step), vals in list(groups)[:200]:
        row = approx[(approx.run_id == run) & (approx.item_id == item) & (approx.step == step)].iloc[0]
        v = np.sort(vals.to_numpy())
        n = len(v)
        assert row.n_samples == n
        ranks = np.flatnonzero(v == row.median_approx)
        assert np.min(np.abs(ranks - (n - 1) / 2)) <= max(1, 0.01 * n)


def test_packed_targets_are_the_cleaned_grid(spark, odd):
    packed = prepare.pack_series(spark, odd).where("split = 'test'").collect()
    cleaned = cleaning.replace_iqr_outliers(spark, odd).select("station", "date", "tmax").toPandas()
    for rec in packed[:5]:
        want = cleaned[cleaned.station == rec["item_id"]].sort_values("date").tmax.to_numpy(dtype=np.float32)
        np.testing.assert_array_equal(np.asarray(rec["target"], dtype=np.float32), want)
    train = {r["item_id"]: r for r in prepare.pack_series(spark, odd).where("split = 'train'").collect()}
    for rec in packed[:5]:
        assert list(train[rec["item_id"]]["target"]) == list(rec["target"])[: len(rec["target"]) - 60]


def test_source_counts_agree_with_each_step(spark, odd):
    counts = {(r["column_name"], r["source"]): r["n_values"] for r in cleaning.imputation_source_counts(spark, odd).collect()}
    grid_rows = cleaning.resample_daily(spark, odd).count()
    steps = [
        ("observed", cleaning.resample_daily),
        ("interpolate_linear", cleaning.interpolate_linear),
        ("fill_month_median", cleaning.fill_month_median),
        ("fill_rolling_median", cleaning.fill_rolling_median),
        ("fill_forward_backward", cleaning.fill_forward_backward),
        ("fill_station_median", cleaning.fill_station_median),
    ]
    for col in ("tmax", "tmin"):
        assert sum(v for (c, _), v in counts.items() if c == col) == grid_rows
        supplied = 0
        for name, query in steps:
            supplied += counts[(col, name)]
            assert query(spark, odd).where(F.col(col).isNotNull()).count() == supplied, (col, name)


def test_stream_intake_equals_batch_dedupe(spark, odd, scratch_dir):
    got = sorted(intake.stream_dedupe_days(spark, odd, out_dir=scratch_dir).collect())
    rows = O.scale_units(O.parse_observations(panel.observations(spark, odd)))
    want = sorted(G.dedupe_days(rows).select(*intake.INTAKE_COLUMNS).collect())
    assert got == want


def test_windows_match_a_brute_force_cut(spark, odd):
    windows = {r["item_id"]: r for r in archive.cut_windows(spark, odd).collect()}
    longs = archive.add_observed_mask(spark, odd, split="test").toPandas()
    feats = archive.stack_features(spark, odd, split="test").toPandas()
    origins = {r["item_id"]: r["origin"] for r in archive.backtest_origins(spark, odd).collect()}
    for item, origin in list(origins.items())[:4]:
        w = windows[item]
        s = longs[longs.item_id == item].set_index("pos")
        f = feats[feats.item_id == item].set_index("pos")
        for k, p in enumerate(range(origin - 1153, origin)):
            if p < 0:
                assert (w["past_values"][k], w["past_observed_mask"][k], w["past_is_pad"][k]) == (0.0, 0.0, 1.0)
            else:
                assert w["past_values"][k] == pytest.approx(s.loc[p, "value"], rel=1e-6)
                assert w["past_observed_mask"][k] == s.loc[p, "observed_mask"]
                assert w["past_time_features"][k] == pytest.approx(list(f.loc[p, "time_features"]), rel=1e-6)
        assert len(w["future_time_features"]) == 30


def test_training_export_is_reproducible_and_batched(spark, odd, scratch_dir):
    a = archive.export_training_windows(spark, odd, out_dir=scratch_dir + "/a")
    b = archive.export_training_windows(spark, odd, out_dir=scratch_dir + "/b")
    key = lambda df: sorted((r["item_id"], r["forecast_start"], r["batch_id"]) for r in df.select("item_id", "forecast_start", "batch_id").collect())
    assert key(a) == key(b)
    sizes = [r["count"] for r in a.groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert all(s == 256 for s in sizes[:-1]) and 0 < sizes[-1] <= 256
    row = a.first()
    assert len(row["future_values"]) == 30 and len(row["past_values"]) == 1153
