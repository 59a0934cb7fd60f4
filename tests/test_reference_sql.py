"""Each query with reference SQL returns the same rows in Spark and in DuckDB."""

import datetime as dt
import importlib
import math
import os

import duckdb
import numpy as np
import pytest

from conftest import tables
from dailyseries.plans.sql import oracle_queries

PLAN_MODULES = ("cleaning", "prepare", "archive", "backtest", "ingest", "training")
TABLES = ("observations", "station_csv_lines", "series_archive", "forecast_draws", "model_runs")


def spark_query(name):
    for mod in PLAN_MODULES:
        fn = getattr(importlib.import_module(f"dailyseries.plans.{mod}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_key(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(v) for v in row) for row in res.fetchall()]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, name, folder):
    d = tables(folder)
    cols, want = duckdb_rows(d, oracle_queries()[name])
    df = spark_query(name)(spark, d)
    assert df.columns == cols
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(want)
    assert rows_key(got) == rows_key(want)
