import datetime as dt
import os
import tempfile

import pytest

from dailyseries.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dailyseries-tests-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="dailyseries-tests",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "shared"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="dailyseries-case-", dir="/tmp")


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def series_frame(spark, values, start="2020-01-01", station="S1", col="tmax", extra=None):
    """A one-station daily grid with ``values`` (None for missing) from ``start``, observed copies kept."""
    d0 = day(start)
    rows = []
    for i, v in enumerate(values):
        row = {"station": station, "date": d0 + dt.timedelta(days=i), col: None if v is None else float(v)}
        row.update(extra or {})
        rows.append(row)
    schema = f"station string, date date, {col} double"
    for k in (extra or {}):
        schema += f", {k} double"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn(f"{col}_obs", df[col])


def column(df, col="tmax", order="date"):
    return [r[col] for r in df.orderBy(order).collect()]
