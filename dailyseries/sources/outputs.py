"""Job outputs that replace earlier runs without deleting anything.

A job writes each run into its own new folder ``<base>/runs/<run_id>`` and,
only after the data is committed, a one-row commit record in
``<base>/commits/<run_id>``. Readers take the newest committed run, so a
rerun replaces the earlier output as a whole and a stopped run is never read.
Nothing is removed: older runs stay until their owner clears them.

The default base folder lies under the session's ``spark.checkpoint.dir``,
the folder a cluster shares between its machines.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.sources.shared import shared_root


def default_output(spark: SparkSession, job: str) -> str:
    return os.path.join(shared_root(spark), "dailyseries", job)


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_path(base: str, run_id: str) -> str:
    return os.path.join(base, "runs", run_id)


def commit_run(spark: SparkSession, base: str, run_id: str, manifest: dict | None = None) -> None:
    """Record that the run's data is complete; readers see the run from now on."""
    record = {"run_id": run_id, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    record.update({k: str(v) for k, v in (manifest or {}).items()})
    (
        spark.createDataFrame([record])
        .coalesce(1)
        .write.mode("errorifexists")
        .json(os.path.join(base, "commits", run_id))
    )


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches the path; other errors of the store are not taken for an absence."""
    try:
        spark.read.text(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def latest_run(spark: SparkSession, base: str, **recorded: str) -> str | None:
    """The newest committed run of a job output, or None when there is none.

    With ``recorded`` only runs count whose commit record has these values.
    """
    if not path_exists(spark, os.path.join(base, "commits", "*")):
        return None
    commits = spark.read.json(os.path.join(base, "commits", "*"))
    if not {"run_id", *recorded} <= set(commits.columns):
        return None
    for name, value in recorded.items():
        commits = commits.where(F.col(name) == value)
    row = commits.agg(F.max("run_id").alias("r")).first()
    return None if row is None else row["r"]


def write_run(
    spark: SparkSession,
    df: DataFrame,
    base: str,
    partition_by: tuple[str, ...] = (),
    manifest: dict | None = None,
) -> str:
    """Write ``df`` as a new run of the output at ``base`` and commit it; returns its path.

    Read the run back with ``read_run`` and the frame's schema, which also
    works for a run without rows.
    """
    run_id = new_run_id()
    path = run_path(base, run_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit_run(spark, base, run_id, manifest)
    return path


def read_run(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written run with its known schema; a run without rows reads as empty."""
    return spark.read.schema(schema).parquet(path)


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    run_id = latest_run(spark, base)
    if run_id is None:
        raise FileNotFoundError(f"no committed output under {base}")
    return spark.read.parquet(run_path(base, run_id))
