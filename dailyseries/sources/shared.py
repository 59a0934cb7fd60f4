"""The folder that a cluster's machines share, and results kept there for several later uses."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and then gets a new temporary folder. On a cluster
    that is an error, because the machines don't see each other's local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="dailyseries-shared-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it from there.

    Losing an executor then costs no recomputation, and the plan starts anew at the written rows.
    """
    sc = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame) -> DataFrame:
    """Like ``keep``, as a compressed Parquet table: smaller for many narrow rows.

    The table stays in the shared folder under ``kept`` until the folder's owner clears it.
    """
    path = os.path.join(shared_root(df.sparkSession), "kept", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
