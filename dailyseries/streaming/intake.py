"""Incremental intake of daily observation files, one row per station and day.

Files are read as a stream. Each micro-batch types and scales its rows, sets
rows with an invalid date aside in a quarantine table, and appends, for every
station and day it holds, only its first row in source order to an
append-only updates table. The current table is the first row in source
order per station and day over all updates, so:

* rows may arrive in any order and any batch split, and a late row replaces
  the held one only when it is earlier in source order;
* a batch replayed after a stop appends rows that are already there, which
  cannot change the result, and the stream checkpoint makes the restart
  resume after the last committed batch, so nothing is lost or doubled;
* no streaming state grows with the number of station-days.

``compact_intake`` rewrites the current table as one new committed run.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.operators import observations as O
from dailyseries.sources import outputs
from dailyseries.sources.tables import table_path

INTAKE_COLUMNS = ("station", "date", "prcp", "tmax", "tmin", "tavg", "source_file", "line_no")


def first_in_source_order(rows: DataFrame) -> DataFrame:
    """Per station and day, the row first in source order (file path, then line number)."""
    best = rows.groupBy("station", "date").agg(
        F.min(F.struct("source_file", "line_no", *O.MEASURES)).alias("_r")
    )
    return best.select("station", "date", *[F.col(f"_r.{c}").alias(c) for c in O.MEASURES], "_r.source_file", "_r.line_no")


def intake_batch(batch: DataFrame, out_dir: str, batch_id: int = 0) -> None:
    """Process one micro-batch: quarantine invalid dates, append the batch's first rows."""
    number = F.lit(batch_id).cast("bigint")
    typed = O.scale_units(O.type_observations(batch)).persist()
    bad = O.quarantined_dates(batch)
    bad.withColumn("batch_id", number).write.mode("append").parquet(os.path.join(out_dir, "quarantine"))
    valid = typed.where(F.col("date").isNotNull())
    first_in_source_order(valid).withColumn("batch_id", number).write.mode("append").parquet(os.path.join(out_dir, "updates"))
    typed.unpersist()


def read_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current intake table: one row per station and valid day, first in source order."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    base = os.path.join(out_dir, "compacted")
    run_id = outputs.latest_run(spark, base)
    if run_id is not None:
        through = int(spark.read.json(os.path.join(base, "commits", run_id)).first()["through"])
        compacted = spark.read.schema(updates.drop("batch_id").schema).parquet(outputs.run_path(base, run_id))
        updates = updates.where(F.col("batch_id") > through).drop("batch_id").unionByName(compacted)
    return first_in_source_order(updates).select(*INTAKE_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows set aside, once each: a batch replayed after a stop has written its rows again."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine")).distinct()


def run_intake(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema=None,
) -> None:
    """Process every file of ``source_dir`` not yet processed, then stop.

    The checkpoint under ``out_dir`` records processed files and batches, so a
    later call resumes with the files that arrived since.
    """
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    stream = reader.schema(schema).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: intake_batch(df, out_dir, batch_id))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def compact_intake(spark: SparkSession, out_dir: str) -> str:
    """Write the current intake table as a new committed run; returns its path.

    Later reads take this run and the updates of the batches after it. Call it between two intakes.
    """
    through = spark.read.parquet(os.path.join(out_dir, "updates")).agg(F.max("batch_id")).first()[0]
    manifest = {"through": -1 if through is None else through}
    return outputs.write_run(spark, read_intake(spark, out_dir), os.path.join(out_dir, "compacted"), manifest=manifest)


def stream_dedupe_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the observations table through the intake and return the current table.

    The default output belongs to the files as they are now: a replaced file starts a new intake.
    """
    if out_dir is None:
        file = [F.col(f"_metadata.file_{x}").cast("string") for x in ("path", "size", "modification_time")]
        files = spark.read.parquet(table_path(tables_dir, "observations")).select(*file).distinct().collect()
        key = hashlib.sha1(repr(sorted(map(tuple, files))).encode("utf-8")).hexdigest()[:12]
        out_dir = outputs.default_output(spark, os.path.join("stream_dedupe_days", key))
    # a pattern, which may match a single file or a folder of files; a plain path would have to be a folder
    run_intake(spark, table_path(tables_dir, "[o]bservations"), out_dir)
    return read_intake(spark, out_dir)
