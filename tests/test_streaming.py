import os

import pyarrow as pa
import pyarrow.parquet as pq

from dailyseries.operators import grid as G
from dailyseries.operators import observations as O
from dailyseries.streaming import intake

RAW = (
    "station string, date string, prcp string, tmax string, tmin string, tavg string, "
    "source_file string, line_no bigint"
)


NAMES = ["station", "date", "prcp", "tmax", "tmin", "tavg", "source_file", "line_no"]
ARROW = pa.schema([(n, pa.int64() if n == "line_no" else pa.string()) for n in NAMES])


def write_batch(spark, folder, name, rows):
    """Drop one arriving file into the watched folder."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(NAMES, r)) for r in rows], schema=ARROW)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_intake_resumes_and_lets_earlier_late_rows_win(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "intake")
    first = [
        ("S", "2020-01-01", "1", "100", None, None, "b.csv", 5),
        ("S", "2020-01-02", "2", "110", None, None, "b.csv", 6),
        ("S", "2020-02-30", "2", "110", None, None, "b.csv", 7),
        ("T", "2020-01-01", None, None, None, None, "t.csv", 2),
    ]
    write_batch(spark, src, "batch1", first)
    schema = spark.createDataFrame([], RAW).schema
    intake.run_intake(spark, src, out, file_glob="*.parquet", schema=schema)
    late = [
        ("S", "2020-01-01", "9", "999", None, None, "a.csv", 99),
        ("S", "2020-01-02", "9", "999", None, None, "c.csv", 1),
    ]
    write_batch(spark, src, "batch2", late)
    intake.run_intake(spark, src, out, file_glob="*.parquet", schema=schema)
    intake.run_intake(spark, src, out, file_glob="*.parquet", schema=schema)
    got = sorted(intake.read_intake(spark, out).collect())
    everything = spark.createDataFrame(first + late, RAW)
    want = sorted(
        G.dedupe_days(O.scale_units(O.parse_observations(everything)))
        .select(*intake.INTAKE_COLUMNS)
        .collect()
    )
    assert got == want
    by_key = {(r["station"], str(r["date"])): r for r in got}
    assert by_key[("S", "2020-01-01")]["tmax"] == 99.9 and by_key[("S", "2020-01-02")]["tmax"] == 11.0
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1


def test_compaction_writes_the_current_table(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "intake")
    rows = [
        ("S", "2020-01-01", "1", "100", None, None, "b.csv", 5),
        ("S", "2020-01-01", "1", "150", None, None, "a.csv", 9),
        ("S", "2020-01-02", "2", "110", None, None, "b.csv", 6),
    ]
    write_batch(spark, src, "only", rows)
    intake.run_intake(spark, src, out, file_glob="*.parquet", schema=spark.createDataFrame([], RAW).schema)
    path = intake.compact_intake(spark, out)
    assert sorted(spark.read.parquet(path).collect()) == sorted(intake.read_intake(spark, out).collect())
    assert {r["tmax"] for r in spark.read.parquet(path).collect()} == {15.0, 11.0}


def test_replayed_batches_and_compaction_double_nothing(spark, scratch_dir):
    rows = [("S", "2020-01-01", "1", "100", None, None, "b.csv", 5), ("S", "2020-02-30", "2", "110", None, None, "b.csv", 7)]
    batch = spark.createDataFrame(rows, RAW)
    for _ in range(2):
        intake.intake_batch(batch, scratch_dir, 0)
    assert intake.read_quarantine(spark, scratch_dir).count() == 1 == intake.read_intake(spark, scratch_dir).count()
    intake.compact_intake(spark, scratch_dir)
    intake.intake_batch(spark.createDataFrame([("S", "2020-01-01", "1", "150", None, None, "a.csv", 1), ("T", "2020-01-01", "1", "7", None, None, "t.csv", 1)], RAW), scratch_dir, 1)
    assert {(r["station"], r["tmax"]) for r in intake.read_intake(spark, scratch_dir).collect()} == {("S", 15.0), ("T", 0.7)}


def test_a_replaced_file_is_read_again(spark, scratch_dir):
    for value in ("100", "2000"):
        write_batch(spark, scratch_dir, "observations", [("S", "2020-01-01", "1", value, None, None, "b.csv", 5)])
        assert intake.stream_dedupe_days(spark, scratch_dir).first()["tmax"] == int(value) / 10


def test_a_table_may_be_a_folder_of_files(spark, scratch_dir):
    for name, line in (("part-0", 5), ("part-1", 4)):
        write_batch(spark, os.path.join(scratch_dir, "observations.parquet"), name, [("S", "2020-01-01", "1", str(line * 10), None, None, "b.csv", line)])
    assert [(r["line_no"], r["tmax"]) for r in intake.stream_dedupe_days(spark, scratch_dir).collect()] == [(4, 4.0)]
