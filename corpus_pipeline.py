"""A corpus pipeline: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes the documents that the stage before it kept and returns documents with the same columns;
the last one adds their places in the shards. ``run`` applies all stages in order.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm import decontaminate, mixing, near_duplicates, quality, sharding
from dailyseries.sources.shared import shared_root
from dailyseries.sources.tables import read_table


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules; null and empty texts do not."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; sources come close to their target weights."""
    return mixing.repeat_by_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``shard`` and their ``slot`` in it."""
    return sharding.number_slots(sharding.assign_shards(docs, sharding.even_tree(sharding.SHARDS)))


STAGES = [
    ("quality rules", good_text),
    ("near-duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    base = os.path.join(shared_root(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(base, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
