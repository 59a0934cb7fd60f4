"""Shards chosen by descending a weighted tree of regions, racks and shards with hash draws.

At every level each child draws ``-ln(u) / weight`` with ``u`` hashed from the row's key and the
child's name, and the smallest draw wins, so children receive rows in proportion to their weights.
A draw depends only on the key and the child, so a change of one child's weight moves rows only into
or out of that child's subtree. A new shard opens its own region while the others keep their weights:
rows move only into it.

Rules for odd input: a null key is hashed as one fixed value of its own; a null text has no bytes;
repeated rows go to the same shard, on slots of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.sources.tables import read_table

# region name -> rack name -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]

SHARDS = 16
RACKS_PER_REGION = 2
SHARDS_PER_RACK = 4
# Slots are numbered in this many pieces of a shard, so that no task sorts a whole shard.
SLOT_PIECES = 1024


def even_tree(shards: int) -> Tree:
    """Equal shards: the first ``SHARDS`` in racks of four and regions of two racks, each later one as ``grow`` adds it.

    So every step from one number of shards to the next moves rows only into the new shard, once there are
    ``SHARDS`` of them.
    """
    tree: Tree = {}
    for s in range(min(shards, SHARDS)):
        region, rack = divmod(s // SHARDS_PER_RACK, RACKS_PER_REGION)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    for _ in range(SHARDS, shards):
        tree = grow(tree)
    return tree


def grow(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    new = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-of-{new}": {"rack0": {new: weight}}}


def _weight(node: dict | float) -> float:
    return node if isinstance(node, float) else sum(map(_weight, node.values()))


def place(key: Column, tree: Tree) -> Column:
    """The shard of a key: three weighted draws, one per level."""

    def options(node: dict, path: tuple) -> Column:
        """What can be drawn at one level: name, weight, and place (or number, for a shard)."""
        drawn = [(name, child) for name, child in node.items() if _weight(child) > 0]
        return F.array(
            *[
                F.struct(
                    F.lit("/".join(map(str, (*path, name)))).alias("name"),
                    F.lit(_weight(child)).alias("weight"),
                    F.lit(name if isinstance(child, float) else at).alias("at"),
                )
                for at, (name, child) in enumerate(drawn)
            ]
        )

    def draw(choices: Column) -> Column:
        def chance(c: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(key, c["name"]), 11)
            return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / c["weight"]).alias("draw"), c["at"].alias("at"))

        return F.array_min(F.transform(choices, chance))["at"]

    regions = {name: racks for name, racks in tree.items() if _weight(racks) > 0}
    racks = {name: [(n, shards) for n, shards in node.items() if _weight(shards) > 0] for name, node in regions.items()}
    region = draw(options(regions, ()))
    rack = draw(F.get(F.array(*[options(dict(node), (name,)) for name, node in racks.items()]), region))
    shards = F.array(*[F.array(*[options(node, (name, n)) for n, node in found]) for name, found in racks.items()])
    return draw(F.get(F.get(shards, region), rack))


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """All rows and columns with their shard; a column of that name is replaced."""
    return docs.withColumn(shard, place(F.col(f"`{key}`"), tree).cast("int"))


def number_slots(placed: DataFrame, key: str = "doc_id", shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Pieces of a shard are numbered apart and then shifted by the rows in the pieces before them. The
    table of shifts has at most shards x ``SLOT_PIECES`` rows.
    """
    piece = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit("slot")), F.lit(SLOT_PIECES)).cast("int")
    counts = placed.groupBy(F.col(f"`{shard}`").alias("__shard"), piece.alias("__piece")).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy("__shard").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("__shard", "__piece", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__shift"))
    within = Window.partitionBy(f"`{shard}`", "__at").orderBy(f"`{key}`")
    numbered = placed.withColumn("__at", piece).withColumn("__row", F.row_number().over(within))
    joined = numbered.join(F.broadcast(shifts), (F.col(f"`{shard}`") == F.col("__shard")) & (F.col("__at") == F.col("__piece")))
    return joined.withColumn(slot, F.col("__shift") + F.col("__row") - 1).drop("__at", "__row", "__shard", "__piece", "__shift")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard, slot and size of every document, and its shard when one more is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    tree = even_tree(shards)
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), tree).cast("int").alias("shard"),
        place(F.col("doc_id"), grow(tree)).cast("int").alias("grown_shard"),
    )
    return number_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
