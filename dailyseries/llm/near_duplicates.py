"""Near-duplicate documents: HyperMinHash sketches find candidate pairs, full shingle sets decide.

A document's set is its distinct shingles (runs of five words by default). The hash of a shingle picks one of 128
buckets; a bucket keeps its smallest hash as a count of leading zeros and ten bits after them. Four
registers make a band, and documents that agree on a band are candidates. A Jaccard estimate from all
registers, corrected for registers that agree by chance, drops clear misses; the others are compared on
their full sets. Documents are linked when their sets share at least 80 % of their union, and linked
documents form groups.

Documents with equal sets are merged first, so thousands of copies cost no pairs. Each document is first
compared with the candidate that agrees with most others, usually the original of many edited copies, and with
two more. Where a band then still spans several groups, its members are joined with those of the other groups,
and parity bits of their sets keep pairs out of the result that cannot be linked.

Rules for odd input: a null or empty text has an empty set and is linked with nothing; a text
with fewer words than a shingle has all its words as its only shingle; a row without an id is linked with
nothing; equal rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm import blocks as B
from dailyseries.sources.shared import keep, keep_table
from dailyseries.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 4
BANDS = BUCKETS // BAND_REGISTERS
# Pairs estimated this far below the limit are dropped: five standard errors of 128 registers.
MARGIN = 0.18
# Parity bits per set, in words of 64 bits.
PARITY_WORDS = 16


def shingles(block: B.Block, rolling: B.Rolling, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle of each text, in text order."""
    start, end, row = block.tokens(B.byte_class(B.SPACES))
    hashes = rolling.ranges(rolling.sums(B.byte_values(B.lower_table())[block.data]), start, end)
    sums = rolling.sums(hashes)
    count = B.per_text(row, block.rows)
    first = np.cumsum(count) - count
    at = np.arange(len(hashes))
    at = at[(at + words <= (first + count)[row]) | (at == first[row])]  # a shorter text is one shingle
    row, keys = row[at], rolling.ranges(sums, at, np.minimum(at + words, (first + count)[row[at]]))
    salted = keys ^ B.mix(row.astype(np.uint64) + np.uint64(1))
    again = B.repeated(salted)
    new = ~again
    if again.any():
        seen = np.zeros(again.sum(), dtype=bool)
        seen[np.unique(salted[again], return_index=True)[1]] = True
        new[again] = seen
    return row[new], keys[new]


def registers(row: np.ndarray, keys: np.ndarray, texts: int) -> np.ndarray:
    """Sketch [text, bucket]: leading zeros and mantissa of each bucket's smallest hash.

    An empty bucket copies a filled one, chosen by a fixed hash of the bucket and the attempt.
    """
    keys = B.mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    least = np.full(texts * BUCKETS, np.uint64(2**64 - 1))
    np.minimum.at(least, row * BUCKETS + (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), keys << np.uint64(BUCKET_BITS))
    value = np.maximum(least, np.uint64(1 << (BUCKET_BITS + MANTISSA_BITS)))
    power = np.floor(np.log2(value.astype(np.float64))).astype(np.int64)
    power -= (value >> np.minimum(power, 63).astype(np.uint64)) == 0
    power = np.minimum(power, 63)
    mantissa = (value >> (power - MANTISSA_BITS).astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
    sketch = (((63 - power) << MANTISSA_BITS) | mantissa.astype(np.int64)).astype(np.uint16)
    full = least != np.uint64(2**64 - 1)
    some = np.zeros(texts, dtype=bool)
    some[row] = True
    empty = np.flatnonzero(~full & np.repeat(some, BUCKETS))
    attempt = 0
    while len(empty):
        attempt += 1
        pick = B.mix((empty % BUCKETS + attempt * BUCKETS).astype(np.uint64)) % np.uint64(BUCKETS)
        source = empty // BUCKETS * BUCKETS + pick.astype(np.int64)
        done = full[source]
        sketch[empty[done]] = sketch[source[done]]
        empty = empty[~done]
    return sketch.reshape(texts, BUCKETS)


def parities(row: np.ndarray, keys: np.ndarray, texts: int) -> np.ndarray:
    """Parity bits [text, word]: each shingle flips one bit.

    Shared shingles flip the same bit in both sets, so two sets differ in at least as many shingles as bits.
    """
    bits = PARITY_WORDS * 64
    place = (B.mix(keys ^ np.uint64(0x3C3C3C3C3C3C3C3C)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(row * bits + place, minlength=texts * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(texts, PARITY_WORDS)


def sketch_documents(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id``, set size, two hashes of the whole set, registers and parity bits of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = B.Rolling()
        for block in B.blocks(batches, "text"):
            row, keys = shingles(block, rolling, words)
            at = np.searchsorted(row, np.arange(block.rows + 1))
            whole = []
            for salt in (3, 5):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(B.mix(keys * np.uint64(salt)), dtype=np.uint64)])
                whole.append(pa.array((total[at[1:]] - total[at[:-1]]).astype(np.int64)))
            sketch = pa.array([r.tobytes() for r in registers(row, keys, block.rows)], pa.binary())
            starts = pa.array(np.arange(block.rows + 1, dtype=np.int32) * PARITY_WORDS)
            parity = pa.ListArray.from_arrays(starts, pa.array(parities(row, keys, block.rows).ravel()))
            yield pa.RecordBatch.from_arrays(
                [block.batch.column(0), pa.array(np.diff(at)), *whole, sketch, parity],
                ["id", "size", "set1", "set2", "sketch", "parity"],
            )

    rows = docs.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, "id bigint, size bigint, set1 bigint, set2 bigint, sketch binary, parity array<bigint>")


def band_keys(sets: DataFrame) -> DataFrame:
    """One row per document and band: ``id`` and ``band``, a hash of the band's number and registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = B.mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            if batch.num_rows:
                sketch = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint64).reshape(-1, BANDS)
                keys = B.mix(sketch ^ number).astype(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(keys)], ["id", "band"])

    return sets.select("id", "sketch").mapInArrow(run, "id bigint, band bigint")


def likely_pairs(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose sizes allow a link and whose registers do not rule it out.

    Two different sets agree on a register by chance now and then; with the share ``c`` of such
    agreement, ``j = (equal - c) / (1 - c)`` estimates the Jaccard similarity.
    """
    chance = 2.0 ** -(MANTISSA_BITS + 1)
    limit = least_percent / 100 - MARGIN
    side = lambda x: sets.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS) for i in (2, 3))
                close = ((a == b).mean(axis=1) - chance) / (1 - chance) >= limit
                # few shingles fill few buckets, so their estimate says little
                yield batch.select([0, 1]).filter(pa.array(close | (batch.column(4).to_numpy() < BUCKETS)))

    return (
        joined.where(100 * smaller >= least_percent * larger)
        .select("a", "b", "sketch_a", "sketch_b", smaller.alias("smaller"))
        .mapInArrow(run, "a bigint, b bigint")
    )


def packed_shingles(docs: DataFrame, words: int) -> DataFrame:
    """``id`` and the sorted shingle hashes of each row of ``id`` and ``text``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = B.Rolling()
        for block in B.blocks(batches, "text"):
            row, keys = shingles(block, rolling, words)
            at = np.searchsorted(row, np.arange(block.rows + 1))
            packed = [np.sort(keys[i:j]).tobytes() for i, j in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([block.batch.column(0), pa.array(packed, pa.binary())], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(gather, "id bigint, shingles binary")


def linked_pairs(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs whose full sets share at least ``least_percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b)]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= least_percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a bigint, b bigint")


def first_partners(members: DataFrame) -> DataFrame:
    """Pairs ``id``, ``other``: up to three candidates of every document, from its bands.

    One is the candidate whose own bands have most members. All edited copies of a text agree most with the
    text itself, so it links them even where two copies differ too much. The others are chosen by hash.
    """
    popular = members.groupBy("id").agg(F.sum("members").alias("popular"))
    picks = (
        members.join(popular, "id")
        .groupBy("band")
        .agg(F.max(F.struct("popular", "id")).alias("top"), F.min(F.struct(F.xxhash64("id", "band").alias("draw"), "id")).alias("one"))
    )
    chosen = members.join(picks, "band").groupBy("id").agg(F.max("top").alias("top"), F.min("one").alias("low"), F.max("one").alias("high"))
    return chosen.select("id", F.explode(F.array_distinct(F.array("top.id", "low.id", "high.id"))).alias("other"))


def pairs_between_groups(members: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Pairs ``id``, ``other`` that share a band, are in different groups and can be linked at all.

    ``members`` has ``band``, ``id`` and ``group``. Sizes and parity bits rule out pairs inside the join, and
    never a linked one: with ``t`` shingles in both sets together and similarity ``s``, linked sets differ in at
    most ``t * (1 - s) / (1 + s)`` shingles. A pair that shares several bands comes out of the first of them only.
    """
    spread = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = members.join(spread.select("band"), "band", "left_semi")
    of_one = apart.groupBy("id").agg(F.collect_set("band").alias("bands"))
    apart = keep_table(apart.join(of_one, "id").join(sets.select("id", "size", "parity"), "id"))
    differ = " + ".join(f"bit_count(a.parity[{n}] ^ b.parity[{n}])" for n in range(PARITY_WORDS))
    possible = f"""a.band = b.band AND a.`group` < b.`group`
        AND 100 * least(a.size, b.size) >= {least_percent} * greatest(a.size, b.size)
        AND {100 + least_percent} * ({differ}) <= {100 - least_percent} * (a.size + b.size)
        AND array_min(array_intersect(a.bands, b.bands)) = a.band"""
    return apart.alias("a").join(apart.alias("b"), F.expr(possible)).select(F.col("a.id").alias("id"), F.col("b.id").alias("other"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (smallest id reachable) of everything in ``links`` (``a``, ``b``).

    Each round gives every id the smallest group among its neighbours and then that group's own group,
    until nothing changes.
    """
    both = keep(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    groups = keep(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("other")).select("id", F.least("id", "other").alias("group")))
    while True:
        seen = both.join(groups.select(F.col("id").alias("b"), "group"), "b").select(F.col("a").alias("id"), "group")
        nearest = seen.unionAll(groups).groupBy("id").agg(F.min("group").alias("next"))
        jump = groups.select(F.col("id").alias("next"), F.col("group").alias("after"))
        moved = nearest.join(jump, "next").join(groups, "id")
        new = keep(moved.select("id", F.least("next", "after").alias("group"), (F.least("next", "after") < F.col("group")).alias("changed")))
        groups = new.select("id", "group")
        if not new.where("changed").head(1):
            return groups


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """``id``, ``n_shingles`` and ``group`` (smallest id of the linked documents) of every row.

    Each document is first compared with a few candidates, which finds most links. Then those that are still in
    different groups are compared wherever a link is possible, so that none is missed for the choice of
    candidates.
    """
    sketches = keep_table(sketch_documents(docs, key, text, words))
    sets = keep_table(
        sketches.where("size > 0 AND id IS NOT NULL")
        .groupBy("set1", "set2")
        .agg(F.min("id").alias("id"), *[F.first(name).alias(name) for name in ("size", "sketch", "parity")])
    )
    bands = band_keys(sets)
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = keep_table(bands.join(shared, "band"))
    texts = docs.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))

    def link(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).where("a < b").distinct()
        likely = keep_table(likely_pairs(pairs, sets, least_percent))
        # written first, so that its size is known and a short list does not make Spark shuffle the texts
        either = keep_table(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        full = keep_table(packed_shingles(texts.join(either, "id", "left_semi"), words))
        return keep_table(linked_pairs(likely, full, least_percent))

    links = link(first_partners(members))
    placed = members.join(components(links), "id", "left").select("band", "id", F.coalesce("group", "id").alias("group"))
    groups = components(links.unionAll(link(pairs_between_groups(placed, sets, least_percent))))
    own = sets.select("set1", "set2", F.col("id").alias("first")).join(groups.withColumnRenamed("id", "first"), "first", "left")
    own = keep(own.select("set1", "set2", F.coalesce("group", "first").alias("group")))
    joined = sketches.select("id", "size", "set1", "set2").join(own, ["set1", "set2"], "left")
    group = F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("group")).otherwise(F.col("id"))
    return joined.select("id", F.col("size").alias("n_shingles"), group.alias("group"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on two-word shingles; the first of a group is kept."""
    found = group_near_duplicates(read_table(spark, tables_dir, "documents"), words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"), (F.col("id") == F.col("group")).alias("kept"))


def keep_first(docs: DataFrame, key: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group, with all its columns; rows without an id stay, repeated rows stay once."""
    own = F.col(f"`{key}`")
    later = group_near_duplicates(docs, key, words=words).where("`group` < id").select(F.col("id").alias("__later"))
    first = docs.join(later, own == F.col("__later"), "left_anti")
    # only rows whose id occurs again are compared with each other as a whole
    again = keep_table(docs.groupBy(own.alias("__again")).count().where("count > 1").select("__again"))
    same = own.eqNullSafe(F.col("__again"))
    return first.join(again, same, "left_anti").unionAll(first.join(again, same, "left_semi").dropDuplicates())
