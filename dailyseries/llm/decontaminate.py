"""Find passages of benchmark items in documents by multi-pattern search over words.

A pattern is a window of 13 consecutive words of an item (an item with fewer words is one window). The
search jumps: at the last word of a possible window, a shift table over pairs of words says how far the
next possible window is. Where the shift is 0, the hash of the window's last words selects the patterns
to test, and their text is compared directly. Many cursors move through a block of texts at once.

Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z. Rules for odd input: a null
text or item has no words and no hits; an item without an id marks words but is not listed; items with
the same id count as one; repeated documents are judged alike; all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm import blocks as B
from dailyseries.sources.shared import keep
from dailyseries.sources.tables import read_table

WINDOW = 13
# A document is contaminated when at least one word in so many is hit.
ONE_IN = 20
# Item text searched for in one pass over the documents; bounds what every task holds.
PASS_BYTES = 16 << 20

_BREAKS = bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))
_FOLD = bytes(32 if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_TABLE_BITS = 18
_SUFFIX = 4
_STRIDE = 256


def plain_words(text: bytes) -> bytes:
    """The words of a text, lower-cased and joined by one space."""
    return b" ".join(text.translate(_FOLD).split())


def _word_hashes(block: B.Block, rolling: B.Rolling) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start, end, row = block.tokens(B.byte_class(_BREAKS))
    sums = rolling.sums(B.byte_values(B.lower_table())[block.data])
    return start, end, row, rolling.ranges(sums, start, end)


def _slot(words: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Shift table slot of the one or two words that end at ``last``."""
    key = words[last] * np.uint64(3)
    if size > 1:
        key = key + words[last - 1]
    return (B.mix(key) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


class Patterns:
    """Windows of one length with their shift table and suffix buckets."""

    def __init__(self, length: int, words: np.ndarray, first: np.ndarray, text: list[bytes], items: list[set]):
        self.length, self.pair, self.suffix = length, min(2, length), min(_SUFFIX, length)
        self.text, self.items = text, items
        self.shift = np.full(1 << _TABLE_BITS, length - self.pair + 1, dtype=np.int64)
        for back in range(length - self.pair, -1, -1):
            self.shift[_slot(words, first + length - 1 - back, self.pair)] = back
        rolling = B.Rolling()
        keys = rolling.ranges(rolling.sums(words), first + length - self.suffix, first + length)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def search(self, words: np.ndarray, row: np.ndarray, rolling: B.Rolling) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every pair to compare."""
        n, candidates = len(words), []
        at = np.arange(self.length - 1, n, _STRIDE)
        stop = np.minimum(at + _STRIDE, n)
        while len(at):
            step = self.shift[_slot(words, at, self.pair)]
            candidates.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last = np.concatenate(candidates) if candidates else np.zeros(0, dtype=np.int64)
        last = last[row[last - self.length + 1] == row[last]]
        keys = rolling.ranges(rolling.sums(words), last - self.suffix + 1, last + 1)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        size = high - low
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return np.repeat(last - self.length + 1, size), self.order[np.repeat(low, size) + within]


def build_patterns(items: list[tuple[str | None, str]], window: int = WINDOW) -> list[Patterns]:
    """Search tables for the windows of the items, one set per window length."""
    rolling = B.Rolling()
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in items], pa.string())], ["text"])
    block = B.Block(batch, "text")
    start, end, row, words = _word_hashes(block, rolling)
    counts = B.per_text(row, len(items))
    firsts = np.cumsum(counts) - counts
    found: dict[int, dict[bytes, tuple[int, set]]] = {}
    for (name, _), count, first in zip(items, counts, firsts):
        length = min(window, int(count))
        for i in range(first, first + count - length + 1) if length else ():
            text = plain_words(block.data[start[i] : end[i + length - 1]].tobytes())
            found.setdefault(length, {}).setdefault(text, (i, set()))[1].update([] if name is None else [name])
    return [
        Patterns(length, words, np.array([i for i, _ in seen.values()]), list(seen), [names for _, names in seen.values()])
        for length, seen in found.items()
    ]


def _runs(hit: np.ndarray, row: np.ndarray, first: np.ndarray, n: int) -> pa.Array:
    """Hit words of each text as a list of [start, end) word numbers."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], np.where(hit, row + 1, 0), [0]])))
    value = np.concatenate([np.where(hit, row + 1, 0), [0]])
    begin = edge[value[edge] > 0]
    ends = edge[np.searchsorted(edge, begin) + 1] if len(begin) else begin
    owner = row[begin] if len(begin) else begin
    pairs = pa.StructArray.from_arrays([pa.array(begin - first[owner]), pa.array(ends - first[owner])], ["start", "end"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pairs)


def mark_items(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every row with ``n_words``, ``hit_words`` (runs of hit words) and ``hit_items`` (ids found).

    ``items`` has ``item_id`` and ``text``. They are searched for in passes of bounded size; each pass adds
    to what the earlier ones found, and the rows between passes are kept in the shared folder.
    """
    results = ("n_words", "hit_words", "hit_items")
    fresh = docs.select(*[f"`{c}`" for c in docs.columns if c not in results]).withColumns(
        {
            "n_words": F.lit(0).cast("bigint"),
            "hit_words": F.array().cast("array<struct<start:bigint,end:bigint>>"),
            "hit_items": F.array().cast("array<string>"),
        }
    )

    def one_pass(rows: DataFrame, chunk: list[tuple[str | None, str]]) -> DataFrame:
        tables = docs.sparkSession.sparkContext.broadcast(build_patterns(chunk, window))
        names = rows.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rolling = B.Rolling()
            for block in B.blocks(batches, text):
                start, end, row, words = _word_hashes(block, rolling)
                counts = B.per_text(row, block.rows)
                first = np.cumsum(counts) - counts
                hit = np.zeros(len(words), dtype=bool)
                column = {c: block.batch.column(i) for i, c in enumerate(names)}
                seen = [set(x) for x in column["hit_items"].to_pylist()]
                for i, runs in enumerate(column["hit_words"].to_pylist()):
                    for r in runs:
                        hit[first[i] + r["start"] : first[i] + r["end"]] = True
                for patterns in tables.value:
                    for i, p in zip(*(x.tolist() for x in patterns.search(words, row, rolling))):
                        last = i + patterns.length
                        if plain_words(block.data[start[i] : end[last - 1]].tobytes()) == patterns.text[p]:
                            hit[i:last] = True
                            seen[row[i]] |= patterns.items[p]
                column["n_words"] = pa.array(counts)
                column["hit_words"] = _runs(hit, row, first, block.rows)
                column["hit_items"] = pa.array([sorted(x) for x in seen], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([column[c] for c in names], names)

        return rows.mapInArrow(run, rows.schema)

    out, chunk, size = None, [], 0
    for item in items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        if chunk and size + len(item["text"]) > PASS_BYTES:
            out, chunk, size = keep(one_pass(fresh if out is None else out, chunk)), [], 0
        chunk.append((item["item_id"], item["text"]))
        size += len(item["text"])
    return one_pass(fresh if out is None else out, chunk)


def hit_count() -> Column:
    """Number of hit words of a marked row."""
    return F.aggregate("hit_words", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])


def is_contaminated() -> Column:
    return (hit_count() > 0) & (ONE_IN * hit_count() >= F.col("n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the items concerned."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_items(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        hit_count().alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows that are not contaminated, with their own columns only."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    marked = mark_items(docs.select(row.alias("row"), "text"), items)
    return marked.where(~is_contaminated()).select("row.*")
