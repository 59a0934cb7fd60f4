"""Windows of a fixed length that occur more than once in a corpus, found without shipping all texts.

1. Every text is cut into pieces: runs of windows with the same anchor (see ``anchors``). Only hashes of
   anchors and pieces travel. Copies that a task has met before are settled there, so a passage found in
   every text sends a few rows per task to its anchor, not one per text.
2. Where an anchor has one piece only, its copies are known to repeat. Where it has several different
   pieces, the text of the first copy of each is fetched.
3. An index over those texts (suffix array or suffix trees) finds the windows that they share.

An anchor's different pieces meet in one task; its equal copies do not. Anchors with very many different
pieces are found first, and their windows are dealt out by longer anchors, in the end by the whole window, so
that no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.llm import blocks as B
from dailyseries.llm.anchors import anchored
from dailyseries.sources.shared import keep_table

# Bytes of text cut into pieces at a time: small arrays stay in the processor's cache.
CUT_BYTES = 256 << 10
# Bytes of piece texts that one index holds; more only where one anchor has more.
INDEX_BYTES = 4 << 20
# About so many different pieces of one anchor may meet; they are estimated from one piece in SHARE, by hash.
CONTEXTS = 20_000
SHARE = 64
# Pieces that a task remembers, as a power of two.
SEEN_BITS = 18

# Start and end byte of each unit, and the first unit of each text (and the end of the last).
Units = Callable[[B.Block], tuple[np.ndarray, np.ndarray, np.ndarray]]
# (piece texts in order, length) -> start of each piece's windows and, for each, whether it repeats
Index = Callable[[list[bytes], int], list[np.ndarray]]


def byte_units(block: B.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.arange(len(block.data))
    return at, at + 1, block.at


def word_units(block: B.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, end, row = block.tokens(B.byte_class(B.SPACES))
    return start, end, np.searchsorted(row, np.arange(block.rows + 1))


def _cut(
    values: np.ndarray, first: np.ndarray, rolling: B.Rolling, length: int, gram: int, crowded: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``anchored``; windows whose anchor is in ``crowded`` (sorted) get a longer one, at last all of the window.

    Equal windows have the same anchor at every length, so they still meet.
    """
    key, at, count = anchored(values, first, rolling, length, gram)
    if gram == length or not len(crowded):
        return key, at, count
    wide = crowded[np.minimum(np.searchsorted(crowded, key), len(crowded) - 1)] == key
    if not wide.any():
        return key, at, count
    size = count[wide] + length - 1
    inner = np.concatenate([[0], np.cumsum(size)])
    shift = at[wide] - inner[:-1]
    longer = length if 2 * gram > length else (gram + length + 1) // 2
    found = _cut(values[np.arange(inner[-1]) + np.repeat(shift, size)], inner, rolling, length, longer, crowded)
    moved = found[1] + shift[np.searchsorted(inner, found[1], side="right") - 1]
    return tuple(np.concatenate([x[~wide], y]) for x, y in zip((key, at, count), (found[0], moved, found[2])))


def _cut_blocks(batches: Iterator[pa.RecordBatch], units: Units, length: int, gram: int, crowded: np.ndarray) -> Iterator[tuple]:
    """Blocks with the first unit of each text, and anchor, content hash, first window and windows of each piece."""
    rolling, table = B.Rolling(), B.byte_values()
    for block in B.blocks(batches, "text", CUT_BYTES):
        start, end, first = units(block)
        values = table[block.data]
        if units is not byte_units:
            values = rolling.ranges(rolling.sums(values), start, end)
        key, at, count = _cut(values, first, rolling, length, gram, crowded)
        yield block, first, key, rolling.ranges(rolling.sums(values), at, at + count + length - 1), at, count


def _crowded(texts: DataFrame, units: Units, length: int, gram: int) -> np.ndarray:
    """Anchors with more than about ``CONTEXTS`` different pieces, and the longer anchors for which that still holds."""
    crowded = np.zeros(0, dtype=np.uint64)
    while True:

        def run(batches: Iterator[pa.RecordBatch], known: np.ndarray = crowded) -> Iterator[pa.RecordBatch]:
            for _, _, key, piece, _, _ in _cut_blocks(batches, units, length, gram, known):
                some = piece % np.uint64(SHARE) == 0
                yield pa.RecordBatch.from_arrays([pa.array(x[some].view(np.int64)) for x in (key, piece)], ["key", "piece"])

        sample = texts.select("text").mapInArrow(run, "key bigint, piece bigint").distinct()
        found = sample.groupBy("key").count().where(F.col("count") * SHARE > CONTEXTS).toArrow()
        more = np.union1d(crowded, found.column("key").to_numpy().view(np.uint64))
        if len(more) == len(crowded):
            return crowded
        crowded = more


class _Seen:
    """The earliest place of each piece that a task lately passed on, in a table of fixed size.

    A piece may push out another one; its next copy is then passed on again, which costs a row but changes no result.
    """

    def __init__(self) -> None:
        size = 1 << SEEN_BITS
        self.piece, self.id, self.at = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64), np.full(size, -1)
        self.copied = np.zeros(size, dtype=bool)

    def meet(self, piece: np.ndarray, ids: np.ndarray, at: np.ndarray, copied: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these different pieces are settled as later copies, and which have a copy anywhere so far.

        A piece is settled once a row before it was passed on that says there are copies.
        """
        slot = (piece >> np.uint64(64 - SEEN_BITS)).astype(np.int64)
        same = (self.piece[slot] == piece) & (self.at[slot] >= 0)
        twin = same & (self.id[slot] == ids) & (self.at[slot] == at)
        later = same & ~twin & ((self.id[slot] < ids) | ((self.id[slot] == ids) & (self.at[slot] < at)))
        known = later & self.copied[slot]
        copied = copied | (same & ~twin)
        told = copied | (twin & self.copied[slot])
        # where two pieces of one call share a slot, one of them is stored whole
        _, one = np.unique(slot, return_index=True)
        one = one[~known[one]]
        self.copied[slot[one]] = told[one]
        one = one[~later[one]]
        self.piece[slot[one]], self.id[slot[one]], self.at[slot[one]] = piece[one], ids[one], at[one]
        return known, copied


def _pieces(texts: DataFrame, units: Units, length: int, gram: int, crowded: np.ndarray) -> DataFrame:
    """Pieces with the hash of anchor and content; later copies that their task can settle are marked ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for block, first, key, piece, at, count in _cut_blocks(batches, units, length, gram, crowded):
            row = np.searchsorted(first, at, side="right") - 1
            ids, at = block.batch.column(0).to_numpy()[row], at - first[row]
            order = np.lexsort((at, ids, piece))
            new = np.ones(len(order), dtype=bool)  # a repeated row says nothing new
            new[1:] = np.any([np.diff(x[order].view(np.int64)) != 0 for x in (piece, ids, at)], axis=0)
            order = order[new]
            key, piece, ids, at, count = key[order], piece[order], ids[order], at[order], count[order]
            copy = np.concatenate([[False], piece[1:] == piece[:-1]])[: len(piece)]
            copied = np.concatenate([copy[1:], [False]])[: len(piece)] & ~copy
            head = np.flatnonzero(~copy)
            copy[head], copied[head] = seen.meet(piece[head], ids[head], at[head], copied[head])
            # copies are settled; they travel under a key of their own, so that no task gets them all
            key = np.where(copy, B.mix(ids.astype(np.uint64) * np.uint64(31) + at.astype(np.uint64)), key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(piece.view(np.int64)), pa.array(ids), pa.array(at), pa.array(count), pa.array(copy), pa.array(copied)],
                ["key", "piece", "id", "at", "count", "known", "copied"],
            )

    return texts.mapInArrow(run, "key bigint, piece bigint, id bigint, at bigint, count bigint, known boolean, copied boolean")


def _whole_keys(batches: Iterator[pa.RecordBatch], limit: int = 0, size: Callable[[pa.Table], int] = len) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never part a key and reach ``limit`` in size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if last or (held and held[-1].column(0)[-1].as_py() != key[0]):
            held.append(batch.slice(0, last))
            table = pa.Table.from_batches(held)
            if size(table) >= limit:
                yield table
                held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _settle(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """Pieces known to repeat (``key`` null), and first copies to be compared with others of their anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            key, piece, ids, at, count, known, copied = (c.to_numpy() for c in table.columns)
            new_key = np.concatenate([[True], key[1:] != key[:-1]])
            new = new_key | np.concatenate([[True], piece[1:] != piece[:-1]])
            begin = np.flatnonzero(new)
            size = np.diff(np.append(begin, len(key)))
            twin = np.concatenate([[False], (ids[1:] == ids[:-1]) & (at[1:] == at[:-1])]) & ~new  # a repeated row
            number = np.cumsum(new) - 1
            others = size - np.add.reduceat(twin.astype(np.int64), begin) - 1
            many = ((others > 0) | np.logical_or.reduceat(copied, begin))[number]
            first = np.zeros(len(key), dtype=bool)
            first[begin] = True
            same = (ids == ids[begin][number]) & (at == at[begin][number])
            repeats = known | (~same if keep_first else many)
            kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_key))[np.cumsum(new_key) - 1]
            ask = first & ~known & (kinds > 1)
            out = np.concatenate([np.flatnonzero(repeats), np.flatnonzero(ask)])
            asked = np.arange(len(out)) >= repeats.sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[out], mask=~asked), pa.array(ids[out]), pa.array(at[out]), pa.array(count[out])], ["key", "id", "at", "count"]
            )

    ordered = pieces.repartition("key").sortWithinPartitions("key", "piece", "id", "at")
    return ordered.mapInArrow(run, "key bigint, id bigint, at bigint, count bigint")


def _fetch(texts: DataFrame, wanted: DataFrame, units: Units, length: int) -> DataFrame:
    """The text of each wanted piece; units of words are joined by one space."""
    lists = wanted.groupBy("id").agg(F.collect_list(F.struct("at", "count", "key")).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "text"):
            start, end, first = units(block)
            lists = block.batch.column(2)
            count = lists.value_lengths().to_numpy()
            flat = lists.flatten()
            at, windows, key = (flat.field(i).to_numpy() for i in range(3))
            row = np.repeat(np.arange(block.rows), count)
            data = block.data.tobytes()
            low = at + first[row]
            if units is byte_units:
                found = [data[i:j] for i, j in zip(low.tolist(), (low + windows + length - 1).tolist())]
            else:
                found = [b" ".join(data[start[i] : end[j - 1]].split()) for i, j in zip(low.tolist(), (low + windows + length - 1).tolist())]
            ids = block.batch.column(0).to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(ids), pa.array(at), pa.array(found, pa.binary())], ["key", "id", "at", "piece"]
            )

    joined = texts.join(lists, "id").select("id", "text", "pieces")
    return joined.mapInArrow(run, "key bigint, id bigint, at bigint, piece binary")


def _shared_windows(pieces: DataFrame, index: Index, length: int) -> DataFrame:
    """Runs of windows (``id``, ``at``, ``count``) that pieces of the same anchor share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches, INDEX_BYTES, lambda t: t.nbytes):
            same = np.all([np.diff(table.column(i).to_numpy()) == 0 for i in range(3)], axis=0)
            table = table.filter(pa.array(np.concatenate([[True], ~same])))  # a repeated row gives its text twice
            order = np.lexsort((table.column(2).to_numpy(), table.column(1).to_numpy()))
            table = table.take(pa.array(order))
            ids, at = table.column(1).to_numpy(), table.column(2).to_numpy()
            rows, low, count = [], [], []
            for i, hit in enumerate(index(table.column(3).to_pylist(), length)):
                edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
                rows += [i] * (len(edge) // 2)
                low.append(edge[::2])
                count.append(edge[1::2] - edge[::2])
            low, count, rows = np.concatenate(low), np.concatenate(count), np.array(rows, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(at[rows] + low), pa.array(count)], ["id", "at", "count"])

    ordered = pieces.repartition("key").sortWithinPartitions("key", "id", "at")
    return ordered.mapInArrow(run, "id bigint, at bigint, count bigint")


def repeated_spans(docs: DataFrame, units: Units, index: Index, length: int, gram: int, keep_first: bool) -> DataFrame:
    """``docs`` (``id``, ``text``) with ``runs``: where windows start that repeat, as ``at`` and ``count``.

    With ``keep_first`` the earliest occurrence of a window (smallest id, then place) does not count.
    ``runs`` is null where nothing repeats. Rows without an id are not compared.
    """
    texts = docs.select("id", "text")
    compared = texts.where("id IS NOT NULL AND text IS NOT NULL")
    settled = keep_table(_settle(_pieces(compared, units, length, gram, _crowded(compared, units, length, gram)), keep_first))
    compared = _shared_windows(_fetch(texts, settled.where("key IS NOT NULL"), units, length), index, length)
    runs = settled.where("key IS NULL").select("id", "at", "count").unionAll(compared)
    return texts.join(runs.groupBy("id").agg(F.collect_list(F.struct("at", "count")).alias("runs")), "id", "left")


def cover(runs: pa.ListArray, first: np.ndarray, total: int, length: int) -> np.ndarray:
    """True for every unit of a block inside a window of ``runs``."""
    delta = np.zeros(total + 1, dtype=np.int64)
    lengths = np.nan_to_num(runs.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = runs.flatten()
    low = flat.field(0).to_numpy() + np.repeat(first[:-1], lengths)
    np.add.at(delta, low, 1)
    np.subtract.at(delta, low + flat.field(1).to_numpy() + length - 1, 1)
    return np.cumsum(delta[:-1]) > 0


def spans(hit: np.ndarray, row: np.ndarray, first: np.ndarray, rows: int) -> pa.ListArray:
    """Maximal runs of hit units of each text, as a list of ``start`` and ``end``."""
    value = np.concatenate([[0], np.where(hit, row + 1, 0), [0]])
    change = np.flatnonzero(value[1:] != value[:-1])
    begin = change[value[change + 1] > 0]
    end = change[np.searchsorted(change, begin) + 1] if len(begin) else begin
    owner = row[begin] if len(begin) else begin
    pairs = pa.StructArray.from_arrays([pa.array(begin - first[owner]), pa.array(end - first[owner])], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=rows))).astype(np.int32)), pairs)
