"""Remove long byte strings that occurred earlier in the corpus, by suffix arrays of shards.

A shard's suffix array is built by induced sorting: suffixes are classified as smaller or larger than
their successor, the leftmost smaller ones are sorted (their substrings get names, and the string of names
is sorted in turn), and all others are induced from them bucket by bucket. In text order, each suffix then
has a common prefix with its predecessor in the array; where it reaches the full length, the string repeats.

Rules for odd input: a null or empty text has no bytes; a text shorter than the string length loses nothing;
rows without an id are left as they are; repeated rows with one id count as one document; very long texts
are judged as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm import blocks as B
from dailyseries.llm import repeats as R
from dailyseries.sources.tables import read_table

LENGTH = 100
GRAM = 20


def _smaller(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last suffix counts as smaller."""
    n = len(text)
    differs = np.where(text[:-1] != text[1:], np.arange(n - 1), n)
    nearest = np.minimum.accumulate(differs[::-1])[::-1]
    out = np.ones(n, dtype=bool)
    out[:-1] = text[nearest] < text[np.minimum(nearest + 1, n - 1)]
    return out


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Suffix array induced from the leftmost smaller suffixes in their order.

    A bucket holds the suffixes with one first symbol, larger ones before smaller ones. Whole buckets
    are induced at a time; what falls into the same bucket is taken up in the next step.
    """
    symbols = int(text.max()) + 1
    sizes = np.bincount(text, minlength=symbols)
    end = np.cumsum(sizes)
    head, tail = (end - sizes).copy(), end.copy()
    out = np.full(len(text), -1, dtype=np.int64)
    order = leftmost[np.argsort(text[leftmost], kind="stable")]
    seeds = np.bincount(text[leftmost], minlength=symbols)
    seed_end = np.cumsum(seeds)

    def put(found: np.ndarray, up: bool) -> None:
        before = found[found > 0] - 1
        before = before[smaller[before] != up]
        if not len(before):
            return
        symbol = text[before]
        by = np.argsort(symbol, kind="stable")
        before, symbol = before[by], symbol[by]
        edge = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
        count = np.diff(np.append(edge, len(symbol)))
        rank = np.arange(len(symbol)) - np.repeat(edge, count)
        if up:
            out[head[symbol] + rank] = before
            head[symbol[edge]] += count
        else:
            out[tail[symbol] - 1 - rank] = before
            tail[symbol[edge]] -= count

    for c in np.flatnonzero(sizes):
        done = end[c] - sizes[c]
        while done < head[c]:
            done, start = head[c], done
            put(out[start:done], True)
        put(order[seed_end[c] - seeds[c] : seed_end[c]], True)
    larger_end = head.copy()
    for c in np.flatnonzero(sizes)[::-1]:
        done = end[c]
        if c == text[-1]:  # the end of the text has no successor to be induced from
            tail[c] -= 1
            out[tail[c]] = len(text) - 1
        while done > tail[c]:
            done, stop = tail[c], done
            put(out[done:stop][::-1], False)
        put(out[end[c] - sizes[c] : larger_end[c]][::-1], False)
    return out


def suffix_array(text: np.ndarray, rolling: B.Rolling, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` symbols or more.

    The last symbol must be smaller than all others and occur once.
    """
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), dtype=bool)
    is_leftmost[leftmost] = True
    once = _induce(text, smaller, leftmost)
    once = once[is_leftmost[once]]
    # Equal substrings between leftmost smaller suffixes get the same name.
    place = np.zeros(len(text), dtype=np.int64)
    place[leftmost] = np.arange(len(leftmost))
    stop = np.append(leftmost[1:] + 1, len(text))
    hashes = rolling.ranges(rolling.sums(B.mix(text.astype(np.uint64) + np.uint64(1))), leftmost, stop)[place[once]]
    name = np.zeros(len(leftmost), dtype=np.int64)
    name[place[once]] = np.concatenate([[1], 1 + np.cumsum(hashes[1:] != hashes[:-1])])
    # Sort the string of names by twice as many names each time; each stands for two symbols at least.
    reach = 1
    while name.max() < len(name) and 2 * reach < 2 * depth:
        after = np.zeros_like(name)
        after[:-reach] = name[reach:]
        _, name = np.unique(name * (len(name) + 1) + after, return_inverse=True)
        name = name + 1
        reach *= 2
    return _induce(text, smaller, leftmost[np.argsort(name, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray, rolling: B.Rolling, most: int) -> np.ndarray:
    """At each place of ``text``, how many symbols its suffix shares with the one before it in ``order``, up to ``most``.

    Every suffix in ``order`` must have ``most`` symbols. Each step halves the range that the length can lie in.
    """
    sums = rolling.sums(B.mix(text.astype(np.uint64)))
    before, here = order[:-1], order[1:]
    whole = rolling.ranges(sums, order, order + most)
    common = np.where(whole[1:] == whole[:-1], most, 0)
    open_ = np.flatnonzero(common < most)
    before, here, found = before[open_], here[open_], np.zeros(len(open_), dtype=np.int64)
    step = 1 << max(0, most.bit_length() - 1)
    while step:
        longer = np.minimum(found + step, most)
        same = rolling.ranges(sums, before + found, before + longer) == rolling.ranges(sums, here + found, here + longer)
        found = np.where(same, longer, found)
        step >>= 1
    common[open_] = found
    out = np.zeros(len(text), dtype=np.int64)
    out[order[1:]] = common
    return out


def earlier_strings(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each window of each piece, whether its bytes also start earlier in the pieces."""
    rolling = B.Rolling()
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", dtype=np.uint8).astype(np.uint16) + 2
    size = np.array([len(p) for p in pieces])
    start = np.cumsum(size + 1) - size - 1
    text[start + size] = 1  # between pieces
    text[-1] = 0
    order = suffix_array(text, rolling, length)
    room = np.repeat(start + size + 1, size + 1) - np.arange(start[-1] + size[-1] + 1) - 1  # bytes left in the piece
    order = order[order < len(room)]
    order = order[room[order] >= length]
    hit = np.zeros(len(text), dtype=bool)
    if len(order):
        groups = np.flatnonzero(common_prefixes(text, order, rolling, length)[order] < length)
        earliest = np.minimum.reduceat(order, groups)
        hit[order] = order != np.repeat(earliest, np.diff(np.append(groups, len(order))))
    return [hit[s : s + n - length + 1] for s, n in zip(start, size)]


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of every row of ``id`` and ``text``."""
    found = R.repeated_spans(docs, R.byte_units, earlier_strings, length, GRAM, keep_first=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "text"):
            gone = R.cover(block.batch.column(2), block.at, len(block.data), length)
            left = np.concatenate([[0], np.cumsum(~gone)])[block.at]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), block.rows, [None, pa.py_buffer(left), pa.py_buffer(block.data[~gone])])
            spans = R.spans(gone, block.text_of(np.arange(len(block.data))), block.at, block.rows)
            yield pa.RecordBatch.from_arrays([block.batch.column(0), pa.array(np.diff(block.at)), spans, kept.cast(pa.binary())], ["id", "n_bytes", "spans", "kept"])

    return found.select("id", "text", "runs").mapInArrow(run, "id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 100-byte strings seen earlier, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_strings(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
