"""Remove passages of words that occur more than once in the corpus, by suffix trees over word sequences.

Suffixes that may share a passage meet in one group of bounded size, chosen by the content of the passage.
Within a group the tree grows by prefixes of varying length: a node holds the suffixes with one common
prefix, a node of one suffix is a leaf and not followed further, and all others split by the words that come
next, as many again as the prefix has. Internal nodes that reach the full length are the repeats; all words
under them go, the first occurrence included.

Rules for odd input: a null or empty text has no words; a text shorter than a window loses nothing; rows
without an id are left as they are; repeated rows with one id count as one document; very long texts are
judged as a whole.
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

LENGTH = 35
GRAM = 6


def repeated_sequences(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each window of each piece (words joined by spaces), whether it occurs in the pieces twice or more."""
    rolling = B.Rolling()
    block = B.Block(pa.RecordBatch.from_arrays([pa.array(pieces, pa.large_binary())], ["piece"]), "piece")
    start, end, row = block.tokens(B.byte_class(B.SPACES))
    first = np.searchsorted(row, np.arange(len(pieces) + 1))
    words = rolling.ranges(rolling.sums(B.byte_values()[block.data]), start, end)
    suffix = np.arange(len(words))
    suffix = suffix[suffix + length <= first[row + 1]]
    node = np.unique(words, return_inverse=True)[1]  # of each suffix, by its first words
    depth = 1
    while depth < length and len(suffix):
        step = min(depth, length - depth)
        inner = np.flatnonzero(np.bincount(node)[node] > 1)
        after = np.append(node + 1, np.zeros(step, dtype=np.int64))[inner + step]
        _, child = np.unique(node[inner] * (len(node) + 1) + after, return_inverse=True)
        node = node + len(words)  # leaves stay as they are
        node[inner] = child
        _, node = np.unique(node, return_inverse=True)
        depth += step
    hit = np.zeros(len(words), dtype=bool)
    if len(suffix):
        hit[suffix] = np.bincount(node[suffix])[node[suffix]] > 1
    return [hit[a : max(a, b - length + 1)] for a, b in zip(first[:-1], first[1:])]


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id``, ``n_words``, removed ``spans`` of words and the ``kept`` text of every row of ``id`` and ``text``."""
    found = R.repeated_spans(docs, R.word_units, repeated_sequences, length, GRAM, keep_first=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, "text"):
            start, end, first = R.word_units(block)
            gone = R.cover(block.batch.column(2), first, len(start), length)
            row = np.repeat(np.arange(block.rows), np.diff(first))
            # copy each kept word with one byte after it, which becomes a space
            delta = np.zeros(len(block.data) + 2, dtype=np.int8)
            delta[start[~gone]] += 1
            delta[end[~gone]] -= 1
            inside = np.cumsum(delta[:-2], dtype=np.int8) > 0
            size = np.concatenate([[0], np.cumsum((end - start + 1)[~gone])])
            out = np.full(size[-1], 32, dtype=np.uint8)
            letters = np.ones(size[-1], dtype=bool)
            letters[size[1:] - 1] = False
            out[letters] = block.data[inside]
            past = np.concatenate([[0], np.cumsum(~gone)])[first]
            data = out.tobytes()
            kept = [data[a : max(a, b - 1)] for a, b in zip(size[past[:-1]].tolist(), size[past[1:]].tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.batch.column(0), pa.array(np.diff(first)), R.spans(gone, row, first, block.rows), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "spans", "kept"],
            )

    return found.select("id", "text", "runs").mapInArrow(run, "id bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, kept string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in repeated 35-word passages, and a digest of the other words."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_passages(docs).select(
        F.col("id").alias("doc_id"), "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
