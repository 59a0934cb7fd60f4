"""Quality rules from repetition: how much of a text lies inside lines and word n-grams that it repeats.

Rolling hashes of word n-grams of several lengths show which windows occur twice or more in the
same text; the characters under the second and later occurrences, each counted once, are set against
all characters in words. A text is kept when every share stays within its limit. The limits are those published for
filtering web text by repetition.

Rules for odd input: a null or empty text has no words, fails the base rules and is not kept; a very
long text is judged as a whole; repeated rows are judged alike; all other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dailyseries.llm import blocks as B
from dailyseries.sources.tables import read_table

# Largest share of word characters inside n-grams that occurred earlier in the text, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of word characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _first_seen(keys: np.ndarray) -> np.ndarray:
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def measure(block: B.Block, rolling: B.Rolling, limits: dict[int, float]) -> dict[str, np.ndarray]:
    """Counts and verdicts for each text of a block."""
    n, data = block.rows, block.data
    start, end, row = block.tokens(B.byte_class(B.SPACES))
    letters = np.zeros(len(data) + 1, dtype=np.int64)  # code points before each byte
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    chars = letters[end] - letters[start]
    sums = rolling.sums(B.byte_values()[data])
    words = rolling.ranges(sums, start, end)
    salt = B.mix(np.arange(1, n + 1, dtype=np.uint64))

    out = {"n_words": B.per_text(row, n), "word_chars": B.per_text(row, n, chars)}
    symbols = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(B.byte_class(SYMBOLS)[data], out=symbols[1:])
    out["n_symbols"] = symbols[block.at[1:]] - symbols[block.at[:-1]]

    # Lines: runs between newlines that hold a word.
    line_start, line_end, line_row = block.tokens(B.byte_class(b"\n"))
    first_word, past_word = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    full = past_word > first_word
    line_start, line_end, line_row = line_start[full], line_end[full], line_row[full]
    first_word, past_word = first_word[full], past_word[full]
    line_keys = rolling.ranges(sums, line_start, line_end) ^ salt[line_row]
    again = B.repeated(line_keys)
    again[again] = ~_first_seen(line_keys[again])
    out["n_dup_lines"] = B.per_text(line_row[again], n)
    before = np.concatenate([[0], np.cumsum(chars)])
    line_chars = before[past_word] - before[first_word]
    whole = np.maximum(out["word_chars"], 1)
    good = B.per_text(line_row[again], n, line_chars[again]) <= LINE_LIMIT * whole

    # Windows of n words, all inside one text.
    word_sums = rolling.sums(words)

    def twice(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows that occur twice or more, and those without the first of each."""
        at = at[at + length <= len(words)]
        at = at[row[at] == row[at + length - 1]]
        keys = rolling.ranges(word_sums, at, at + length) ^ salt[row[at]]
        again = B.repeated(keys)
        at, keys = at[again], keys[again]
        return at, at[~_first_seen(keys)]

    at, _ = twice(np.arange(len(words)), 3)
    out["n_repeat_words"] = B.per_text(row[B.covered(len(words), at, 3)], n)
    for length, limit in sorted(limits.items()):
        at, later = twice(at, length)  # a repeated window begins with a repeated shorter one
        inside = B.covered(len(words), later, length)
        good &= B.per_text(row[inside], n, chars[inside]) <= limit * whole
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    out["kept"] = good & ~out["base_failed"]
    return out


def repetition_report(docs: DataFrame, text: str = "text", limits: dict[int, float] | None = None) -> DataFrame:
    """Every row's other columns with its repetition counts, ``base_failed`` and ``kept``.

    A column of the input that has the name of a result column is replaced by it.
    """
    limits = dict(NGRAM_LIMITS if limits is None else limits)
    results = (*COUNTS, "base_failed", "kept")
    keep = [c for c in docs.columns if c != text and c not in results]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[f"`{c}`" for c in keep]).schema]
        + [f"{c} bigint" for c in COUNTS]
        + ["base_failed boolean", "kept boolean"]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = B.Rolling()
        for block in B.blocks(batches, text):
            found = measure(block, rolling, limits)
            columns = [block.batch.column(block.batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(found[c]) for c in results], [*keep, *results])

    return docs.select(*[f"`{c}`" for c in (*keep, text)]).mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts and the keep decision for every document."""
    return repetition_report(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that pass the rules, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = B.Rolling()
        for block in B.blocks(batches, text):
            yield block.batch.filter(pa.array(measure(block, rolling, NGRAM_LIMITS)["kept"]))

    return docs.mapInArrow(run, docs.schema)
