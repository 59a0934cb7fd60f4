"""Periodic runs in texts: stretches of words that repeat themselves at a fixed distance, twice or more.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are equal), at least two
periods and ``LEAST_WORDS`` long, that no neighbouring word extends. Loops of a text generator, pasted blocks and
filler look like this.

Periods below ``2 * FIRST_SCALE`` are found by comparing each text with itself at every such distance. Longer
ones are found by scale. At scale ``k``, a power of two, each window of ``k`` places selects the smallest hash among
the ``k``-word phrases that begin in it. In a run with a period from ``2k`` to ``4k`` a window and its copy one
period later select equal phrases, so some pair of equal selected phrases has the run's period as its distance.
From each such pair the stretch is extended both ways, by comparing hashes of halving lengths. Of the pairs
along one run only the first is needed: the one whose selected neighbours to the left differ.

Rules for odd input: a null or empty text has no words and no runs; a very long text is searched as a
whole; equal texts get equal results; all other columns pass through, except those with the name of a
result column, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.llm import blocks as B

LEAST_WORDS = 12
# Phrase length of the first scale; must be a power of two.
FIRST_SCALE = 8
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _next_level(keys: np.ndarray, half: int) -> np.ndarray:
    """Hashes of phrases of ``2 * half`` words from those of ``half`` words."""
    return B.mix(keys[:-half] * _FACTOR + (keys[half:] ^ (keys[half:] >> np.uint64(29))))


def _sliding(values: np.ndarray, window: int, best: np.ufunc) -> np.ndarray:
    """Smallest or largest value of each window; ``window`` is a power of two."""
    step = 1
    while step < window:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _selected(keys: np.ndarray, window: int) -> np.ndarray:
    """Places that hold the smallest value of some window."""
    if len(keys) < window:
        return np.zeros(0, dtype=np.int64)
    least = _sliding(keys, window, np.minimum)
    edge = np.zeros(window - 1, dtype=keys.dtype)
    # a place is selected if the largest of the minima of its windows is its own value
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), window, np.maximum) == keys)


def _seed_pairs(at: np.ndarray, keys: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal selected phrases less than ``reach`` apart whose left neighbours differ.

    ``at`` holds the selected places in order and ``keys`` their hashes. Places with the same left neighbour
    (hash and distance) follow one another in stretches, which are paired as a whole or not at all.
    """
    gap = np.diff(at, prepend=-1).astype(np.uint64)
    left = B.mix(np.concatenate([[np.uint64(0)], keys[:-1]]) * _FACTOR + gap)
    order = np.lexsort((at, keys))
    at, keys, left = at[order], keys[order], left[order]
    n = len(at)
    new = np.ones(n, dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (left[1:] != left[:-1])
    begin = np.flatnonzero(new)  # stretches of one phrase and one left neighbour
    end = np.append(begin[1:], n)
    own = np.cumsum(new) - 1
    who, stretch = np.arange(n), own + 1
    firsts, seconds = [], []
    while len(who):
        inside = stretch < len(begin)
        who, stretch = who[inside], stretch[inside]
        low = begin[stretch]
        near = (keys[low] == keys[who]) & (at[low] - at[who] < reach)
        who, stretch, low = who[near], stretch[near], low[near]
        differ = left[low] != left[who]
        size = np.where(differ, end[stretch] - low, 0)
        first = np.repeat(who, size)
        second = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        close = at[second] - at[first] < reach
        firsts.append(at[first[close]])
        seconds.append(at[second[close]])
        stretch = stretch + 1
    return tuple(np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (firsts, seconds))


def _extend(levels: list[np.ndarray], first: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the widest range around it in which every word equals the one ``lag`` later."""
    low, high = first.copy(), first.copy()
    for level in range(len(levels) - 1, -1, -1):
        keys, size = levels[level], 1 << level
        fits = np.flatnonzero(high + lag < len(keys))
        fits = fits[keys[high[fits]] == keys[high[fits] + lag[fits]]]
        high[fits] += size
        fits = np.flatnonzero((low >= size) & (low - size + lag < len(keys)))
        fits = fits[keys[low[fits] - size] == keys[low[fits] - size + lag[fits]]]
        low[fits] -= size
    return low, high


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    ``words`` numbers the words; texts are set apart by numbers that occur once.
    """
    n = len(words)
    starts, lengths, periods = [], [], []
    longest = int(np.diff(np.flatnonzero(np.concatenate([[True], words < 0, [True]]))).max(initial=0))

    def note(low: np.ndarray, high: np.ndarray, lag: np.ndarray) -> None:
        good = high - low >= np.maximum(lag, least - lag)
        starts.append(low[good])
        lengths.append((high - low + lag)[good])
        periods.append(lag[good])

    for lag in range(1, min(2 * FIRST_SCALE, longest // 2 + 1)):
        same = np.zeros(n - lag + 2, dtype=np.int8)
        same[1:-1] = words[lag:] == words[:-lag]
        edge = np.flatnonzero(np.diff(same))
        note(edge[::2], edge[1::2], np.full(len(edge) // 2, lag))

    levels = [B.mix(words.view(np.uint64))]
    while 1 << len(levels) <= longest:
        levels.append(_next_level(levels[-1], 1 << (len(levels) - 1)))
    scale = FIRST_SCALE
    while 4 * scale <= longest:
        keys = levels[scale.bit_length() - 1]
        at = _selected(keys, scale)
        first, second = _seed_pairs(at, keys[at], 4 * scale)
        far = second - first >= 2 * scale
        first, lag = first[far], (second - first)[far]
        note(*_extend(levels, first, lag), lag)
        scale *= 2
    start, length, period = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (starts, lengths, periods))
    # a run is also found at multiples of its period: the smallest one counts
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search(block: B.Block) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and each text without the words after the first period of a run."""
    start, end, row = block.tokens(B.byte_class(B.SPACES))
    counts = B.per_text(row, block.rows)
    first = np.cumsum(counts) - counts
    spelled = B.spelled(block.data, start, end)
    # one number that occurs nowhere else stands before each text
    place = np.arange(len(start)) + row + 1
    words = -np.arange(1, len(start) + block.rows + 1, dtype=np.int64)
    words[place] = spelled.dictionary_encode().indices.to_numpy()
    low, length, period = find_runs(words)

    origin = first + np.arange(block.rows) + 1
    owner = np.searchsorted(origin, low, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(low - origin[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=block.rows))]).astype(np.int32)

    again = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(again, low + period, 1)
    np.subtract.at(again, low + length, 1)
    kept = np.cumsum(again)[place] == 0
    size = np.where(kept, end - start + 1, 0)  # each kept word with one blank behind it
    after = np.concatenate([[0], np.cumsum(size)])
    letters = np.full(after[-1], 32, dtype=np.uint8)
    letters[np.arange(after[-1]) != np.repeat(after[1:] - 1, size)] = np.frombuffer(
        spelled.filter(pa.array(kept)).buffers()[2] or b"", dtype=np.uint8
    )
    raw = letters.tobytes()
    at = after[np.append(first, len(start))].tolist()
    texts = [raw[i : max(i, j - 1)].decode("utf-8", "replace") for i, j in zip(at, at[1:])]
    return pa.ListArray.from_arrays(pa.array(ends), runs), pa.array(texts, pa.string())


def mark_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``runs`` (start, length and period in words, by start and period) and ``collapsed``,
    the words of the text without those that a run repeats."""
    kinds = {"runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"}
    rows = docs.select(*[f"`{c}`" for c in docs.columns if c == text or c not in kinds])
    if text in kinds:
        raise ValueError(f"the column of texts can't be named {text!r}")
    rows = rows.withColumns({name: F.lit(None).cast(kind) for name, kind in kinds.items()})
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in B.blocks(batches, text):
            yield pa.RecordBatch.from_arrays([*block.batch.columns[:-2], *_search(block)], names)

    return rows.mapInArrow(run, rows.schema)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of runs, the longest one (the first of equals), and digests of all runs and of
    the text without repeats."""
    marked = mark_runs(docs.select(key, text), text)
    # the longest run is the largest one by length, then by smallest start and period
    best = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    return marked.withColumn("best", best).select(
        key,
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
