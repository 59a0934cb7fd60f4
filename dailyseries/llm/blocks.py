"""Texts of an Arrow batch as one flat byte array, with words, hashes and repeats found by numpy.

All separators and classes used here are single ASCII bytes, so working on UTF-8 bytes gives the
same words as working on characters. A null text counts as an empty one. Positions never leave
their text: a word ends where its text ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15  # golden-ratio multiplier


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


def lower_table() -> np.ndarray:
    """Byte map that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so high and low bits are equally usable."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Rolling:
    """Polynomial hashes of any range of a sequence, read off one running sum."""

    def __init__(self, base: int = 0x5851F42D4C957F2D):
        self.base = base
        self.inverse = pow(base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(max(n, BLOCK_BYTES), self.base, dtype=np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = np.uint64(self.inverse)
            self.inverses = np.cumprod(steps, dtype=np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Running sums to pass to ``ranges``; one longer than ``values``."""
        self._grow(len(values) + 1)
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair, the same wherever the range stands."""
        return mix((sums[end] - sums[start]) * self.inverses[start])


def byte_values(fold: np.ndarray | None = None) -> np.ndarray:
    """A fixed pseudo-random 64-bit value per byte; ``fold`` maps bytes first (lower-casing)."""
    table = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_ODD))
    return table if fold is None else table[fold]


class Block:
    """Some texts of a batch: their bytes end to end, and where each starts."""

    def __init__(self, batch: pa.RecordBatch, text: str):
        column = batch.column(batch.schema.get_field_index(text))
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
        self.batch = batch
        self.data = data[offsets[0] : offsets[-1]]
        self.at = offsets - offsets[0]
        self.rows = len(column)

    def tokens(self, is_break: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every maximal run of bytes outside ``is_break``."""
        inside = np.zeros(len(self.data) + 2, dtype=np.int8)
        inside[1:-1] = ~is_break[self.data]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        cuts = self.at[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(self.data))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word runs across the end of a text
        if len(cuts):
            start = np.sort(np.concatenate([start, cuts]), kind="stable")
            end = np.sort(np.concatenate([end, cuts]), kind="stable")
        return start, end, self.text_of(start)

    def text_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.at, position, side="right") - 1


def spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of each range as an Arrow array; the ranges are in order and don't overlap."""
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[start] += 1
    inside[end] -= 1  # where one range ends and the next begins, both cancel out
    letters = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(letters)])


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches so that each block holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column.cast(pa.large_binary())), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield Block(batch.slice(start, end - start), text)
            start = end


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs at least twice.

    Sorting the high bits of a key packed with its position finds all keys that may repeat; whole
    keys are compared among those.
    """
    n = len(keys)
    out = np.zeros(n, dtype=bool)
    if n < 2:
        return out
    bits = np.uint64(int(n - 1).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    packed = np.sort((keys & ~low) | np.arange(n, dtype=np.uint64))
    high = packed >> bits
    same = high[1:] == high[:-1]
    maybe = np.zeros(n, dtype=bool)
    maybe[1:] |= same
    maybe[:-1] |= same
    at = (packed[maybe] & low).astype(np.int64)
    _, group, count = np.unique(keys[at], return_inverse=True, return_counts=True)
    out[at] = count[group] > 1
    return out


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """True for every one of ``n`` positions inside a window of ``length`` that begins at a start."""
    delta = np.zeros(n + length + 1, dtype=np.int32)
    np.add.at(delta, starts, 1) if len(np.unique(starts)) != len(starts) else delta.__setitem__(starts, 1)
    np.subtract.at(delta, starts + length, 1)
    return np.cumsum(delta[:n]) > 0


def per_text(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``weights`` (or count) per text number, as int64."""
    return np.bincount(rows, weights=weights, minlength=n).astype(np.int64)
