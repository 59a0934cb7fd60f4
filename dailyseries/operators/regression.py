"""Linear regression from sums that one pass over the training windows collects.

Every window gives one row per horizon step: lagged values, time features and coordinates against the step's
value, all divided by the window's context scale where they are values. A pass adds up the products of all pairs of
columns, and each series' column sums. Coefficients, each series' mean residual and the spread around it follow
from these sums alone, for any subset of the lags, without reading a window again.

Columns are rounded to steps of 1 / ``STEPS`` and added as whole numbers, so the sums, and with them the
model, don't depend on how the windows are dealt out. Ratios beyond ``LARGEST`` count as ``LARGEST``.

Columns that are constant, or that earlier columns already determine, get the coefficient 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailyseries.operators.features import SCALE_FLOOR
from dailyseries.sources.shared import keep_table

STEPS = 1 << 16
LARGEST = 256
# Rows whose products are added in 64 bits: (STEPS * LARGEST) ** 2 * SLICE stays below 2 ** 63.
SLICE = 1 << 14
# Windows whose rows or sample paths a task holds at a time.
WINDOWS_AT_ONCE = 64
# A column is determined by earlier ones if they leave less than this share of its variance.
LEAST_SHARE = 1e-7
# Coordinates enter the model divided by these.
COORD_SCALE = (90.0, 180.0, 1000.0)


def coordinates(static_real: Column) -> Column:
    """Latitude, longitude and elevation in similar ranges; missing ones are 0."""
    out = []
    for i, div in enumerate(COORD_SCALE):
        x = F.get(static_real, F.lit(i)).cast("double")
        out.append(F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x / div))
    return F.array(*out)


def context_mask(context: int) -> Column:
    """The part of a window's mask that its scale needs; the rest would double what Python workers hold."""
    return F.slice("past_observed_mask", -context, context).alias("past_observed_mask")


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    while pa.types.is_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def window_rows(batch: pa.RecordBatch, lags: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns (a constant 1, the features, the value) of each step with an observed value, the number of its window,
    and whether each window has a scale."""
    n = batch.num_rows
    past, mask, ahead, seen, time, coords = (_matrix(batch.column(i), n) for i in range(1, 7))
    horizon = ahead.shape[1]
    weight = mask[:, -context:]
    scale = (np.abs(past[:, -context:]) * weight).sum(axis=1) / np.maximum(weight.sum(axis=1), 1.0)
    scaled = np.concatenate([past, ahead], axis=1) / np.maximum(scale, SCALE_FLOOR)[:, None]
    step = past.shape[1] + np.arange(horizon)
    lagged = scaled[:, step[:, None] - lags]
    parts = [
        np.ones((n, horizon, 1)),
        lagged,
        time.reshape(n, horizon, -1),
        np.broadcast_to(coords[:, None, :], (n, horizon, coords.shape[1])),
        scaled[:, step, None],
    ]
    used = (seen > 0) & (scale > SCALE_FLOOR)[:, None]
    return np.concatenate(parts, axis=2)[used], np.repeat(np.arange(n), used.sum(axis=1)), used.any(axis=1)


class Sums:
    """Sums over training windows: ``products`` of all column pairs, and column sums per series (``items``)."""

    def __init__(self, products: np.ndarray, items: DataFrame, n_windows: int, lags: tuple[int, ...]):
        self.products, self.items, self.n_windows, self.lags = products, items, n_windows, lags

    def solve(self, lags, reg_param: float) -> tuple[np.ndarray, DataFrame, float]:
        """Intercept and coefficients, each series' mean residual, and the residuals' spread around it."""
        width = len(self.products)
        rest = range(1 + len(self.lags), width - 1)
        chosen = [1 + self.lags.index(k) for k in lags] + list(rest)
        if not self.products[0, 0]:
            raise ValueError("no training window has an observed value")
        count = self.products[0, 0]
        mean = self.products[0] / count
        spread = self.products / count - np.outer(mean, mean)
        kept = np.array(independent_columns(spread[np.ix_(chosen, chosen)]), dtype=np.int64)
        columns = np.array(chosen)[kept]
        coefficients = np.zeros(1 + len(chosen))
        within = spread[np.ix_(columns, columns)] + reg_param * np.eye(len(columns))
        coefficients[1 + kept] = np.linalg.solve(within, spread[columns, -1])
        coefficients[0] = mean[-1] - coefficients[1:] @ mean[chosen]

        # residual = value - intercept - features * coefficients, as one factor per column
        factor = np.zeros(width)
        factor[[0, *chosen]] = -coefficients
        factor[-1] = 1.0
        total = F.lit(0.0)
        for i in np.flatnonzero(factor).tolist():
            total = total + F.get("sums", F.lit(i)) * F.lit(float(factor[i]) / STEPS)
        n = F.get("sums", F.lit(0)) / STEPS
        bias = self.items.select("item_id", (total / n).alias("bias"), n.alias("n"))
        explained = bias.agg(F.sum(F.col("n") * F.col("bias") * F.col("bias"))).first()[0]
        sigma = np.sqrt(max((factor @ self.products @ factor - explained) / count, 0.0))
        # nine digits: the last ones depend on the order in which the series are added
        return coefficients, bias.select("item_id", "bias"), float(f"{sigma:.9g}") or 1.0


def independent_columns(spread: np.ndarray) -> list[int]:
    """Columns of a covariance matrix that vary and that earlier ones don't determine, in order."""
    left, kept = spread.astype(np.float64).copy(), []
    least = np.maximum(np.diag(spread) * LEAST_SHARE, 1.0 / STEPS**2)
    for i in range(len(left)):
        if left[i, i] > least[i]:
            kept.append(i)
            left -= np.outer(left[:, i], left[i]) / left[i, i]
    return kept


def collect_sums(windows: DataFrame, lags, context: int, at_once: int = WINDOWS_AT_ONCE) -> Sums:
    """Add up the rows of all windows (``cut_windows`` with future values) in one pass.

    ``at_once`` windows are laid out as rows at a time, so a task's memory doesn't depend on how many windows it has.
    """
    lags = tuple(sorted(set(lags)))
    back = np.array(lags, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                rows, window, used = window_rows(part, back, context)
                whole = np.rint(np.clip(rows, -LARGEST, LARGEST) * STEPS).astype(np.int64)
                items = part.column(0).dictionary_encode()
                names, item = items.dictionary.to_pylist(), items.indices.to_numpy()[window]
                sums = np.zeros((len(names), whole.shape[1]), dtype=np.int64)
                np.add.at(sums, item, whole)
                seen = np.flatnonzero(np.bincount(item, minlength=len(names)))
                ids, out = [names[i] for i in seen], [sums[i] for i in seen]
                for i in range(0, len(whole), SLICE):
                    some = whole[i : i + SLICE]
                    ids.append(None)
                    out.append(np.append((some.T @ some).reshape(-1), used.sum() if i == 0 else 0))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(out, pa.list_(pa.int64()))], ["item_id", "sums"])

    needed = windows.where(F.col("item_id").isNotNull()).select(
        "item_id",
        "past_values",
        context_mask(context),
        "future_values",
        "future_observed_mask",
        "future_time_features",
        coordinates(F.col("static_real_features")).alias("coords"),
    )
    parts = keep_table(needed.mapInArrow(run, "item_id string, sums array<bigint>"))
    cells = parts.where("item_id IS NULL").select(F.posexplode("sums").alias("cell", "part"))
    totals = cells.groupBy("cell").agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).orderBy("cell").collect()
    width = int(np.sqrt(max(len(totals) - 1, 0)))
    if not width:
        raise ValueError("no training window has an observed value")
    products = np.array([int(r["total"]) for r in totals[:-1]], dtype=object).reshape(width, width)
    by_item = parts.where("item_id IS NOT NULL").groupBy("item_id")
    items = by_item.agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    return Sums((products / STEPS**2).astype(np.float64), items, int(totals[-1]["total"]), lags)
