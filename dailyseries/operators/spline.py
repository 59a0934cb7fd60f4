"""Not-a-knot cubic spline through a station's known points, solved in linear time.

The spline's second derivatives solve a tridiagonal system once the two
not-a-knot end conditions are folded into its first and last rows. The sweep
is one pass forward and one back, so a century of daily points costs
milliseconds and memory stays linear in the number of points.
"""

from __future__ import annotations

import numpy as np


def not_a_knot_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives at the knots of the not-a-knot cubic spline; needs 4 or more points."""
    n = len(x)
    if n < 4:
        raise ValueError("a not-a-knot spline needs at least four points")
    h = np.diff(x)
    d = np.diff(y) / h
    r = 6.0 * (d[1:] - d[:-1])  # right-hand sides of the interior rows 1 .. n-2
    sub = h[:-1].copy()  # coefficient of M[i-1] in row i
    diag = 2.0 * (h[:-1] + h[1:])
    sup = h[1:].copy()  # coefficient of M[i+1] in row i
    # Third derivative continuous at x[1]: M0 = M1 (1 + h0/h1) - M2 h0/h1.
    diag[0] = 3.0 * h[0] + 2.0 * h[1] + h[0] * h[0] / h[1]
    sup[0] = h[1] - h[0] * h[0] / h[1]
    # Third derivative continuous at x[n-2], symmetric to the left end.
    diag[-1] = 2.0 * h[-2] + 3.0 * h[-1] + h[-1] * h[-1] / h[-2]
    sub[-1] = h[-2] - h[-1] * h[-1] / h[-2]
    m = n - 2
    cp = np.empty(m)
    dp = np.empty(m)
    cp[0] = sup[0] / diag[0]
    dp[0] = r[0] / diag[0]
    for i in range(1, m):
        denom = diag[i] - sub[i] * cp[i - 1]
        cp[i] = sup[i] / denom if i < m - 1 else 0.0
        dp[i] = (r[i] - sub[i] * dp[i - 1]) / denom
    inner = np.empty(m)
    inner[-1] = dp[-1]
    for i in range(m - 2, -1, -1):
        inner[i] = dp[i] - cp[i] * inner[i + 1]
    moments = np.empty(n)
    moments[1:-1] = inner
    moments[0] = inner[0] * (1.0 + h[0] / h[1]) - inner[1] * h[0] / h[1]
    moments[-1] = inner[-1] * (1.0 + h[-1] / h[-2]) - inner[-2] * h[-1] / h[-2]
    return moments


def evaluate_spline(x: np.ndarray, y: np.ndarray, moments: np.ndarray, xq: np.ndarray) -> np.ndarray:
    """Value of the spline at points ``xq`` inside ``[x[0], x[-1]]``."""
    j = np.clip(np.searchsorted(x, xq, side="right") - 1, 0, len(x) - 2)
    x0, x1 = x[j], x[j + 1]
    h = x1 - x0
    a = x1 - xq
    b = xq - x0
    return (
        moments[j] * a**3 / (6.0 * h)
        + moments[j + 1] * b**3 / (6.0 * h)
        + (y[j] - moments[j] * h * h / 6.0) * a / h
        + (y[j + 1] - moments[j + 1] * h * h / 6.0) * b / h
    )


def spline_at(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Spline through the non-NaN ``values`` at the positions ``targets``.

    NaN outside the known points, and everywhere with fewer than four of them.
    """
    x = np.flatnonzero(~np.isnan(values)).astype(float)
    out = np.full(len(targets), np.nan)
    if len(x) < 4:
        return out
    y = values[~np.isnan(values)]
    inside = (targets > x[0]) & (targets < x[-1])
    out[inside] = evaluate_spline(x, y, not_a_knot_moments(x, y), targets[inside].astype(float))
    return out
