"""Tail probabilities of test statistics.

The statistics themselves are Spark aggregates; these functions turn the
few aggregated values (one per test) into p-values.
"""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(40)
# Beyond this distance from its mode, the density below is under 1e-21 of its peak.
_REACH = 7.0


def _mass(df: float, low: float, high: float) -> float:
    """Integral of exp(-s^2) s^(df-1), scaled to 1 at its mode, from ``low`` to
    ``high`` on either side of the mode, by Gauss-Legendre quadrature."""
    mode = math.sqrt((df - 1.0) / 2.0)
    edges = np.linspace(low, high, 33)
    half = np.diff(edges)[:, None] / 2.0
    d = edges[:-1, None] + half * (1.0 + _NODES)
    log_density = -d * d
    if mode:
        log_density += (df - 1.0) * (np.log1p(d / mode) - d / mode)
    return float((np.exp(log_density) * half * _WEIGHTS).sum())


def chi2_sf(statistic: float | None, df: float | None) -> float | None:
    """Upper tail probability of the chi-square distribution with a whole
    number ``df`` of degrees of freedom.

    The root of half a chi-square value is close to normal around its mode
    with the same spread for every ``df``, so one fixed grid serves all sizes."""
    if statistic is None or df is None or math.isnan(statistic):
        return None
    if df <= 0 or statistic <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    mode = math.sqrt((df - 1.0) / 2.0)
    floor = -min(mode, _REACH)
    start = (statistic - (df - 1.0)) / 2.0 / (math.sqrt(statistic / 2.0) + mode)
    if start <= floor:
        return 1.0
    return min(1.0, _mass(df, start, max(start, 0.0) + _REACH) / _mass(df, floor, _REACH))


def ks_sf(statistic: float, n: int) -> float:
    """Upper tail probability of the two-sided Kolmogorov-Smirnov statistic of a
    large sample: the limiting distribution at a point shifted for ``n``.  From
    1,000 rows on it is within 1e-4 of the exact value."""
    root = math.sqrt(n)
    t = root * statistic + 1 / (6 * root) + (root * statistic - 1) / (4 * n)
    if t <= 0:
        return 1.0
    if t < 1:  # two forms of one sum, each fast on its side
        below = math.sqrt(2 * math.pi) / t * sum(math.exp(-((2 * k - 1) * math.pi / t) ** 2 / 8) for k in range(1, 6))
        return max(0.0, 1.0 - below)
    return max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * t) ** 2) for k in range(1, 8)))
