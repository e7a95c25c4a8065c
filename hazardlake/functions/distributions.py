"""Tail probabilities and moment tests for regression statistics.

These run on a handful of aggregated numbers, never over rows.

With m and n degrees of freedom, the angle whose squared tangent is m F / n has
a density proportional to ``cos^(n-1) sin^(m-1)``.  Upper tails of F, and of t,
for which m is 1, are therefore integrals of powers of sine and cosine over an
angle that starts at zero.  All terms are positive, so small tails keep their
relative accuracy.
"""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _angle_share(end: float, m: float, n: float) -> float:
    """Share of ``sin^(m-1) cos^(n-1)`` between 0 and ``end`` in that up to a
    right angle.  Panels halve towards both ends, where the powers are steep."""
    halves = 0.5 ** np.arange(1, 40)
    edges = end * np.concatenate([[0.0], halves[::-1], 1 - halves[1:], [1.0]])
    middle, half = (edges[1:] + edges[:-1]) / 2, (edges[1:] - edges[:-1]) / 2
    angle = middle[:, None] + half[:, None] * _NODES
    log_whole = math.lgamma(m / 2) + math.lgamma(n / 2) - math.lgamma((m + n) / 2) - math.log(2)
    height = np.exp((m - 1) * np.log(np.sin(angle)) + (n - 1) * np.log(np.cos(angle)) - log_whole)
    return min(1.0, float((height * _WEIGHTS).sum(axis=1) @ half))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with ``d1`` and ``d2`` degrees of freedom."""
    if math.isnan(f):
        return math.nan
    if f <= 0:
        return 1.0
    if d1 == 2:
        return math.exp(-d2 / 2 * math.log1p(2 * f / d2))
    return _angle_share(math.atan2(math.sqrt(d2), math.sqrt(d1 * f)), d2, d1)


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    return math.nan if math.isnan(t) else f_sf(t * t, 1, df)


def t_quantile(p: float, df: float) -> float:
    """The value that Student's t stays below with probability ``p`` over 0.5.

    The tail grows with the angle it spans, so the angle is found by halving."""
    low, high = 0.0, math.pi / 2
    while (angle := (low + high) / 2) not in (low, high):
        if _angle_share(angle, df, 1) < 2 * (1 - p):
            low = angle
        else:
            high = angle
    return math.sqrt(df) / math.tan(high)


def skew_z(skew: float, n: int) -> float:
    """D'Agostino's (1970) transform of the skewness of ``n`` >= 8 normal values
    to a standard normal one: an inverse hyperbolic sine fitted to the
    variance and kurtosis that the skewness has in such samples."""
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    spread = 3 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = math.sqrt(2 * spread - 2) - 1
    scale = math.sqrt((w_squared - 1) / 2)
    return math.asinh(scale * skew / math.sqrt(variance)) * math.sqrt(2 / math.log(w_squared))


def kurtosis_z(kurtosis: float, n: int) -> float:
    """Anscombe and Glynn's (1983) transform of the kurtosis of ``n`` >= 5
    normal values: the cube-root approximation of a chi-square distribution
    with the skewness that the kurtosis has in such samples."""
    expected = 3 - 6 / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skewness = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / skewness * (2 / skewness + math.hypot(1, 2 / skewness))
    shrink = 2 / (9 * freedom)
    stretched = 1 + (kurtosis - expected) / math.sqrt(variance) * math.sqrt(2 / (freedom - 4))
    if stretched == 0:
        return math.nan
    return (1 - shrink - math.cbrt((1 - 2 / freedom) / stretched)) / math.sqrt(shrink)


def omnibus(skew: float, kurtosis: float, n: int) -> float:
    """D'Agostino and Pearson's statistic: both transforms squared and summed."""
    return skew_z(skew, n) ** 2 + kurtosis_z(kurtosis, n) ** 2
