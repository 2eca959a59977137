"""Distribution helpers that run inside tasks: chi-square tail and Shapiro-Wilk.

Both are small per-group computations (one value per feature, or one bounded
sample per feature); Spark distributes the groups.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_STD_NORMAL = NormalDist()


def chi2_sf(x: float, df: int) -> float:
    """Upper tail P(X > x) of the chi-square distribution with integer ``df``."""
    if x is None or df is None or df < 1 or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, df // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    tail = math.erfc(math.sqrt(half))
    if df == 1:
        return tail
    term = math.sqrt(half) / math.gamma(1.5)
    total = term
    for i in range(1, (df - 1) // 2):
        term *= half / (i + 0.5)
        total += term
    return min(1.0, tail + math.exp(-half) * total)


def _poly(coeffs, x):
    out = 0.0
    for c in reversed(coeffs):
        out = out * x + c
    return out


# Royston (1995), algorithm AS R94: polynomial coefficients of the
# Shapiro-Wilk weights and of the normalising transformation of W.
_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
_C6 = [-0.4803, -0.082676, 0.0030302]
_G = [-2.273, 0.459]


def shapiro_wilk(values) -> tuple[float, float]:
    """Shapiro-Wilk W and its p-value by Royston's approximation (3 <= n <= 5000)."""
    x = np.sort(np.asarray(values, dtype=float))
    n = x.size
    if n < 3:
        return float("nan"), float("nan")
    spread = x[-1] - x[0]
    if spread == 0:
        return 1.0, 1.0
    i = np.arange(1, n + 1)
    m = np.array([_STD_NORMAL.inv_cdf((k - 0.375) / (n + 0.25)) for k in i])
    summ2 = float(np.sum(m * m))
    ssumm2 = math.sqrt(summ2)
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        u = 1.0 / math.sqrt(n)
        an = _poly(_C1, u) + m[-1] / ssumm2
        a = m.copy()
        if n > 5:
            an1 = _poly(_C2, u) + m[-2] / ssumm2
            phi = (summ2 - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0], a[-2], a[1] = an, -an, an1, -an1
        else:
            phi = (summ2 - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = m / math.sqrt(phi)
            a[-1], a[0] = an, -an
    centred = x - x.mean()
    w = float(np.dot(a, x) ** 2 / np.dot(centred, centred))
    w = min(w, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(p, 0.0)
    if w >= 1.0:
        return w, 1.0
    if n <= 11:
        gamma = _poly(_G, n)
        mu = _poly(_C3, n)
        sigma = math.exp(_poly(_C4, n))
        y = -math.log(gamma - math.log1p(-w))
    else:
        ln = math.log(n)
        mu = _poly(_C5, ln)
        sigma = math.exp(_poly(_C6, ln))
        y = math.log1p(-w)
    z = (y - mu) / sigma
    return w, 1.0 - _STD_NORMAL.cdf(z)
