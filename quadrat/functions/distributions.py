"""Probability distributions for small result rows.

Test statistics, p-values and critical values are computed on the driver for
results whose size does not depend on the data (one row per term, model or
group level).  Only the Python standard library is used.
"""

from __future__ import annotations

import math

_EPS = 1e-15
_TINY = 1e-300


# ---------------------------------------------------------------- normal

def norm_cdf(x: float) -> float:
    """Standard normal lower tail."""
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    """Standard normal upper tail."""
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_pdf(x: float) -> float:
    return math.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


# Rational approximation of the normal quantile (Acklam), relative error
# about 1e-9; one Halley step below brings it to full double precision.
ACKLAM_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
            1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
ACKLAM_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
            6.680131188771972e01, -1.328068155288572e01)
ACKLAM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
            -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
ACKLAM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
            3.754408661907416e00)
ACKLAM_P_LOW = 0.02425


def _acklam(p: float) -> float:
    a, b, c, d = ACKLAM_A, ACKLAM_B, ACKLAM_C, ACKLAM_D
    if p < ACKLAM_P_LOW:
        q = math.sqrt(-2.0 * math.log(p))
        return (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1.0)
    if p > 1.0 - ACKLAM_P_LOW:
        q = math.sqrt(-2.0 * math.log(1.0 - p))
        return -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1.0)
    q = p - 0.5
    r = q * q
    return (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (
        ((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1.0)


def norm_ppf(p: float) -> float:
    """Standard normal quantile."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    x = _acklam(p)
    e = norm_cdf(x) - p
    u = e * math.sqrt(2.0 * math.pi) * math.exp(0.5 * x * x)
    return x - u / (1.0 + 0.5 * x * u)


# ---------------------------------------------------------------- gamma family

def _gamma_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(10000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cont_frac(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_p(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x)."""
    if x <= 0.0:
        return 0.0
    if x < a + 1.0:
        return _gamma_series(a, x)
    return 1.0 - _gamma_cont_frac(a, x)


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_series(a, x)
    return _gamma_cont_frac(a, x)


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    if x is None or df is None or df <= 0:
        return None
    return gamma_q(df / 2.0, x / 2.0)


def poisson_cdf(k: int, mu: float) -> float:
    """P(Y <= k) for Y ~ Poisson(mu)."""
    if k < 0:
        return 0.0
    return gamma_q(k + 1.0, mu)


# ---------------------------------------------------------------- beta family

def _beta_cont_frac(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    if abs(d) < _TINY:
        d = _TINY
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        if abs(d) < _TINY:
            d = _TINY
        c = 1.0 + aa / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        if abs(d) < _TINY:
            d = _TINY
        c = 1.0 + aa / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cont_frac(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cont_frac(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """Upper tail of Student's t."""
    if df == math.inf:
        return norm_sf(t)
    x = df / (df + t * t)
    tail = 0.5 * beta_inc(df / 2.0, 0.5, x)
    return tail if t >= 0 else 1.0 - tail


def t_cdf(t: float, df: float) -> float:
    return 1.0 - t_sf(t, df)


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of a t statistic."""
    if t is None or df is None or df <= 0 or not math.isfinite(t):
        return None if t is None or df is None or df <= 0 else 0.0
    return min(1.0, beta_inc(df / 2.0, 0.5, df / (df + t * t)))


def z_two_sided(z: float | None) -> float | None:
    if z is None or not math.isfinite(z):
        return None if z is None else 0.0
    return math.erfc(abs(z) / math.sqrt(2.0))


def f_sf(f: float | None, df1: float, df2: float) -> float | None:
    """Upper tail of the F distribution."""
    if f is None or df1 <= 0 or df2 <= 0 or not math.isfinite(f):
        return None if f is None or df1 <= 0 or df2 <= 0 else 0.0
    if f <= 0:
        return 1.0
    return beta_inc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


def _invert(cdf, p: float, lo: float, hi: float, iters: int = 200) -> float:
    while cdf(lo) > p:
        lo = lo * 2.0 if lo < 0 else lo - 1.0
    while cdf(hi) < p:
        hi = hi * 2.0 if hi > 0 else hi + 1.0
    for _ in range(iters):
        mid = 0.5 * (lo + hi)
        if cdf(mid) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-14 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t."""
    if df == math.inf or df > 1e7:
        return norm_ppf(p)
    return _invert(lambda v: t_cdf(v, df), p, -10.0, 10.0)


def chi2_ppf(p: float, df: float) -> float:
    return _invert(lambda v: gamma_p(df / 2.0, v / 2.0), p, 0.0, max(10.0, 4 * df))


# ---------------------------------------------------------------- studentised range

def _range_prob(w: float, k: int, nodes: int = 241) -> float:
    """P(range of k iid standard normals <= w)."""
    if w <= 0:
        return 0.0
    lo, hi = -8.5, 8.5
    h = (hi - lo) / (nodes - 1)
    total = 0.0
    for i in range(nodes):
        z = lo + i * h
        diff = norm_cdf(z) - norm_cdf(z - w)
        if diff <= 0:
            continue
        weight = 1.0 if i in (0, nodes - 1) else (4.0 if i % 2 else 2.0)
        total += weight * norm_pdf(z) * diff ** (k - 1)
    return min(1.0, k * total * h / 3.0)


def ptukey(q: float, k: int, df: float) -> float:
    """Lower tail of the studentised range distribution with k means and df."""
    if q <= 0:
        return 0.0
    if df == math.inf or df > 5e4:
        return _range_prob(q, k)
    # integrate over s = sqrt(chi2_df / df), whose log density is below
    log_c = (df / 2.0) * math.log(df) - math.lgamma(df / 2.0) - (df / 2.0 - 1.0) * math.log(2.0)
    sd = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-8, 1.0 - 10.0 * sd) if df > 20 else 1e-8
    hi = 1.0 + 10.0 * sd if df > 20 else 1.0 + 12.0 * sd + 4.0
    nodes = 161
    h = (hi - lo) / (nodes - 1)
    total = 0.0
    for i in range(nodes):
        s = lo + i * h
        dens = math.exp(log_c + (df - 1.0) * math.log(s) - df * s * s / 2.0)
        if dens < 1e-300:
            continue
        weight = 1.0 if i in (0, nodes - 1) else (4.0 if i % 2 else 2.0)
        total += weight * dens * _range_prob(q * s, k)
    return min(1.0, total * h / 3.0)


def qtukey(p: float, k: int, df: float) -> float:
    """Quantile of the studentised range distribution."""
    lo, hi = 0.0, 10.0
    while ptukey(hi, k, df) < p:
        hi *= 2.0
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if ptukey(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-9:
            break
    return 0.5 * (lo + hi)


# ---------------------------------------------------------------- Kolmogorov

def kolmogorov_sf(x: float) -> float:
    """P(K > x) for the limiting Kolmogorov distribution."""
    if x <= 0:
        return 1.0
    if x < 1.0:
        # Jacobi theta form converges fast for small x
        s = 0.0
        for j in range(1, 60):
            s += math.exp(-((2 * j - 1) ** 2) * math.pi ** 2 / (8.0 * x * x))
        return max(0.0, min(1.0, 1.0 - math.sqrt(2.0 * math.pi) / x * s))
    s = 0.0
    for j in range(1, 200):
        term = math.exp(-2.0 * j * j * x * x)
        s += term if j % 2 else -term
        if term < 1e-17:
            break
    return max(0.0, min(1.0, 2.0 * s))
