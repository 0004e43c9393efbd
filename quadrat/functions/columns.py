"""Column expressions that stay inside Spark's generated code.

These are the per-row building blocks that Spark SQL does not provide
directly: log-gamma, Poisson tail sums, the normal quantile and a keyed
uniform random number that does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrat.functions.distributions import ACKLAM_A, ACKLAM_B, ACKLAM_C, ACKLAM_D, ACKLAM_P_LOW


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def lgamma(x) -> Column:
    """log Gamma(x) for x > 0, accurate to about 1e-12.

    Shifts the argument up by 6 with the recurrence, then applies the
    Stirling series with four correction terms.
    """
    x = _c(x).cast("double")
    z = x + 6.0
    shift = F.log(x * (x + 1.0) * (x + 2.0) * (x + 3.0) * (x + 4.0) * (x + 5.0))
    zi = 1.0 / z
    zi2 = zi * zi
    series = zi * (1.0 / 12.0 - zi2 * (1.0 / 360.0 - zi2 * (1.0 / 1260.0 - zi2 * (1.0 / 1680.0))))
    stirling = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2.0 * math.pi) + series
    return stirling - shift


def log_factorial(k) -> Column:
    """log(k!) for a non-negative integer column."""
    return lgamma(_c(k).cast("double") + 1.0)


def poisson_log_pmf(y, mu) -> Column:
    y = _c(y).cast("double")
    mu = _c(mu)
    return F.when(y == 0, -mu).otherwise(y * F.log(mu) - mu - log_factorial(y))


def poisson_cdf(y, mu) -> Column:
    """P(Y <= y) for Y ~ Poisson(mu), NULL for y < 0 -> 0.

    Up to the mean it sums the mass from max(0, mu - 12 sqrt(mu) - 12) to y in log
    space; mass below that start is under 1e-30.  Above the mean it is one minus the
    mass from y + 1 to mu + 40 sqrt(mu) + 40, so that it reaches 1 only where the
    upper tail is below double precision.
    """
    y = _c(y).cast("long")
    mu = _c(mu).cast("double")
    upper = y.cast("double") > mu
    start = F.greatest(F.lit(0), F.floor(mu - 12.0 * F.sqrt(mu) - 12.0).cast("long"))
    end = F.ceil(mu + 40.0 * F.sqrt(mu) + 40.0).cast("long")
    first, last = F.when(upper, y + 1).otherwise(start), F.when(upper, end).otherwise(y)
    log_mu = F.log(mu)
    terms = F.aggregate(
        F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>")),
        F.lit(0.0),
        lambda acc, k: acc + F.exp(k.cast("double") * log_mu - mu - log_factorial(k)),
    )
    cdf = F.when(y < 0, F.lit(0.0)).when(upper, F.lit(1.0) - terms).otherwise(F.least(F.lit(1.0), terms))
    return F.when(mu <= 0, F.when(y >= 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(cdf)


def _poly(coefs, v: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * v + c
    return out


def norm_ppf(p) -> Column:
    """Standard normal quantile (rational approximation, relative error ~1e-9)."""
    p = _c(p).cast("double")
    q_low = F.sqrt(-2.0 * F.log(p))
    q_high = F.sqrt(-2.0 * F.log(1.0 - p))
    tail_low = _poly(ACKLAM_C, q_low) / (_poly(ACKLAM_D, q_low) * q_low + 1.0)
    tail_high = -_poly(ACKLAM_C, q_high) / (_poly(ACKLAM_D, q_high) * q_high + 1.0)
    q = p - 0.5
    r = q * q
    central = _poly(ACKLAM_A, r) * q / (_poly(ACKLAM_B, r) * r + 1.0)
    return (
        F.when(p <= 0, F.lit(float("-inf")))
        .when(p >= 1, F.lit(float("inf")))
        .when(p < ACKLAM_P_LOW, tail_low)
        .when(p > 1.0 - ACKLAM_P_LOW, tail_high)
        .otherwise(central)
    )


def keyed_uniform(seed, *keys) -> Column:
    """A uniform number in (0, 1) determined by ``seed`` and the key values.

    The first 52 bits of md5("seed:key1:key2...") give the number, so the same
    seed and keys always give the same value under any partitioning, and the
    same value can be reproduced outside Spark.
    """
    text = F.concat_ws(":", _c(str(seed)), *[_c(k).cast("string") for k in keys])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (bits + 0.5) / float(2 ** 52)


def keyed_bits(seed, *keys) -> Column:
    """A 52-bit non-negative integer hash of the seed and keys (see keyed_uniform)."""
    text = F.concat_ws(":", _c(str(seed)), *[_c(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def inv_logit(eta) -> Column:
    eta = _c(eta)
    return 1.0 / (1.0 + F.exp(-eta))


def clean_text(c) -> Column:
    """Trim and collapse inner runs of white space to one blank."""
    return F.trim(F.regexp_replace(_c(c), r"\s+", " "))


def clean_label(c) -> Column:
    """Trimmed, blank-collapsed, lower-cased label."""
    return F.lower(clean_text(c))
