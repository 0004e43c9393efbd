"""Diagnostics for tables of sampler draws.

A draws table holds one row per (group keys..., chain, iteration) with a
``value``.  Every diagnostic here is a grouped Spark aggregate, a window over one
chain or a task per run and parameter, so it scales with the number of runs,
parameters and chains: no chain is ever collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.operators.rank import positions


def chain_positions(draws: DataFrame, keys: list[str], chain: str = "chain",
                    iteration: str = "iteration") -> DataFrame:
    """Adds ``pos`` (1-based position within the chain, in iteration order) and
    ``n`` (the least chain length of the group), keeping only ``pos <= n``.

    Chains of one group are truncated to a common length so that between- and
    within-chain statistics compare like with like.
    """
    ranked = positions(draws, [*keys, chain], [F.col(iteration)], "pos")
    lengths = draws.groupBy(*keys, chain).agg(F.count(F.lit(1)).alias("_len"))
    common = lengths.groupBy(*keys).agg(F.min("_len").alias("n"), F.count(F.lit(1)).alias("m"))
    return ranked.join(common, keys).where(F.col("pos") <= F.col("n"))


def chain_moments(truncated: DataFrame, keys: list[str], chain: str = "chain", value: str = "value") -> DataFrame:
    """Gelman-Rubin pieces per group: m chains, n draws each, W, B, V and rhat."""
    per_chain = truncated.groupBy(*keys, chain).agg(
        F.avg(value).alias("_mean"), F.var_samp(value).alias("_var"), F.first("n").alias("n"))
    g = per_chain.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"), F.first("n").alias("n"),
        F.avg("_var").alias("W"), F.var_samp("_mean").alias("_var_means"))
    n = F.col("n").cast("double")
    b = n * F.col("_var_means")
    v = (n - 1.0) / n * F.col("W") + b / n
    ok = (F.col("m") >= 2) & (F.col("W") > 0)
    return g.select(*keys, "m", "n", "W", b.alias("B"), F.when(ok, v).alias("V"),
                    F.when(ok, F.sqrt(v / F.col("W"))).alias("rhat"))


def effective_draws(draws: DataFrame, keys: list[str], chain: str = "chain", iteration: str = "iteration",
                    value: str = "value") -> DataFrame:
    """Effective number of independent draws per group (``ess``), adjusted for autocorrelation.

    The squared differences of all lags follow from one Fourier transform per chain, so the
    draws are neither copied nor joined.  A task holds the draws of one group, a few bytes each.
    Lags count up to the first odd one whose correlation and the next one's are negative in sum.
    NULL for a single chain and for chains that never move.
    """
    def size(own: pd.DataFrame) -> pd.DataFrame:
        chains = [c.sort_values(iteration)[value].to_numpy() for _, c in own.groupby(chain)]
        m, n = len(chains), min(map(len, chains))
        x = np.stack([c[:n] for c in chains])
        w = x.var(axis=1, ddof=1).mean() if n > 1 else 0.0
        found = None
        if m > 1 and w > 0:
            v = (n - 1) / n * w + x.mean(axis=1).var(ddof=1)
            x = x - x.mean(axis=1, keepdims=True)
            spectrum = np.fft.rfft(x, 2 * n)
            products = np.fft.irfft(spectrum * spectrum.conj(), 2 * n)[:, :n]
            upto = np.cumsum(x ** 2, axis=1)
            ends = upto[:, ::-1] + upto[:, -1:] - np.hstack([np.zeros((m, 1)), upto[:, :-1]])  # first n - t and last n - t
            rho = 1 - ((ends - 2 * products) / np.arange(n, 0, -1)).mean(axis=0) / (2 * v)
            stops = np.flatnonzero(rho[1:-1:2] + rho[2::2] < 0)
            last = 2 * stops[0] + 1 if len(stops) else n
            found = min(m * n / (1 + 2 * rho[1:last].sum()), m * n)
        return own[keys].iloc[:1].assign(ess=[found]).astype({"ess": float})

    schema = ", ".join(f"`{k}` {draws.schema[k].dataType.simpleString()}" for k in keys)
    found = draws.select(*keys, chain, iteration, value).groupBy(*keys).applyInPandas(size, f"{schema}, ess double")
    return found.withColumn("ess", F.nanvl("ess", F.lit(None).cast("double")))


def interval_pairs(sorted_values: DataFrame, keys: list[str], coverage: float) -> DataFrame:
    """Every window [x_i, x_(i+k-1)] of the sorted draws, k = ceil(coverage N).

    ``sorted_values`` has ``pos`` (1..N), ``N`` and ``value``.  The window end is
    found by an equi-join on (keys, pos), a shuffle join that never builds pairs
    beyond one per draw.
    """
    # ceil(coverage N) in integer arithmetic: 0.95 * 20 must give 19, not 20
    parts = 1_000_000
    k = F.expr(f"(N * {int(round(coverage * parts))} + {parts - 1}) div {parts}")
    starts = sorted_values.select(*keys, F.col("pos").alias("start"), (F.col("pos") + k - 1).alias("pos"),
                                  F.col("value").alias("low"))
    ends = sorted_values.select(*keys, "pos", F.col("value").alias("high"))
    return starts.join(ends, [*keys, "pos"]).select(*keys, "start", "low", "high")


def shortest_interval(pairs: DataFrame, keys: list[str], transform=None) -> DataFrame:
    """The narrowest window per group after a monotone increasing ``transform``;
    ties go to the earliest start."""
    t = transform or (lambda c: c)
    lo, hi = t(F.col("low")), t(F.col("high"))
    best = F.min_by(F.struct(lo.alias("lo"), hi.alias("hi")), F.struct((hi - lo).alias("w"), F.col("start")))
    return pairs.groupBy(*keys).agg(best.alias("_b")).select(*keys, F.col("_b.lo").alias("hdi_low"),
                                                             F.col("_b.hi").alias("hdi_high"))


