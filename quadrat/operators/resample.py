"""Bootstrap and permutation replicates from value-frequency tables.

Resampling n rows with replacement only changes how often each distinct
value is taken: the replicate's counts are Multinomial(n, m_v / n) over the
group's distinct values v with counts m_v.  Drawing rows without replacement
(permutations, subsamples) is likewise a multivariate hypergeometric draw
over the counts.  So Spark first reduces each group to its frequency table
(one ``groupBy``, pre-aggregated before the shuffle), and replicates are
drawn from those tables in chunks by seeded NumPy tasks.  The work grows
with distinct values times replicates, never with rows times replicates,
and a hot group is split over many tasks by its replicate chunks.

Seeds come from (seed, group key, chunk) through a stable hash, so the same
seed gives the same replicates under any partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import keyed_bits
from quadrat.operators.rank import positions

CHUNK = 500


def stable_seed(*parts) -> list[int]:
    """Entropy words for ``numpy.random.default_rng`` from any printable parts."""
    digest = hashlib.md5(":".join(str(p) for p in parts).encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "little") for i in range(0, 16, 4)]


def value_counts(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """(by..., value, count) for the non-null values of ``value``."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("count"))


def chunked(freq: DataFrame, replicates: int, chunk: int = CHUNK) -> DataFrame:
    """Repeat each frequency row once per replicate chunk (a column ``chunk``)."""
    chunks = (replicates + chunk - 1) // chunk
    return freq.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))


def median_of_counts(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Row-wise median of replicate count vectors over sorted ``values``."""
    n = counts.sum(axis=1)
    cum = counts.cumsum(axis=1)
    lo_pos = (n + 1) // 2  # 1-based positions of the middle order statistics
    hi_pos = n // 2 + 1
    lo = values[np.array([np.searchsorted(c, p) for c, p in zip(cum, lo_pos)])]
    hi = values[np.array([np.searchsorted(c, p) for c, p in zip(cum, hi_pos)])]
    return (lo + hi) / 2.0


STATISTICS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "mean": lambda values, counts: counts @ values / counts.sum(axis=1),
    "median": median_of_counts,
}


def bootstrap(freq: DataFrame, by: list[str], value: str, stat: str, replicates: int, seed: int,
              chunk: int = CHUNK) -> DataFrame:
    """(by..., replicate, stat) for ``replicates`` resamples of each group, with replacement.

    ``freq`` is the output of :func:`value_counts`; each group is resampled to
    its own size.
    """
    fn = STATISTICS[stat]
    schema = ", ".join([f"`{b}` {freq.schema[b].dataType.simpleString()}" for b in by]
                       + ["replicate bigint", "stat double"])

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(value)
        values = pdf[value].to_numpy(dtype=float)
        counts = pdf["count"].to_numpy(dtype=np.int64)
        c = int(pdf["chunk"].iloc[0])
        keys = [pdf[b].iloc[0] for b in by]
        size = min(chunk, replicates - c * chunk)
        rng = np.random.default_rng(stable_seed(seed, *keys, c))
        n = int(counts.sum())
        sample = rng.multinomial(n, counts / n, size=size)
        out = {b: [k] * size for b, k in zip(by, keys)}
        out["replicate"] = np.arange(c * chunk, c * chunk + size, dtype=np.int64)
        out["stat"] = fn(values, sample)
        return pd.DataFrame(out)

    return chunked(freq, replicates, chunk).groupBy(*by, "chunk").applyInPandas(draw, schema)


def draw_counts(rng: np.random.Generator, counts: np.ndarray, take: int, size: int) -> np.ndarray:
    """How many of ``take`` rows drawn without replacement have each value; one row per replicate.

    NumPy's own draw ends at 10**9 rows.  Beyond, every row is taken independently with
    the right chance, and the few rows too many or too few are then drawn singly.
    """
    total = int(counts.sum())
    if total < 10 ** 9:
        return rng.multivariate_hypergeometric(counts, take, size=size)
    out = rng.binomial(counts, take / total, size=(size, len(counts)))
    for row in out:
        spare = int(row.sum()) - take
        pool = row if spare > 0 else counts - row
        places = np.zeros(0, np.int64)
        while len(places) < abs(spare):
            places = np.union1d(places, rng.integers(0, int(pool.sum()), abs(spare) - len(places)))
        moved = np.bincount(np.searchsorted(np.cumsum(pool), places, side="right"), minlength=len(counts))
        row -= np.sign(spare) * moved
    return out


def permutation_differences(freq: DataFrame, n_a: int, replicates: int, seed: int, chunk: int = CHUNK) -> DataFrame:
    """(replicate, stat): mean of a random n_a-subset minus mean of the rest, pooled values in ``freq``.

    ``freq`` has columns ``value`` and ``count`` of the pooled rows.  Each
    replicate takes n_a rows without replacement (a multivariate
    hypergeometric draw over the counts), which is a random relabelling that
    keeps both group sizes.
    """
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("value")
        values = pdf["value"].to_numpy(dtype=float)
        counts = pdf["count"].to_numpy(dtype=np.int64)
        c = int(pdf["chunk"].iloc[0])
        size = min(chunk, replicates - c * chunk)
        rng = np.random.default_rng(stable_seed(seed, c))
        n = int(counts.sum())
        taken = draw_counts(rng, counts, n_a, size)
        sum_a = taken @ values
        total = float(counts @ values)
        diff = sum_a / n_a - (total - sum_a) / (n - n_a)
        return pd.DataFrame({"replicate": np.arange(c * chunk, c * chunk + size, dtype=np.int64), "stat": diff})

    return chunked(freq.withColumn("_g", F.lit(0)), replicates, chunk).groupBy("_g", "chunk").applyInPandas(
        draw, "replicate bigint, stat double")


def compound_totals(k_freq: DataFrame, load_freq: DataFrame, replicates: int, seed: int,
                    chunk: int = CHUNK) -> DataFrame:
    """(replicate, k, total): draw k from ``k_freq``, then sum k loads drawn without replacement.

    Both inputs are (value, count) frequency tables; they are small (distinct
    values only) and travel together as one group per replicate chunk.  A
    draw of k larger than the number of loads takes every load.
    """
    both = (k_freq.select(F.lit("k").alias("table"), "value", "count")
            .unionByName(load_freq.select(F.lit("load").alias("table"), "value", "count")))

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        c = int(pdf["chunk"].iloc[0])
        size = min(chunk, replicates - c * chunk)
        rng = np.random.default_rng(stable_seed(seed, c))
        ks = pdf[pdf["table"] == "k"].sort_values("value")
        loads = pdf[pdf["table"] == "load"].sort_values("value")
        kv = ks["value"].to_numpy(dtype=np.int64)
        kc = ks["count"].to_numpy(dtype=float)
        lv = loads["value"].to_numpy(dtype=float)
        lc = loads["count"].to_numpy(dtype=np.int64)
        n_loads = int(lc.sum())
        k = rng.choice(kv, size=size, p=kc / kc.sum())
        total = np.zeros(size)
        for kk in np.unique(k):
            rows = np.where(k == kk)[0]
            take = int(min(max(kk, 0), n_loads))
            if take == 0:
                continue
            drawn = draw_counts(rng, lc, take, len(rows))
            total[rows] = drawn @ lv
        return pd.DataFrame({"replicate": np.arange(c * chunk, c * chunk + size, dtype=np.int64),
                             "k": k.astype(np.int64), "total": total})

    return chunked(both.withColumn("_g", F.lit(0)), replicates, chunk).groupBy("_g", "chunk").applyInPandas(
        draw, "replicate bigint, k bigint, total double")


def permute_within(df: DataFrame, strata: list[str], key: str, value: str, seed: int,
                   out: str = "permuted") -> DataFrame:
    """Shuffle ``value`` among the rows of each stratum, keeping the stratum's multiset of values.

    Rows are numbered within their stratum once by ``key`` and once by a keyed
    hash of (seed, key); the value of the row holding hash rank r moves to the
    row holding key rank r.  Both numberings are distributed ranks, and the
    move is an equi-join on (strata, rank).
    """
    by_key = positions(df, strata, [F.col(key)], "_r")
    by_hash = positions(df.select(*strata, key, value), strata, [keyed_bits(seed, F.col(key)), F.col(key)], "_r")
    moved = by_hash.select(*strata, "_r", F.col(value).alias(out))
    return by_key.join(moved, [*strata, "_r"]).drop("_r")
