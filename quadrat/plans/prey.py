"""Planning of sediment surveys: cores needed to tell the inshore from the offshore side."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.plans.sediment import cores, kept_subsamples, tidy_frame

PREY = ["annelid", "clams", "gastropods", "hsc_egg"]
SIDES = ["Inshore", "Offshore"]
CORES_PER_SIDE = [6, 12, 18, 24, 30, 36, 42, 48]


def prey_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abundance of each prey type, and of ``all`` together, per sample of one side: sample_id, side, prey, abundance.

    Samples whose subsamples name different sides are left out.
    """
    raw = cores(spark, data_dir)
    side = F.col("inshore_or_offshore")
    sides = (kept_subsamples(raw).groupBy("sample_id").agg(F.min(side).alias("side"), F.max(side).alias("_other"))
             .where((F.col("side") == F.col("_other")) & F.col("side").isin(SIDES)).drop("_other"))
    wide = (tidy_frame(raw).where(F.col("taxon").isin(PREY)).groupBy("sample_id")
            .agg(*[F.max(F.when(F.col("taxon") == p, F.col("abundance"))).alias(p) for p in PREY])
            .withColumn("all", sum(F.coalesce(F.col(p), F.lit(0)) for p in PREY)))
    return (wide.join(sides, "sample_id").unpivot(["sample_id", "side"], [*PREY, "all"], "prey", "abundance")
            .where("abundance is not null"))


def welch_power(inshore: tuple[np.ndarray, np.ndarray], offshore: tuple[np.ndarray, np.ndarray], size: int,
                draws: int, rng: np.random.Generator, level: float = 0.05) -> float:
    """Share of ``draws`` in which ``size`` values drawn from either side differ by Welch's t-test.

    A side is given as its distinct values and how often each occurs.
    """
    def draw(values: np.ndarray, times: np.ndarray) -> np.ndarray:
        upto = np.cumsum(times)
        return values[np.searchsorted(upto, rng.integers(0, upto[-1], (draws, size)), side="right")]

    a, b = draw(*inshore), draw(*offshore)
    flat = (a.min(1) == a.max(1)) & (b.min(1) == b.max(1))
    va, vb = a.var(1, ddof=1), b.var(1, ddof=1)
    both = np.where(flat, 1.0, va + vb)
    freedom = np.where(flat, size - 1.0, (size - 1) * both ** 2 / np.where(flat, 1.0, va ** 2 + vb ** 2))
    # The critical value is nearly linear in 1 / freedom, which lies between these ends.
    grid = np.linspace(0.5, 1.0, 8) / (size - 1)
    critical = np.interp(1 / freedom, grid, [D.t_ppf(1 - level / 2, 1 / f) for f in grid])
    return float((~flat & (np.abs(a.mean(1) - b.mean(1)) > critical * np.sqrt(both / size))).mean())


def prey_sampling_power(spark: SparkSession, data_dir: str, draws: int = 10_000, seed: int = 1) -> DataFrame:
    """Chance that so many cores per side reveal a difference in ln(1 + abundance), for each prey type.

    Samples are reduced to how often each abundance occurs; each row then draws from these tables with a
    generator seeded by its own key.
    """
    counts = prey_by_sample(spark, data_dir).groupBy("prey", "side", "abundance").agg(F.count("*").alias("n"))
    per_prey = counts.groupBy("prey").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("side") == s, F.struct("abundance", "n")))).alias(s) for s in SIDES])
    plans = spark.createDataFrame([(k, p, n) for k, p in enumerate([*PREY, "all"]) for n in CORES_PER_SIDE],
                                  "number int, prey string, n_per_side int")

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for r in frame.itertuples(index=False):
                tables = []
                for found in (r.Inshore, r.Offshore):
                    found = [] if found is None else found
                    tables.append((np.log1p([float(f["abundance"]) for f in found]), np.array([f["n"] for f in found], int)))
                sizes = [int(times.sum()) for _, times in tables]
                power = None
                if all(sizes):
                    power = welch_power(*tables, r.n_per_side, draws, np.random.default_rng([seed, r.number, r.n_per_side]))
                rows.append((r.prey, r.n_per_side, *sizes, power))
            yield pd.DataFrame(rows, columns=["prey", "n_per_side", "samples_inshore", "samples_offshore", "power"])

    return (plans.join(per_prey, "prey", "left").repartition("prey", "n_per_side")
            .mapInPandas(fit, "prey string, n_per_side int, samples_inshore bigint, samples_offshore bigint, power double"))
