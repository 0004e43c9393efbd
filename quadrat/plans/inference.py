"""Resampling inference: bootstrap intervals, permutation tests and compound resampling.

Replicates are drawn from value-frequency tables (see
:mod:`quadrat.operators.resample`), so 10,000 replicates of a group cost
10,000 draws over its distinct values, whatever its row count.  Replicate
statistics stay in Spark, and their quantiles come from the exact
distributed quantile operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.operators.quantiles import exact_quantiles
from quadrat.operators.resample import (bootstrap, compound_totals, permutation_differences, permute_within,
                                        value_counts)
from quadrat.plans.pollination import loads, watches
from quadrat.plans.surveys import distinct_surveys
from quadrat.sources.tables import load_table

SEED = 20240923
BOOT_MEAN_REPLICATES = 10_000
BOOT_MEDIAN_REPLICATES = 1_000
PERMUTATIONS = 10_000
COMPOUND_REPLICATES = 10_000
REGION_A = "Coastal Plain"
REGION_B = "Inner Pines"
COMPOUND_PLANT = "lamira fistella"


def bootstrap_mean_interval(spark: SparkSession, data_dir: str, replicates: int = BOOT_MEAN_REPLICATES,
                            seed: int = SEED) -> DataFrame:
    """Bootstrap distribution of mean visits per watch and its 95% percentile interval, per taxon."""
    w = watches(spark, data_dir)
    observed = w.groupBy("taxon").agg(F.count("visits").alias("n"), F.avg("visits").alias("observed_mean"))
    reps = bootstrap(value_counts(w, ["taxon"], "visits"), ["taxon"], "visits", "mean", replicates, seed)
    q = exact_quantiles(reps, ["taxon"], "stat", [0.025, 0.975], ["q025", "q975"]).drop("n")
    means = reps.groupBy("taxon").agg(F.avg("stat").alias("bootstrap_mean"))
    return observed.join(means, "taxon").join(q, "taxon").select(
        "taxon", "n", "observed_mean", "bootstrap_mean", "q025", "q975")


def bootstrap_median_interval(spark: SparkSession, data_dir: str, replicates: int = BOOT_MEDIAN_REPLICATES,
                              seed: int = SEED) -> DataFrame:
    """Bootstrap 95% interval of the median grains per load, per plant."""
    lo = loads(spark, data_dir)
    observed = exact_quantiles(lo, ["plant"], "consp_grains", [0.5], ["observed_median"])
    reps = bootstrap(value_counts(lo, ["plant"], "consp_grains"), ["plant"], "consp_grains", "median",
                     replicates, seed)
    q = exact_quantiles(reps, ["plant"], "stat", [0.025, 0.975], ["q025", "q975"]).drop("n")
    return observed.join(q, "plant").select("plant", "n", "observed_median", "q025", "q975")


def permutation_mean_difference(spark: SparkSession, data_dir: str, replicates: int = PERMUTATIONS,
                                seed: int = SEED, region_a: str = REGION_A, region_b: str = REGION_B) -> DataFrame:
    """Permutation test of mean abundance in region a minus region b, with one- and two-sided p."""
    sites = load_table(spark, data_dir, "field_sites").select("site_id", "region")
    s = (distinct_surveys(spark, data_dir).select("site_id", "observed_abundance")
         .join(F.broadcast(sites.where(F.col("region").isin(region_a, region_b))), "site_id"))
    groups = s.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.avg("observed_abundance").alias("m"))
    g = {r["region"]: r for r in groups.collect()}
    n_a, n_b = g[region_a]["n"], g[region_b]["n"]
    observed = g[region_a]["m"] - g[region_b]["m"]
    pooled = value_counts(s.withColumnRenamed("observed_abundance", "value"), [], "value")
    reps = permutation_differences(pooled, n_a, replicates, seed)
    eps = 1e-9 * max(1.0, abs(observed))
    p = reps.agg(F.avg(F.when(F.col("stat") >= observed - eps, 1.0).otherwise(0.0)).alias("p_greater"),
                 F.avg(F.when(F.col("stat") <= observed + eps, 1.0).otherwise(0.0)).alias("p_less"))
    return p.select(F.lit(n_a).cast("bigint").alias("n_a"), F.lit(n_b).cast("bigint").alias("n_b"),
                    F.lit(observed).alias("observed"), "p_greater", "p_less",
                    F.least(F.lit(1.0), 2.0 * F.least("p_greater", "p_less")).alias("p_two_sided"))


def permute_within_margins(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Visit counts shuffled among the watches of each site and year, keeping every stratum's values."""
    w = watches(spark, data_dir).withColumn("year", F.year(F.to_date("visit_date", "yyyy-MM-dd")).cast("int"))
    out = permute_within(w.select("visit_id", "site_id", "year", "visits"), ["site_id", "year"], "visit_id",
                         "visits", seed, "permuted_visits")
    return out.select("visit_id", "site_id", "year", "visits", "permuted_visits")


def pollination_compound_resample(spark: SparkSession, data_dir: str, replicates: int = COMPOUND_REPLICATES,
                                  seed: int = SEED, plant: str = COMPOUND_PLANT) -> DataFrame:
    """Grains delivered per watch: a resampled visit count times loads drawn without replacement."""
    k_freq = value_counts(watches(spark, data_dir).withColumnRenamed("visits", "value"), [], "value")
    lo = loads(spark, data_dir).where(F.col("plant") == plant)
    load_freq = value_counts(lo.withColumnRenamed("consp_grains", "value"), [], "value")
    totals = compound_totals(k_freq, load_freq, replicates, seed)
    q = exact_quantiles(totals, [], "total", [0.025, 0.5, 0.975], ["q025", "q50", "q975"])
    m = totals.agg(F.count(F.lit(1)).alias("replicates"), F.avg("total").alias("mean"),
                   F.stddev_samp("total").alias("sd"),
                   F.avg(F.when(F.col("total") == 0, 1.0).otherwise(0.0)).alias("share_zero"))
    one = F.lit(1).alias("_one")
    joined = m.select("*", one).join(q.drop("n").select("*", one), "_one")
    return joined.select("replicates", "mean", "sd", "q025", "q50", "q975", "share_zero")
