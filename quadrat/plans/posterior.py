"""Sampler output jobs: convergence, effective sample size, summaries and traces.

``posterior_draws`` holds one row per run, parameter, chain and iteration.
A restarted writer re-emits blocks of draws, so the table is first reduced
to one row per (run_id, parameter, chain, iteration); missing values are
dropped.  Every job is a grouped aggregate over that table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.columns import inv_logit
from quadrat.operators.chains import (chain_moments, chain_positions, effective_draws, interval_pairs,
                                      shortest_interval)
from quadrat.operators.rank import positions
from quadrat.sources.tables import load_table

KEYS = ["run_id", "parameter"]
DRAW_KEY = ["run_id", "parameter", "chain", "iteration"]
RHAT_LIMIT = 1.1
TRACE_BLOCK = 100

SCALES: dict[str, callable] = {
    "identity": lambda c: c,
    "exp": F.exp,
    "inv_logit": inv_logit,
}


def clean_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per draw key, nulls dropped."""
    draws = load_table(spark, data_dir, "posterior_draws").select(*DRAW_KEY, "value")
    return draws.dropDuplicates(DRAW_KEY).where(F.col("value").isNotNull())


def chain_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gelman-Rubin factor per run and parameter; flags values of 1.1 or more."""
    trunc = chain_positions(clean_draws(spark, data_dir), KEYS)
    mom = chain_moments(trunc, KEYS)
    return mom.select(*KEYS, F.col("m").cast("bigint").alias("chains"),
                      F.col("n").cast("bigint").alias("draws_per_chain"), "rhat",
                      (F.col("rhat") >= RHAT_LIMIT).alias("not_converged"))


def effective_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective draws m n / (1 + 2 sum rho_t) per run and parameter, at most m n."""
    return effective_draws(clean_draws(spark, data_dir), KEYS)


def posterior_summary(spark: SparkSession, data_dir: str, coverage: float = 0.95) -> DataFrame:
    """Mean, sd and shortest interval of each parameter's pooled draws, on three scales.

    The transforms are increasing, so one sort of the raw draws serves all
    three scales; the shortest window is found per scale from the same pairs.
    """
    draws = clean_draws(spark, data_dir)
    ranked = positions(draws, KEYS, [F.col("value"), F.col("chain"), F.col("iteration")], "pos")
    sizes = draws.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("N"))
    ranked = ranked.join(sizes, KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = interval_pairs(ranked, KEYS, coverage)
    out = []
    for name, fn in SCALES.items():
        moments = draws.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("draws"), F.avg(fn(F.col("value"))).alias("mean"),
                                           F.stddev_samp(fn(F.col("value"))).alias("sd"))
        hdi = shortest_interval(pairs, KEYS, fn)
        out.append(moments.join(hdi, KEYS).select(*KEYS, F.lit(name).alias("scale"), "draws", "mean", "sd",
                                                  "hdi_low", "hdi_high"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def chain_trace_windows(spark: SparkSession, data_dir: str, block: int = TRACE_BLOCK) -> DataFrame:
    """Draw count, mean, min and max per chain over blocks of ``block`` iterations."""
    draws = clean_draws(spark, data_dir)
    b = (F.floor((F.col("iteration") - 1) / block) + 1).cast("bigint")
    return draws.groupBy(*KEYS, "chain", b.alias("block")).agg(
        F.count(F.lit(1)).alias("draws"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"))


DRAWS_CTE = """
draws AS (
  SELECT DISTINCT run_id, parameter, chain, iteration, value
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, parameter, chain, iteration) AS rn
        FROM posterior_draws) WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value))
"""

CHAIN_TRACE_WINDOWS_SQL = "WITH " + DRAWS_CTE + """
SELECT run_id, parameter, chain, CAST(floor((iteration - 1) / 100) + 1 AS BIGINT) AS block,
       count(*) AS draws, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM draws GROUP BY ALL
"""

CHAIN_CONVERGENCE_SQL = "WITH " + DRAWS_CTE + """,
pos AS (SELECT *, row_number() OVER (PARTITION BY run_id, parameter, chain ORDER BY iteration) AS p FROM draws),
len AS (SELECT run_id, parameter, min(c) AS n, count(*) AS m
        FROM (SELECT run_id, parameter, chain, count(*) AS c FROM draws GROUP BY ALL) GROUP BY ALL),
ch AS (SELECT pos.run_id, pos.parameter, chain, avg(value) AS mu, var_samp(value) AS v, any_value(n) AS n,
              any_value(m) AS m
       FROM pos JOIN len USING (run_id, parameter) WHERE p <= n GROUP BY ALL),
g AS (SELECT run_id, parameter, any_value(m) AS m, any_value(n) AS n, avg(v) AS w, var_samp(mu) AS vm
      FROM ch GROUP BY ALL)
SELECT run_id, parameter, m AS chains, n AS draws_per_chain,
       CASE WHEN m >= 2 AND w > 0 THEN sqrt(((n - 1.0) / n * w + vm) / w) END AS rhat,
       CASE WHEN m >= 2 AND w > 0 THEN sqrt(((n - 1.0) / n * w + vm) / w) >= 1.1 END AS not_converged
FROM g
"""
