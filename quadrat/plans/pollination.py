"""Pollinator watches and pollen loads: distributions, quantiles, histograms and fits.

Watches (``pollinator_visits``) can be keyed in twice, so jobs first keep one
row per visit_id.  Taxon and plant names come with stray case and blanks and
are compared trimmed and lower-cased.  Distribution fits work on the table of
distinct values and their counts, which one grouped pass builds; its size is
bounded by the largest count, not by the number of watches.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrat.functions.columns import lgamma
from quadrat.operators.quantiles import exact_quantiles
from quadrat.operators.resample import value_counts
from quadrat.plans.common import small_frame
from quadrat.sources.tables import load_table

VISIT_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]
BIN_WIDTH = 10


def watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct watches with ``taxon`` = trimmed, lower-cased bee_taxon."""
    v = load_table(spark, data_dir, "pollinator_visits").dropDuplicates(["visit_id"])
    return v.withColumn("taxon", F.lower(F.trim(F.col("bee_taxon"))))


def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollen loads with ``plant`` = trimmed, lower-cased plant_sp."""
    return load_table(spark, data_dir, "pollen_loads").withColumn("plant", F.lower(F.trim(F.col("plant_sp"))))


def gamma_moment_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma shape (mean/sd)^2 and scale sd^2/mean of grains per load, per plant."""
    g = loads(spark, data_dir).groupBy("plant").agg(
        F.count("consp_grains").alias("n"), F.avg("consp_grains").alias("mean"),
        F.stddev_samp("consp_grains").alias("sd"))
    ok = (F.col("n") >= 2) & (F.col("sd") > 0) & (F.col("mean") > 0)
    return g.select("plant", "n", "mean", "sd", F.when(ok, F.pow(F.col("mean") / F.col("sd"), 2)).alias("shape"),
                    F.when(ok, F.col("sd") * F.col("sd") / F.col("mean")).alias("scale"))


def visit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-7 quantiles of visits per watch for each taxon at p = 0.05, 0.25, 0.5, 0.75, 0.95."""
    names = [f"q{i}" for i in range(len(VISIT_PROBS))]
    q = exact_quantiles(watches(spark, data_dir), ["taxon"], "visits", VISIT_PROBS, names)
    stacked = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.col(n).alias("quantile"))
                                  for p, n in zip(VISIT_PROBS, names)]))
    return q.where(F.col("n") > 0).select("taxon", stacked.alias("_s")).select("taxon", "_s.p", "_s.quantile")


def pollen_histogram(spark: SparkSession, data_dir: str, width: int = BIN_WIDTH) -> DataFrame:
    """Right-closed bins of width 10 of grains per load, per plant; bin 0 holds only zero."""
    x = F.col("consp_grains")
    b = F.when(x <= 0, F.lit(0)).otherwise(F.ceil(x / width)).cast("int")
    per_plant = Window.partitionBy("plant")
    counted = loads(spark, data_dir).groupBy("plant", b.alias("bin")).agg(F.count(F.lit(1)).alias("loads"))
    total = F.sum("loads").over(per_plant)
    return counted.select(
        "plant", "bin",
        F.when(F.col("bin") == 0, F.lit(0.0)).otherwise((F.col("bin") - 1) * float(width)).alias("lower"),
        F.when(F.col("bin") == 0, F.lit(0.0)).otherwise(F.col("bin") * float(width)).alias("upper"),
        "loads",
        F.when(F.col("bin") == 0, F.col("loads") / total).otherwise(F.col("loads") / (total * width))
        .alias("density"))


# ----------------------------------------------------------------- distribution fits

def _golden(f, lo: float, hi: float, iters: int = 200) -> float:
    """Maximiser of a unimodal function on [lo, hi]."""
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(iters):
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = f(d)
        if b - a < 1e-12 * max(1.0, abs(a)):
            break
    return (a + b) / 2


def _hessian(f, x: np.ndarray, rel: float = 1e-4) -> np.ndarray:
    p = len(x)
    h = rel * np.maximum(np.abs(x), 1e-3)
    out = np.zeros((p, p))
    for i in range(p):
        for j in range(p):
            ei, ej = np.eye(p)[i] * h[i], np.eye(p)[j] * h[j]
            out[i, j] = (f(x + ei + ej) - f(x + ei - ej) - f(x - ei + ej) + f(x - ei - ej)) / (4 * h[i] * h[j])
    return out


def _se(f, x) -> list[float]:
    cov = np.linalg.inv(-_hessian(f, np.asarray(x, dtype=float)))
    return [math.sqrt(max(v, 0.0)) for v in np.diag(cov)]


def fit_count_distributions(values: np.ndarray, counts: np.ndarray) -> list[dict]:
    """ML fits of Poisson, NB2, gamma and exponential to a value-frequency table."""
    x, c = values.astype(float), counts.astype(float)
    n, sx = c.sum(), (c * x).sum()
    mean = sx / n
    lfact = np.array([math.lgamma(v + 1) for v in x])
    rows = []

    def pois_ll(lam):
        return float((c * (x * math.log(lam) - lam - lfact)).sum())

    ll = pois_ll(mean)
    rows.append(dict(distribution="poisson", parameter="lambda", estimate=mean, std_error=math.sqrt(mean / n),
                     log_likelihood=ll, aic=-2 * ll + 2, status="ok"))

    def nb_ll(size, mu):
        lg = np.array([math.lgamma(v + size) for v in x])
        return float((c * (lg - math.lgamma(size) - lfact + size * math.log(size / (size + mu))
                           + x * math.log(mu / (size + mu)))).sum())

    log_size = _golden(lambda t: nb_ll(math.exp(t), mean), -12.0, 12.0)
    size = math.exp(log_size)
    ll = nb_ll(size, mean)
    se = _se(lambda p: nb_ll(p[0], p[1]), [size, mean])
    for par, est, s in (("size", size, se[0]), ("mu", mean, se[1])):
        rows.append(dict(distribution="nbinom", parameter=par, estimate=est, std_error=s, log_likelihood=ll,
                         aic=-2 * ll + 4, status="ok"))

    if (x <= 0).any():
        for dist in ("gamma", "exponential"):
            rows.append(dict(distribution=dist, parameter=None, status="zero_values"))
    else:
        slog = (c * np.log(x)).sum()

        def gamma_ll(shape, rate):
            return float(n * (shape * math.log(rate) - math.lgamma(shape)) + (shape - 1) * slog - rate * sx)

        shape = math.exp(_golden(lambda t: gamma_ll(math.exp(t), math.exp(t) / mean), -12.0, 12.0))
        rate = shape / mean
        ll = gamma_ll(shape, rate)
        se = _se(lambda p: gamma_ll(p[0], p[1]), [shape, rate])
        for par, est, s in (("shape", shape, se[0]), ("rate", rate, se[1])):
            rows.append(dict(distribution="gamma", parameter=par, estimate=est, std_error=s, log_likelihood=ll,
                             aic=-2 * ll + 4, status="ok"))
        rate = 1.0 / mean
        ll = float(n * math.log(rate) - rate * sx)
        rows.append(dict(distribution="exponential", parameter="rate", estimate=rate, std_error=rate / math.sqrt(n),
                         log_likelihood=ll, aic=-2 * ll + 2, status="ok"))
    aics = sorted({r["aic"] for r in rows if r["status"] == "ok"})
    for r in rows:
        r["rank"] = aics.index(r["aic"]) + 1 if r["status"] == "ok" else None
    return rows


def visit_value_counts(spark: SparkSession, data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct visit counts and how many watches have each (bounded by the largest count)."""
    freq = value_counts(watches(spark, data_dir), [], "visits").orderBy("visits").collect()
    return (np.array([r["visits"] for r in freq], dtype=float), np.array([r["count"] for r in freq], dtype=float))


FIT_DDL = ("distribution string, parameter string, estimate double, std_error double, log_likelihood double, "
           "aic double, rank int, status string")


def visit_distribution_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson, negative binomial, gamma and exponential fits to visits per watch, ranked by AIC."""
    values, counts = visit_value_counts(spark, data_dir)
    return small_frame(spark, fit_count_distributions(values, counts), FIT_DDL)


def visit_fit_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against fitted counts and CDFs of visits per watch, 0 to the largest value."""
    w = watches(spark, data_dir)
    values, counts = visit_value_counts(spark, data_dir)
    fits = {(r["distribution"], r["parameter"]): r["estimate"] for r in fit_count_distributions(values, counts)
            if r["status"] == "ok"}
    n = float(counts.sum())
    top = int(values.max())
    observed = value_counts(w, [], "visits").select(F.col("visits").alias("value"), F.col("count").alias("observed"))
    grid = F.explode(F.array(F.lit("poisson"), F.lit("nbinom"))).alias("distribution")
    v = F.col("value").cast("double")
    lam = fits[("poisson", "lambda")]
    size, mu = fits[("nbinom", "size")], fits[("nbinom", "mu")]
    log_pois = v * math.log(lam) - lam - lgamma(v + 1.0)
    log_nb = (lgamma(v + size) - math.lgamma(size) - lgamma(v + 1.0) + size * math.log(size / (size + mu))
              + v * math.log(mu / (size + mu)))
    pmf = F.exp(F.when(F.col("distribution") == "poisson", log_pois).otherwise(log_nb))
    rows = spark.range(0, top + 1).select(F.col("id").alias("value"), grid)
    rows = rows.join(observed, "value", "left").withColumn("observed", F.coalesce("observed", F.lit(0)))
    # the grid holds one row per count value up to the largest: its size does not grow with the watches
    run = Window.partitionBy("distribution").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    out = rows.withColumn("_p", pmf)
    return out.select("distribution", F.col("value").cast("bigint"), F.col("observed").cast("bigint"),
                      (F.sum("observed").over(run) / n).alias("observed_cdf"), (F.col("_p") * n).alias("fitted"),
                      F.least(F.sum("_p").over(run), F.lit(1.0)).alias("fitted_cdf"))


LOADS_CTE = "l AS (SELECT *, lower(trim(plant_sp)) AS plant FROM pollen_loads)"

GAMMA_MOMENT_ESTIMATES_SQL = "WITH " + LOADS_CTE + """
SELECT plant, count(consp_grains) AS n, avg(consp_grains) AS mean, stddev_samp(consp_grains) AS sd,
       CASE WHEN n >= 2 AND sd > 0 AND mean > 0 THEN (mean / sd) ^ 2 END AS shape,
       CASE WHEN n >= 2 AND sd > 0 AND mean > 0 THEN sd * sd / mean END AS scale
FROM l GROUP BY plant
"""

POLLEN_HISTOGRAM_SQL = "WITH " + LOADS_CTE + """,
b AS (SELECT plant, CAST(CASE WHEN consp_grains <= 0 THEN 0 ELSE ceil(consp_grains / 10) END AS INTEGER) AS bin
      FROM l),
c AS (SELECT plant, bin, count(*) AS loads FROM b GROUP BY ALL)
SELECT plant, bin, CAST(CASE WHEN bin = 0 THEN 0 ELSE (bin - 1) * 10 END AS DOUBLE) AS lower,
       CAST(CASE WHEN bin = 0 THEN 0 ELSE bin * 10 END AS DOUBLE) AS upper, loads,
       CASE WHEN bin = 0 THEN loads / sum(loads) OVER (PARTITION BY plant)
            ELSE loads / (sum(loads) OVER (PARTITION BY plant) * 10) END AS density
FROM c
"""

WATCHES_CTE = """w AS (SELECT * EXCLUDE (rn), lower(trim(bee_taxon)) AS taxon FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_id) AS rn FROM pollinator_visits) WHERE rn = 1)"""

VISIT_QUANTILES_SQL = "WITH " + WATCHES_CTE + """
SELECT taxon, unnest([0.05, 0.25, 0.5, 0.75, 0.95]::DOUBLE[]) AS p,
       unnest(quantile_cont(visits, [0.05, 0.25, 0.5, 0.75, 0.95])) AS quantile
FROM w GROUP BY taxon
"""
