"""Count and presence models with a random site intercept (Laplace approximation).

Abundance: Poisson with z-scored annual temperature and precipitation on the
survey frame.  Presence: logistic with the plot covariates of the logistic
model, plus a site intercept; its population-level predictions set the site
effect to zero and use the fixed-effect covariance only.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.functions.columns import inv_logit
from quadrat.operators.glmm import GlmmFit, logistic_glmm_laplace, poisson_glmm_laplace
from quadrat.plans.common import small_frame
from quadrat.plans.presence import Z_TERMS, model_frame
from quadrat.plans.surveys import survey_frame

ABUNDANCE_TERMS = {"z_temp": "mean_annual_temp", "z_precip": "annual_precipitation"}
GRID = [round(-2.0 + 0.1 * i, 1) for i in range(41)]
DDL = ("term string, estimate double, std_error double, z_value double, p_value double, log_likelihood double, "
       "aic double, converged boolean")


def _rows(fit: GlmmFit) -> list[dict]:
    rows = []
    for i, t in enumerate(fit.terms):
        se = math.sqrt(fit.cov_beta[i, i])
        z = fit.beta[i] / se
        rows.append(dict(term=t, estimate=float(fit.beta[i]), std_error=se, z_value=z, p_value=D.z_two_sided(z)))
    rows.append(dict(term="var_site", estimate=fit.var_group))
    for r in rows:
        r.update(log_likelihood=fit.log_likelihood, aic=fit.aic, converged=fit.converged)
    return rows


def abundance_glmm_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson model of abundance on z-scored temperature and precipitation with a site intercept."""
    frame = survey_frame(spark, data_dir)
    stats = frame.agg(*[F.avg(c).alias(f"m_{z}") for z, c in ABUNDANCE_TERMS.items()],
                      *[F.stddev_samp(c).alias(f"s_{z}") for z, c in ABUNDANCE_TERMS.items()]).first()
    z = frame.withColumns({z: (F.col(c) - F.lit(stats[f"m_{z}"])) / F.lit(stats[f"s_{z}"])
                           for z, c in ABUNDANCE_TERMS.items()})
    z = z.select("site_id", "observed_abundance", *ABUNDANCE_TERMS).persist(StorageLevel.MEMORY_AND_DISK)
    fit = poisson_glmm_laplace(z, "observed_abundance", list(ABUNDANCE_TERMS), "site_id")
    z.unpersist()
    return small_frame(spark, _rows(fit), DDL)


def fit_presence_glmm(spark: SparkSession, data_dir: str) -> GlmmFit:
    frame = model_frame(spark, data_dir)
    fit = logistic_glmm_laplace(frame, "presence", Z_TERMS, "site_id")
    frame.unpersist()
    return fit


def presence_glmm_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of presence on the z-scored covariates with a site intercept."""
    return small_frame(spark, _rows(fit_presence_glmm(spark, data_dir)), DDL)


def glmm_population_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-level presence probability along z_pprim (-2 to 2), other covariates and site effect at 0."""
    fit = fit_presence_glmm(spark, data_dir)
    rows = []
    for v in GRID:
        x = [1.0, v, 0.0, 0.0]
        eta = sum(b * xi for b, xi in zip(fit.beta, x))
        se = math.sqrt(sum(x[i] * fit.cov_beta[i, j] * x[j] for i in range(4) for j in range(4)))
        rows.append(dict(z_pprim=v, eta=float(eta), se_eta=se))
    grid = small_frame(spark, rows, "z_pprim double, eta double, se_eta double")
    return grid.select("z_pprim", "eta", "se_eta", inv_logit(F.col("eta")).alias("probability"),
                       inv_logit(F.col("eta") - 1.96 * F.col("se_eta")).alias("low"),
                       inv_logit(F.col("eta") + 1.96 * F.col("se_eta")).alias("high"))
