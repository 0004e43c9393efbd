"""Mixed models of log survey abundance with a site effect.

All fits use the survey frame (distinct surveys complete in the covariates,
y = ln(1 + abundance)) reduced to per-site sufficient statistics, one row
per site; sites are a bounded dimension, so the optimisation never touches
the survey rows again.  Per-survey outputs (fitted values, residuals) join
the per-site effects back to the frame.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.operators.linear import ols
from quadrat.operators.mixed import cross_products, fit_intercept, fit_mixed, group_stats, satterthwaite_df
from quadrat.plans.common import small_frame
from quadrat.plans.surveys import survey_frame

X = "mean_annual_temp"
TERMS = ["(Intercept)", X]
BOUNDARY_TOL = 1e-4


def _stats(spark: SparkSession, data_dir: str, with_x: bool = True):
    frame = survey_frame(spark, data_dir)
    return group_stats(frame, "site_id", F.col(X) if with_x else None, F.col("y"))


def lmm_site_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """REML random-intercept model of log abundance on annual temperature, with Satterthwaite tests."""
    gs = _stats(spark, data_dir)
    fit = fit_mixed(gs, with_x=True, slope=False, reml=True)
    beta, cov = fit.raw_beta(), fit.raw_cov()
    dfs = satterthwaite_df(fit, gs)
    rows = []
    for i, term in enumerate(TERMS):
        se = math.sqrt(cov[i, i])
        t = beta[i] / se
        rows.append(dict(kind="fixed", term=term, estimate=beta[i], std_error=se, df=dfs[i], t_value=t,
                         p_value=D.t_two_sided(t, dfs[i])))
    rows.append(dict(kind="variance", term="site", estimate=float(fit.d[0, 0])))
    rows.append(dict(kind="variance", term="residual", estimate=fit.sigma2))
    for r in rows:
        r.update(reml_criterion=fit.criterion, converged=fit.converged)
    return small_frame(spark, rows, "kind string, term string, estimate double, std_error double, df double, "
                       "t_value double, p_value double, reml_criterion double, converged boolean")


def lmm_site_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """REML model with correlated random intercept and temperature slope (centred at the frame mean)."""
    gs = _stats(spark, data_dir)
    fit = fit_mixed(gs, with_x=True, slope=True, reml=True)
    beta, cov = fit.raw_beta(), fit.raw_cov()
    d = fit.d
    corr = d[0, 1] / math.sqrt(d[0, 0] * d[1, 1]) if d[0, 0] > 0 and d[1, 1] > 0 else None
    boundary = (d[0, 0] < BOUNDARY_TOL * fit.sigma2 or d[1, 1] < BOUNDARY_TOL * fit.sigma2
                or (corr is not None and abs(corr) > 1 - BOUNDARY_TOL))
    rows = [dict(kind="fixed", term=t, estimate=beta[i], std_error=math.sqrt(cov[i, i])) for i, t in enumerate(TERMS)]
    rows += [dict(kind="variance", term="intercept", estimate=float(d[0, 0])),
             dict(kind="variance", term="slope", estimate=float(d[1, 1])),
             dict(kind="variance", term="residual", estimate=fit.sigma2),
             dict(kind="correlation", term="intercept:slope", estimate=corr)]
    for r in rows:
        r.update(reml_criterion=fit.criterion, at_boundary=bool(boundary))
    return small_frame(spark, rows, "kind string, term string, estimate double, std_error double, "
                       "reml_criterion double, at_boundary boolean")


def site_intraclass_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between- and within-site variance of log abundance (intercept-only REML) and the site share."""
    gs = _stats(spark, data_dir, with_x=False)
    fit = fit_mixed(gs, with_x=False, slope=False, reml=True)
    vs, ve = float(fit.d[0, 0]), fit.sigma2
    row = dict(var_site=vs, var_resid=ve, icc=vs / (vs + ve), sites=len(gs.n), n=gs.total)
    return small_frame(spark, [row], "var_site double, var_resid double, icc double, sites bigint, n bigint")


def lmm_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain regression, random intercept and random slope refitted by ML, with likelihood-ratio tests."""
    frame = survey_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    gs = group_stats(frame, "site_id", F.col(X), F.col("y"))
    plain = ols(frame, "y", [X])
    frame.unpersist()
    fits = [("ols", 3, plain.log_likelihood),
            ("lmm_site_intercept", 4, fit_mixed(gs, True, False, reml=False).log_likelihood),
            ("lmm_site_slope", 6, fit_mixed(gs, True, True, reml=False).log_likelihood)]
    n = gs.total
    rows, prev = [], None
    for name, k, ll in fits:
        row = dict(model=name, k=k, log_likelihood=ll, aic=2 * k - 2 * ll, bic=k * math.log(n) - 2 * ll)
        if prev is not None:
            chi = 2.0 * abs(ll - prev[2])
            df = k - prev[1]
            row.update(chi_sq=chi, df=df, p_value=D.chi2_sf(chi, df))
        rows.append(row)
        prev = (name, k, ll)
    return small_frame(spark, rows, "model string, k bigint, log_likelihood double, aic double, bic double, "
                       "chi_sq double, df bigint, p_value double")


def lmm_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values and residuals of the random-intercept model given each site's conditional mode."""
    frame = survey_frame(spark, data_dir)
    gs = group_stats(frame, "site_id", F.col(X), F.col("y"))
    fit = fit_mixed(gs, with_x=True, slope=False, reml=True)
    b = fit.beta
    lam = float(fit.d[0, 0]) / fit.sigma2
    # conditional mode: shrunken mean residual of the site, n lam / (1 + n lam) * mean(y - x'b)
    effects = [(k, float(gs.n[i] * lam / (1.0 + gs.n[i] * lam) * (gs.sy[i] - b[0] * gs.n[i] - b[1] * gs.sx[i])
                         / gs.n[i])) for i, k in enumerate(gs.keys)]
    site_fx = spark.createDataFrame(effects, "site_id bigint, site_effect double")
    raw = fit.raw_beta()
    fixed = F.lit(float(raw[0])) + F.lit(float(raw[1])) * F.col(X)
    # one row per site: bounded by the site list, so it is broadcast to the surveys
    out = frame.join(F.broadcast(site_fx), "site_id").select(
        "survey_id", "site_effect", (fixed + F.col("site_effect")).alias("fitted"), "y")
    return out.select("survey_id", "site_effect", "fitted", (F.col("y") - F.col("fitted")).alias("residual"),
                      ((F.col("y") - F.col("fitted")) / math.sqrt(fit.sigma2)).alias("pearson_residual"))


FIXED_TERMS = ["(Intercept)", "zt", "zp", "zt:zp"]
CANDIDATES = [[0], [0, 1], [0, 2], [0, 1, 2], [0, 1, 2, 3]]


def lmm_fixed_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the fixed effects of the site model by AIC and report the final fit with its correlations.

    Candidates are temperature and precipitation (z-scores), alone, together and with their
    product, fitted by maximum likelihood; the best is refitted by REML.  All fits share one
    pass that sums products per site.  One row per ordered pair of terms.
    """
    frame = survey_frame(spark, data_dir).select("site_id", "y", X, "annual_precipitation").persist(StorageLevel.MEMORY_AND_DISK)
    m = frame.agg(F.avg(X), F.stddev_samp(X), F.avg("annual_precipitation"), F.stddev_samp("annual_precipitation"),
                  F.avg("y")).first()
    zt, zp = (F.col(X) - F.lit(m[0])) / F.lit(m[1]), (F.col("annual_precipitation") - F.lit(m[2])) / F.lit(m[3])
    blocks = cross_products(frame, "site_id", {"one": F.lit(1.0), "zt": zt, "zp": zp, "both": zt * zp, "y": F.col("y") - F.lit(m[4])})
    frame.unpersist()
    kept = min(CANDIDATES, key=lambda c: (fit_intercept(blocks, c, reml=False).aic, len(c)))
    fit = fit_intercept(blocks, kept, reml=True)
    fit.beta[0] += m[4]
    errors = [math.sqrt(v) for v in fit.cov_beta.diagonal()]
    rows = []
    for i, a in enumerate(kept):
        t = fit.beta[i] / errors[i]
        for j, b in enumerate(kept):
            rows.append(dict(term=FIXED_TERMS[a], with_term=FIXED_TERMS[b], estimate=fit.beta[i], std_error=errors[i],
                             df=fit.df[i], t_value=t, p_value=D.t_two_sided(t, fit.df[i]),
                             correlation=1.0 if i == j else fit.cov_beta[i, j] / (errors[i] * errors[j]), converged=fit.converged))
    return small_frame(spark, rows, "term string, with_term string, estimate double, std_error double, df double, "
                       "t_value double, p_value double, correlation double, converged boolean")
