"""Poisson models of survey abundance: fits, deviance, residual checks and model selection.

All models use the survey frame of :mod:`quadrat.plans.surveys` (distinct
surveys complete in the six covariates) so that every candidate is fitted on
identical rows and likelihoods are comparable.
"""

from __future__ import annotations

import itertools
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.functions.columns import keyed_uniform, poisson_cdf
from quadrat.operators.glm import glm, glm_batch
from quadrat.operators.rank import positions
from quadrat.operators.summaries import bin_column, one_way_anova, one_way_moments, quantile_breaks
from quadrat.plans.common import small_frame
from quadrat.plans.surveys import COVARIATES, survey_frame
from quadrat.sources.tables import load_table

RESPONSE = "observed_abundance"
RESIDUAL_SEED = 20240611


def _frame(spark, data_dir, extra=()):
    cols = ["survey_id", "site_id", RESPONSE, *COVARIATES, *extra]
    return survey_frame(spark, data_dir).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)


def fit_abundance_poisson(spark: SparkSession, data_dir: str):
    frame = _frame(spark, data_dir)
    return frame, glm(frame, RESPONSE, COVARIATES, "poisson")


def abundance_poisson_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson log-link regression of abundance on the six covariates."""
    frame, fit = fit_abundance_poisson(spark, data_dir)
    frame.unpersist()
    rows = fit.coefficient_rows()
    for r in rows:
        r.update(null_deviance=fit.null_deviance, residual_deviance=fit.deviance, df_null=fit.n - 1,
                 df_residual=fit.df_residual, aic=fit.aic, iterations=fit.iterations, converged=fit.converged)
    return small_frame(spark, rows, "term string, estimate double, std_error double, z_value double, "
                       "p_value double, null_deviance double, residual_deviance double, df_null bigint, "
                       "df_residual bigint, aic double, iterations int, converged boolean")


def poisson_deviance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential analysis of deviance, adding covariates in their fixed order."""
    frame = _frame(spark, data_dir)
    models = {f"s{k}": COVARIATES[:k] for k in range(len(COVARIATES) + 1)}
    fits = glm_batch(frame, RESPONSE, COVARIATES, models, "poisson")
    frame.unpersist()
    rows = []
    prev = None
    for k in range(len(COVARIATES) + 1):
        f = fits[f"s{k}"]
        drop = prev.deviance - f.deviance if prev is not None else None
        rows.append(dict(step=k, term_added=COVARIATES[k - 1] if k else None, df_residual=f.df_residual,
                         deviance=f.deviance, deviance_drop=drop,
                         p_value=D.chi2_sf(max(drop, 0.0), 1) if drop is not None else None))
        prev = f
    return small_frame(spark, rows, "step int, term_added string, df_residual bigint, deviance double, "
                       "deviance_drop double, p_value double")


def poisson_dispersion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviance explained and deviance / Pearson overdispersion ratios, flagged from 2."""
    frame, fit = fit_abundance_poisson(spark, data_dir)
    frame.unpersist()
    pearson = fit.pearson_chi2 / fit.df_residual
    row = dict(deviance_explained=1.0 - fit.deviance / fit.null_deviance,
               deviance_ratio=fit.deviance / fit.df_residual, pearson_ratio=pearson, overdispersed=pearson >= 2.0)
    return small_frame(spark, [row], "deviance_explained double, deviance_ratio double, pearson_ratio double, "
                       "overdispersed boolean")


def poisson_predict_intervals(spark: SparkSession, data_dir: str, points: int = 25) -> DataFrame:
    """Abundance predicted over a summer-temperature grid; 95% intervals from the link scale."""
    frame = _frame(spark, data_dir)
    fit = glm(frame, RESPONSE, ["mean_summer_temp"], "poisson")
    lo, hi = frame.agg(F.min("mean_summer_temp"), F.max("mean_summer_temp")).first()
    frame.unpersist()
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = spark.range(1, points + 1).select(
        F.col("id").cast("int").alias("point"),
        F.when(F.col("id") == points, F.lit(hi)).otherwise(F.lit(lo) + (F.col("id") - 1) * F.lit(step))
        .alias("mean_summer_temp"))
    scored = grid.select("point", "mean_summer_temp", fit.eta_col().alias("eta"), fit.se_eta_col().alias("se_eta"))
    return scored.select("point", "mean_summer_temp", "eta", "se_eta", F.exp("eta").alias("mu"),
                         F.exp(F.col("eta") - 1.96 * F.col("se_eta")).alias("mu_low"),
                         F.exp(F.col("eta") + 1.96 * F.col("se_eta")).alias("mu_high"))


def poisson_residual_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviance, Pearson and standardised residuals per survey; flags beyond 3."""
    frame, fit = fit_abundance_poisson(spark, data_dir)
    y = F.col(RESPONSE).cast("double")
    out = frame.select("survey_id", y.alias("_y"), fit.mu_col().alias("mu"), fit.leverage_col().alias("leverage"))
    y, mu = F.col("_y"), F.col("mu")
    unit = 2.0 * (F.when(y > 0, y * F.log(y / mu)).otherwise(0.0) - (y - mu))
    dres = F.signum(y - mu) * F.sqrt(F.greatest(unit, F.lit(0.0)))
    out = out.select("survey_id", "mu", dres.alias("deviance_residual"),
                     ((y - mu) / F.sqrt(mu)).alias("pearson_residual"), "leverage")
    out = out.withColumn("std_residual", F.col("deviance_residual") / F.sqrt(1.0 - F.col("leverage")))
    return out.withColumn("flagged", F.abs(F.col("std_residual")) > 3.0)


def quantile_residual_frame(spark: SparkSession, data_dir: str, seed: int = RESIDUAL_SEED, extra=()):
    """Per-survey randomised quantile residuals of the six-covariate Poisson fit.

    u is a keyed uniform of (seed, survey_id), so the same seed gives the same
    residuals under any partitioning.
    """
    frame, fit = fit_abundance_poisson(spark, data_dir)
    y = F.col(RESPONSE)
    scored = frame.select("survey_id", "site_id", *extra, y.alias("_y"), fit.mu_col().alias("_mu"))
    lower = F.when(F.col("_y") == 0, F.lit(0.0)).otherwise(poisson_cdf(F.col("_y") - 1, F.col("_mu")))
    upper = poisson_cdf(F.col("_y"), F.col("_mu"))
    u = keyed_uniform(seed, F.col("survey_id"))
    out = scored.select("survey_id", "site_id", *extra, "_mu", "_y", lower.alias("lower"), upper.alias("upper"),
                        u.alias("_u"))
    return out.withColumn("residual", F.col("lower") + F.col("_u") * (F.col("upper") - F.col("lower"))), fit


def poisson_quantile_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each survey's count falls in its fitted Poisson distribution."""
    res, _ = quantile_residual_frame(spark, data_dir)
    return res.select("survey_id", "lower", "upper", "residual")


def ks_by(res: DataFrame, by: list[str]) -> DataFrame:
    """Kolmogorov-Smirnov distance of ``residual`` against the uniform, per ``by`` group."""
    ranked = positions(res.select(*by, "survey_id", "residual"), by, [F.col("residual"), F.col("survey_id")], "_i")
    if by:
        sizes = res.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
        joined = ranked.join(F.broadcast(sizes), by)
    else:
        joined = ranked.withColumn("n", F.lit(res.count()))
    gap = F.greatest(F.col("_i") / F.col("n") - F.col("residual"), F.col("residual") - (F.col("_i") - 1) / F.col("n"))
    return joined.groupBy(*by).agg(F.first("n").alias("n"), F.max(gap).alias("ks_distance"))


def residual_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance of the quantile residuals from uniform, its p-value, and the outlier count."""
    res, _ = quantile_residual_frame(spark, data_dir)
    res = res.persist(StorageLevel.MEMORY_AND_DISK)
    ks = ks_by(res, []).first()
    outliers = res.where((F.col("residual") <= 0.0) | (F.col("residual") >= 1.0)).count()
    res.unpersist()
    n, d = ks["n"], ks["ks_distance"]
    row = dict(n=n, ks_distance=d, ks_p_value=D.kolmogorov_sf(math.sqrt(n) * d), outliers=outliers)
    return small_frame(spark, [row], "n bigint, ks_distance double, ks_p_value double, outliers bigint")


def zero_inflation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected zero counts under the Poisson fit.

    The simulated zero count is a sum of independent Bernoulli(exp(-mu))
    draws; its distribution is taken in the skewness-corrected normal form
    from three exact moments, which is what simulation converges to.
    """
    frame, fit = fit_abundance_poisson(spark, data_dir)
    p0 = F.exp(-fit.mu_col())
    r = frame.agg(F.sum(F.when(F.col(RESPONSE) == 0, 1).otherwise(0)).alias("obs"), F.sum(p0).alias("m"),
                  F.sum(p0 * (1.0 - p0)).alias("v"), F.sum(p0 * (1.0 - p0) * (1.0 - 2.0 * p0)).alias("t")).first()
    frame.unpersist()
    obs, m, v = r["obs"], r["m"], r["v"]
    s = math.sqrt(v) if v > 0 else 0.0
    gamma = r["t"] / (s ** 3) if s > 0 else 0.0

    def cdf(x):
        return D.norm_cdf(x) + gamma * (1.0 - x * x) * D.norm_pdf(x) / 6.0

    if s > 0:
        p_le = min(1.0, max(0.0, cdf((obs + 0.5 - m) / s)))
        p_ge = min(1.0, max(0.0, 1.0 - cdf((obs - 0.5 - m) / s)))
        p = min(1.0, 2.0 * min(p_le, p_ge))
    else:
        p = 1.0 if obs == round(m) else 0.0
    row = dict(observed_zeros=obs, expected_zeros=m, ratio=obs / m if m > 0 else None, p_value=p)
    return small_frame(spark, [row], "observed_zeros bigint, expected_zeros double, ratio double, p_value double")


def dispersion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed spread of the counts around the Poisson fit against the spread the fit implies.

    Counts simulated from the fitted model would give sum (y* - mu)^2 with mean
    sum mu and variance sum (mu + 2 mu^2) (Poisson central moments), so the
    observed sum is compared with that distribution in normal form, which is
    what simulation converges to for many surveys.  ratio > 1 means
    overdispersion; the p-value is two-sided.
    """
    frame, fit = fit_abundance_poisson(spark, data_dir)
    mu = fit.mu_col()
    y = F.col(RESPONSE).cast("double")
    r = frame.agg(F.sum((y - mu) * (y - mu)).alias("obs"), F.sum(mu).alias("m"),
                  F.sum(mu + 2.0 * mu * mu).alias("v"), F.count(F.lit(1)).alias("n")).first()
    frame.unpersist()
    z = (r["obs"] - r["m"]) / math.sqrt(r["v"]) if r["v"] > 0 else 0.0
    p = min(1.0, 2.0 * min(D.norm_cdf(z), 1.0 - D.norm_cdf(z)))
    row = dict(n=r["n"], observed=r["obs"], expected=r["m"], ratio=r["obs"] / r["m"] if r["m"] > 0 else None,
               z_value=z, p_value=p)
    return small_frame(spark, [row], "n bigint, observed double, expected double, ratio double, z_value double, "
                       "p_value double")


def residuals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region KS distance of the quantile residuals, and a Levene test across regions."""
    res, _ = quantile_residual_frame(spark, data_dir)
    sites = load_table(spark, data_dir, "field_sites").select("site_id", "region")
    res = res.join(F.broadcast(sites), "site_id").persist(StorageLevel.MEMORY_AND_DISK)
    ks = ks_by(res, ["region"])
    med = res.groupBy("region").agg(F.percentile_approx("residual", 0.5, 100000).alias("_med"))
    dev = res.join(F.broadcast(med), "region").select("region", F.abs(F.col("residual") - F.col("_med")).alias("_d"))
    lev = one_way_anova(one_way_moments(dev, "region", F.col("_d")))
    out = ks.select("region", "n", "ks_distance", F.lit(lev["f_value"]).alias("levene_f"),
                    F.lit(lev["p_value"]).cast("double").alias("levene_p"))
    return out


def residual_quantile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual quartiles within quartile bins of summer temperature.

    Quantiles come from ``percentile_approx`` with rank error 1e-4, far inside
    the randomisation noise of the residuals, in bounded memory per bin.
    """
    res, _ = quantile_residual_frame(spark, data_dir, extra=("mean_summer_temp",))
    res = res.persist(StorageLevel.MEMORY_AND_DISK)
    breaks = quantile_breaks(res, "mean_summer_temp", [0.0, 0.25, 0.5, 0.75, 1.0])
    binned = res.withColumn("bin", bin_column(F.col("mean_summer_temp"), breaks))
    q = F.percentile_approx("residual", [0.25, 0.5, 0.75], 10000)
    return binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "bin", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


# ----------------------------------------------------------------- model selection

def model_name(terms) -> str:
    ordered = [c for c in COVARIATES if c in terms]
    return "+".join(ordered) if ordered else "1"


def candidate_models() -> dict[str, list[str]]:
    """Intercept only, each covariate alone, and every subset of the three-covariate set."""
    cands = [[]] + [[c] for c in COVARIATES]
    trio = ["total_edge", "summer_precipitation", "mean_summer_temp"]
    for k in range(1, 4):
        cands += [list(s) for s in itertools.combinations(trio, k)]
    out = {}
    for terms in cands:
        ordered = [c for c in COVARIATES if c in terms]
        out.setdefault(model_name(ordered), ordered)
    return out


def rank_models(fits: dict, criterion: str = "aicc") -> list[dict]:
    """Criterion, delta to the least, Akaike weight and rank (ties by name)."""
    rows = []
    for name, f in fits.items():
        crit = f.aicc() if criterion == "aicc" else f.aic
        rows.append(dict(model=name, k=f.k, n=f.n, log_likelihood=f.log_likelihood, crit=crit, fit=f))
    best = min(r["crit"] for r in rows)
    total = sum(math.exp(-(r["crit"] - best) / 2.0) for r in rows)
    for r in rows:
        r["delta"] = r["crit"] - best
        r["weight"] = math.exp(-r["delta"] / 2.0) / total
    rows.sort(key=lambda r: (r["crit"], r["model"]))
    for i, r in enumerate(rows, 1):
        r["rank"] = i
    return rows


def abundance_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate Poisson models of abundance ranked by AICc with Akaike weights."""
    frame = _frame(spark, data_dir)
    fits = glm_batch(frame, RESPONSE, COVARIATES, candidate_models(), "poisson")
    frame.unpersist()
    rows = rank_models(fits)
    for r in rows:
        r["aicc"] = r["crit"]
    return small_frame(spark, rows, "model string, k bigint, n bigint, log_likelihood double, aicc double, "
                       "delta double, weight double, rank int")


def all_subset_fits(spark: SparkSession, data_dir: str) -> list[dict]:
    frame = _frame(spark, data_dir)
    models = {}
    for mask in range(1 << len(COVARIATES)):
        terms = [c for i, c in enumerate(COVARIATES) if mask >> i & 1]
        models[model_name(terms)] = terms
    fits = glm_batch(frame, RESPONSE, COVARIATES, models, "poisson")
    frame.unpersist()
    rows = rank_models(fits)
    for r in rows:
        r["aicc"] = r["crit"]
        r["terms"] = list(fits[r["model"]].predictors)
    return rows


def abundance_all_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 64 subsets of the covariates as Poisson models, ranked by AICc."""
    return small_frame(spark, all_subset_fits(spark, data_dir),
                       "model string, terms array<string>, k bigint, log_likelihood double, aicc double, "
                       "delta double, weight double, rank int")


def abundance_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed Akaike weight of the subset models that contain each covariate."""
    rows = all_subset_fits(spark, data_dir)
    out = []
    for c in COVARIATES:
        mine = [r for r in rows if c in r["terms"]]
        out.append(dict(term=c, sum_weight=sum(r["weight"] for r in mine), models=len(mine)))
    return small_frame(spark, out, "term string, sum_weight double, models bigint")
