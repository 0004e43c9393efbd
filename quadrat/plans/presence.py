"""Presence plots: standardised covariates, logistic models, spatial correlation and maps.

Each plot records whether the animal was detected, the shares of primary
and secondary habitat around it and the human density.  Covariates are
z-scored over all plots; models use plots complete in the covariates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.functions.columns import inv_logit
from quadrat.operators.additive import fit_additive, pattern_p_value
from quadrat.operators.glm import glm, glm_batch
from quadrat.operators.rank import materialize, mid_ranks, positions
from quadrat.operators.spatial import correlogram, correlogram_band, standardize_population
from quadrat.operators.sums import summed
from quadrat.plans.common import small_frame
from quadrat.sources.tables import load_table

COVARIATES = {"z_pprim": "pprim_ssite", "z_psec": "psec_ssite", "z_pdens": "pdens_1km"}
Z_TERMS = list(COVARIATES)
SPEARMAN_COLUMNS = ["pprim_ssite", "psec_ssite", "pdens_1km", "easting", "northing"]
PROFILE_CUTOFF = 1.92
MAP_CELL = 5000.0
CORRELOGRAM_MAX = 10_000.0
CORRELOGRAM_BIN = 500.0
SCENARIOS = [-2.0, -1.0, 0.0, 1.0, 2.0]


def plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "presence_plots")


def with_z_scores(df: DataFrame) -> DataFrame:
    """Add z_pprim, z_psec, z_pdens: (x - mean) / sample sd over each column's non-null values."""
    aggs = []
    for z, c in COVARIATES.items():
        aggs += [F.avg(c).alias(f"m_{z}"), F.stddev_samp(c).alias(f"s_{z}")]
    m = df.agg(*aggs).first()
    return df.withColumns({z: (F.col(c) - F.lit(m[f"m_{z}"])) / F.lit(m[f"s_{z}"]) for z, c in COVARIATES.items()})


def standardize_plot_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the habitat and density covariates for every plot; nulls stay null."""
    return with_z_scores(plots(spark, data_dir)).select("plot_id", *Z_TERMS)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plots complete in all covariates, with z-scores and a double ``presence``."""
    z = with_z_scores(plots(spark, data_dir)).dropna(subset=Z_TERMS)
    return z.withColumn("presence", F.col("presence").cast("double")).persist(StorageLevel.MEMORY_AND_DISK)


def fit_presence(spark: SparkSession, data_dir: str):
    frame = model_frame(spark, data_dir)
    return frame, glm(frame, "presence", Z_TERMS, "binomial")


def presence_logistic_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of presence on the three z-scored covariates, with a separation flag."""
    frame, fit = fit_presence(spark, data_dir)
    frame.unpersist()
    rows = fit.coefficient_rows()
    for r in rows:
        r.update(null_deviance=fit.null_deviance, residual_deviance=fit.deviance, aic=fit.aic,
                 iterations=fit.iterations, converged=fit.converged, separation=fit.separation)
    return small_frame(spark, rows, "term string, estimate double, std_error double, z_value double, "
                       "p_value double, null_deviance double, residual_deviance double, aic double, "
                       "iterations int, converged boolean, separation boolean")


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios with 95% intervals, and presence probability along z_pprim with the others at 0."""
    frame, fit = fit_presence(spark, data_dir)
    frame.unpersist()
    rows = []
    for r in fit.coefficient_rows()[1:]:
        b, se = r["estimate"], r["std_error"]
        rows.append(dict(kind="odds_ratio", term=r["term"], z_pprim=None, value=math.exp(b),
                         low=math.exp(b - 1.96 * se), high=math.exp(b + 1.96 * se)))
    odds = small_frame(spark, rows, "kind string, term string, z_pprim double, value double, low double, high double")
    grid = spark.createDataFrame([(v,) for v in SCENARIOS], "z_pprim double").withColumns(
        {"z_psec": F.lit(0.0), "z_pdens": F.lit(0.0)})
    eta, se = fit.eta_col(), fit.se_eta_col()
    scen = grid.select(F.lit("scenario").alias("kind"), F.lit("z_pprim").alias("term"), "z_pprim",
                       inv_logit(eta).alias("value"), inv_logit(eta - 1.96 * se).alias("low"),
                       inv_logit(eta + 1.96 * se).alias("high"))
    return odds.unionByName(scen)


def logistic_likelihood_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood-ratio tests along m0 (intercept) to m3 (all three covariates), fitted in shared passes."""
    frame = model_frame(spark, data_dir)
    ladder = {f"m{k}": Z_TERMS[:k] for k in range(len(Z_TERMS) + 1)}
    fits = glm_batch(frame, "presence", Z_TERMS, ladder, "binomial")
    frame.unpersist()
    rows, prev = [], None
    for name in ladder:
        f = fits[name]
        row = dict(model=name, k=f.k, log_likelihood=f.log_likelihood)
        if prev is not None:
            chi = 2.0 * abs(f.log_likelihood - prev.log_likelihood)
            df = f.k - prev.k
            row.update(chi_sq=chi, df=df, p_value=D.chi2_sf(chi, df))
        rows.append(row)
        prev = f
    return small_frame(spark, rows, "model string, k bigint, log_likelihood double, chi_sq double, df bigint, "
                       "p_value double")


def presence_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean product of standardised presence for plot pairs in 500 m distance bins up to 10 km."""
    z = standardize_population(plots(spark, data_dir), "presence", "z")
    return correlogram(z, "plot_id", "easting", "northing", "z", CORRELOGRAM_MAX, CORRELOGRAM_BIN)


def residual_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlogram of the logistic model's standardised Pearson residuals."""
    frame, fit = fit_presence(spark, data_dir)
    p = fit.mu_col()
    res = frame.withColumn("_r", (F.col("presence") - p) / F.sqrt(p * (1.0 - p)))
    z = standardize_population(res, "_r", "z")
    out = correlogram(z, "plot_id", "easting", "northing", "z", CORRELOGRAM_MAX, CORRELOGRAM_BIN)
    return out


def presence_proportion_profile(spark: SparkSession, data_dir: str, cutoff: float = PROFILE_CUTOFF) -> DataFrame:
    """Binomial likelihood-profile interval of each site's detection rate on a 0.001 grid.

    The grid is generated per site (981 points), so the work is sites times
    grid points and never pairs of plots.
    """
    g = plots(spark, data_dir).groupBy("site_id").agg(
        F.sum("presence").cast("bigint").alias("k"), F.count(F.lit(1)).alias("n"))
    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    est = k / n

    def ll(p):
        return (F.when(k > 0, k * F.log(p)).otherwise(0.0)
                + F.when(n - k > 0, (n - k) * F.log(1.0 - p)).otherwise(0.0))

    grid = g.withColumn("_i", F.explode(F.sequence(F.lit(10), F.lit(990)))).withColumn("_p", F.col("_i") / 1000.0)
    stat = 2.0 * (ll(est) - ll(F.col("_p")))
    inside = grid.where(stat <= cutoff)
    bounds = inside.groupBy("site_id").agg(
        F.min(F.when(F.col("_p") <= est, F.col("_p"))).alias("lower"),
        F.max(F.when(F.col("_p") >= est, F.col("_p"))).alias("upper"))
    return g.join(bounds, "site_id", "left").select("site_id", "k", "n", (F.col("k") / F.col("n")).alias("estimate"),
                                                    "lower", "upper")


def plot_binned_map(spark: SparkSession, data_dir: str, cell: float = MAP_CELL) -> DataFrame:
    """Plot count and detection rate in 5 km map cells."""
    p = plots(spark, data_dir)
    return p.groupBy(F.floor(F.col("easting") / cell).cast("bigint").alias("cell_x"),
                     F.floor(F.col("northing") / cell).cast("bigint").alias("cell_y")).agg(
        F.count(F.lit(1)).alias("plots"), F.avg("presence").alias("presence_rate"))


def plot_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlations (Pearson on mid-ranks) among the plot covariates, flagged above 0.5.

    All five columns are ranked in one distributed rank of the long table
    (column, value); a value's mid-rank is the mean of its first and last
    positions.
    """
    wide = plots(spark, data_dir).select("plot_id", *SPEARMAN_COLUMNS).dropna(subset=SPEARMAN_COLUMNS)
    long = wide.unpivot(["plot_id"], SPEARMAN_COLUMNS, "var", "value")
    ranked = positions(long, ["var"], [F.col("value"), F.col("plot_id")], "_pos")
    mid = ranked.groupBy("var", "value").agg(((F.min("_pos") + F.max("_pos")) / 2.0).alias("_rank"))
    ranks = ranked.join(mid, ["var", "value"]).groupBy("plot_id").pivot("var", SPEARMAN_COLUMNS).agg(
        F.first("_rank"))
    pairs = [(a, b) for a in SPEARMAN_COLUMNS for b in SPEARMAN_COLUMNS]
    row = ranks.agg(*[F.corr(a, b).alias(f"{a}|{b}") for a, b in pairs if a < b]).first()
    out = []
    for a, b in pairs:
        rho = 1.0 if a == b else row[f"{min(a, b)}|{max(a, b)}"]
        out.append(dict(var1=a, var2=b, rho=rho, high=abs(rho) > 0.5 if rho is not None else None))
    return small_frame(spark, out, "var1 string, var2 string, rho double, high boolean")


def site_folds(sites: DataFrame, folds: int = 5, seed: int = 1) -> DataFrame:
    """Deal whole sites to folds 1..``folds`` of equal size, in an order fixed by ``seed``.

    ``sites`` has one site_id per row; the site list is short at any scale, so one window orders it.
    """
    order = Window.orderBy(F.xxhash64("site_id", F.lit(seed)), "site_id")
    return sites.select("site_id", ((F.row_number().over(order) - 1) % folds + 1).cast("int").alias("fold"))


def held_out_logits(rows: DataFrame, y: str, terms: list[str], folds: int, max_iter: int = 25) -> list[np.ndarray | None]:
    """For each fold, the logistic coefficients (intercept first) fitted to the rows of all other folds.

    Every Newton step of all fits is one pass.  A fit without a finite maximum keeps moving and gives None.
    """
    width = len(terms) + 1
    coefs, done = np.zeros((folds, width)), np.zeros(folds, bool)

    for _ in range(max_iter):
        now = coefs.copy()

        def part(f: pd.DataFrame) -> np.ndarray:
            x = np.column_stack([np.ones(len(f)), f[terms].to_numpy(float)])
            seen, fold = f[y].to_numpy(float), f["fold"].to_numpy()
            out = np.zeros((folds, width, width + 1))
            for k in range(folds):
                xk, yk = x[fold != k + 1], seen[fold != k + 1]
                mu = 1 / (1 + np.exp(-np.clip(xk @ now[k], -500, 500)))
                out[k, :, :width] = xk.T @ (xk * (mu * (1 - mu))[:, None])
                out[k, :, width] = xk.T @ (yk - mu)
            return out

        sums = summed(rows, part)
        if not len(sums):
            break
        for k, own in enumerate(sums.reshape(folds, width, width + 1)):
            if not done[k]:
                step = np.linalg.pinv(own[:, :width], rcond=1e-14, hermitian=True) @ own[:, width]
                coefs[k] += step
                done[k] = own[0, 0] > 0 and np.abs(step).max() < 1e-9 * max(1.0, np.abs(coefs[k]).max())
        if done.all():
            break
    return [c if d else None for c, d in zip(coefs, done)]


def presence_site_holdout(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 1) -> DataFrame:
    """Presence at every plot as predicted by a habitat model that never saw the plot's site.

    ``auc`` is the chance that a plot with the animal has a higher prediction than one without.
    Plots of one site share a fold.  Predictions are null where the model has no finite fit.
    """
    known = plots(spark, data_dir).dropna(subset=list(COVARIATES.values()))
    dealt = site_folds(known.select("site_id").distinct(), folds, seed)
    # One fold per site of the bounded site list.
    z = with_z_scores(known).join(F.broadcast(dealt.withColumnRenamed("site_id", "_site")), F.col("site_id").eqNullSafe(F.col("_site")))
    rows = materialize(z.select("plot_id", "fold", "presence", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in Z_TERMS]))
    fits = held_out_logits(rows.where("presence is not null"), "presence", Z_TERMS, folds)
    probability = F.lit(None).cast("double")
    for k, coef in enumerate(fits):
        if coef is not None:
            eta = sum((F.lit(float(b)) * F.col(c) for b, c in zip(coef[1:], Z_TERMS)), F.lit(float(coef[0])))
            probability = F.when(F.col("fold") == k + 1, inv_logit(eta)).otherwise(probability)
    scored = materialize(rows.select("plot_id", "fold", "presence", probability.alias("probability")))
    ranks = mid_ranks(scored.where("probability is not null and presence is not null"), "probability")
    present = F.col("presence") == 1
    n1, n0, total = ranks.agg(F.count_if(present), F.count_if(~present), F.sum(F.when(present, F.col("rank")))).first()
    auc = (total - n1 * (n1 + 1) / 2) / (n1 * n0) if n1 and n0 else None
    return scored.withColumn("auc", F.lit(auc).cast("double"))


PLOT_BINNED_MAP_SQL = """
SELECT CAST(floor(easting / 5000) AS BIGINT) AS cell_x, CAST(floor(northing / 5000) AS BIGINT) AS cell_y,
       count(*) AS plots, avg(presence) AS presence_rate
FROM presence_plots GROUP BY ALL
"""

STANDARDIZE_PLOT_COVARIATES_SQL = """
SELECT plot_id, (pprim_ssite - avg(pprim_ssite) OVER ()) / stddev_samp(pprim_ssite) OVER () AS z_pprim,
       (psec_ssite - avg(psec_ssite) OVER ()) / stddev_samp(psec_ssite) OVER () AS z_psec,
       (pdens_1km - avg(pdens_1km) OVER ()) / stddev_samp(pdens_1km) OVER () AS z_pdens
FROM presence_plots
"""

PRESENCE_PROPORTION_PROFILE_SQL = """
WITH g AS (SELECT site_id, CAST(sum(presence) AS BIGINT) AS k, count(*) AS n FROM presence_plots GROUP BY site_id),
grid AS (SELECT site_id, k, n, k / n AS est, i / 1000.0 AS p FROM g, range(10, 991) t(i)),
s AS (SELECT *, 2 * ((CASE WHEN k > 0 THEN k * ln(est) ELSE 0 END + CASE WHEN n > k THEN (n - k) * ln(1 - est) ELSE 0 END)
                   - (CASE WHEN k > 0 THEN k * ln(p) ELSE 0 END + CASE WHEN n > k THEN (n - k) * ln(1 - p) ELSE 0 END)) AS stat
      FROM grid)
SELECT g.site_id, g.k, g.n, g.k / g.n AS estimate,
       min(p) FILTER (WHERE p <= est AND stat <= 1.92) AS lower, max(p) FILTER (WHERE p >= est AND stat <= 1.92) AS upper
FROM g JOIN s USING (site_id) GROUP BY g.site_id, g.k, g.n
"""

CORRELOGRAM_SQL = """
WITH z AS (SELECT plot_id, easting, northing,
                  (presence - avg(presence) OVER ()) / stddev_pop(presence) OVER () AS z FROM presence_plots),
p AS (SELECT sqrt((a.easting - b.easting) ^ 2 + (a.northing - b.northing) ^ 2) AS d, a.z * b.z AS zz
      FROM z a JOIN z b ON a.plot_id < b.plot_id
       AND abs(a.easting - b.easting) <= 10000 AND abs(a.northing - b.northing) <= 10000)
SELECT CAST(greatest(1, ceil(d / 500)) AS INTEGER) AS bin, count(*) AS pairs, avg(d) AS mean_distance,
       avg(zz) AS correlation
FROM p WHERE d <= 10000 GROUP BY ALL
"""


def presence_gam_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial additive model of presence on a P-spline of primary habitat share.

    One row per point of a 100-point grid over the observed range: the fitted
    probability and its standard error (from the link scale); repeated on every
    row, the effective degrees of freedom, deviance explained, AIC, the chosen
    smoothing parameter and convergence.
    """
    from quadrat.operators.splines import binomial_pspline, smooth_curve

    fit = binomial_pspline(plots(spark, data_dir), "presence", "pprim_ssite")
    rows = smooth_curve(fit)
    for r in rows:
        r.update(edf=fit.edf, deviance_explained=fit.deviance_explained, aic=fit.aic, smoothing=fit.lam,
                 converged=fit.converged)
    return small_frame(spark, rows, "point int, x double, probability double, std_error double, edf double, "
                       "deviance_explained double, aic double, smoothing double, converged boolean")


def presence_gam_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive models of presence on primary habitat: Gaussian, binomial, and binomial with the region as a factor.

    One row per model with its fit, a test that the smooth is flat and one for a pattern
    left in the residuals.  Plots of unknown sites are left out.
    """
    sites = load_table(spark, data_dir, "field_sites").select("site_id", "region")
    rows = (plots(spark, data_dir).join(F.broadcast(sites), "site_id")  # a few thousand sites at most
            .select("region", "presence", "pprim_ssite").dropna().persist(StorageLevel.MEMORY_AND_DISK))
    out = []
    for model, family, factors in (("gaussian", "gaussian", []), ("binomial", "binomial", []),
                                   ("binomial_region", "binomial", ["region"])):
        fit = fit_additive(rows, "presence", ["pprim_ssite"], factors, family)
        out.append(dict(model=model, n=fit.n, edf=fit.smooth_edf["pprim_ssite"], deviance_explained=fit.deviance_explained,
                        aic=fit.aic, smooth_p_value=fit.smooth_p["pprim_ssite"],
                        basis_p_value=pattern_p_value(fit, rows, "presence", "pprim_ssite")))
    rows.unpersist()
    return small_frame(spark, out, "model string, n bigint, edf double, deviance_explained double, aic double, "
                       "smooth_p_value double, basis_p_value double")


def correlogram_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatial correlation of presence in 500 m bins up to 10 km, with its 95% band over 1,000 resamples of the plots."""
    z = standardize_population(plots(spark, data_dir), "presence")
    return correlogram_band(z, "plot_id", "easting", "northing", "z", CORRELOGRAM_MAX, CORRELOGRAM_BIN)
