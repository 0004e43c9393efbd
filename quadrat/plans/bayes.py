"""Bayesian regressions of survey abundance, computed from sufficient statistics.

Instead of a Markov chain, each posterior is integrated numerically:

* linear model: given the variance s2 the coefficients are Gaussian, and the
  marginal posterior of s2 needs only n, X'X, X'y and y'y (one Gram
  aggregate); s2 is integrated on a fine grid and the coefficients' marginals
  are mixtures of normals over that grid;
* Poisson model: the log-likelihood of (a, b) needs only sum y, sum x y and
  the distinct x values with their counts (a bounded table for readings kept
  to fixed precision), so the posterior is evaluated on a 2-D grid around its
  mode.

* random-intercept linear model: given the two sds the coefficients are
  Gaussian, and the sds' posterior needs only per-site sums, integrated on a
  2-D grid.

All give posterior means, sds and quantiles without sampling noise.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.operators.gram import gram
from quadrat.operators.site_logit import gathered, log_likelihoods, search, summarize_groups
from quadrat.plans.common import small_frame
from quadrat.plans.presence import Z_TERMS, model_frame
from quadrat.plans.surveys import distinct_surveys

PRIOR_VAR = 100.0
S2_SHAPE, S2_RATE = 1.0, 0.01
LINEAR_X = ["mean_annual_temp", "annual_precipitation"]
POISSON_X = "mean_summer_temp"
GRID = 801
GRID_2D = 161
SPAN = 9.0
PROBS = (0.025, 0.975)
HIER_SEED = 20240119


def _golden_max(f, lo, hi, iters=200):
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    for _ in range(iters):
        c, d = b - g * (b - a), a + g * (b - a)
        if f(c) > f(d):
            b = d
        else:
            a = c
    return (a + b) / 2


def _grid_quantile(values: np.ndarray, weights: np.ndarray, p: float) -> float:
    cdf = np.cumsum(weights)
    cdf = cdf / cdf[-1]
    return float(np.interp(p, cdf - weights / weights.sum() / 2.0, values))


def _mixture_quantile(means: np.ndarray, sds: np.ndarray, w: np.ndarray, p: float) -> float:
    lo = float((means - 10 * sds).min())
    hi = float((means + 10 * sds).max())
    for _ in range(100):
        mid = (lo + hi) / 2
        cdf = float(sum(wi * D.norm_cdf((mid - m) / s) for wi, m, s in zip(w, means, sds)))
        lo, hi = (mid, hi) if cdf < p else (lo, mid)
    return (lo + hi) / 2


def bayes_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior of y = ln(1 + abundance) ~ N(b0 + b1 temp + b2 precip, s2); b ~ N(0, 100), s2 ~ Gamma(1, 0.01)."""
    s = distinct_surveys(spark, data_dir).dropna(subset=LINEAR_X)
    cols = {"one": F.lit(1.0), **{c: F.col(c) for c in LINEAR_X},
            "y": F.log1p(F.col("observed_abundance").cast("double"))}
    g = gram(s, cols)
    idx = list(range(len(LINEAR_X) + 1))
    iy = len(cols) - 1
    xtx = g.cross[np.ix_(idx, idx)]
    xty = g.cross[idx, iy]
    yty = g.cross[iy, iy]
    n = g.n
    p = len(idx)

    def conditional(s2):
        prec = xtx / s2 + np.eye(p) / PRIOR_VAR
        cov = np.linalg.inv(prec)
        return cov @ xty / s2, cov

    def log_post(log_s2):
        s2 = math.exp(log_s2)
        a = xtx + np.eye(p) * s2 / PRIOR_VAR
        quad = (yty - xty @ np.linalg.solve(a, xty)) / s2
        logdet = n * log_s2 + np.linalg.slogdet(np.eye(p) + xtx * PRIOR_VAR / s2)[1]
        prior = (S2_SHAPE - 1) * log_s2 - S2_RATE * s2
        return -0.5 * (logdet + quad) + prior + log_s2  # + log_s2: Jacobian of the log scale

    mode = _golden_max(log_post, -20.0, 20.0)
    h = 1e-3
    curv = (log_post(mode + h) - 2 * log_post(mode) + log_post(mode - h)) / (h * h)
    sd = 1.0 / math.sqrt(max(-curv, 1e-12))
    grid = np.linspace(mode - SPAN * sd, mode + SPAN * sd, GRID)
    lp = np.array([log_post(t) for t in grid])
    w = np.exp(lp - lp.max())
    w /= w.sum()
    s2 = np.exp(grid)
    rows = []
    conds = [conditional(v) for v in s2]
    for j, name in enumerate(["b0", "b1", "b2"]):
        m = np.array([c[0][j] for c in conds])
        v = np.array([c[1][j, j] for c in conds])
        mean = float(w @ m)
        var = float(w @ (v + m * m) - mean * mean)
        keep = w > 1e-12
        qs = [_mixture_quantile(m[keep], np.sqrt(v[keep]), w[keep] / w[keep].sum(), pr) for pr in PROBS]
        rows.append(dict(parameter=name, mean=mean, sd=math.sqrt(max(var, 0.0)), q025=qs[0], q975=qs[1]))
    mean = float(w @ s2)
    rows.append(dict(parameter="s2", mean=mean, sd=math.sqrt(float(w @ (s2 * s2)) - mean * mean),
                     q025=_grid_quantile(s2, w, PROBS[0]), q975=_grid_quantile(s2, w, PROBS[1])))
    return small_frame(spark, rows, "parameter string, mean double, sd double, q025 double, q975 double")


def bayes_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior of abundance ~ Poisson(exp(a + b x)), x = centred summer temperature; a, b ~ N(0, 100)."""
    s = distinct_surveys(spark, data_dir).where(F.col(POISSON_X).isNotNull())
    xbar = s.agg(F.avg(POISSON_X)).first()[0]
    x = F.col(POISSON_X) - F.lit(xbar)
    y = F.col("observed_abundance").cast("double")
    tot = s.agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy")).first()
    # distinct temperatures and their counts: the only per-row input of sum exp(a + b x)
    freq = s.groupBy(F.col(POISSON_X).alias("t")).agg(F.count(F.lit(1)).alias("c")).collect()
    xs = np.array([r["t"] - xbar for r in freq])
    cs = np.array([r["c"] for r in freq], dtype=float)
    sy, sxy = tot["sy"], tot["sxy"]

    def log_post(a, b):
        return a * sy + b * sxy - math.exp(a) * float(cs @ np.exp(b * xs)) - (a * a + b * b) / (2 * PRIOR_VAR)

    # Newton to the mode
    a, b = math.log(max(sy / cs.sum(), 1e-6)), 0.0
    for _ in range(100):
        e = np.exp(a + b * xs) * cs
        g = np.array([sy - e.sum() - a / PRIOR_VAR, sxy - (e * xs).sum() - b / PRIOR_VAR])
        hmat = -np.array([[e.sum(), (e * xs).sum()], [(e * xs).sum(), (e * xs * xs).sum()]]) - np.eye(2) / PRIOR_VAR
        step = np.linalg.solve(hmat, -g)
        a, b = a + step[0], b + step[1]
        if np.abs(step).max() < 1e-12:
            break
    cov = np.linalg.inv(-hmat)
    sa, sb = math.sqrt(cov[0, 0]), math.sqrt(cov[1, 1])
    ga = np.linspace(a - SPAN * sa, a + SPAN * sa, GRID_2D)
    gb = np.linspace(b - SPAN * sb, b + SPAN * sb, GRID_2D)
    lp = np.array([[log_post(u, v) for v in gb] for u in ga])
    w = np.exp(lp - lp.max())
    w /= w.sum()
    rows = []
    for name, vals, marg in (("a", ga, w.sum(axis=1)), ("b", gb, w.sum(axis=0))):
        mean = float(marg @ vals)
        sd = math.sqrt(float(marg @ (vals * vals)) - mean * mean)
        rows.append(dict(parameter=name, mean=mean, sd=sd, q025=_grid_quantile(vals, marg, PROBS[0]),
                         q975=_grid_quantile(vals, marg, PROBS[1])))
    return small_frame(spark, rows, "parameter string, mean double, sd double, q025 double, q975 double")


SD_RATE = 0.1
HIER_GRID = 81


def _norm_cdf_vec(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.frompyfunc(math.erf, 1, 1)(x / math.sqrt(2.0)).astype(float))


def _mixture_quantile_vec(means: np.ndarray, sds: np.ndarray, w: np.ndarray, p: float) -> float:
    lo, hi = float((means - 10 * sds).min()), float((means + 10 * sds).max())
    for _ in range(80):
        mid = (lo + hi) / 2
        cdf = float(w @ _norm_cdf_vec((mid - means) / sds))
        lo, hi = (mid, hi) if cdf < p else (lo, mid)
    return (lo + hi) / 2


def hierarchical_terms(stats, log_su: float, log_se: float):
    """Log posterior of (log sd_site, log sd_resid) up to a constant, with the conditional mean and
    covariance of (b0, b1), from per-site arrays (n, sum x, sum x^2, sum y, sum xy, sum y^2)."""
    n, sx, sxx, sy, sxy, syy = stats
    xtx = np.array([[n.sum(), sx.sum()], [sx.sum(), sxx.sum()]])
    xty = np.array([sy.sum(), sxy.sum()])
    one_x = np.stack([n, sx], -1)
    su2, se2 = math.exp(2 * log_su), math.exp(2 * log_se)
    lam = su2 / se2
    shrink = lam / (1.0 + n * lam)
    xvx = (xtx - np.einsum("g,gi,gj->ij", shrink, one_x, one_x)) / se2
    xvy = (xty - np.einsum("g,gi,g->i", shrink, one_x, sy)) / se2
    yvy = (syy.sum() - (shrink * sy * sy).sum()) / se2
    cov = np.linalg.inv(xvx + np.eye(2) / PRIOR_VAR)
    mean = cov @ xvy
    logdet = float((n * math.log(se2) + np.log1p(n * lam)).sum()) + np.linalg.slogdet(np.eye(2) + PRIOR_VAR * xvx)[1]
    quad = yvy - xvy @ mean
    prior = -SD_RATE * (math.exp(log_su) + math.exp(log_se)) + log_su + log_se  # with log-scale Jacobians
    return -0.5 * (logdet + quad) + prior, mean, cov


def bayes_hierarchical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior of log abundance on annual temperature with a site intercept.

    y = b0 + b1 temp + u_site + e; b ~ N(0, 100); the site and residual sds have
    Gamma(1, 0.1) priors.  Given the two sds the coefficients are Gaussian, and
    the sds' posterior needs only per-site n and sums of x, x^2, y, xy, y^2 (one
    row per site), so it is integrated on a grid; coefficient marginals are
    mixtures of normals over that grid.
    """
    s = distinct_surveys(spark, data_dir).dropna(subset=["mean_annual_temp"])
    x = F.col("mean_annual_temp").cast("double")
    y = F.log1p(F.col("observed_abundance").cast("double"))
    rows = s.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"),
                                    F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy")).collect()
    n, sx, sxx, sy, sxy, syy = (np.array([r[k] for r in rows], dtype=float)
                                for k in ("n", "sx", "sxx", "sy", "sxy", "syy"))
    stats = (n, sx, sxx, sy, sxy, syy)

    def pieces(log_su, log_se):
        return hierarchical_terms(stats, log_su, log_se)

    def lp(a, b):
        return pieces(a, b)[0]

    su, se = 0.0, 0.0
    for _ in range(30):
        su = _golden_max(lambda t: lp(t, se), -12.0, 6.0)
        se = _golden_max(lambda t: lp(su, t), -12.0, 6.0)
    h = 1e-3
    cu = (lp(su + h, se) - 2 * lp(su, se) + lp(su - h, se)) / h ** 2
    ce = (lp(su, se + h) - 2 * lp(su, se) + lp(su, se - h)) / h ** 2
    du, de = 1 / math.sqrt(max(-cu, 1e-12)), 1 / math.sqrt(max(-ce, 1e-12))
    gu = np.linspace(su - SPAN * du, su + SPAN * du, HIER_GRID)
    ge = np.linspace(se - SPAN * de, se + SPAN * de, HIER_GRID)
    cells = [(a, b, *pieces(a, b)) for a in gu for b in ge]
    logw = np.array([c[2] for c in cells])
    w = np.exp(logw - logw.max())
    w /= w.sum()
    keep = w > 1e-12 * w.max()
    w_k = w[keep] / w[keep].sum()
    means = np.array([c[3] for c in cells])[keep]
    covs = np.array([c[4] for c in cells])[keep]
    out = []
    for j, name in enumerate(["b0", "b1"]):
        m, v = means[:, j], covs[:, j, j]
        mean = float(w_k @ m)
        out.append(dict(parameter=name, mean=mean, sd=math.sqrt(float(w_k @ (v + m * m)) - mean * mean),
                        q025=_mixture_quantile_vec(m, np.sqrt(v), w_k, PROBS[0]),
                        q975=_mixture_quantile_vec(m, np.sqrt(v), w_k, PROBS[1])))
    grid_w = w.reshape(HIER_GRID, HIER_GRID)
    for name, vals, marg in (("sd_site", np.exp(gu), grid_w.sum(axis=1)), ("sd_resid", np.exp(ge), grid_w.sum(axis=0))):
        mean = float(marg @ vals)
        out.append(dict(parameter=name, mean=mean, sd=math.sqrt(float(marg @ (vals * vals)) - mean * mean),
                        q025=_grid_quantile(vals, marg, PROBS[0]), q975=_grid_quantile(vals, marg, PROBS[1])))
    return small_frame(spark, out, "parameter string, mean double, sd double, q025 double, q975 double")


HIER_PARAMETERS = ["alpha0", "b1", "b2", "b3", "sigma_site"]


def bayes_hier_logistic(spark: SparkSession, data_dir: str, draws: int = 4000) -> DataFrame:
    """Posterior of presence on the z-scored plot covariates with a site intercept.

    alpha_site ~ N(alpha0, sigma_site^2), alpha0 ~ N(0, 2), slopes ~ N(0, 5) (variances) and
    sigma_site ~ Gamma(1, 1).  The site intercepts are integrated out by adaptive quadrature.
    The other parameters are drawn around their mode and weighted to follow the posterior;
    a first, smaller set of draws adapts the distribution that the second one comes from.
    """
    def prior(t: np.ndarray) -> np.ndarray:  # of the logarithm of sigma_site
        return -t[:, 0] ** 2 / 4 - (t[:, 1:-1] ** 2).sum(1) / 10 - np.exp(t[:, -1]) + t[:, -1]

    plots = model_frame(spark, data_dir)
    frame = gathered(plots, "presence", Z_TERMS, "site_id")
    near, mean, _, bend, _ = search(frame, "presence", Z_TERMS, "site_id", np.zeros(2 + len(Z_TERMS)), False, prior)
    near.table.unpersist()
    groups = summarize_groups(frame, "presence", Z_TERMS, "site_id", mean[1:-1], mean[0], order=4)
    sizes, axes = np.linalg.eigh(bend)
    cov = axes / np.maximum(sizes, 1e-2) @ axes.T
    rng, df, p = np.random.default_rng(HIER_SEED), 6, len(mean)
    for n in (draws // 4, draws):
        normal = rng.normal(size=(n // 2, p))
        normal = np.vstack([normal, -normal]) / np.sqrt(np.tile(rng.chisquare(df, n // 2), 2) / df)[:, None]
        t = mean + normal @ np.linalg.cholesky(cov).T
        t[:, -1] = np.clip(t[:, -1], -12, 5)
        weight = log_likelihoods(spark, groups, t) + prior(t) + (df + p) / 2 * np.log1p((normal ** 2).sum(1) / df)
        weight = np.exp(weight - weight.max())
        weight /= weight.sum()
        mean = weight @ t
        cov = 1.1 * ((t - mean) * weight[:, None]).T @ (t - mean) + 1e-10 * np.eye(p)
    for used in (groups.table, frame, plots):
        used.unpersist()
    t[:, -1] = np.exp(t[:, -1])
    rows = []
    for name, x in zip(HIER_PARAMETERS, t.T):
        order, centre = np.argsort(x), float(weight @ x)
        low, high = (_grid_quantile(x[order], weight[order], q) for q in PROBS)
        rows.append(dict(parameter=name, mean=centre, sd=math.sqrt(weight @ (x - centre) ** 2), q025=low, q975=high))
    return small_frame(spark, rows, "parameter string, mean double, sd double, q025 double, q975 double")
