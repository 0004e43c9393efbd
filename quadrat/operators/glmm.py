"""Generalised linear mixed models with one random intercept, by the Laplace approximation.

The marginal likelihood is a product over groups of one-dimensional integrals.  For both
families the rows are first reduced to sums per group, from which the executors or the
caller can tell the likelihood of any trial.  A hot group costs no more than its share of
a scan: its rows are summed by many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.functions.columns import log_factorial
from quadrat.operators.glm import glm
from quadrat.operators.site_logit import gathered, search


@dataclass
class GlmmFit:
    family: str
    terms: list[str]
    beta: np.ndarray
    cov_beta: np.ndarray
    var_group: float
    log_likelihood: float
    converged: bool
    effects: dict

    @property
    def k(self) -> int:
        return len(self.beta) + 1

    @property
    def aic(self) -> float:
        return 2.0 * self.k - 2.0 * self.log_likelihood


def logistic_glmm_laplace(df: DataFrame, y: str, predictors: list[str], group: str) -> GlmmFit:
    """Fit y ~ Bernoulli(inv_logit(x'beta + u_group)), u ~ N(0, var_group), by maximum Laplace likelihood.

    The rows are reduced to a summary per group, around slopes that a few passes bring to their
    final place; ``group`` is an integer column with a bounded number of values.
    """
    frame = gathered(df, y, predictors, group)
    plain = glm(frame, y, predictors, "binomial").coefficients
    start = np.append(np.clip(np.nan_to_num(plain), -5, 5), math.log(0.5))
    groups, at, log_likelihood, _, converged = search(frame, y, predictors, group, start, laplace=True)
    frame.unpersist()
    effects, information = groups.effects(at), groups.information(at)
    groups.table.unpersist()
    return GlmmFit("binomial", ["(Intercept)", *predictors], at[:-1], np.linalg.inv(information),
                   math.exp(2 * at[-1]), log_likelihood, converged, effects)


def _poisson_site_laplace(tau: float, ys: np.ndarray, ss: np.ndarray):
    """Per-site mode, integrand value (without the beta terms) and curvature at log variance ``tau``."""
    sig2 = math.exp(tau)
    b = np.zeros_like(ys)
    for _ in range(200):
        e = np.exp(b) * ss
        step = (ys - e - b / sig2) / (e + 1.0 / sig2)
        b = b + np.clip(step, -5.0, 5.0)
        if np.abs(step).max() < 1e-13:
            break
    e = np.exp(b) * ss
    h = b * ys - e - b * b / (2 * sig2)
    return b, h, e + 1.0 / sig2


def poisson_glmm_laplace(df: DataFrame, y: str, predictors: list[str], group: str, max_iter: int = 60,
                         tol: float = 1e-9) -> GlmmFit:
    """Poisson random-intercept model by exact Laplace likelihood, the group variance profiled out.

    Given the coefficients, group g's integrand depends on the data only through
    Y_g = sum y and S_g = sum exp(x'beta), so one pass per coefficient vector
    (per-group S, sum x exp(x'beta) and sum x x' exp(x'beta)) gives the exact
    Laplace likelihood for every variance, its gradient in the coefficients and
    a Newton matrix.  Steps are halved until the likelihood rises.
    """
    xs = [F.lit(1.0)] + [F.col(p).cast("double") for p in predictors]
    p = len(xs)
    frame = df.select(F.col(group).alias("_g"), F.col(y).cast("double").alias("_y"),
                      *[x.alias(f"_x{j}") for j, x in enumerate(xs)]).persist()
    const = frame.groupBy("_g").agg(F.sum("_y").alias("y"), F.sum(log_factorial(F.col("_y"))).alias("c"),
                                    *[F.sum(F.col(f"_x{j}") * F.col("_y")).alias(f"a{j}") for j in range(p)]).collect()
    groups = [r["_g"] for r in const]
    index = {g: i for i, g in enumerate(groups)}
    ys = np.array([r["y"] for r in const], dtype=float)
    cs = float(sum(r["c"] for r in const))
    a_tot = np.array([sum(r[f"a{j}"] for r in const) for j in range(p)], dtype=float)

    def site_sums(beta):
        eta = sum((F.lit(float(beta[j])) * F.col(f"_x{j}") for j in range(p)), F.lit(0.0))
        e = F.exp(eta)
        aggs = [F.sum(e).alias("s")] + [F.sum(F.col(f"_x{j}") * e).alias(f"t{j}") for j in range(p)]
        aggs += [F.sum(F.col(f"_x{i}") * F.col(f"_x{j}") * e).alias(f"u{i}_{j}") for j in range(p) for i in range(j + 1)]
        rows = frame.groupBy("_g").agg(*aggs).collect()
        ss, tt, uu = np.zeros(len(groups)), np.zeros((len(groups), p)), np.zeros((len(groups), p, p))
        for r in rows:
            gi = index[r["_g"]]
            ss[gi] = r["s"]
            for j in range(p):
                tt[gi, j] = r[f"t{j}"]
                for i in range(j + 1):
                    uu[gi, i, j] = uu[gi, j, i] = r[f"u{i}_{j}"]
        return ss, tt, uu

    def profile(beta, ss):
        def lap(tau):
            _, h, d = _poisson_site_laplace(tau, ys, ss)
            return float(h.sum() - 0.5 * len(ys) * tau - 0.5 * np.log(d).sum())

        g = (math.sqrt(5) - 1) / 2
        lo, hi = -15.0, 5.0
        for _ in range(80):
            c1, c2 = hi - g * (hi - lo), lo + g * (hi - lo)
            if lap(c1) > lap(c2):
                hi = c2
            else:
                lo = c1
        tau = (lo + hi) / 2
        return tau, lap(tau) + float(beta @ a_tot) - cs

    beta = np.zeros(p)
    beta[0] = math.log(max(ys.sum() / frame.count(), 1e-6))
    ss, tt, uu = site_sums(beta)
    tau, ll = profile(beta, ss)
    converged = False
    it = 0
    info = np.eye(p)
    for it in range(1, max_iter + 1):
        b, _, d = _poisson_site_laplace(tau, ys, ss)
        eb = np.exp(b)
        db = -(eb[:, None] * tt) / d[:, None]
        grad = a_tot - (eb[:, None] * tt).sum(0) - 0.5 * ((eb[:, None] * tt + (eb * ss)[:, None] * db) / d[:, None]).sum(0)
        info = (eb[:, None, None] * uu - np.einsum("gi,gj->gij", eb[:, None] * tt, eb[:, None] * tt)
                / d[:, None, None]).sum(0)
        step = np.linalg.solve(info, grad)
        t = 1.0
        while t > 1e-6:
            cand = beta + t * step
            c_ss, c_tt, c_uu = site_sums(cand)
            c_tau, c_ll = profile(cand, c_ss)
            if c_ll >= ll - 1e-12 * abs(ll):
                break
            t /= 2
        if t <= 1e-6:
            converged = float(np.abs(grad).max()) < 1e-3 * (1.0 + abs(ll)) ** 0.5
            break
        change = c_ll - ll
        beta, ss, tt, uu, tau, ll = cand, c_ss, c_tt, c_uu, c_tau, c_ll
        if change < tol * (1.0 + abs(ll)) and np.abs(t * step).max() < 1e-6:
            converged = True
            break
    frame.unpersist()
    b, _, _ = _poisson_site_laplace(tau, ys, ss)
    return GlmmFit("poisson", ["(Intercept)"] + list(predictors), beta, np.linalg.inv(info), math.exp(tau), ll,
                   converged, {g: float(b[index[g]]) for g in groups})
