"""Generalised linear models by iteratively reweighted least squares.

Each IRLS step is one pass over the data: the current coefficients are
literals in the pass, every row contributes its working weight and response,
and the pass returns the weighted cross-products, deviance and
log-likelihood.  The p x p solve happens on the driver.

Two pass engines share the same driver loop:

* ``glm`` fits one model with Spark ``sum`` expressions (JVM only, inside
  whole-stage code generation);
* ``glm_batch`` fits many models over the same rows in one pass per step:
  an Arrow ``mapInPandas`` computes per-partition partial sums for every
  model with NumPy, and a ``groupBy`` reduces them per model.  This is how
  model ladders and all-subsets searches avoid one job per model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.functions.columns import log_factorial
from quadrat.operators.gram import col_expr, column_means

EPS_PROB = 1e-10


# ----------------------------------------------------------------- families

class Poisson:
    name = "poisson"

    @staticmethod
    def mu_start(y: Column) -> Column:
        return y + 0.1

    @staticmethod
    def link(mu: Column) -> Column:
        return F.log(mu)

    @staticmethod
    def inverse(eta: Column) -> Column:
        return F.exp(eta)

    @staticmethod
    def weight(mu: Column) -> Column:
        return mu

    @staticmethod
    def working(y: Column, eta: Column, mu: Column) -> Column:
        return eta + (y - mu) / mu

    @staticmethod
    def unit_deviance(y: Column, mu: Column) -> Column:
        return 2.0 * (F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - (y - mu))

    @staticmethod
    def log_lik(y: Column, eta: Column, mu: Column) -> Column:
        return y * eta - mu - log_factorial(y)

    @staticmethod
    def variance(mu: Column) -> Column:
        return mu

    # numpy versions for batched passes
    @staticmethod
    def np_inverse(eta):
        return np.exp(eta)

    @staticmethod
    def np_weight(mu):
        return mu

    @staticmethod
    def np_working(y, eta, mu):
        return eta + (y - mu) / mu

    @staticmethod
    def np_unit_deviance(y, mu):
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(y > 0, y * np.log(np.where(y > 0, y, 1.0) / mu), 0.0)
        return 2.0 * (t - (y - mu))

    @staticmethod
    def np_log_lik(y, eta, mu, lfact):
        return y * eta - mu - lfact

    @staticmethod
    def np_variance(mu):
        return mu

    @staticmethod
    def np_mu_start(y):
        return y + 0.1

    @staticmethod
    def null_stats(n, sy, sylogy):
        ybar = sy / n
        dev = 2.0 * (sylogy - sy * math.log(ybar)) if ybar > 0 else 0.0
        return dev


class Binomial:
    name = "binomial"

    @staticmethod
    def mu_start(y: Column) -> Column:
        return (y + 0.5) / 2.0

    @staticmethod
    def link(mu: Column) -> Column:
        return F.log(mu / (1.0 - mu))

    @staticmethod
    def inverse(eta: Column) -> Column:
        return F.least(F.greatest(1.0 / (1.0 + F.exp(-eta)), F.lit(EPS_PROB * 1e-5)), F.lit(1.0 - 2.22e-16))

    @staticmethod
    def weight(mu: Column) -> Column:
        return mu * (1.0 - mu)

    @staticmethod
    def working(y: Column, eta: Column, mu: Column) -> Column:
        return eta + (y - mu) / (mu * (1.0 - mu))

    @staticmethod
    def unit_deviance(y: Column, mu: Column) -> Column:
        return -2.0 * (y * F.log(mu) + (1.0 - y) * F.log(1.0 - mu))

    @staticmethod
    def log_lik(y: Column, eta: Column, mu: Column) -> Column:
        return y * F.log(mu) + (1.0 - y) * F.log(1.0 - mu)

    @staticmethod
    def variance(mu: Column) -> Column:
        return mu * (1.0 - mu)

    @staticmethod
    def np_inverse(eta):
        return np.clip(1.0 / (1.0 + np.exp(-eta)), EPS_PROB * 1e-5, 1.0 - 2.22e-16)

    @staticmethod
    def np_weight(mu):
        return mu * (1.0 - mu)

    @staticmethod
    def np_working(y, eta, mu):
        return eta + (y - mu) / (mu * (1.0 - mu))

    @staticmethod
    def np_unit_deviance(y, mu):
        return -2.0 * (y * np.log(mu) + (1.0 - y) * np.log(1.0 - mu))

    @staticmethod
    def np_log_lik(y, eta, mu, lfact):
        return y * np.log(mu) + (1.0 - y) * np.log(1.0 - mu)

    @staticmethod
    def np_variance(mu):
        return mu * (1.0 - mu)

    @staticmethod
    def np_mu_start(y):
        return (y + 0.5) / 2.0

    @staticmethod
    def null_stats(n, sy, sylogy):
        p = sy / n
        if p <= 0 or p >= 1:
            return 0.0
        return -2.0 * (sy * math.log(p) + (n - sy) * math.log(1.0 - p))


FAMILIES = {"poisson": Poisson, "binomial": Binomial}


# ----------------------------------------------------------------- results

@dataclass
class GlmFit:
    family: str
    terms: list[str]
    predictors: list[str]
    coefficients: np.ndarray  # raw parametrisation, intercept first
    covariance: np.ndarray
    centers: np.ndarray
    centered_coef: np.ndarray
    centered_cov: np.ndarray
    n: int
    deviance: float
    null_deviance: float
    log_likelihood: float
    pearson_chi2: float
    iterations: int
    converged: bool
    extreme_fits: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def df_residual(self) -> int:
        return self.n - self.k

    @property
    def aic(self) -> float:
        return -2.0 * self.log_likelihood + 2.0 * self.k

    def aicc(self) -> float:
        k, n = self.k, self.n
        return self.aic + (2.0 * k * (k + 1) / (n - k - 1) if n - k - 1 > 0 else math.inf)

    @property
    def separation(self) -> bool:
        if self.family != "binomial":
            return False
        return (not self.converged) or self.extreme_fits > 0

    def coefficient_rows(self) -> list[dict]:
        rows = []
        for i, term in enumerate(self.terms):
            est = float(self.coefficients[i])
            se = math.sqrt(max(self.covariance[i, i], 0.0))
            z = est / se if se > 0 else float("nan")
            rows.append(dict(term=term, estimate=est, std_error=se, z_value=z,
                             p_value=D.z_two_sided(z) if z == z else None))
        return rows

    # scoring projection ------------------------------------------------
    def _centered_design(self, cols: dict[str, Column] | None = None) -> list[Column]:
        cols = cols or {}
        return [F.lit(1.0)] + [cols.get(p, col_expr(p)).cast("double") - F.lit(float(self.centers[j]))
                               for j, p in enumerate(self.predictors)]

    def eta_col(self, cols: dict[str, Column] | None = None) -> Column:
        xs = self._centered_design(cols)
        out = F.lit(0.0)
        for j, x in enumerate(xs):
            out = out + F.lit(float(self.centered_coef[j])) * x
        return out

    def mu_col(self, cols: dict[str, Column] | None = None) -> Column:
        return FAMILIES[self.family].inverse(self.eta_col(cols))

    def se_eta_col(self, cols: dict[str, Column] | None = None) -> Column:
        xs = self._centered_design(cols)
        out = F.lit(0.0)
        for i in range(len(xs)):
            for j in range(len(xs)):
                v = float(self.centered_cov[i, j])
                if v != 0.0:
                    out = out + F.lit(v) * xs[i] * xs[j]
        return F.sqrt(F.greatest(out, F.lit(0.0)))

    def leverage_col(self, cols: dict[str, Column] | None = None) -> Column:
        """Diagonal of the weighted hat matrix: w x'(X'WX)^-1 x."""
        mu = self.mu_col(cols)
        se = self.se_eta_col(cols)
        return FAMILIES[self.family].weight(mu) * se * se


def _to_raw(centers: np.ndarray, coef_c: np.ndarray, cov_c: np.ndarray):
    p = len(coef_c)
    t = np.eye(p)
    t[0, 1:] = -centers
    return t @ coef_c, t @ cov_c @ t.T


def _solve(xtwx: np.ndarray, xtwz: np.ndarray):
    try:
        inv = np.linalg.inv(xtwx)
    except np.linalg.LinAlgError:
        inv = np.linalg.pinv(xtwx)
    return inv @ xtwz, inv


# ----------------------------------------------------------------- single model

def _single_pass(df: DataFrame, fam, y: Column, xs: list[Column], eta: Column | None):
    """Weighted Gram of the centred design and working response, plus fit statistics."""
    if eta is None:
        mu = fam.mu_start(y)
        eta = fam.link(mu)
    else:
        mu = fam.inverse(eta)
    w = fam.weight(mu)
    z = fam.working(y, eta, mu)
    design = [F.lit(1.0)] + xs
    p = len(design)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(fam.unit_deviance(y, mu)).alias("dev"),
            F.sum(fam.log_lik(y, eta, mu)).alias("ll"),
            F.sum((y - mu) * (y - mu) / fam.variance(mu)).alias("pearson"),
            F.sum(F.when((mu <= EPS_PROB) | (mu >= 1.0 - EPS_PROB), 1).otherwise(0)).alias("extreme")]
    for i in range(p):
        aggs.append(F.sum(w * design[i] * z).alias(f"b{i}"))
        for j in range(i, p):
            aggs.append(F.sum(w * design[i] * design[j]).alias(f"g{i}_{j}"))
    r = df.agg(*aggs).first()
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = r[f"g{i}_{j}"] or 0.0
    b = np.array([r[f"b{i}"] or 0.0 for i in range(p)])
    return dict(n=r["n"], dev=r["dev"] or 0.0, ll=r["ll"] or 0.0, pearson=r["pearson"] or 0.0,
                extreme=r["extreme"] or 0, xtwx=g, xtwz=b)


def glm(df: DataFrame, y: str, predictors: list[str], family: str = "poisson", max_iter: int = 50,
        tol: float = 1e-8) -> GlmFit:
    """Maximum-likelihood GLM of ``y`` on ``predictors`` with an intercept.

    ``df`` must hold complete rows only.  The design is centred at the column
    means for conditioning; results are reported in the raw parametrisation.
    """
    fam = FAMILIES[family]
    cols = {p: col_expr(p) for p in predictors}
    yv = col_expr(y).cast("double")
    base = column_means(df, {"__y": yv, "__ylogy": F.when(yv > 0, yv * F.log(yv)).otherwise(0.0), **cols})
    centers = np.array([base[p] for p in predictors])
    xs = [cols[p].cast("double") - F.lit(float(centers[j])) for j, p in enumerate(predictors)]

    def eta_of(coef):
        out = F.lit(float(coef[0]))
        for j, x in enumerate(xs):
            out = out + F.lit(float(coef[j + 1])) * x
        return out

    stats = _single_pass(df, fam, yv, xs, None)
    n = stats["n"]
    null_dev = fam.null_stats(n, base["__y"] * n, base["__ylogy"] * n)
    dev_old = stats["dev"]
    coef = np.zeros(len(xs) + 1)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        coef, _ = _solve(stats["xtwx"], stats["xtwz"])
        stats = _single_pass(df, fam, yv, xs, eta_of(coef))
        if abs(stats["dev"] - dev_old) / (abs(stats["dev"]) + 0.1) < tol:
            converged = True
            break
        dev_old = stats["dev"]
    _, inv = _solve(stats["xtwx"], stats["xtwz"])
    raw, cov = _to_raw(centers, coef, inv)
    return GlmFit(family, ["(Intercept)"] + list(predictors), list(predictors), raw, cov, centers, coef, inv, n,
                  stats["dev"], null_dev, stats["ll"], stats["pearson"], it, converged, stats["extreme"])


# ----------------------------------------------------------------- batched models

def glm_batch(df: DataFrame, y: str, predictors: list[str], models: dict[str, list[str]],
              family: str = "poisson", max_iter: int = 50, tol: float = 1e-8) -> dict[str, GlmFit]:
    """Fit many GLMs that share rows and a predictor pool, one pass per IRLS step.

    ``models`` maps a model name to the predictors it uses (a subset of
    ``predictors``; the intercept is always included).  Each pass ships the
    current coefficients of the models still iterating to the executors;
    partial sums are reduced per model by Spark and only p x p results per
    model reach the driver.
    """
    fam = FAMILIES[family]
    spark = df.sparkSession
    pool = list(predictors)
    base = column_means(df.select(*[col_expr(p) for p in pool], col_expr(y)),
                        {p: col_expr(p) for p in pool} | {"__y": col_expr(y).cast("double")})
    centers = np.array([base[p] for p in pool])
    frame = df.select(col_expr(y).cast("double").alias("__y"),
                      *[(col_expr(p).cast("double") - F.lit(float(centers[j]))).alias(f"__x{j}")
                        for j, p in enumerate(pool)],
                      log_factorial(col_expr(y)).alias("__lf"))
    names = list(models)
    idx = {m: [0] + [1 + pool.index(p) for p in models[m]] for m in names}
    sizes = {m: len(idx[m]) for m in names}

    def run_pass(coefs: dict[str, np.ndarray | None]):
        active = [m for m in names if m in coefs]
        plan = [(m, idx[m], coefs[m]) for m in active]
        width = len(pool)

        def partial(batches):
            acc = {}
            for pdf in batches:
                yv = pdf["__y"].to_numpy(float)
                x = np.column_stack([np.ones(len(pdf))] + [pdf[f"__x{j}"].to_numpy(float) for j in range(width)])
                lf = pdf["__lf"].to_numpy(float)
                for m, cols, coef in plan:
                    xm = x[:, cols]
                    if coef is None:
                        mu = fam.np_mu_start(yv)
                        eta = np.log(mu) if fam is Poisson else np.log(mu / (1.0 - mu))
                    else:
                        eta = xm @ coef
                        mu = fam.np_inverse(eta)
                    w = fam.np_weight(mu)
                    z = fam.np_working(yv, eta, mu)
                    g = xm.T @ (xm * w[:, None])
                    b = xm.T @ (w * z)
                    vals = np.concatenate([[len(yv), fam.np_unit_deviance(yv, mu).sum(),
                                            fam.np_log_lik(yv, eta, mu, lf).sum(),
                                            ((yv - mu) ** 2 / fam.np_variance(mu)).sum(),
                                            float(((mu <= EPS_PROB) | (mu >= 1 - EPS_PROB)).sum())],
                                           b, g[np.triu_indices(len(cols))]])
                    acc[m] = acc[m] + vals if m in acc else vals
            out_m, out_i, out_v = [], [], []
            for m, vals in acc.items():
                out_m += [m] * len(vals)
                out_i += list(range(len(vals)))
                out_v += list(vals)
            yield pd.DataFrame({"model": out_m, "idx": out_i, "value": out_v})

        parts = frame.mapInPandas(partial, "model string, idx int, value double")
        reduced = parts.groupBy("model", "idx").agg(F.sum("value").alias("value")).collect()
        got = {}
        for r in reduced:
            got.setdefault(r["model"], {})[r["idx"]] = r["value"]
        out = {}
        for m in active:
            v = got.get(m, {})
            p = sizes[m]
            arr = np.array([v.get(i, 0.0) for i in range(5 + p + p * (p + 1) // 2)])
            g = np.zeros((p, p))
            g[np.triu_indices(p)] = arr[5 + p:]
            g = g + g.T - np.diag(np.diag(g))
            out[m] = dict(n=int(arr[0]), dev=arr[1], ll=arr[2], pearson=arr[3], extreme=int(arr[4]),
                          xtwz=arr[5:5 + p], xtwx=g)
        return out

    stats = run_pass({m: None for m in names})
    n = next(iter(stats.values()))["n"] if stats else 0
    null_dev = fam.null_stats(n, base["__y"] * n, _sum_ylogy(df, y))
    dev_old = {m: stats[m]["dev"] for m in names}
    coefs = {m: np.zeros(sizes[m]) for m in names}
    iters = {m: 0 for m in names}
    done: dict[str, bool] = {}
    final = {}
    pending = set(names)
    for it in range(1, max_iter + 1):
        for m in pending:
            coefs[m], _ = _solve(stats[m]["xtwx"], stats[m]["xtwz"])
            iters[m] = it
        stats_new = run_pass({m: coefs[m] for m in pending})
        for m in list(pending):
            s = stats_new[m]
            if abs(s["dev"] - dev_old[m]) / (abs(s["dev"]) + 0.1) < tol:
                done[m] = True
                final[m] = s
                pending.discard(m)
            else:
                dev_old[m] = s["dev"]
                stats[m] = s
        if not pending:
            break
    for m in pending:
        done[m] = False
        final[m] = stats_new[m]
    fits = {}
    for m in names:
        s = final[m]
        _, inv = _solve(s["xtwx"], s["xtwz"])
        sub_centers = centers[[i - 1 for i in idx[m][1:]]]
        raw, cov = _to_raw(sub_centers, coefs[m], inv)
        fits[m] = GlmFit(family, ["(Intercept)"] + list(models[m]), list(models[m]), raw, cov, sub_centers,
                         coefs[m], inv, s["n"], s["dev"], null_dev, s["ll"], s["pearson"], iters[m], done[m],
                         s["extreme"])
    return fits


def _sum_ylogy(df: DataFrame, y: str) -> float:
    yv = col_expr(y).cast("double")
    r = df.agg(F.sum(F.when(yv > 0, yv * F.log(yv)).otherwise(0.0)).alias("s")).first()
    return r["s"] or 0.0
