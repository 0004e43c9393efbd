"""Penalised regression splines (P-splines) for binomial responses.

The smooth is a cubic B-spline basis on equally spaced knots with a
second-order difference penalty.  Basis values are column expressions, so
each penalised IRLS step is one pass that returns X'WX, X'Wz and the
deviance.  The smoothing parameter is chosen at every step by the UBRE
score of the current working model, computed from the same p x p matrices
over a grid of penalties ("performance iteration"), so choosing it costs no
extra pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAMBDA_GRID = [10.0 ** (k / 4.0) for k in range(-16, 25)]


def bspline_basis(x: Column, lo: float, hi: float, k: int) -> list[Column]:
    """k cubic B-splines on equally spaced knots covering [lo, hi] (they sum to one on the range)."""
    inner = k - 3
    h = (hi - lo) / inner
    out = []
    for j in range(k):
        u = (x - F.lit(lo + (j - 3) * h)) / h
        b = (F.when((u >= 0) & (u < 1), F.pow(u, 3) / 6)
             .when((u >= 1) & (u < 2), (-3 * F.pow(u, 3) + 12 * u * u - 12 * u + 4) / 6)
             .when((u >= 2) & (u < 3), (3 * F.pow(u, 3) - 24 * u * u + 60 * u - 44) / 6)
             .when((u >= 3) & (u <= 4), F.pow(4 - u, 3) / 6)
             .otherwise(0.0))
        out.append(b)
    return out


def difference_penalty(k: int, order: int = 2) -> np.ndarray:
    d = np.diff(np.eye(k), n=order, axis=0)
    return d.T @ d


@dataclass
class SmoothFit:
    coef: np.ndarray
    cov: np.ndarray
    lam: float
    edf: float
    deviance: float
    null_deviance: float
    log_likelihood: float
    iterations: int
    converged: bool
    lo: float
    hi: float
    k: int

    @property
    def aic(self) -> float:
        return -2.0 * self.log_likelihood + 2.0 * self.edf

    @property
    def deviance_explained(self) -> float:
        return 1.0 - self.deviance / self.null_deviance


def binomial_pspline(df: DataFrame, y: str, x: str, k: int = 10, max_iter: int = 50, tol: float = 1e-8) -> SmoothFit:
    """Penalised logistic regression of ``y`` (0/1) on a cubic P-spline of ``x``."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    lo, hi, n, ybar = rows.agg(F.min(x), F.max(x), F.count(F.lit(1)), F.avg(F.col(y).cast("double"))).first()
    basis = bspline_basis(F.col(x).cast("double"), lo, hi, k)
    frame = rows.select(F.col(y).cast("double").alias("_y"), *[b.alias(f"_b{j}") for j, b in enumerate(basis)])
    frame = frame.persist()
    pen = difference_penalty(k)
    coef = np.full(k, math.log(ybar / (1 - ybar)))
    null_dev = -2.0 * n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar))
    lam = 1.0
    dev_old = None
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        eta = sum((F.lit(float(coef[j])) * F.col(f"_b{j}") for j in range(k)), F.lit(0.0))
        p = F.least(F.greatest(1.0 / (1.0 + F.exp(-eta)), F.lit(1e-12)), F.lit(1 - 1e-12))
        w = p * (1.0 - p)
        z = eta + (F.col("_y") - p) / w
        aggs = [F.sum(-2.0 * (F.col("_y") * F.log(p) + (1.0 - F.col("_y")) * F.log(1.0 - p))).alias("dev"),
                F.sum(w * z * z).alias("zwz")]
        aggs += [F.sum(w * z * F.col(f"_b{j}")).alias(f"v{j}") for j in range(k)]
        aggs += [F.sum(w * F.col(f"_b{i}") * F.col(f"_b{j}")).alias(f"m{i}_{j}") for j in range(k) for i in range(j + 1)]
        r = frame.agg(*aggs).first()
        xwx = np.zeros((k, k))
        for j in range(k):
            for i in range(j + 1):
                xwx[i, j] = xwx[j, i] = r[f"m{i}_{j}"]
        xwz = np.array([r[f"v{j}"] for j in range(k)])
        dev = r["dev"]
        if dev_old is not None and abs(dev - dev_old) / (abs(dev) + 0.1) < tol:
            converged = True
            break
        dev_old = dev
        best = None
        for cand in LAMBDA_GRID:
            a = np.linalg.inv(xwx + cand * pen)
            b = a @ xwz
            edf = float(np.trace(a @ xwx))
            rss = float(r["zwz"] - 2 * b @ xwz + b @ xwx @ b)  # weighted working residual sum of squares
            ubre = rss / n + 2.0 * edf / n - 1.0
            if best is None or ubre < best[0]:
                best = (ubre, cand, b)
        _, lam, coef = best
    a = np.linalg.inv(xwx + lam * pen)
    edf = float(np.trace(a @ xwx))
    frame.unpersist()
    return SmoothFit(coef, a, lam, edf, dev, null_dev, -dev / 2.0, it, converged, lo, hi, k)


def smooth_curve(fit: SmoothFit, points: int = 100) -> list[dict]:
    """Response-scale curve and SE over an even grid of x (delta method from the link scale)."""
    xs = np.linspace(fit.lo, fit.hi, points)
    h = (fit.hi - fit.lo) / (fit.k - 3)
    rows = []
    for i, xv in enumerate(xs):
        bv = np.zeros(fit.k)
        for j in range(fit.k):
            u = (xv - (fit.lo + (j - 3) * h)) / h
            if 0 <= u < 1:
                bv[j] = u ** 3 / 6
            elif 1 <= u < 2:
                bv[j] = (-3 * u ** 3 + 12 * u * u - 12 * u + 4) / 6
            elif 2 <= u < 3:
                bv[j] = (3 * u ** 3 - 24 * u * u + 60 * u - 44) / 6
            elif 3 <= u <= 4:
                bv[j] = (4 - u) ** 3 / 6
        eta = float(bv @ fit.coef)
        se_eta = math.sqrt(max(float(bv @ fit.cov @ bv), 0.0))
        pr = 1.0 / (1.0 + math.exp(-eta))
        rows.append(dict(point=i + 1, x=float(xv), probability=pr, std_error=pr * (1 - pr) * se_eta))
    return rows
