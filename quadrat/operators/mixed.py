"""Linear mixed models with one grouping factor, from per-group sufficient statistics.

With random effects on (1, x) of a single factor, the REML and ML criteria
depend on the data only through each group's n, sums of x, x^2, y, xy and
y^2.  One ``groupBy`` builds that table (one row per group), and the
variance parameters are then optimised on it: each evaluation solves a
2 x 2 system per group through the Woodbury identity.  Fixed effects are
(intercept, x); a random slope is centred at ``slope_center``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.operators.countmodels import maximize


@dataclass
class GroupStats:
    keys: list
    n: np.ndarray
    sx: np.ndarray
    sxx: np.ndarray
    sy: np.ndarray
    sxy: np.ndarray
    syy: np.ndarray
    x_shift: float
    y_shift: float

    @property
    def total(self) -> int:
        return int(self.n.sum())


def group_stats(df: DataFrame, group: str, x: Column | None, y: Column) -> GroupStats:
    """Per-group n and moments of (x, y) about the global means (for conditioning)."""
    xx = x.cast("double") if x is not None else F.lit(0.0)
    yy = y.cast("double")
    mx, my = df.agg(F.avg(xx), F.avg(yy)).first()
    cx, cy = xx - F.lit(mx), yy - F.lit(my)
    rows = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(cx).alias("sx"), F.sum(cx * cx).alias("sxx"),
                                 F.sum(cy).alias("sy"), F.sum(cx * cy).alias("sxy"),
                                 F.sum(cy * cy).alias("syy")).collect()
    arr = {k: np.array([r[k] for r in rows], dtype=float) for k in ("n", "sx", "sxx", "sy", "sxy", "syy")}
    return GroupStats([r[group] for r in rows], x_shift=mx, y_shift=my, **arr)


def _blocks(gs: GroupStats, with_x: bool, slope: bool, slope_center: float):
    """Per-group X'X, X'y, y'y, Z'Z, Z'X, Z'y as arrays over groups."""
    g = len(gs.n)
    if with_x:
        xtx = np.stack([np.stack([gs.n, gs.sx], -1), np.stack([gs.sx, gs.sxx], -1)], -2)
        xty = np.stack([gs.sy, gs.sxy], -1)
    else:
        xtx = gs.n.reshape(g, 1, 1)
        xty = gs.sy.reshape(g, 1)
    if slope:
        c = slope_center - gs.x_shift
        # Z = [1, x - c] = X T with T = [[1, -c], [0, 1]]
        t = np.array([[1.0, -c], [0.0, 1.0]])
        ztx = np.einsum("ji,gjk->gik", t, xtx)
        ztz = np.einsum("gik,kl->gil", ztx, t)
        zty = np.einsum("ji,gj->gi", t, xty)
    else:
        ztx = xtx[:, :1, :]
        ztz = xtx[:, :1, :1]
        zty = xty[:, :1]
    return xtx, xty, gs.syy, ztz, ztx, zty


def _relative_cov(theta: np.ndarray, q: int) -> np.ndarray:
    if q == 1:
        return np.array([[theta[0] ** 2]])
    lmat = np.array([[theta[0], 0.0], [theta[1], theta[2]]])
    return lmat @ lmat.T


@dataclass
class MixedFit:
    method: str
    beta: np.ndarray
    cov_beta: np.ndarray
    sigma2: float
    d: np.ndarray  # random-effect covariance (absolute scale)
    criterion: float  # -2 log-likelihood (REML criterion for REML fits)
    log_likelihood: float
    converged: bool
    n: int
    p: int
    theta: np.ndarray
    x_shift: float
    y_shift: float
    slope_center: float | None

    @property
    def k(self) -> int:
        q = self.d.shape[0]
        return self.p + 1 + q * (q + 1) // 2

    def raw_beta(self) -> np.ndarray:
        """Coefficients on the original (uncentred) x and y."""
        b = self.beta.copy()
        if self.p == 2:
            return np.array([b[0] + self.y_shift - b[1] * self.x_shift, b[1]])
        return np.array([b[0] + self.y_shift])

    def raw_cov(self) -> np.ndarray:
        if self.p == 2:
            t = np.array([[1.0, -self.x_shift], [0.0, 1.0]])
            return t @ self.cov_beta @ t.T
        return self.cov_beta


def _profile(theta: np.ndarray, blocks, n: int, p: int, q: int, reml: bool):
    xtx, xty, yty, ztz, ztx, zty = blocks
    d = _relative_cov(theta, q)
    # M_g = (I + Z'Z D)^-1 ; V^-1 contributions: X'X - X'Z D M Z'X  (relative to sigma^2)
    eye = np.eye(q)
    a = eye + ztz @ d  # g x q x q
    m = np.linalg.solve(a, np.broadcast_to(eye, a.shape))
    dm = d @ m
    logdet = np.log(np.linalg.det(a)).sum()
    xvx = (xtx - np.einsum("gqi,gqr,grj->gij", ztx, dm, ztx)).sum(0)
    xvy = (xty - np.einsum("gqi,gqr,gr->gi", ztx, dm, zty)).sum(0)
    yvy = (yty - np.einsum("gq,gqr,gr->g", zty, dm, zty)).sum()
    beta = np.linalg.solve(xvx, xvy)
    r2 = max(float(yvy - beta @ xvy), 1e-300)
    if reml:
        sigma2 = r2 / (n - p)
        crit = logdet + np.log(np.linalg.det(xvx)) + (n - p) * (1.0 + math.log(2 * math.pi * sigma2))
    else:
        sigma2 = r2 / n
        crit = logdet + n * (1.0 + math.log(2 * math.pi * sigma2))
    return crit, beta, sigma2, xvx, d


def fit_mixed(gs: GroupStats, with_x: bool = True, slope: bool = False, reml: bool = True,
              slope_center: float | None = None) -> MixedFit:
    """Random intercept (and optionally a correlated random slope) by REML or ML."""
    q = 2 if slope else 1
    p = 2 if with_x else 1
    center = slope_center if slope_center is not None else gs.x_shift
    blocks = _blocks(gs, with_x, slope, center)
    n = gs.total
    start = np.array([0.5]) if q == 1 else np.array([0.5, 0.0, 0.1])
    theta, _, converged = maximize(lambda t: -_profile(t, blocks, n, p, q, reml)[0], start)
    crit, beta, sigma2, xvx, d = _profile(theta, blocks, n, p, q, reml)
    return MixedFit("REML" if reml else "ML", beta, sigma2 * np.linalg.inv(xvx), sigma2, sigma2 * d, crit,
                    -crit / 2.0, converged, n, p, theta, gs.x_shift, gs.y_shift, center if slope else None)


def reml_deviance(phi: np.ndarray, gs: GroupStats, with_x: bool = True) -> float:
    """REML deviance of the random-intercept model at (var_group, var_resid), not profiled."""
    var_g, var_e = phi
    if var_g < 0 or var_e <= 0:
        return float("inf")
    blocks = _blocks(gs, with_x, False, gs.x_shift)
    xtx, xty, yty, ztz, ztx, zty = blocks
    p = xtx.shape[1]
    lam = var_g / var_e
    nn = gs.n
    shrink = lam / (1.0 + lam * nn)
    xvx = (xtx - shrink[:, None, None] * np.einsum("gqi,gqj->gij", ztx, ztx)).sum(0) / var_e
    xvy = (xty - shrink[:, None] * np.einsum("gqi,gq->gi", ztx, zty)).sum(0) / var_e
    yvy = (yty - shrink * zty[:, 0] ** 2).sum() / var_e
    beta = np.linalg.solve(xvx, xvy)
    logdet = (nn * math.log(var_e) + np.log1p(lam * nn)).sum()
    n = gs.total
    return float(logdet + np.log(np.linalg.det(xvx)) + yvy - beta @ xvy + (n - p) * math.log(2 * math.pi))


def _xvx(phi: np.ndarray, gs: GroupStats) -> np.ndarray:
    """X' V^-1 X of the random-intercept model at (var_group, var_resid)."""
    var_g, var_e = phi
    xtx, _, _, _, ztx, _ = _blocks(gs, True, False, gs.x_shift)
    shrink = (var_g / var_e) / (1.0 + (var_g / var_e) * gs.n)
    return (xtx - shrink[:, None, None] * np.einsum("gqi,gqj->gij", ztx, ztx)).sum(0) / var_e


def satterthwaite_df(fit: MixedFit, gs: GroupStats) -> list[float]:
    """Satterthwaite degrees of freedom of each raw fixed coefficient of a random-intercept REML fit.

    df_j = 2 var_j^2 / (g_j' A g_j): var_j is the coefficient's variance as a
    function of the variance parameters, g_j its gradient and A = 2 H^-1 their
    asymptotic covariance from the Hessian H of the REML deviance.
    """
    phi = np.array([fit.d[0, 0], fit.sigma2])
    t = np.array([[1.0, -fit.x_shift], [0.0, 1.0]])

    def raw_var(ph):
        return np.diag(t @ np.linalg.inv(_xvx(ph, gs)) @ t.T)

    h = 1e-4 * np.maximum(np.abs(phi), 1e-8)
    hess = np.zeros((2, 2))
    for i in range(2):
        for j in range(2):
            ei, ej = np.eye(2)[i] * h[i], np.eye(2)[j] * h[j]
            hess[i, j] = (reml_deviance(phi + ei + ej, gs) - reml_deviance(phi + ei - ej, gs)
                          - reml_deviance(phi - ei + ej, gs) + reml_deviance(phi - ei - ej, gs)) / (4 * h[i] * h[j])
    acov = 2.0 * np.linalg.inv(hess)
    v0 = raw_var(phi)
    grads = np.zeros((2, 2))
    for i in range(2):
        e = np.eye(2)[i] * h[i]
        grads[:, i] = (raw_var(phi + e) - raw_var(phi - e)) / (2 * h[i])
    return [float(2.0 * v0[j] ** 2 / (grads[j] @ acov @ grads[j])) for j in range(2)]


# ----------------------------------------------------------------- any number of covariates

@dataclass
class InterceptFit:
    """A random-intercept model; coefficients are those of the given columns."""

    beta: np.ndarray
    cov_beta: np.ndarray
    var_group: float
    var_resid: float
    log_likelihood: float
    df: np.ndarray  # Satterthwaite
    converged: bool

    @property
    def aic(self) -> float:
        return 2.0 * (len(self.beta) + 2) - 2.0 * self.log_likelihood


def cross_products(df: DataFrame, group: str, columns: dict[str, Column]) -> np.ndarray:
    """Per group the sums of products of every two columns, one matrix for each group."""
    names = list(columns)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    rows = df.groupBy(group).agg(*[F.sum(columns[names[i]].cast("double") * columns[names[j]].cast("double")).alias(f"_{i}_{j}")
                                   for i, j in pairs]).drop(group).toPandas().to_numpy(float)
    out = np.zeros((len(rows), len(names), len(names)))
    for k, (i, j) in enumerate(pairs):
        out[:, i, j] = out[:, j, i] = rows[:, k]
    return out


def fit_intercept(blocks: np.ndarray, columns: list[int], reml: bool) -> InterceptFit:
    """Fit the last column of ``blocks`` on ``columns`` with a normal intercept per group.

    ``blocks`` are ``cross_products`` whose first column is constant 1.
    """
    n, p = blocks[:, 0, 0], len(columns)
    total, ones = int(n.sum()), blocks[:, 0, :]

    def solve(ratio: float) -> tuple:
        """Coefficients, their information, and the residual sum of squares, all for unit residual variance."""
        whole = blocks.sum(0) - (ones * (ratio / (1 + ratio * n))[:, None]).T @ ones
        xx, xy = whole[np.ix_(columns, columns)], whole[columns, -1]
        beta = np.linalg.solve(xx, xy)
        return beta, xx, max(float(whole[-1, -1] - beta @ xy), 1e-300)

    def deviance(var_group: float, var_resid: float) -> float:
        _, xx, rss = solve(var_group / var_resid)
        out = total * math.log(2 * math.pi * var_resid) + np.log1p(var_group / var_resid * n).sum() + rss / var_resid
        return float(out + np.linalg.slogdet(xx / var_resid)[1] - p * math.log(2 * math.pi)) if reml else float(out)

    def profiled(log_ratio: float) -> float:
        ratio = math.exp(log_ratio)
        return deviance(ratio * (s := solve(ratio)[2] / (total - p * reml)), s)

    grid = np.linspace(-16, 8, 97)
    k = int(np.argmin([profiled(g) for g in grid]))
    low, high = grid[max(0, k - 1)], grid[min(96, k + 1)]
    for _ in range(80):  # the golden section of the interval around the least value
        a, b = high - 0.6180339887498949 * (high - low), low + 0.6180339887498949 * (high - low)
        low, high = (low, b) if profiled(a) < profiled(b) else (a, high)
    ratio = math.exp((low + high) / 2)
    beta, xx, rss = solve(ratio)
    var_resid = rss / (total - p * reml)
    at = np.array([ratio * var_resid, var_resid])

    variance = lambda v: np.diag(np.linalg.inv(solve(v[0] / v[1])[1])) * v[1]
    h = np.diag(at * 1e-3)
    gradient = np.stack([(variance(at + e) - variance(at - e)) / (2 * e.sum()) for e in h])
    bend = np.array([[(deviance(*(at + d + e)) - deviance(*(at + d - e)) - deviance(*(at - d + e)) + deviance(*(at - d - e)))
                      / (4 * d.sum() * e.sum()) for e in h] for d in h])
    spread = 2 * np.einsum("ij,ik,kj->j", gradient, np.linalg.pinv(bend), gradient)
    df = np.where(spread > 0, 2 * variance(at) ** 2 / np.where(spread > 0, spread, 1), total - p)
    return InterceptFit(beta, np.linalg.inv(xx) * var_resid, at[0], at[1], -deviance(*at) / 2, df, 0 < k < 96)
