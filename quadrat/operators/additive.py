"""Additive models: factors and penalised splines, each smooth with its own penalty.

A smooth is a cubic B-spline with a second-order difference penalty, centred over the
rows.  Every fitting step is one pass, in which the executors sum the cross-products of
the model's columns; the constraints, the penalties and their choice need only those.
Penalties minimise the generalised cross-validation score (Gaussian response) or the
unbiased risk estimate (binomial response) of the current step.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions import distributions as D
from quadrat.operators.splines import difference_penalty
from quadrat.operators.sums import summed

PENALTIES = 10.0 ** np.arange(-4, 8.25, 0.25)


def basis(x: np.ndarray, low: float, high: float, k: int) -> np.ndarray:
    """Values of ``k`` cubic B-splines on even knots over [low, high], one row per value."""
    at = np.clip((x - low) / (high - low) * (k - 3), 0, k - 3)
    cell = np.minimum(at.astype(int), k - 4)
    u = at - cell
    out = np.zeros((len(x), k))
    for j, piece in enumerate(((1 - u) ** 3, 3 * u ** 3 - 6 * u ** 2 + 4, -3 * u ** 3 + 3 * u ** 2 + 3 * u + 1, u ** 3)):
        out[np.arange(len(x)), cell + j] = piece / 6
    return out


@dataclass
class AdditiveFit:
    family: str
    n: int
    levels: dict[str, list]
    ranges: dict[str, tuple[float, float]]
    k: int
    coef: np.ndarray  # of the raw columns
    edf: float  # of the whole model
    smooth_edf: dict[str, float]
    smooth_p: dict[str, float | None]
    deviance: float
    null_deviance: float
    scale: float
    penalties: dict[str, float]
    converged: bool
    extra: dict = field(default_factory=dict)

    @property
    def deviance_explained(self) -> float | None:
        return 1 - self.deviance / self.null_deviance if self.null_deviance > 0 else None

    @property
    def aic(self) -> float:
        if self.family == "binomial":
            return self.deviance + 2 * self.edf
        return self.n * (np.log(2 * np.pi * self.deviance / self.n) + 1) + 2 * (self.edf + 1)

    def columns(self, f: pd.DataFrame) -> np.ndarray:
        """Intercept, level indicators (but the first level's) and spline values of some rows."""
        parts = [np.ones((len(f), 1))]
        parts += [(f[c].to_numpy()[:, None] == np.array(own[1:], object)[None, :]).astype(float)
                  for c, own in self.levels.items()]
        return np.hstack(parts + [basis(f[c].to_numpy(float), *own, self.k) for c, own in self.ranges.items()])

    def fitted(self, f: pd.DataFrame) -> np.ndarray:
        eta = self.columns(f) @ self.coef
        return 1 / (1 + np.exp(-eta)) if self.family == "binomial" else eta


def fit_additive(rows: DataFrame, y: str, smooths: list[str], factors: list[str] | None = None,
                 family: str = "gaussian", k: int = 10, max_steps: int = 40) -> AdditiveFit:
    """Fit ``y`` on smooth functions of ``smooths`` and on ``factors``; all columns must be complete."""
    factors = factors or []
    mean = F.avg(F.col(y).cast("double"))
    stats = rows.agg(F.count(F.lit(1)), mean, F.var_pop(F.col(y).cast("double")),
                     *[g(c) for c in smooths for g in (F.min, F.max)]).first()
    n, centre = stats[0], stats[1]
    ranges = {c: (stats[3 + 2 * i], max(stats[4 + 2 * i], stats[3 + 2 * i] + 1e-9)) for i, c in enumerate(smooths)}
    levels = {c: sorted(r[0] for r in rows.select(c).distinct().collect()) for c in factors}
    binomial = family == "binomial"
    null = n * stats[2]
    if binomial:
        null = -2 * n * sum(p * np.log(p) for p in (centre, 1 - centre) if p > 0)
    fit = AdditiveFit(family, n, levels, ranges, k, np.zeros(0), 0.0, {}, {}, 0.0, null, 1.0, {}, False)
    first = 1 + sum(len(own) - 1 for own in levels.values())
    fit.coef = np.zeros(first + k * len(smooths))
    fit.coef[0] = np.log(min(max(centre, 1e-6), 1 - 1e-6) / (1 - min(max(centre, 1e-6), 1 - 1e-6))) if binomial else 0.0

    def products(f: pd.DataFrame) -> np.ndarray:
        x, own, eta = fit.columns(f), f[y].to_numpy(float), None
        w, z, deviance = np.ones(len(f)), own, 0.0
        if binomial:
            eta = x @ fit.coef
            p = np.clip(1 / (1 + np.exp(-eta)), 1e-10, 1 - 1e-10)
            w, deviance = p * (1 - p), -2 * np.log(np.where(own > 0, p, 1 - p)).sum()
            z = eta + (own - p) / w
        full = np.column_stack([x, z])
        return np.append((full * w[:, None]).T @ full, [deviance, *x.sum(0)])

    data, old = rows.select(y, *smooths, *factors).persist(), np.inf
    for _ in range(max_steps):
        sums, p = summed(data, products), len(fit.coef)
        cross, deviance, totals = sums[:(p + 1) ** 2].reshape(p + 1, p + 1), sums[(p + 1) ** 2], sums[(p + 1) ** 2 + 1:]
        if binomial and abs(old - deviance) < 1e-8 * (abs(deviance) + 0.1):
            fit.converged = True
            break
        old = deviance
        _solve(fit, cross, totals, first, smooths)
        if not binomial:
            deviance, fit.converged = fit.extra["rss"], True
            break
    data.unpersist()
    fit.deviance = float(deviance)
    _tests(fit, smooths)
    return fit


def _solve(fit: AdditiveFit, cross: np.ndarray, totals: np.ndarray, first: int, smooths: list[str]) -> None:
    """Choose the penalties for the current step, one smooth after the other until none changes, and solve."""
    k, n, p = fit.k, fit.n, len(totals)
    free, owners = [np.eye(p)[:, :first]], [slice(0, first)]
    for i in range(len(smooths)):  # the smooth sums to zero over the rows
        own = slice(first + i * k, first + (i + 1) * k)
        null = np.linalg.svd(totals[own][None, :])[2][1:].T
        free.append(np.eye(p)[:, own] @ null)
        owners.append(slice(owners[-1].stop, owners[-1].stop + k - 1))
    t = np.hstack(free)
    xx, xz, zz = t.T @ cross[:p, :p] @ t, t.T @ cross[:p, p], cross[p, p]
    ridge = 1e-9 * np.trace(xx) / len(xx) * np.eye(len(xx))
    bending = []
    for i, (part, own) in enumerate(zip(free[1:], owners[1:])):
        whole, raw = np.zeros_like(xx), part[first + i * k:first + (i + 1) * k]
        whole[own, own] = raw.T @ difference_penalty(k) @ raw
        bending.append(whole)

    def score(chosen: list[float]) -> tuple:
        inverse = np.linalg.inv(xx + sum((c * b for c, b in zip(chosen, bending)), ridge))
        b = inverse @ xz
        own = np.diag(inverse @ xx)
        rss = max(float(zz - 2 * b @ xz + b @ xx @ b), 1e-300)
        edf = own.sum()
        risk = rss / n + 2 * edf / n - 1 if fit.family == "binomial" else n * rss / max(n - edf, 1e-9) ** 2
        return risk, b, own, rss, inverse

    chosen = [1.0] * len(smooths)
    for _ in range(10):
        before = list(chosen)
        for i in range(len(smooths)):
            chosen[i] = min(PENALTIES, key=lambda c: score([*chosen[:i], c, *chosen[i + 1:]])[0])
        if before == chosen or len(smooths) == 1:
            break
    _, b, own, rss, inverse = score(chosen)
    fit.coef, fit.edf = t @ b, float(own.sum())
    fit.scale = 1.0 if fit.family == "binomial" else rss / max(n - fit.edf, 1e-9)
    fit.smooth_edf = {c: float(own[s].sum()) for c, s in zip(smooths, owners[1:])}
    fit.penalties = dict(zip(smooths, map(float, chosen)))
    fit.extra = {"rss": rss, "b": b, "inverse": inverse, "xx": xx, "owners": owners[1:]}


def _tests(fit: AdditiveFit, smooths: list[str]) -> None:
    """Test every smooth for being flat: its fitted values against their covariance, in as many directions as it has df."""
    for c, own in zip(smooths, fit.extra["owners"]):
        b, cov = fit.extra["b"][own], fit.extra["inverse"][own, own] * fit.scale
        values, vectors = np.linalg.eigh(fit.extra["xx"][own, own])
        root = vectors * np.sqrt(np.maximum(values, 0)) @ vectors.T
        spread, directions = np.linalg.eigh(root @ cov @ root)
        rank = max(1, min(len(b), round(fit.smooth_edf[c])))
        size = float((((directions[:, -rank:].T @ root @ b) ** 2) / np.maximum(spread[-rank:], 1e-300)).sum())
        fit.smooth_p[c] = (D.chi2_sf(size, rank) if fit.family == "binomial"
                           else D.f_sf(size / rank, rank, max(fit.n - fit.edf, 1.0)))


def pattern_p_value(fit: AdditiveFit, rows: DataFrame, y: str, smooth: str, most_bins: int = 60) -> float | None:
    """Test for a pattern that the model leaves in its residuals along ``smooth``.

    The residuals are summed in even bins.  Without a pattern, the squared standardised sums
    follow a chi-square distribution with as many degrees of freedom as there are bins, less those
    of the smooth and the mean.  Small when the smooth is too stiff.
    """
    bins = int(min(most_bins, max(fit.k + 5, fit.n // 20)))
    low, high = fit.ranges[smooth]

    def part(f: pd.DataFrame) -> np.ndarray:
        at = np.minimum(((f[smooth].to_numpy(float) - low) / (high - low) * bins).astype(int), bins - 1)
        mu = fit.fitted(f)
        spread = mu * (1 - mu) if fit.family == "binomial" else np.full(len(f), fit.scale)
        return np.concatenate([np.bincount(at, f[y].to_numpy(float) - mu, bins), np.bincount(at, spread, bins)])

    left, spread = summed(rows.select(y, smooth, *[c for c in [*fit.ranges, *fit.levels] if c != smooth]), part).reshape(2, bins)
    used = spread > 1e-12
    df = used.sum() - fit.smooth_edf[smooth] - 1
    return D.chi2_sf(float((left[used] ** 2 / spread[used]).sum()), df) if df > 0 else None
