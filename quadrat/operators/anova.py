"""Factorial linear models from cell sufficient statistics.

When every predictor is a factor, X'X, X'y and y'y of any model built from
those factors are sums over the cells of the factor grid.  One ``groupBy`` of
the cells gives n, sum y and sum y^2 per cell; the fits, sequential (type I)
and drop-term (type III) sums of squares and cell means then run on the
driver over a table whose size is the number of cells, not rows.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.functions import distributions as D


def cell_stats(df: DataFrame, factors: list[str], y) -> list[dict]:
    yv = (F.col(y) if isinstance(y, str) else y).cast("double")
    g = df.groupBy(*factors).agg(F.count(yv).alias("n"), F.sum(yv).alias("sy"), F.sum(yv * yv).alias("syy"))
    return [r.asDict() for r in g.where(F.col("n") > 0).collect()]


def _coding(levels: list, contrasts: str) -> dict:
    """Map each level to its row of contrast codes (k-1 columns)."""
    k = len(levels)
    rows = {}
    for i, lev in enumerate(levels):
        if contrasts == "sum":
            rows[lev] = [(-1.0 if i == k - 1 else (1.0 if j == i else 0.0)) for j in range(k - 1)]
        else:
            rows[lev] = [1.0 if j == i - 1 else 0.0 for j in range(k - 1)]
    return rows


def design_blocks(cells: list[dict], factors: list[str], terms: list[tuple], contrasts: str = "treatment"):
    """Design rows of each cell, as a dict term -> matrix (cells x columns)."""
    levels = {f: sorted({c[f] for c in cells}) for f in factors}
    codes = {f: _coding(levels[f], contrasts) for f in factors}
    blocks = {("(Intercept)",): np.ones((len(cells), 1))}
    for term in terms:
        cols = []
        for c in cells:
            parts = [codes[f][c[f]] for f in term]
            cols.append([math.prod(p) for p in itertools.product(*parts)])
        blocks[term] = np.array(cols)
    return blocks, levels


class CellModel:
    """Weighted cell-level normal equations of a factorial model."""

    def __init__(self, cells, factors, terms, contrasts="treatment"):
        self.cells = cells
        self.terms = [("(Intercept)",)] + [tuple(t) for t in terms]
        self.blocks, self.levels = design_blocks(cells, factors, terms, contrasts)
        self.n = np.array([c["n"] for c in cells], dtype=float)
        self.sy = np.array([c["sy"] for c in cells], dtype=float)
        self.yy = float(sum(c["syy"] for c in cells))
        self.total_n = int(self.n.sum())

    def rss(self, terms) -> tuple[float, int]:
        """Residual sum of squares and rank of the model with the given terms."""
        if not terms:
            return self.yy, 0
        x = np.hstack([self.blocks[t] for t in terms])
        xtx = x.T @ (x * self.n[:, None])
        xty = x.T @ self.sy
        sol, _, rank, _ = np.linalg.lstsq(xtx, xty, rcond=None)
        rank = int(np.linalg.matrix_rank(xtx, tol=1e-9 * max(1.0, np.abs(xtx).max())))
        return float(self.yy - sol @ xty), rank

    def sequential(self) -> list[dict]:
        rows = []
        prev_rss, prev_rank = self.rss(self.terms[:1])
        for i in range(1, len(self.terms)):
            rss, rank = self.rss(self.terms[: i + 1])
            rows.append(dict(term=":".join(self.terms[i]), df=rank - prev_rank, sum_sq=max(prev_rss - rss, 0.0)))
            prev_rss, prev_rank = rss, rank
        return self._finish(rows, prev_rss, prev_rank)

    def type3(self) -> list[dict]:
        full_rss, full_rank = self.rss(self.terms)
        rows = []
        for t in self.terms:
            rss, rank = self.rss([u for u in self.terms if u != t])
            rows.append(dict(term=":".join(t), df=full_rank - rank, sum_sq=max(rss - full_rss, 0.0)))
        return self._finish(rows, full_rss, full_rank)

    def _finish(self, rows, rss, rank):
        df_res = self.total_n - rank
        mse = rss / df_res if df_res > 0 else float("nan")
        for r in rows:
            r["mean_sq"] = r["sum_sq"] / r["df"] if r["df"] > 0 else None
            f = r["mean_sq"] / mse if r["mean_sq"] is not None and mse > 0 else None
            r["f_value"] = f
            r["p_value"] = D.f_sf(f, r["df"], df_res) if f is not None else None
        rows.append(dict(term="Residuals", df=df_res, sum_sq=rss, mean_sq=mse, f_value=None, p_value=None))
        return rows

    def residual_mse(self) -> tuple[float, int]:
        rss, rank = self.rss(self.terms)
        df_res = self.total_n - rank
        return (rss / df_res if df_res > 0 else float("nan")), df_res
