"""The Gram aggregate: one pass that reduces a table to cross-products.

Every linear, generalised-linear and mixed fit in this package works on
weighted cross-products of centred columns, n, sum(w), sum(w x) and
sum(w x x').  They come from one ``agg`` of ``sum`` expressions, which Spark
computes as a partial aggregate in every task followed by a single tiny
merge, so the shuffle carries one row per task whatever the table size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_expr(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(f"`{c}`")


@dataclass
class Gram:
    """Weighted cross-products of ``names`` about the shift vector ``center``."""

    names: list[str]
    n: int
    sw: float
    sums: np.ndarray  # sum w (x - c)
    cross: np.ndarray  # sum w (x - c)(x - c)'
    center: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return self.center + self.sums / self.sw

    def centered(self) -> np.ndarray:
        """Cross-products about the weighted means."""
        d = self.sums / self.sw
        return self.cross - self.sw * np.outer(d, d)

    def index(self, name: str) -> int:
        return self.names.index(name)


def column_means(df: DataFrame, cols: dict[str, Column], weight: Column | None = None) -> dict[str, float]:
    """Weighted means of the given expressions in one pass."""
    w = weight if weight is not None else F.lit(1.0)
    row = df.agg(
        F.sum(w).alias("__sw"),
        *[F.sum(w * e.cast("double")).alias(f"__m{i}") for i, e in enumerate(cols.values())],
    ).first()
    sw = row["__sw"] or 0.0
    return {k: (row[f"__m{i}"] / sw if sw else 0.0) for i, k in enumerate(cols)}


def gram(
    df: DataFrame,
    cols: dict[str, Column],
    weight: Column | None = None,
    center: dict[str, float] | None = None,
) -> Gram:
    """Cross-products of the named expressions over the rows of ``df``.

    ``center`` shifts each column before squaring, which keeps the sums well
    conditioned for columns with large means (coordinates, precipitation).
    """
    names = list(cols)
    c = np.array([float((center or {}).get(k, 0.0)) for k in names])
    xs = [cols[k].cast("double") - F.lit(c[i]) for i, k in enumerate(names)]
    w = weight.cast("double") if weight is not None else F.lit(1.0)
    aggs = [F.count(F.lit(1)).alias("__n"), F.sum(w).alias("__sw")]
    aggs += [F.sum(w * x).alias(f"__s{i}") for i, x in enumerate(xs)]
    p = len(xs)
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"__c{i}_{j}"))
    row = df.agg(*aggs).first()
    sums = np.array([row[f"__s{i}"] or 0.0 for i in range(p)])
    cross = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cross[i, j] = cross[j, i] = row[f"__c{i}_{j}"] or 0.0
    return Gram(names, int(row["__n"] or 0), float(row["__sw"] or 0.0), sums, cross, c)


def grouped_gram_exprs(cols: dict[str, Column], weight: Column | None = None) -> list[Column]:
    """Aggregate expressions of n, sum w, sum w x and sum w x x' for ``groupBy``."""
    names = list(cols)
    xs = [cols[k].cast("double") for k in names]
    w = weight.cast("double") if weight is not None else F.lit(1.0)
    out = [F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw")]
    out += [F.sum(w * x).alias(f"s_{names[i]}") for i, x in enumerate(xs)]
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            out.append(F.sum(w * xs[i] * xs[j]).alias(f"c_{names[i]}__{names[j]}"))
    return out
