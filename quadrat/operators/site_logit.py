"""Logistic models with a random intercept per group, from one summary of every group.

Given the slopes, a group's log-likelihood is a smooth function of its intercept.  One pass
over the rows sums it, with its derivatives in the slopes, at fixed
intercepts; the sums are kept as Chebyshev polynomials.  Any intercept distribution can then
be integrated out, and slopes near the expansion point be tried, without the rows.  A search
that moves far from that point takes another pass around the new one.

The summaries, some kilobytes for each group, stay on the executors.  Every task tries all
parameters on its own groups, and only the log-likelihoods reach the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import factorial

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEGREE = 64
REACH = 10.0  # intercepts this far from the middle one are covered
QUADRATURE = np.polynomial.hermite.hermgauss(15)
AT_ONCE = 20_000  # pairs of a trial and a group that are worked on together


def _powers(slopes: int, order: int) -> list[tuple[int, ...]]:
    """The terms of a Taylor polynomial in the slopes, each as the slopes it multiplies."""
    return [c for k in range(order + 1) for c in combinations_with_replacement(range(slopes), k)]


@dataclass
class Summaries:
    """Summaries of some groups, in NumPy.  Trials are rows of ``theta``: mean intercept, slopes, log sd of the intercepts."""

    terms: np.ndarray  # [Taylor term in the slopes, Chebyshev coefficient in the intercept, group]
    order: int
    slopes: np.ndarray
    middle: float

    def near(self, slopes: np.ndarray) -> np.ndarray:
        """Coefficients of the groups' log-likelihoods at other slopes: [coefficient, group, trial]."""
        d = slopes - self.slopes
        weights = [np.prod(d[:, list(c)], axis=1) / np.prod([factorial(c.count(j)) for j in set(c)])
                   for c in _powers(d.shape[1], self.order)]
        return np.tensordot(self.terms, np.array(weights, float), ([0], [0]))

    def modes(self, poly: np.ndarray, mean: np.ndarray, sd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every group's most likely intercept under a normal distribution, and the curvature there."""
        slope, bend = (chebyshev.chebder(poly, k, scl=1 / REACH) for k in (1, 2))
        at = np.zeros(poly.shape[1:]) + mean
        for _ in range(30):
            x = self.scaled(at)
            curvature = 1 / sd ** 2 - np.minimum(chebyshev.chebval(x, bend, tensor=False), 0)
            step = (chebyshev.chebval(x, slope, tensor=False) - (at - mean) / sd ** 2) / curvature
            at = at + np.clip(step, -2, 2)
            if np.abs(step).max(initial=0) < 1e-9:
                break
        return at, curvature

    def scaled(self, intercept: np.ndarray) -> np.ndarray:
        return np.clip((intercept - self.middle) / REACH, -1, 1)

    def log_likelihood(self, theta: np.ndarray, laplace: bool) -> np.ndarray:
        """Of every trial, the intercepts integrated out."""
        mean, sd, poly = theta[:, 0], np.exp(theta[:, -1]), self.near(theta[:, 1:-1])
        mode, curvature = self.modes(poly, mean, sd)
        if laplace:
            value = chebyshev.chebval(self.scaled(mode), poly, tensor=False) - ((mode - mean) / sd) ** 2 / 2
            return (value - np.log(sd) - np.log(curvature) / 2).sum(0)
        nodes, weights = (v[:, None, None] for v in QUADRATURE)
        width = np.sqrt(2 / curvature)
        a = mode + width * nodes
        values = chebyshev.chebval(self.scaled(a), poly[:, None], tensor=False) - ((a - mean) / sd) ** 2 / 2
        values += nodes ** 2 + np.log(weights)
        top = values.max(0)
        total = np.log(np.exp(values - top).sum(0)) + top + np.log(width)
        return (total - np.log(sd) - np.log(2 * np.pi) / 2).sum(0)

    def information(self, theta: np.ndarray) -> np.ndarray:
        """Information on intercept and slopes at the expansion point, the groups' intercepts at their modes."""
        mode, curvature = self.modes(self.terms[0], theta[0], np.exp(theta[-1]))
        p, x = len(self.slopes), self.scaled(mode)
        at = lambda k, times: chebyshev.chebval(x, chebyshev.chebder(self.terms[k], times, scl=1 / REACH), tensor=False)
        cross = -np.vstack([at(0, 2), *[at(1 + j, 1) for j in range(p)]])  # with the group's intercept
        whole = np.zeros((p + 1, p + 1))
        whole[0] = whole[:, 0] = cross.sum(1)
        for k, c in enumerate(_powers(p, 2)):
            if len(c) == 2:
                whole[1 + c[0], 1 + c[1]] = whole[1 + c[1], 1 + c[0]] = -at(k, 0).sum()
        return whole - (cross / curvature) @ cross.T


@dataclass
class GroupSummaries:
    """The summaries of all groups, a cached table with one row for each: key and terms."""

    table: DataFrame
    order: int
    slopes: np.ndarray
    middle: float

    def map(self, value: Callable[[np.ndarray, Summaries], pd.DataFrame], schema: str) -> pd.DataFrame:
        """What ``value`` returns for the keys and summaries of every batch of groups."""
        order, slopes, middle = self.order, self.slopes, self.middle

        def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                if len(f):
                    terms = np.frombuffer(b"".join(f["terms"])).reshape(len(f), -1, DEGREE)
                    own = Summaries(np.ascontiguousarray(terms.transpose(1, 2, 0)), order, slopes, middle)
                    yield value(f["key"].to_numpy(), own)

        return self.table.mapInPandas(found, schema).toPandas()

    def information(self, theta: np.ndarray) -> np.ndarray:
        """Information on intercept and slopes at the expansion point."""
        side = len(self.slopes) + 1
        found = self.map(lambda _, own: pd.DataFrame({"place": np.arange(side ** 2), "value": own.information(theta).ravel()}),
                         "place int, value double")
        return found.groupby("place")["value"].sum().to_numpy().reshape(side, side)

    def effects(self, theta: np.ndarray) -> dict[int, float]:
        """Every group's most likely intercept, less the mean one."""
        def value(keys: np.ndarray, own: Summaries) -> pd.DataFrame:
            mode, _ = own.modes(own.near(theta[None, 1:-1]), theta[0], np.exp(theta[-1]))
            return pd.DataFrame({"key": keys, "value": mode[:, 0] - theta[0]})

        found = self.map(value, "key long, value double")
        return dict(zip(found["key"].tolist(), found["value"].tolist()))


def gathered(rows: DataFrame, y: str, xs: list[str], group: str) -> DataFrame:
    """The model's columns, cached with the rows of a group side by side; a large group spans several partitions."""
    parts = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return (rows.select(group, y, *xs).repartitionByRange(parts, group, F.xxhash64(y, *xs))
            .sortWithinPartitions(group).persist(StorageLevel.MEMORY_AND_DISK))


def summarize_groups(rows: DataFrame, y: str, xs: list[str], group: str, slopes: np.ndarray, middle: float,
                     order: int = 2) -> GroupSummaries:
    """Summaries of all groups around the given slopes; ``group`` is an integer column.

    ``order`` (up to 4) is that of the Taylor polynomial in the slopes.  Rows from ``gathered``
    spare the shuffle of many partial sums.
    """
    nodes = chebyshev.chebpts1(DEGREE)
    fit = np.linalg.inv(chebyshev.chebvander(nodes, DEGREE - 1))

    def part(f: pd.DataFrame) -> np.ndarray:
        x, own = f[xs].to_numpy(float), f[y].to_numpy(float)[:, None]
        eta = (x @ slopes)[:, None] + middle + REACH * nodes
        share = 1 / (1 + np.exp(-eta))
        v = share * (1 - share)
        derivatives = [own * eta - np.logaddexp(0, eta), own - share, -v, -v * (1 - 2 * share), -v * (1 - 6 * v)]
        return np.vstack([np.prod(x[:, list(c)], axis=1) @ derivatives[len(c)] for c in _powers(len(xs), order)])

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            sums = {int(key): part(own) @ fit.T for key, own in f.groupby(group)}
            yield pd.DataFrame({"key": list(sums), "terms": [v.tobytes() for v in sums.values()]})

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for f in frames:
            for key, terms in zip(f["key"], f["terms"]):
                totals[key] = totals.get(key, 0) + np.frombuffer(terms)
        yield pd.DataFrame({"key": list(totals), "terms": [v.tobytes() for v in totals.values()]})

    schema = "key long, terms binary"
    table = (rows.select(group, y, *xs).mapInPandas(partial, schema)
             .repartition(rows.sparkSession.sparkContext.defaultParallelism, "key").mapInPandas(whole, schema))
    return GroupSummaries(table.persist(StorageLevel.MEMORY_AND_DISK), order, slopes, middle)


def log_likelihoods(spark: SparkSession, groups: GroupSummaries, thetas: np.ndarray, laplace: bool = False) -> np.ndarray:
    """The log-likelihood at every row of ``thetas``, summed over the groups by the tasks that hold them."""
    shared = spark.sparkContext.broadcast(thetas)

    def value(keys: np.ndarray, own: Summaries) -> pd.DataFrame:
        step = max(1, AT_ONCE // len(keys))
        found = [own.log_likelihood(shared.value[at:at + step], laplace) for at in range(0, len(shared.value), step)]
        return pd.DataFrame({"id": np.arange(len(shared.value)), "value": np.concatenate(found)})

    found = groups.map(value, "id int, value double")
    shared.unpersist()
    return found.groupby("id")["value"].sum(min_count=1).to_numpy()


def climb(value: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 30,
          tol: float = 1e-7) -> tuple[np.ndarray, float, np.ndarray, bool]:
    """The maximum of ``value`` by Newton steps on differences, all points of a step tried at once.

    Returns the place, its value, the negative Hessian and whether the steps converged.
    """
    at, p, h = np.array(start, float), len(start), 1e-3
    far, grid = np.eye(p) * h, [(i, j) for i in range(p) for j in range(i)]
    for _ in range(steps):
        around = [at, *(at + far), *(at - far), *[at + s * far[i] + t * far[j] for i, j in grid for s in (1, -1) for t in (1, -1)]]
        v = value(np.array(around))
        up, down, cross = v[1:1 + p], v[1 + p:1 + 2 * p], v[1 + 2 * p:].reshape(-1, 4)
        bend = np.diag((2 * v[0] - up - down) / h ** 2)
        for (i, j), c in zip(grid, cross):
            bend[i, j] = bend[j, i] = -(c[0] - c[1] - c[2] + c[3]) / (4 * h ** 2)
        sizes, axes = np.linalg.eigh(bend)
        step = axes @ ((axes.T @ ((up - down) / (2 * h))) / np.maximum(np.abs(sizes), 1e-6))
        step *= min(1.0, 1.0 / np.abs(step).max()) if step.any() else 1.0
        shares = 0.5 ** np.arange(8)
        tried = value(at + shares[:, None] * step)
        k = int(np.argmax(tried))
        if np.abs(step).max() < tol or tried[k] <= v[0]:
            return at, float(v[0]), bend, bool(np.abs(step).max() < 1e-3)
        at = at + shares[k] * step
    return at, float(tried[k]), bend, False


def search(rows: DataFrame, y: str, xs: list[str], group: str, start: np.ndarray, laplace: bool,
           prior: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[GroupSummaries, np.ndarray, float, np.ndarray, bool]:
    """The most likely (mean intercept, slopes, log sd), with ``prior`` added to the log-likelihood.

    Alternates passes over the rows with searches around their slopes, until those stay put.
    Returns the last summaries, whose table the caller unpersists, and what ``climb`` found.
    """
    at, groups = np.array(start, float), None
    for _ in range(8):
        if groups:
            groups.table.unpersist()
        groups = summarize_groups(rows, y, xs, group, at[1:-1], at[0])
        value = lambda t: log_likelihoods(rows.sparkSession, groups, t, laplace) + (prior(t) if prior else 0)
        found = climb(value, at)
        moved, at = np.abs(found[0][1:-1] - at[1:-1]).max(initial=0), found[0]
        if moved < 1e-5:
            break
    return groups, *found
