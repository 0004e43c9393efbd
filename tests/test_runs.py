"""Runs that must not disturb each other, and draws and tails at their numerical ends."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quadrat.functions.columns import poisson_cdf
from quadrat.operators.resample import draw_counts
from quadrat.operators.upsert import merge_keyed


def poisson_upper_tail(y: int, mu: float) -> float:
    """P(Y > y), summed from its small end."""
    terms = [math.exp(k * math.log(mu) - mu - math.lgamma(k + 1)) for k in range(y + 1, y + 400 + int(2 * mu))]
    return math.fsum(reversed(terms))


def test_merge_into_a_uri_keeps_all_rows(spark, tmp_path):
    rows = spark.range(600).withColumn("value", F.col("id") * 2)
    target = f"file://{tmp_path}/table"
    merge_keyed(spark, target, rows.where("id < 300"), ["id"])
    assert merge_keyed(spark, target, rows.where("id >= 300"), ["id"]).count() == 600


def test_draws_from_more_than_a_billion_rows():
    counts = np.array([1_500_000_000, 499_999_000, 1_000])
    drawn = draw_counts(np.random.default_rng(1), counts, 800_000_000, 200)
    assert (drawn.sum(1) == 800_000_000).all() and (drawn >= 0).all() and (drawn <= counts).all()
    share = 800_000_000 / counts.sum()
    spread = np.sqrt(counts * share * (1 - share) * (1 - counts / counts.sum()))
    assert (np.abs(drawn.mean(0) - counts * share) < 5 * spread / np.sqrt(200)).all()
    assert (np.abs(drawn.std(0) / spread - 1) < 0.25).all()


def test_poisson_cdf_reaches_one_only_with_its_upper_tail(spark):
    rows = [(float(mu), y) for mu in (0.5, 7.0, 30.0, 400.0) for y in range(0, int(mu * 3 + 40), 3)]
    found = spark.createDataFrame(rows, "mu double, y long").select("mu", "y", poisson_cdf(F.col("y"), F.col("mu")).alias("p"))
    for r in found.collect():
        tail = poisson_upper_tail(r["y"], r["mu"])
        assert abs(1 - r["p"] - tail) < 1e-10 and (r["p"] == 1.0) == (1 - tail == 1.0), r
