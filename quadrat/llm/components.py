"""Connected components of a link table, for grouping near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrat.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every id in ``links`` (two long columns ``a`` and ``b``).

    Returns ``id`` and ``component``, the smallest id reachable.  Ids without links
    to others don't appear.  Alternates large-star and small-star steps: each id
    hands its greater neighbours, then its smaller ones, to its least neighbour,
    until every component is a star.  Least neighbours are partial aggregates in a
    written table, so the join with the links can split a centre of any size.
    """
    checkpoint_root(links.sparkSession)

    def attach(pairs: DataFrame) -> DataFrame:
        """Replace each ``b`` by the least neighbour of ``a``, or ``a`` where that is less."""
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        return pairs.join(least, "a").withColumn("least", F.least("a", "least"))

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    stars, before = tidy(links).checkpoint(), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        large = tidy(attach(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = attach(large.checkpoint())
        stars = tidy(small.select("b", "least").union(small.select("a", "least")).toDF("a", "b")).checkpoint()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
