"""Distributed ranking: positions in a sort order without one task per group.

A window ``row_number()`` partitioned by a grouping key sorts each group in a
single task, which fails when one group holds a large share of the rows.
``positions`` instead range-partitions the rows on the full sort key, so a
hot group is spread over many tasks; each task numbers its own slice and a
small table of per-slice counts supplies the offsets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    The range bounds of ``repartitionByRange`` come from a random sample, so
    two evaluations of the same slicing can disagree.  Slice numbers and
    their counts must come from one evaluation: the checkpoint fixes it, and
    it survives the loss of executors, unlike a cache.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def positions(df: DataFrame, by: list[str], order: list[Column | str], out: str = "pos",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``by`` group in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(b) for b in by] + order_cols
    sliced = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id())
    local = Window.partitionBy("_slice", *by).orderBy(*order_cols)
    numbered = materialize(sliced.withColumn("_local", F.row_number().over(local)))
    counts = numbered.groupBy("_slice", *by).agg(F.max("_local").alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    # one offset row per (slice, group): bounded by partitions x groups
    out_df = numbered.join(F.broadcast(offsets), ["_slice", *by], "inner")
    return out_df.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_slice", "_local", "_offset")


def mid_ranks(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Add the mid-rank of ``value`` (ties share the mean of their positions).

    Ranks come from the table of distinct values and their counts: a running
    sum over that table gives each value's first and last position.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = positions(counts, [], [F.col(value)], "_p")
    # running total of counts in value order without a single-task window
    run = _running_sum(ordered, "_p", "_c", "_end")
    ranks = run.select(value, ((F.col("_end") - F.col("_c") + 1 + F.col("_end")) / 2.0).alias(out))
    return df.join(ranks, value, "left")


def _running_sum(df: DataFrame, pos: str, val: str, out: str) -> DataFrame:
    """Running sum of ``val`` in ``pos`` order, computed per range slice plus offsets."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, F.col(pos)).withColumn("_slice", F.spark_partition_id())
    w = Window.partitionBy("_slice").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    local = materialize(sliced.withColumn("_run", F.sum(val).over(w)))
    totals = local.groupBy("_slice").agg(F.sum(val).alias("_tot"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    return local.join(F.broadcast(offs), "_slice").withColumn(out, F.col("_off") + F.col("_run")).drop(
        "_slice", "_run", "_off")
