"""Exact, linearly interpolated quantiles from distributed order statistics.

Spark's ``percentile`` keeps every distinct value of a group in one buffer,
which is fine for counts but not for continuous columns of a large table.
Here equal values are counted first, so a value that fills most of a group is one row.
The distinct values are range-partitioned, and running totals of their counts give the
positions each value takes.  A quantile needs the values at two positions around
h = 1 + p (n - 1): the type-7 quantile is x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.operators.rank import materialize


def exact_quantiles(df: DataFrame, by: list[str], value: str | Column, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """One row per ``by`` group with ``n`` (non-null values) and one column per probability.

    Groups whose values are all null are kept, with ``n`` = 0 and null quantiles.
    """
    names = names or [f"q{int(round(p * 100)):02d}" for p in probs]
    v = F.col(value) if isinstance(value, str) else value
    if not by:
        whole = exact_quantiles(df.withColumn("_all", F.lit(1)), ["_all"], v, probs, names)
        return whole.drop("_all")
    vals = df.select(*by, v.cast("double").alias("_x"))
    sizes = vals.groupBy(*by).agg(F.count("_x").alias("n"))
    counts = vals.where(F.col("_x").isNotNull()).groupBy(*by, "_x").agg(F.count("*").alias("_c"))
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = counts.repartitionByRange(slices, *by, "_x").withColumn("_slice", F.spark_partition_id())
    upto = F.sum("_c").over(Window.partitionBy("_slice", *by).orderBy("_x"))
    local = materialize(sliced.withColumn("_upto", upto))
    group = Window.partitionBy(*by)
    before = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (local.groupBy("_slice", *by).agg(F.sum("_c").alias("_sum"))
              .select("_slice", *by, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"),
                      F.sum("_sum").over(group).alias("_n")))
    ranked = local.join(totals, ["_slice", *by]).withColumn("_last", F.col("_before") + F.col("_upto"))

    def value_at(place: Column) -> Column:
        return F.max(F.when((place > F.col("_last") - F.col("_c")) & (place <= F.col("_last")), F.col("_x")))

    h = [F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ends = ranked.groupBy(*by, "_n").agg(*[value_at(end(x)).alias(f"_{k}{i}") for i, x in enumerate(h)
                                           for k, end in (("lo", F.floor), ("hi", F.ceil))])
    wide = ends.select(*by, *[(F.col(f"_lo{i}") + (x - F.floor(x)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(nm)
                              for i, (x, nm) in enumerate(zip(h, names))])
    return sizes.join(wide, by, "left").select(*by, "n", *names)


def median_by(df: DataFrame, by: list[str], value: str | Column, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts)."""
    return exact_quantiles(df, by, value, [0.5], [name])
