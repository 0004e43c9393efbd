"""Grouped and whole-column summaries: moments, quantiles, bins and box plots.

Exact quantiles use Spark's ``percentile``, which keeps a map of distinct
values and their counts per group and merges the maps across tasks.  Memory
therefore grows with the number of distinct values, not rows; survey counts
and two-decimal climate readings have few distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.operators.gram import col_expr


def describe_columns(df: DataFrame, cols: list[str]) -> list[dict]:
    """n, nulls, mean, sample sd, min and max for each column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        x = col_expr(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    return [dict(column_name=c, n=r[f"n{i}"], nulls=r["__rows"] - r[f"n{i}"], mean=r[f"m{i}"],
                 sd=r[f"s{i}"], min=r[f"lo{i}"], max=r[f"hi{i}"]) for i, c in enumerate(cols)]


def quantile_breaks(df: DataFrame, col: str, probs: list[float]) -> list[float]:
    """Exact type-7 quantiles of a column (NULLs ignored)."""
    r = df.agg(F.percentile(col_expr(col), F.array(*[F.lit(p) for p in probs])).alias("q")).first()
    return list(r["q"]) if r["q"] is not None else []


def bin_column(x: Column, breaks: list[float]) -> Column:
    """Right-closed bin index 1..len(breaks)-1 with the lowest value in bin 1.

    A value's bin is 1 plus the number of inner breaks strictly below it, so
    repeated breaks leave empty bins rather than splitting ties.
    """
    idx = F.lit(1)
    for b in breaks[1:-1]:
        idx = idx + F.when(x > F.lit(b), 1).otherwise(0)
    return idx.cast("int")


def quantile_bins(df: DataFrame, col: str, probs=(0.0, 0.25, 0.5, 0.75, 1.0), out: str = "bin"):
    """Add the quantile-bin index of ``col``; returns (frame, breaks)."""
    breaks = quantile_breaks(df.where(col_expr(col).isNotNull()), col, list(probs))
    return df.withColumn(out, bin_column(col_expr(col), breaks)), breaks


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and the outlier count of ``value`` per ``by`` group."""
    v = col_expr(value).cast("double")
    q = df.groupBy(by).agg(
        F.count(v).alias("n"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    fence = q.select(by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                     (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # one fence row per group: a small table broadcast to the value scan
    w = df.select(by, v.alias("_v")).where(F.col("_v").isNotNull()).join(F.broadcast(fence), by)
    whiskers = w.groupBy(by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        F.sum(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), 1).otherwise(0))
        .cast("bigint").alias("outliers"))
    return q.join(whiskers, by).select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def one_way_moments(df: DataFrame, by: str, value: Column) -> list[dict]:
    """n, sum and sum of squares of ``value`` per group, collected (one row per level)."""
    g = df.groupBy(by).agg(F.count(value).alias("n"), F.sum(value).alias("s"), F.sum(value * value).alias("ss"))
    return [r.asDict() for r in g.where(F.col("n") > 0).collect()]


def one_way_anova(groups: list[dict]) -> dict:
    """One-way ANOVA from per-group n, sum and sum of squares."""
    from quadrat.functions.distributions import f_sf

    k = len(groups)
    n = sum(g["n"] for g in groups)
    total = sum(g["s"] for g in groups)
    grand = total / n if n else float("nan")
    ssb = sum(g["n"] * (g["s"] / g["n"] - grand) ** 2 for g in groups)
    ssw = sum(g["ss"] - g["s"] ** 2 / g["n"] for g in groups)
    df1, df2 = k - 1, n - k
    f = (ssb / df1) / (ssw / df2) if df1 > 0 and df2 > 0 and ssw > 0 else float("nan")
    return dict(groups=k, n=n, df1=df1, df2=df2, ssb=ssb, ssw=max(ssw, 0.0), f_value=f,
                p_value=f_sf(f, df1, df2) if f == f else None)
