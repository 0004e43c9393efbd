"""Local polynomial smoothing (loess) evaluated on a grid.

The design of a local fit depends on x only, so rows sharing an x value
enter every local fit as one weighted point: the table is first reduced to
(distinct x, count, sum of y), and each grid point's nearest-neighbour
bandwidth and weighted moments come from that reduced table.  Readings
recorded to a fixed precision have few distinct values, so the work per
grid point does not grow with the row count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def loess_grid(df: DataFrame, x: str, y: str, points: int = 50, span: float = 0.75, degree: int = 2) -> list[dict]:
    """Local polynomial fit with tricube weights at ``points`` evenly spaced x values.

    The bandwidth at grid value g is the distance to the q-th nearest row,
    q = floor(span n), ties at that distance included.  Returns one dict per
    grid point with ``point``, ``x`` and ``fit``.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    freq = rows.groupBy(F.col(x).alias("_x")).agg(F.count(F.lit(1)).alias("_c"), F.sum(y).alias("_sy"))
    stats = freq.agg(F.sum("_c").alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    q = int(np.floor(span * n))
    grid = [hi if i == points - 1 else lo + (hi - lo) * i / (points - 1) for i in range(points)]
    g = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("point"), F.lit(float(v)).alias("g"))
                            for i, v in enumerate(grid)]))
    pairs = freq.select("_x", "_c", "_sy", g.alias("_g")).select("_x", "_c", "_sy", "_g.point", "_g.g")
    pairs = pairs.withColumn("_d", F.abs(F.col("_x") - F.col("g")))
    # one row per grid point and distinct x value: bounded by the resolution of x
    nearest = Window.partitionBy("point").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    cum = pairs.withColumn("_cum", F.sum("_c").over(nearest))
    h = cum.where(F.col("_cum") >= q).groupBy("point").agg(F.min("_d").alias("_h"))
    w = pairs.join(h, "point").where(F.col("_d") <= F.col("_h"))
    u = F.try_divide(F.col("_d"), F.col("_h"))
    wt = F.pow(1.0 - F.pow(u, 3), 3)
    t = F.col("_x") - F.col("g")
    aggs = [F.sum(F.col("_c") * wt * F.pow(t, k)).alias(f"s{k}") for k in range(2 * degree + 1)]
    aggs += [F.sum(F.col("_sy") * wt * F.pow(t, k)).alias(f"t{k}") for k in range(degree + 1)]
    moments = w.groupBy("point", "g").agg(*aggs).collect()
    out = []
    for r in sorted(moments, key=lambda r: r["point"]):
        a = np.array([[r[f"s{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=float)
        b = np.array([r[f"t{i}"] for i in range(degree + 1)], dtype=float)
        coef = np.linalg.lstsq(a, b, rcond=None)[0]
        out.append(dict(point=r["point"], x=r["g"], fit=float(coef[0])))
    return out
