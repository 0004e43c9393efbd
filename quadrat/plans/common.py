"""Helpers shared by the analysis jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def clean_value(v):
    """Python floats that are NaN or infinite become None; numpy scalars become Python."""
    if v is None:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return None
    return v


def small_frame(spark: SparkSession, rows: list[dict], ddl: str) -> DataFrame:
    """A DataFrame from a handful of result rows computed on the driver.

    Only results whose size is independent of the table size (one row per
    model term, model or parameter) are built this way.
    """
    schema = StructType.fromDDL(ddl)
    names = [f.name for f in schema.fields]
    data = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = clean_value(r.get(f.name))
            t = f.dataType.simpleString()
            if v is not None and t in ("bigint", "int", "smallint"):
                v = int(v)
            elif v is not None and t == "double":
                v = float(v)
            elif v is not None and t == "boolean":
                v = bool(v)
            vals.append(v)
        data.append(tuple(vals))
    return spark.createDataFrame(data, schema).select(*names)
