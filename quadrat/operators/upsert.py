"""Keyed merge (upsert) into a versioned Parquet table.

A merge reads the current version of the target, unions the incoming rows,
keeps one row per key and writes the result as the next version folder;
readers always take the newest complete version (a version is complete once
its ``_SUCCESS`` marker exists).  Keeping one row per key with a
deterministic choice makes a merge idempotent: merging the same rows again,
or the same rows split into batches in any order, gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v"


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions below ``path``, a local path or the URI of any store that Spark can write."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not store.exists(folder):
        return []
    out = []
    for entry in store.listStatus(folder):
        name = entry.getPath().getName()
        complete = spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS")
        if name.startswith(VERSION_PREFIX) and store.exists(complete):
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None before the first merge."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(path, f"{VERSION_PREFIX}{versions[-1]:06d}"))


def merge_keyed(spark: SparkSession, path: str, batch: DataFrame, key: list[str]) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` keeping one row per ``key``; returns the new version.

    Among rows sharing a key the least row in column order is kept, so the
    outcome does not depend on arrival order.  The result is hash-partitioned
    on the key, which keeps the next merge's shuffle local to each key.
    """
    cols = batch.columns
    current = current_version(spark, path)
    rows = batch if current is None else current.select(*cols).unionByName(batch.select(*cols))
    others = [c for c in cols if c not in key]
    best = F.min(F.struct(*[F.col(f"`{c}`") for c in others])).alias("_row")
    merged = rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_row.`{c}`").alias(c) for c in others]).select(*cols)
    versions = _versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    out = os.path.join(path, f"{VERSION_PREFIX}{nxt:06d}")
    merged.repartition(*key).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
