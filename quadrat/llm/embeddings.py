"""Near duplicates among embedding vectors by iterative quantisation.

A rotation is learnt that turns the vectors to the corners of a cube, so that the
signs of their coordinates make balanced codes that keep angles.  The codes are cut
into tables of a few bits.  Vectors that agree on all bits of one table are
candidates; those with too different codes go, and the rest are compared as they are.

The number of tables follows from the chance that a pair at the threshold agrees on
a bit, so that it is missed by all tables at most once in ``1 / miss`` cases.  The
bits of a table grow with the number of vectors, which keeps its buckets small.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.components import connected_components
from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table


def learn_rotation(centred: np.ndarray, rounds: int = 30, seed: int = 0) -> np.ndarray:
    """A rotation that brings ``centred`` rows near the corners of a cube.

    Alternates between the nearest corners and the rotation that fits them best.
    """
    size = centred.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        corners = np.where(centred @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(centred.T @ corners)
        rotation = left @ right
    return rotation


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length one, filled up with zeros to ``width``."""
    sizes = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy().astype(np.float64)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            width = pc.max(pc.list_value_length(batch.column("a_vector"))).as_py()
            found = (_matrix(batch.column("a_vector"), width) * _matrix(batch.column("b_vector"), width)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "cosine"])


def similar_pairs(vectors: DataFrame, threshold: float = 0.9, miss: float = 0.005, sample_rows: int = 10_000,
                  rotations: int = 4) -> DataFrame:
    """Pairs of ``vectors`` (``id`` and ``vector``, distinct and valid) with a cosine of ``threshold`` or more.

    The rotations are learnt on ``sample_rows`` vectors chosen by hash.  Returns ``a``, ``b`` (a < b) and ``cosine``.
    """
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if rows < 2:
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("cosine")).limit(0)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()
    sample = _matrix(pa.array([r[0] for r in drawn], pa.list_(pa.float64())), width)
    centre = sample.mean(0)
    spread = sqrt(max(1e-6, 1 - float(centre @ centre)))
    # Taking off the centre widens the angle of a pair at the threshold.
    turn = min(0.5, acos(max(-1.0, 1 - (1 - threshold) / spread ** 2)) / pi)
    bits = max(8, min(40, ceil(log2(rows))))
    tables = ceil(log(miss) / log(1 - (1 - turn) ** bits))
    learnt = [learn_rotation(sample - centre, seed=k) for k in range(rotations)]
    rng = np.random.default_rng(9)
    while len(learnt) * width < max(64, bits * tables):  # further turns of the learnt ones
        learnt.append(learnt[len(learnt) % rotations] @ np.linalg.qr(rng.normal(size=(width, width)))[0])
    planes = np.concatenate(learnt, axis=1)
    places = rng.permutation(planes.shape[1])[:bits * tables]
    check = rng.permutation(planes.shape[1])[:64]
    most = ceil(64 * turn + 4.5 * sqrt(64 * turn * (1 - turn)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                signs = (_matrix(part.column("vector"), width) - centre) @ planes >= 0
                keys = signs[:, places].reshape(len(part), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
                codes = np.ascontiguousarray(np.packbits(signs[:, check], axis=1)).view(np.int64)[:, 0]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(part.column("id").to_numpy(), tables)), pa.array(np.repeat(codes, tables)),
                    pa.array(np.tile(np.arange(tables), len(part))), pa.array(keys.ravel())], ["id", "code", "place", "key"])

    entries = vectors.select("id", "vector").mapInArrow(encode, "id long, code long, place long, key long").checkpoint()
    left, right = (entries.select(F.col("id").alias(n), F.col("code").alias(f"{n}_code"), "place", "key") for n in "ab")
    near = F.bit_count(F.col("a_code").bitwiseXOR(F.col("b_code"))) <= most
    pairs = (left.join(right, (left["place"] == right["place"]) & (left["key"] == right["key"])
                       & (F.col("a") < F.col("b")) & near).select("a", "b").distinct())
    named = lambda n: vectors.select(F.col("id").alias(n), F.col("vector").alias(f"{n}_vector"))
    return (pairs.join(named("a"), "a").join(named("b"), "b")
            .where(F.size("a_vector") == F.size("b_vector")).select("a", "b", "a_vector", "b_vector")
            .mapInArrow(_cosines, "a long, b long, cosine double").where(F.col("cosine") >= threshold))


def embedding_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and near-duplicate group of every vector; returns one row per input row.

    ``vectors`` has vec_id and embedding.  Columns: vec_id, n_links (other ids linked directly),
    component_id (the smallest vec_id reachable) and kept.  A vector that is null, empty,
    all zero, or holds a null or non-finite number links with nothing, nor do
    vectors of different lengths.  Equal vectors are searched once and link with each other.
    Where one id has several vectors, their links count together.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    valid = F.expr("""vec_id is not null and coalesce(size(vector), 0) > 0 and exists(vector, x -> x <> 0)
                      and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))""")
    own = rows.withColumn("vector", F.when(valid, F.col("vector"))).checkpoint()
    kinds = (own.where("vector is not null").distinct().groupBy("vector")
             .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    pairs = similar_pairs(kinds.select("id", "vector"), threshold).select("a", "b").distinct().checkpoint()
    both = pairs.union(pairs.select("b", "a"))
    others = (both.join(kinds.select(F.col("id").alias("b"), "copies"), "b").groupBy("a")
              .agg(F.sum("copies").alias("others")).withColumnRenamed("a", "id"))
    named = (kinds.join(others, "id", "left").join(connected_components(pairs), "id", "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")).checkpoint())
    return own.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embedding vectors with a cosine of 0.9 or more."""
    return embedding_groups(load_table(spark, data_dir, "embeddings"))
