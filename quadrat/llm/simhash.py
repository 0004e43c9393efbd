"""Near duplicates by SimHash fingerprints within a small bit distance.

Each text becomes 64 bits: bit k is set when more than half of the hashes of its
word shingles have it set.  Fingerprints link when few bits differ.

The search cuts the 64 bits into partitions.  If the limits of the partitions
add up to ``distance - partitions + 1``, two fingerprints within ``distance`` must
agree within the limit in one partition at least.  Bits that go together share a
partition, which leaves the partitions telling much apart.  Dynamic programming
then shares out the limits for the fewest expected candidates.  A limit of 0 is
an exact match; a limit of 1 also probes each value with one bit turned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.components import connected_components
from quadrat.llm.joins import join_sized
from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table

BITS = 64
SEED = 42


def fingerprints(texts: list[str | None], shingle: int = 3) -> np.ndarray:
    """The fingerprints of ``texts`` as unsigned 64-bit numbers.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of fewer
    words than ``shingle`` is one shingle; without words its fingerprint is 0.
    """
    out = np.zeros(len(texts), np.uint64)
    hashes, sizes, owners = [], [], []

    def close() -> None:
        if not owners:
            return
        bits = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.concatenate([[0], np.cumsum(sizes[:-1], dtype=np.int64)]).astype(np.int64)
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        out[owners] = np.packbits(2 * ones > np.array(sizes)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
        hashes.clear(), sizes.clear(), owners.clear()

    for k, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if not words:
            continue
        n = max(1, len(words) - shingle + 1)
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, n))
        sizes.append(n)
        owners.append(k)
        if sum(sizes) > 500_000:
            close()
    close()
    return out


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed long, of every row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column("text").to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, "doc_id long, bits long")


def correlated_groups(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Cut the bit positions into ``groups`` of like size, correlated ones together.

    ``bits`` has a sampled fingerprint per row and a column per bit.
    """
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred ** 2).sum(0)) + 1e-9
    like = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, out = list(range(bits.shape[1])), []
    for left in range(groups, 0, -1):
        size = -(-len(free) // left)
        own = [free.pop(int(np.argmax(like[np.ix_(free, free)].sum(1))))]
        while len(own) < size:
            own.append(free.pop(int(np.argmax(like[np.ix_(free, own)].sum(1)))))
        out.append(sorted(own))
    return out


def allocate_limits(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Limits from -1 (not probed) up that add up to ``total`` at the least cost.

    ``costs[i][t]`` is the cost of limit ``t`` in partition ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (price, chosen) in best.items():
            for limit in range(-1, len(cost)):
                found = (price + (cost[limit] if limit >= 0 else 0.0), chosen + [limit])
                if spent + limit not in following or found < following[spent + limit]:
                    following[spent + limit] = found
        best = following
    return best[total]


def plan_search(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """The (bit mask, limit) of each partition for a search among ``rows`` fingerprints.

    Costs are the probes plus the candidates expected from the pairs of ``sample``;
    where the sample has too few pairs to tell, from evenly spread values.
    """
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float64)
    plans = []
    for groups in range(2, distance + 2):
        parts = correlated_groups(bits, groups)
        costs = []
        for part in parts:
            own = bits[:1500, part]
            apart = (own[:, None, :] != own[None, :, :]).sum(2)[np.triu_indices(len(own), 1)] if len(own) > 1 else []
            balls = np.cumsum([comb(len(part), t) for t in range(distance + 1)])
            costs.append([float(rows * balls[t] + rows ** 2 / 2 * max(
                balls[t] / 2.0 ** len(part), np.mean(np.asarray(apart) <= t) if len(apart) else 0.0) / 20)
                for t in range(distance + 1)])
        price, limits = allocate_limits(costs, distance - groups + 1)
        plans.append((price, [(sum(1 << b for b in part), t) for part, t in zip(parts, limits) if t >= 0]))
    return min(plans)[1]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def links_within(prints: DataFrame, distance: int, sample_rows: int = 5000) -> DataFrame:
    """All pairs of ``prints`` (distinct ``bits`` with an ``id``) that differ in at most ``distance`` bits.

    Returns the ids ``a`` and ``b``; a pair found in several partitions comes more than
    once.  The partitions are planned on ``sample_rows`` fingerprints; any plan finds
    every pair.
    """
    rows = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("bits"), "bits").limit(sample_rows)
                      .select("bits").collect()], np.int64).view(np.uint64)
    if rows < 2:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    found = None
    for mask, limit in plan_search(sample, rows, distance):
        places = [b for b in range(BITS) if mask >> b & 1]
        turns = [_signed(sum(1 << b for b in chosen)) for t in range(limit + 1) for chosen in combinations(places, t)]
        value = F.col("bits").bitwiseAND(F.lit(_signed(mask)))
        index = prints.select(value.alias("key"), F.col("id").alias("b"), F.col("bits").alias("b_bits"))
        probes = prints.select(value.alias("key"), F.col("id").alias("a"), F.col("bits").alias("a_bits"))
        if limit:
            probes = (probes.withColumn("turn", F.explode(F.array(*map(F.lit, turns))))
                      .withColumn("key", F.col("key").bitwiseXOR(F.col("turn"))).drop("turn"))
        near = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= distance
        pairs = probes.join(index, (probes["key"] == index["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b")
        found = pairs if found is None else found.union(pairs)
    return found


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The fingerprint and near-duplicate group of every document; one row per input row.

    Columns: doc_id, ``fingerprint`` (16 hex digits), ``component_id`` (the smallest doc_id
    reachable over links) and ``kept``.  Exact copies and equal fingerprints are
    one entry of the search.  Texts that are null or have no words have fingerprint 0 and
    link like others.  Of repeated rows with one doc_id, all are kept or none.
    """
    checkpoint_root(docs.sparkSession)
    own = add_fingerprints(docs, shingle).checkpoint()
    prints = own.groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = connected_components(links_within(prints.where("id is not null"), distance))
    named = (prints.join(groups, "id", "left")
             .select("bits", F.coalesce("component", "id").alias("component_id")).checkpoint())
    return own.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose three-word SimHash fingerprints differ in at most three bits."""
    return simhash_groups(load_table(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, the one of the smallest doc_id.

    Of repeated rows one stays.  A document without an id stays.
    """
    groups = simhash_groups(docs, shingle, distance).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").checkpoint()
    repeated = join_sized(docs, groups.where("kept").select("doc_id"), ["doc_id"], "left_semi")
    return join_sized(docs, groups.select("doc_id"), ["doc_id"], "left_anti").unionByName(
        repeated.dropDuplicates(["doc_id", "text"]))
