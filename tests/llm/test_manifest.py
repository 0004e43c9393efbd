"""The Merkle manifest against a plain tree of lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quadrat.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and for every leaf the digests beside its path."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for steps, k in zip(beside, at):
            run = k // 3 * 3
            steps.append((nodes[run:k], nodes[k + 1:run + 3]))
        nodes, at = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], beside


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 1, "": 2, "hot": 2200, "é": 3, "b": 10, "c": 730}  # beyond one and two rounds of blocks
    out = [(k * 7, s, None if k % 3 else "en", k, None if k % 5 == 0 else f"text {k}\n" * (k % 4))
           for s, n in sizes.items() for k in range(n)]
    return [*out, out[5], (None, "b", None, None, None)]


def test_manifest(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    docs = docs.withColumns({"root": F.lit("x"), "_i": F.lit(1)}).repartition(5)  # named like the operator's own
    found = manifest.merkle_manifest(docs, {"again": manifest.proof_root(F.lit("x"), F.array().cast(
        "array<struct<before:string,behind:string>>"))}).withColumn("folded", manifest.proof_root(F.col("leaf"), F.col("proof")))
    got = sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect())
    by_source, parts = {}, []
    for r in rows:
        by_source.setdefault((r[1] is not None, (r[1] or "").encode()), []).append(r)
    for _, own in sorted(by_source.items()):
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        parts.append((own, *tree([leaf(r) for r in own])))
    root, above = tree([subroot for _, subroot, _ in parts])
    want = sorted((r[0] or -1, leaf(r), subroot, root, tuple(("".join(a), "".join(b)) for a, b in steps + top))
                  for (own, subroot, beside), top in zip(parts, above) for r, steps in zip(own, beside))
    assert got == want
    assert found.where("folded <> root or again <> 'x'").isEmpty()


def test_single_document_and_none(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    one = manifest.merkle_manifest(spark.createDataFrame([(1, "a", "en", 1, "x")], schema)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert manifest.merkle_manifest(spark.createDataFrame([], schema)).isEmpty()
