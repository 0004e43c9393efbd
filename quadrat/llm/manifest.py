"""Merkle manifest of a corpus: digests that prove a single document unchanged.

Every document is a leaf.  The leaves of a source, in order of their ids, form a
tree of ``ARITY`` children a node; the roots of the sources, in order, form another
one above them.  A document's proof holds the digests beside its path to the root.

The rows of a source are numbered and dealt into blocks that span ``LEVELS`` levels.
Within a block a node lives in the row of its first leaf, so siblings stand a fixed
number of rows apart: lag and lead supply them, masked by the node's slot and by the
length of its run.  The row of a first child hashes the parent, and further rows take
over what their ancestors' rows found.  The roots of the blocks are the rows of the
next round, until every source has one.  No block holds more than 729 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrat.llm.joins import join_sized
from quadrat.operators.rank import positions
from quadrat.session import checkpoint_root

ARITY = 3
LEVELS = 6
BLOCK = ARITY ** LEVELS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, nulls left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: every value with its size in bytes ahead, ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def proof_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["behind"]), 256))


def _fold(nodes: DataFrame) -> DataFrame:
    """Add the steps from every node to its block's root, and that root.

    ``nodes`` has the columns _tree, _i (numbered from 0 without a gap) and _node.  A tree
    of a single node is its own root; it takes no step.
    """
    order = Window.partitionBy("_tree", "_block").orderBy("_i")
    rows = nodes.withColumns({"_block": F.floor(F.col("_i") / BLOCK), "_at": F.col("_node")})
    for level in range(LEVELS):
        apart = ARITY ** level
        slot = F.floor(F.col("_i") / apart) % ARITY
        beside = {f"_{k}": (F.lag if k < 0 else F.lead)("_at", abs(k) * apart).over(order)
                  for k in range(1 - ARITY, ARITY) if k}
        rows = rows.withColumns(beside)
        before = F.concat_ws("", *[F.when(slot >= -k, F.col(f"_{k}")) for k in range(1 - ARITY, 0)])
        behind = F.concat_ws("", *[F.when(slot < ARITY - k, F.col(f"_{k}")) for k in range(1, ARITY)])
        alone = (F.col("_i") == 0) & F.col("_1").isNull()
        step = F.when(F.col("_at").isNotNull(), F.struct(
            before.alias("before"), behind.alias("behind"), (~alone).alias("taken")))
        parent = F.when(alone, F.col("_at")).when(
            F.col("_i") % (apart * ARITY) == 0, F.sha2(F.concat(F.col("_at"), behind), 256))
        rows = rows.withColumns({f"_step{level}": step, "_at": parent}).drop(*beside)
    ancestor = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [F.col("_step0"), *[F.last(f"_step{k}", ignorenulls=True).over(ancestor) for k in range(1, LEVELS)]]
    taken = F.transform(F.filter(F.array(*steps), lambda s: s["taken"]),
                        lambda s: F.struct(s["before"].alias("before"), s["behind"].alias("behind")))
    return (rows.withColumn("_steps", taken).withColumn("_top", F.first("_at").over(ancestor))
            .drop("_at", *[f"_step{k}" for k in range(LEVELS)]))


def _with_proofs(nodes: DataFrame) -> DataFrame:
    """Add _steps, up to the root of the node's tree, and _top, that root; nodes must be a written table."""
    folded = _fold(nodes)
    tops = (folded.where(F.col("_i") % BLOCK == 0)
            .select("_tree", F.col("_block").alias("_i"), F.col("_top").alias("_node")).checkpoint())
    if tops.where("_i > 0").isEmpty():
        return folded.drop("_block")
    above = _with_proofs(tops).select("_tree", F.col("_i").alias("_block"), F.col("_steps").alias("_above"),
                                      F.col("_top").alias("_root")).checkpoint()
    return (join_sized(folded.drop("_top"), above, ["_tree", "_block"])
            .withColumn("_steps", F.concat("_steps", "_above")).withColumnRenamed("_root", "_top").drop("_above", "_block"))


def merkle_manifest(docs: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: doc_id, leaf, subroot (of its source), root (of the corpus) and proof.

    A proof lists, from the leaf up, the digests ``before`` and ``behind`` the path; see
    ``proof_root``.  ``extra`` names further columns to compute from the documents and keep.
    Documents without a source form a source, the first.  Repeated rows are leaves of their
    own, and nulls in any column are told apart from empty values.
    """
    checkpoint_root(docs.sparkSession)
    extra = extra or {}
    leaves = docs.select(F.col("doc_id").alias("_id"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_tree"),
                         leaf_digest(*map(F.col, LEAF_COLUMNS)).alias("_node"), *[v.alias(k) for k, v in extra.items()])
    numbered = positions(leaves, ["_tree"], ["_id", "_node"], "_i").withColumn("_i", F.col("_i") - 1)
    proven = _with_proofs(numbered)
    subroots = proven.where("_i = 0").select("_tree", F.col("_top").alias("_node"))
    sources = positions(subroots, [], ["_tree"], "_i").select(
        F.lit("").alias("_tree"), F.col("_tree").alias("_source"), F.col("_i") - 1, "_node").toDF(
        "_tree", "_source", "_i", "_node").checkpoint()
    above = _with_proofs(sources).select(F.col("_source").alias("_tree"), F.col("_steps").alias("_above"),
                                         F.col("_top").alias("root")).checkpoint()
    return join_sized(proven, above, ["_tree"]).select(
        F.col("_id").alias("doc_id"), F.col("_node").alias("leaf"), F.col("_top").alias("subroot"), "root",
        F.concat("_steps", "_above").alias("proof"), *extra)
