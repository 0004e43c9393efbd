"""Mixing sources to target weights without repeating any source too often.

The mix is as large as the corpus.  Every source gets a share by weight, clamped
at ``max_epochs`` times its own size.  What a clamped source leaves over goes to
the others by weight, until none is above its limit.

A source of target ratio 2.3 is taken twice whole, and for the remaining 0.3 its
documents are drawn in a seeded order until the words are reached.  The last
drawn document is cut, so the words taken meet the target exactly.  The order is a
hash, so reruns agree.  Documents are first drawn in hash buckets; only the bucket
in which a source's draw ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrat.llm.joins import join_sized
from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table

BUCKETS = 256
_BLANKS = r" \t\n\x0B\f\r"


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """Add the size in words, a source key that is never null, and the place in the seeded order."""
    return docs.withColumns({
        "_size": F.expr(rf"cast(coalesce(size(array_remove(split(text, r'[{_BLANKS}]+'), '')), 0) as bigint)"),
        "_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")),
        "_draw": F.xxhash64(F.lit(seed), F.col("doc_id")),
    }).withColumn("_size", F.greatest("_size", F.lit(0))).withColumn("_bucket", F.pmod("_draw", F.lit(BUCKETS)))


def target_sizes(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3) -> DataFrame:
    """Add ``target`` to a table of sources (``_key`` and ``source_size``) by capped water-filling.

    The sources, by code point with null last, take ``weights`` in turn.  Each round is one
    aggregate: the clamped sources' sizes and the others' weights give the next level.
    """
    turn = F.row_number().over(Window.orderBy("_key")) - 1
    weighed = sources.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))).checkpoint()
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, level = weighed.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        clamped = F.col("_weight") * F.lit(level) >= cap
        fixed, free = weighed.agg(F.sum(F.when(clamped, cap)), F.sum(F.when(~clamped, F.col("_weight")))).first()
        following = (total - (fixed or 0.0)) / free if free else level
        if following <= level * (1 + 1e-12):
            break
        level = following
    return weighed.withColumn("target", F.least(F.col("_weight") * F.lit(level), cap)).drop("_weight")


def draw_plan(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3) -> DataFrame:
    """One row per source: its target, whole repetitions, and the bucket where its partial repetition ends.

    ``_open`` is the number of words still to take in that bucket.
    """
    buckets = sized.groupBy("_key", "_bucket").agg(F.sum("_size").alias("_words")).checkpoint()
    sources = target_sizes(buckets.groupBy("_key").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    sources = (sources
               .withColumn("_epochs", F.when(F.col("source_size") > 0,
                                             F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0))
               .withColumn("_part", F.greatest(F.lit(0), F.round(
                   F.col("target") - F.col("_epochs") * F.col("source_size")).cast("long"))))
    upto = F.sum("_words").over(Window.partitionBy("_key").orderBy("_bucket"))
    ends = (buckets.withColumn("_upto", upto).join(sources.select("_key", "_part"), "_key")
            .where(F.col("_upto") >= F.col("_part"))
            .groupBy("_key").agg(F.min_by(F.struct("_bucket", (F.col("_part") - F.col("_upto") + F.col("_words"))
                                                   .alias("_open")), "_bucket").alias("_end")))
    return (sources.join(ends, "_key").select("_key", "source_size", "target", "_epochs",
                                              F.col("_end._bucket").alias("_last"), "_end._open").checkpoint())


def taken_words(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``taken``, the words that the mix takes of each document, repeats counted."""
    rows = join_sized(keyed, plan, ["_key"])
    whole = F.col("_epochs") * F.col("_size")
    clear = rows.where(F.col("_bucket") != F.col("_last")).withColumn(
        "taken", whole + F.when(F.col("_bucket") < F.col("_last"), F.col("_size")).otherwise(0))
    order = Window.partitionBy("_key").orderBy("_draw", "doc_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_size").over(order), F.lit(0))
    ending = rows.where(F.col("_bucket") == F.col("_last")).withColumn(
        "taken", whole + F.least(F.col("_size"), F.greatest(F.lit(0), F.col("_open") - before)))
    return clear.unionByName(ending).withColumn("taken", F.col("taken").cast("long"))


def mixture(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """How much of every document the mix takes; one row per input row.

    Columns: doc_id, size, source_size, target (the last two of its source) and taken.
    A null text has size 0 and is never taken.  Documents without a source form a source.
    """
    checkpoint_root(docs.sparkSession)
    keyed = _keyed(docs.select("doc_id", "text", "source"), seed).drop("text", "source").checkpoint()
    return taken_words(keyed, draw_plan(keyed, weights, max_epochs)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3,
                    seed: int = 17) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, each as often as the mix takes it.

    A document that is taken in part keeps its first words, with the white space before them.
    Null and empty texts, and texts of white space alone, have no words and are never taken.
    """
    checkpoint_root(docs.sparkSession)
    sized = _keyed(docs.select("doc_id", "text", "source"), seed).select("_key", "_bucket", "_size")
    own = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
                      .alias("_row"))
    rows = taken_words(_keyed(own, seed), draw_plan(sized, weights, max_epochs))
    rest = F.when(F.col("_size") > 0, F.col("taken") % F.col("_size")).otherwise(0)
    pieces = rf"split(text, r'(?<=[^{_BLANKS}])(?=[{_BLANKS}])')"
    copies = F.expr("transform(sequence(1, cast(ceil(taken / _size) as int)), k -> k * _size <= taken)")
    cut = F.expr(f"array_join(slice({pieces}, 1, cast(_rest as int)), '')")
    return (rows.where("taken > 0").withColumn("_rest", rest).withColumn("_whole", F.explode(copies))
            .withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(cut))
            .select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source weights 1, 2, 3 with at most three epochs of any source."""
    return mixture(load_table(spark, data_dir, "documents"))
