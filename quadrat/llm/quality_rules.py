"""Quality rules whose cut-offs follow each language and source.

A document fails at once when it is very short or mostly repeats itself.
The rest is judged by four shares (mean word length, symbols per word,
repeated lines, repeated word windows).  What is normal for a share differs
by language and by source, so the cut-offs are not constants: every group
gets a quantile sketch of each share, and a document is dropped when it lies
far outside its group's quartiles.

The sketch counts values in logarithmic buckets.  Two sketches merge by adding
counts, so they build up by partial aggregation, and the result does not depend
on partitioning.  Groups with few documents use the merged sketch of their
language, and small languages that of the whole corpus.

Everything here is built-in Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table

WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")
SHARES = ("word_length", "symbol_share", "dup_line_share", "repeat_share")

# The least distance between the upper quartile and the upper cut-off of each share. It keeps a group
# whose documents are nearly alike from dropping ordinary ones.
LEAST_ROOM = {"word_length": 4.0, "symbol_share": 0.1, "dup_line_share": 0.5, "repeat_share": 0.1}

_BLANKS = r" \t\n\x0B\f\r"


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of ``text`` to every row.

    ``words`` are maximal runs without ASCII white space.  ``n_repeat_words``
    counts the words inside five-word windows that occur twice or more in the
    text.  A null or blank text has all counts zero.  Input columns named like
    one of the counts are replaced.
    """
    at = [f"_w[i + {k}]" for k in range(WINDOW)]
    keep = [c for c in docs.columns if c not in COUNTS]
    bare = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return (
        docs.select(*[F.col(f"`{c}`") for c in keep], bare.alias("_t"))
        .withColumn("_words", F.expr(rf"array_remove(split(_t, r'[{_BLANKS}]+'), '')"))
        .withColumn("_lines", F.expr(rf"filter(split(_t, r'\n'), x -> x rlike r'[^{_BLANKS}]')"))
        .withColumn("_w", F.expr("transform(_words, w -> xxhash64(w))"))
        .withColumn("_h", F.expr(f"if(size(_w) < {WINDOW}, cast(array() as array<bigint>), "
                                 f"transform(sequence(0, size(_w) - {WINDOW}), i -> xxhash64({', '.join(at)})))"))
        .withColumn("_sorted", F.expr("if(size(array_distinct(_h)) < size(_h), "
                                      "sort_array(transform(_h, (x, i) -> struct(x as h, i as i))), null)"))
        .withColumn("_twice", F.expr("sort_array(transform(filter(_sorted, (x, k) -> "
                                     "x.h = get(_sorted, k - 1).h or x.h = get(_sorted, k + 1).h), x -> x.i))"))
        .select(
            *[F.col(f"`{c}`") for c in keep],
            F.expr("cast(size(_words) as bigint)").alias("n_words"),
            F.expr("cast(length(array_join(_words, '')) as bigint)").alias("word_chars"),
            F.expr("cast(length(_t) - length(regexp_replace(_t, '[#*$%&|<>]', '')) as bigint)").alias("n_symbols"),
            F.expr("cast(size(_lines) - size(array_distinct(_lines)) as bigint)").alias("n_dup_lines"),
            F.expr("cast(size(_lines) as bigint)").alias("n_lines"),
            F.expr(f"""coalesce(aggregate(transform(_twice, (p, k) ->
                       least({WINDOW}, coalesce(get(_twice, k + 1) - p, {WINDOW}))),
                       cast(0 as bigint), (a, x) -> a + x), cast(0 as bigint))""").alias("n_repeat_words"),
        )
    )



def _share_columns() -> dict[str, F.Column]:
    """The judged shares, from the counts of :func:`text_statistics`; zero for a text without words."""
    part = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return {
        "word_length": part("word_chars", "n_words"),
        "symbol_share": part("n_symbols", "n_words"),
        "dup_line_share": part("n_dup_lines", "n_lines"),
        "repeat_share": part("n_repeat_words", "n_words"),
    }


def adaptive_limits(shares: DataFrame, min_rows: int = 100, spread: float = 3.0, error: float = 0.01) -> DataFrame:
    """The allowed range of every share for each (lang, source) group of ``shares``.

    Returns ``lang``, ``source`` and for each share ``<share>_low`` and
    ``<share>_high``: the quartiles widened by ``spread`` times their distance,
    at least by ``LEAST_ROOM``.  Quartiles come from logarithmic bucket counts
    with relative error ``error``.  Groups below ``min_rows`` rows take the limits
    of their language, and languages below it those of all rows.
    """
    step = math.log((1 + error) / (1 - error))
    least = -10_000
    bucket = lambda c: F.when(F.col(c) <= 1e-9, F.lit(least)).otherwise(F.ceil(F.log(F.col(c)) / step)).cast("int")
    counts = (
        shares.select("lang", "source", F.inline(F.array(*[
            F.struct(F.lit(c).alias("share"), bucket(c).alias("bucket")) for c in SHARES])))
        .groupBy("lang", "source", "share", "bucket").agg(F.count("*").alias("n"))
    )
    by_language = counts.groupBy("lang", "share", "bucket").agg(F.sum("n").alias("n"))
    overall = by_language.groupBy("share", "bucket").agg(F.sum("n").alias("n"))

    def limits(sketch: DataFrame, keys: list[str], level: str) -> DataFrame:
        group = Window.partitionBy(*keys, "share")
        value = F.when(F.col("bucket") == least, 0.0).otherwise(F.exp((F.col("bucket") - 0.5) * step))
        ranked = (sketch
                  .withColumn("upto", F.sum("n").over(group.orderBy("bucket")))
                  .withColumn("total", F.sum("n").over(group))
                  .withColumn("value", value))
        at = lambda c, q: F.min(F.when((F.col("share") == c) & (F.col("upto") >= q * F.col("total")), F.col("value")))
        quartiles = ranked.groupBy(*keys).agg(F.max("total").alias("rows"), *[
            at(c, q).alias(f"{c}_{n}") for c in SHARES for n, q in (("q1", 0.25), ("q3", 0.75))])
        room = {c: F.greatest(F.lit(LEAST_ROOM[c]), spread * (F.col(f"{c}_q3") - F.col(f"{c}_q1"))) for c in SHARES}
        return quartiles.select(*keys, F.struct("rows", *[
            x for c in SHARES for x in ((F.col(f"{c}_q1") - room[c]).alias(f"{c}_low"),
                                        (F.col(f"{c}_q3") + room[c]).alias(f"{c}_high"))]).alias(level))

    own = limits(counts, ["lang", "source"], "own")
    chosen = (own.join(limits(by_language, ["lang"], "wider"), "lang")
              .join(limits(overall, [], "all").withColumn("lang_all", F.lit(1)),
                    F.col("lang_all") == F.lit(1))
              .withColumn("use", F.when(F.col("own.rows") >= min_rows, F.col("own"))
                          .when(F.col("wider.rows") >= min_rows, F.col("wider")).otherwise(F.col("all"))))
    return chosen.select("lang", "source", "use.*").drop("rows")


def apply_quality_rules(docs: DataFrame, min_words: int = 10, max_repeat_share: float = 0.2,
                        min_rows: int = 100, spread: float = 3.0) -> DataFrame:
    """Judge every document; returns one row per input row.

    ``docs`` has doc_id, text, lang and source; other columns are ignored.
    Columns: doc_id, the counts, ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeat_share`` of them in repeated windows) and ``kept`` (not
    failed and inside the limits of its group).  A null lang or source groups
    with the empty string.  Repeated rows are judged alike; an empty table
    gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    counted = text_statistics(docs.select("doc_id", "text", blank("lang"), blank("source"))).drop("text")
    shares = counted.withColumns(_share_columns()).checkpoint()
    inside = F.lit(True)
    for c in SHARES:
        inside = inside & F.col(c).between(F.col(f"{c}_low"), F.col(f"{c}_high"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") / F.nullif("n_words", F.lit(0)) > max_repeat_share)
    # The base rule covers the texts themselves, so limits are learnt from those that pass it.
    limits = adaptive_limits(shares.where(~failed), min_rows, spread)
    return (shares.join(limits, ["lang", "source"], "left")
            .select("doc_id", *COUNTS, failed.alias("base_failed"),
                    (~failed & F.coalesce(inside, F.lit(True))).alias("kept")))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return apply_quality_rules(load_table(spark, data_dir, "documents"))
