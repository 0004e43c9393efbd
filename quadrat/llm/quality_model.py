"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents.  Every path from a root is a rule,
a conjunction of limits on statistics.  A lasso-penalised logistic regression
keeps the few rules that matter, and these become one Spark column expression
that scores the whole corpus without Python.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.session import checkpoint_root
from quadrat.sources.tables import load_table

Condition = tuple[str, str, float]  # statistic, "<=" or ">", limit
Rule = frozenset[Condition]

_BLANKS = r" \t\n\x0B\f\r"
STATISTICS = ("words", "word_length", "distinct_share", "capital_share", "symbol_share", "mark_share", "digit_share",
              "end_share", "dup_line_share", "line_words")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns named in ``STATISTICS``, from ``text`` alone; a null text counts as empty.

    They come out of a generator, so that a later filter on a score built from them does not
    compute them anew for every rule.
    """
    left = lambda pattern: F.length("_t") - F.length(F.regexp_replace("_t", pattern, ""))
    words = F.size("_words").cast("double")
    per_word = lambda c: c / F.greatest(words, F.lit(1.0))
    lines = F.greatest(F.size("_lines"), F.lit(1))
    values = {
        "words": words,
        "word_length": per_word(F.length("_t")),
        "distinct_share": per_word(F.size(F.array_distinct("_words"))),
        "capital_share": per_word(left(r"\p{Lu}+")),
        "symbol_share": per_word(left("[#*$%&|<>@^~=_{}]+")),
        "mark_share": per_word(left("[!?]+")),
        "digit_share": per_word(left("[0-9]+")),
        "end_share": per_word(left("[.,;:]+")),
        "dup_line_share": 1 - F.size(F.array_distinct("_lines")) / lines,
        "line_words": words / lines,
    }
    return (
        docs.withColumn("_t", F.coalesce("text", F.lit("")))
        .withColumn("_words", F.expr(rf"array_remove(split(_t, r'[{_BLANKS}]+'), '')"))
        .withColumn("_lines", F.array_remove(F.split("_t", r"\n"), ""))
        .select(*docs.columns, F.inline(F.array(F.struct(*[values[c].alias(c) for c in STATISTICS])))))


def tree_rules(tree: str, names: tuple[str, ...]) -> set[Rule]:
    """All paths of a tree as rules, read from MLlib's description of it."""
    rules, path = set(), []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            rules.add(frozenset(c for _, c in path))
    return rules


def rule_column(rule: Rule) -> Column:
    """The conjunction as a boolean column."""
    out = F.lit(True)
    for name, side, limit in sorted(rule):
        out = out & (F.col(name) <= limit if side == "<=" else F.col(name) > limit)
    return out


def fit_rules(rows: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001,
              seed: int = 5) -> tuple[float, list[tuple[Rule, float]]]:
    """Fit the ensemble to ``rows`` (the statistics and a 0/1 ``label``): the intercept and weighted rules.

    With fewer than two classes there are no rules, and the intercept follows the smoothed share of label 1.
    """
    total, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < ones < total:
        return (2.0 if ones else -2.0) if total else 0.0, []
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=seed,
                                    featureSubsetStrategy="0.5").fit(vectors.transform(rows))
    rules = sorted(set().union(*(tree_rules(t.toDebugString, STATISTICS) for t in forest.trees)),
                   key=lambda r: (len(r), sorted(r)))
    if not rules:
        return 0.0, []
    names = [f"r{k}" for k in range(len(rules))]
    hits = rows.select("label", *[rule_column(r).cast("double").alias(n) for r, n in zip(rules, names)])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(hits).select("features", "label"))
    return fitted.intercept, [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if abs(w) > 1e-6]


def score_column(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The probability of label 1 as one column expression."""
    total = F.lit(float(intercept))
    for rule, weight in rules:
        total = total + F.when(rule_column(rule), F.lit(weight)).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for evaluation: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def with_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Add ``score`` and ``held_out`` to every row of ``docs``.

    ``labels`` has doc_id and a 0/1 ``quality``.  The rules are fitted on at most
    ``sample_rows`` labelled documents, chosen by a hash of their id, never on held-out ones.
    Ids with contradicting or null labels are left out of the fit.
    """
    checkpoint_root(docs.sparkSession)
    clear = (labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("_other")).where("label = _other")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("doc_id", "label").checkpoint())
    known = docs.select("doc_id", "text").join(F.broadcast(clear), "doc_id")  # bounded by sample_rows
    rows = with_statistics(known).select("label", *STATISTICS).checkpoint()
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "held_out")]
    own = docs.select(F.struct(*columns).alias("_row"), "text", held_out().alias("held_out"))
    return with_statistics(own).withColumn("score", score_column(*fit_rules(rows))).select("_row.*", "held_out", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents."""
    scored = with_quality(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                          load_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
