"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm.mixing import mixed_documents
from quadrat.llm.packing import pack_documents
from quadrat.llm.quality_model import with_quality
from quadrat.llm.secrets import mask_secrets, train_detector
from quadrat.llm.simhash import without_near_duplicates
from quadrat.llm.tokens import tokenizer_path
from quadrat.session import shared_path
from quadrat.sources.tables import load_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects; a null text is scored as an empty one."""
    own = docs.select("doc_id", "text", F.struct("*").alias("_row"))  # the documents may have a score of their own
    return with_quality(own, load_table(spark, data_dir, "labels")).where("score >= 0.5").select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; those without words are such a group."""
    return without_near_duplicates(docs)


def secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts; null texts stay null."""
    return _with_length(mask_secrets(docs, train_detector(docs)))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights; documents without words go."""
    return _with_length(mixed_documents(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("secrets", secrets_masked),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again by the next stage."""
    docs, folder = load_table(spark, data_dir, "documents"), shared_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
