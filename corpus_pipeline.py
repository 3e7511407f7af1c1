"""Prepare a text collection for training: filter, deduplicate, decontaminate, pseudonymise, encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)``
and returns the documents it keeps, with the columns of the ``documents``
table; the last returns their token ids, with counts and digests. ``run`` applies
them, writing each result as a table in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, pseudonyms, quality, shingle_join
from tillroll.llm.graph import written
from tillroll.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return shingle_join.keep_one_per_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms, and count characters anew."""
    replaced = pseudonyms.pseudonymised(docs, pseudonyms.pseudonym_key(spark))
    kind = docs.schema["n_chars"].dataType
    return replaced.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts that are left, as token ids to train on."""
    return bpe.encoded(docs, bpe.vocabulary_path(), with_ids=True)


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
