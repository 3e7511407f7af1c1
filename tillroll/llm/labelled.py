"""Labelled documents for fitting and judging text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _sampled(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, picked by a hash of ``doc_id`` and so the same in every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``limit`` documents whose label may be learned."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    known = _sampled(known.where(~is_held_out(F.col("doc_id"))), limit)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most ``limit`` small rows


def text_sample(docs: DataFrame, limit: int) -> DataFrame:
    """``doc_id`` and ``text`` of at most ``limit`` documents, whatever their labels, without held-out ones."""
    chosen = _sampled(docs.select("doc_id").where(~is_held_out(F.col("doc_id"))), limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``limit`` ids
