"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each document is the set of its words, word pairs and pairs with one word
between them, hashed into ``BUCKETS``. Training goes through a bounded
sample of labelled documents with a learning rate per bucket; the L1 term
keeps the weight of most buckets at exactly 0, so the model sent to the
tasks is a short list of buckets and weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import is_held_out, labelled_sample
from tillroll.llm.textbytes import NOT_WORD, TextSlice, mix, text_slices, word_hashes
from tillroll.sources.tables import read_table

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
# Labelled documents that training reads at most: the one bounded step of the classifier.
TRAINING_DOCUMENTS = 8_000
PASSES = 6


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights by bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def hashed_features(part: TextSlice) -> list[np.ndarray]:
    """Distinct buckets of the words, bigrams and skip-grams of each text of a slice."""
    rows, hashes = word_hashes(part, NOT_WORD)
    places, values = [rows], [hashes]
    for kind, gap in enumerate((1, 2), 1):
        same = rows[gap:] == rows[:-gap]
        places.append(rows[gap:][same])
        values.append(mix(mix(hashes[:-gap][same] + np.uint64(kind)) + hashes[gap:][same]))
    buckets = np.concatenate(values) >> np.uint64(64 - BUCKET_BITS)
    keyed = np.unique(np.concatenate(places).astype(np.uint64) << np.uint64(BUCKET_BITS) | buckets)
    bounds = np.searchsorted(keyed >> np.uint64(BUCKET_BITS), np.arange(part.stop - part.start + 1))
    return np.split((keyed & np.uint64(BUCKETS - 1)).astype(np.int32), bounds[1:-1])


def fit_ftrl(
    examples: list[np.ndarray],
    labels: list[int],
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 0.1,
    passes: int = PASSES,
) -> SparseModel:
    """Fit by follow-the-regularised-leader, one example at a time in a fixed shuffled order.

    Without examples the model has no weights and scores every text 0.5.
    """
    pull, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last place is the intercept

    def weights_at(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == BUCKETS, 0.0, l1), 0.0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    order = np.random.default_rng(5)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            at = np.append(examples[k], BUCKETS)
            w = weights_at(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            grown = squares[at] + error * error
            pull[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * w
            squares[at] = grown
    w = weights_at(np.arange(BUCKETS + 1))
    kept = np.flatnonzero(w[:-1])
    return SparseModel(kept.astype(np.int32), w[kept].astype(np.float32), float(w[-1]))


def _featurised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            rows = batch.slice(part.start, part.stop - part.start)
            buckets = pa.array(hashed_features(part), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), rows.column("label"), buckets], names=["doc_id", "label", "buckets"]
            )


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SparseModel:
    """Fit on at most ``limit`` documents with a ``toxic`` label that may be learned."""
    rows = labelled_sample(docs, labels, "toxic", limit)
    table = rows.mapInArrow(_featurised, "doc_id long, label int, buckets array<int>").toArrow().sort_by("doc_id")
    return fit_ftrl([x.values.to_numpy() for x in table.column("buckets")], table.column("label").to_pylist())


def score(docs: DataFrame, model: SparseModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every document.

    A null or wordless text gets the score of the intercept alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS, dtype=np.float32)
        weights[model.buckets] = model.weights
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sums = np.array([weights[found].sum(dtype=float) for found in hashed_features(part)])
                ids = batch.column("doc_id").slice(part.start, part.stop - part.start).cast(pa.int64())
                chance = 1 / (1 + np.exp(-np.clip(sums + model.intercept, -500, 500)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(chance)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from the ``toxic`` column of ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
