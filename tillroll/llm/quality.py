"""Text quality by positive-unlabelled learning.

Trusted good documents are the positives; web text of unknown quality is the
unlabelled part, a mixture of good and bad. With the share of good texts in
the mixture (the class prior), the risk over positives and mixture equals
the risk over good and bad texts, so no bad example is needed. Its negative
part is kept from falling below zero, which stops the model from fitting the
sample by heart.

A text is described by a dozen shares (distinct words, repeated words,
symbols, digits, capitals and so on). Each is cut at quantiles, and the
model is a logistic regression over the pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import is_held_out, labelled_sample, text_sample
from tillroll.llm.textbytes import TextSlice, text_slices, word_hashes
from tillroll.sources.tables import read_table

# Documents that fitting reads at most, of each kind: the one bounded step of the classifier.
TRAINING_DOCUMENTS = 20_000
# A document is kept from this score on.
KEEP_FROM = 0.3
PIECES = 12
_KINDS = np.zeros((6, 256))
_KINDS[0, [b for b in range(128) if not chr(b).isalnum() and not chr(b).isspace()]] = 1
_KINDS[1, list(b"0123456789")] = 1
_KINDS[2, range(ord("A"), ord("Z") + 1)] = 1
_KINDS[3, list(b" \t\r\n\v\f")] = 1
_KINDS[4, list(b".,;:!?")] = 1
_KINDS[5, 128:] = 1
FEATURES = 13


def text_shares(part: TextSlice) -> np.ndarray:
    """One row of ``FEATURES`` measures per text of a slice; all 0 for an empty text."""
    n = part.stop - part.start
    out = np.zeros((n, FEATURES), dtype=np.float32)
    rows, hashes = word_hashes(part)
    bounds = np.searchsorted(rows, np.arange(n + 1))
    doubled = np.zeros(len(part.data), dtype=bool)
    doubled[1:] = (part.data[1:] == part.data[:-1]) & (_KINDS[0][part.data[1:]] > 0)
    for k in range(n):
        data = part.data[part.offsets[k] : part.offsets[k + 1]]
        words = hashes[bounds[k] : bounds[k + 1]]
        if not len(words):
            continue
        counts = np.unique(words, return_counts=True)[1]
        out[k, :6] = _KINDS @ np.bincount(data, minlength=256) / len(data)
        out[k, 6:] = (
            doubled[part.offsets[k] : part.offsets[k + 1]].mean(),
            len(counts) / len(words),
            len(counts) / np.sqrt(len(words)),
            counts.max() / len(words),
            (words[1:] == words[:-1]).sum() / len(words),
            len(data) / len(words),
            np.log1p(len(words)),
        )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Cuts of each measure, a weight per piece, and the intercept."""

    cuts: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, shares: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_pieces(shares, self.cuts) @ self.weights + self.intercept, -500, 500)))


def _pieces(shares: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For every measure and cut, whether the measure lies above the cut."""
    return (shares[:, :, None] > cuts[None]).reshape(len(shares), cuts.size).astype(np.float32)


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, l2: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative risk by full-batch Adam.

    risk = prior * loss(positives as good)
         + max(0, loss(unlabelled as bad) - prior * loss(positives as bad)).
    Without positives or unlabelled texts the model scores every text as the prior.
    """
    start = float(np.log(prior / (1 - prior)))
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros((FEATURES, 1), np.float32), np.zeros(FEATURES), start)
    # Cuts from both sides' quantiles, denser at the ends, where unusual texts lie.
    at = np.concatenate([[0.002, 0.01, 0.03], np.linspace(0.08, 0.92, PIECES - 6), [0.97, 0.99, 0.998]])
    cuts = np.concatenate([np.quantile(positives, at, axis=0), np.quantile(unlabelled, at, axis=0)]).T.astype(np.float32)
    p, u = (np.hstack([_pieces(x, cuts), np.ones((len(x), 1), np.float32)]) for x in (positives, unlabelled))
    w = np.zeros(p.shape[1], dtype=np.float32)
    w[-1] = start
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        good_p, good_u = 1 / (1 + np.exp(-(p @ w))), 1 / (1 + np.exp(-(u @ w)))
        slope = prior * (p.T @ (good_p - 1)) / len(p) + l2 * np.append(w[:-1], 0)
        if np.logaddexp(0, u @ w).mean() > prior * np.logaddexp(0, p @ w).mean():
            slope += u.T @ good_u / len(u) - prior * (p.T @ good_p) / len(p)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(cuts, w[:-1].astype(np.float64), float(w[-1]))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            ids = batch.column("doc_id").slice(part.start, part.stop - part.start).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(list(text_shares(part)), pa.list_(pa.float32()))], names=["doc_id", "shares"])


def _shares_of(rows: DataFrame) -> np.ndarray:
    """Measures of a bounded sample of texts, in the order of their ids."""
    table = rows.select("doc_id", "text").mapInArrow(_measured, "doc_id long, shares array<float>").toArrow().sort_by("doc_id")
    return np.array(table.column("shares").to_pylist(), dtype=np.float32).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on at most ``limit`` trusted good documents and ``limit`` documents of unknown quality.

    The class prior is estimated as the share of good texts among those
    judged so far, held-out ones apart.
    """
    judged = labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
    good, known = judged.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    prior = (good + 1) / (known + 2)
    positives = labelled_sample(docs, labels.where("quality = 1"), "quality", limit)
    return fit_positive_unlabelled(_shares_of(positives), _shares_of(text_sample(docs, limit)), prior)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of every document, empty and null texts too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(part.start, part.stop - part.start).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.score(text_shares(part)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score ``keep_from`` or more, with all their columns."""
    model = train(docs, labels)
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text_shares(part)) for part in text_slices(batch.column(text_at))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= keep_from))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from good texts marked in ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
