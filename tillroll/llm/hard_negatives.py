"""Mining of hard negatives: rows of another label that score close to, but below, an anchor's positives.

Scores are inner products of integer vectors, so they are exact. Rows lie in
blocks of similar length; every anchor visits each block that can reach its
lower score limit. In a block, buckets of rows in descending length keep one
sorted list per coordinate. From the angle that a row may have to the anchor at
most, the anchor's largest coordinates give each a feasible range of values;
only rows within all ranges are scored. Where the ranges keep most of a bucket,
all of its rows are scored by one matrix product instead.

Anchors stream through a block, so a task holds one block and one batch of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.graph import written

BLOCK_ROWS = 200_000
LEAST_BLOCKS = 32  # so that small tables are searched by many tasks, too
BUCKET_ROWS = 1_024
FOCUS = 3  # coordinates of an anchor that choose candidates
LARGEST = 1 << 26  # of a component, so that scores fit a long
_FOUND = pa.schema([("anchor_id", pa.int64()), ("key", pa.int64()), ("key_score", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Bucket:
    """Rows of similar length with a sorted list of values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        unit = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.values = np.take_along_axis(unit, self.order, axis=0)

    def candidates(self, unit: np.ndarray, least_cosine: float) -> np.ndarray | None:
        """Positions of rows that may have the cosine to the anchor's direction, or None for all of them.

        Lengths in a bucket differ, so ``least_cosine`` must hold for the longest row and be positive.
        """
        widest = np.arccos(min(least_cosine, 1.0)) + 1e-9
        kept = None
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            angle = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(angle + widest, np.pi)) - 1e-9, np.cos(max(angle - widest, 0.0)) + 1e-9
            a, b = np.searchsorted(self.values[:, f], low), np.searchsorted(self.values[:, f], high, side="right")
            if 2 * (b - a) < len(self.ids):
                rows = self.order[a:b, f]
                kept = rows if kept is None else np.intersect1d(kept, rows, assume_unique=True)
        return kept


def _buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets of a block, longest rows first. Exact copies of a row, with its id, count once."""
    keep = np.unique(ids, return_index=True)[1]
    ids, labels, vectors = ids[keep], labels[keep], vectors[keep]
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = (order[k : k + BUCKET_ROWS] for k in range(0, len(order), BUCKET_ROWS))
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def _best(found: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((found[0], -found[1]))[:k]
    return found[0][order], found[1][order]


def search(buckets: list[Bucket], anchor: dict, vectors: np.ndarray, k: int, same_label: bool) -> list[dict]:
    """First ``k`` rows for each range of scores of each anchor. ``anchor`` has lists by name, one entry an anchor."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    units = vectors / np.maximum(lengths, 1)[:, None]
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    best = [[none for _ in ranges] for ranges in anchor["ranges"]]
    least = np.array([min(r["low"] for r in ranges) for ranges in anchor["ranges"]], dtype=np.int64)
    for bucket in buckets:
        reach = lengths * bucket.longest
        exact = np.float64 if reach.max(initial=0) < 2**52 else np.int64  # products of doubles are exact below 2**53
        everywhere, chosen = [], []
        for a in np.flatnonzero(least <= reach + 1).tolist():
            cosine = least[a] / reach[a] if reach[a] else 0.0
            rows = bucket.candidates(units[a], cosine) if cosine > 0 else None
            if rows is None:
                everywhere.append(a)
            elif len(rows):
                chosen.append((a, rows, bucket.vectors[rows].astype(exact) @ vectors[a].astype(exact)))
        if everywhere:
            scores = vectors[everywhere].astype(exact) @ bucket.vectors.astype(exact).T
            chosen += [(a, None, s) for a, s in zip(everywhere, scores, strict=True)]
        for a, rows, scores in chosen:
            hits = np.flatnonzero(scores >= least[a])
            at = hits if rows is None else rows[hits]
            right = ((bucket.labels[at] == anchor["label"][a]) == same_label) & (bucket.ids[at] != anchor["anchor_id"][a])
            ids, scores = bucket.ids[at[right]], scores[hits[right]].astype(np.int64)
            if not len(ids):
                continue
            limits = []
            for r, span in enumerate(anchor["ranges"][a]):
                inside = (scores >= span["low"]) & (scores <= span["high"])
                if inside.any():
                    joined = tuple(np.concatenate(p) for p in zip(best[a][r], (ids[inside], scores[inside]), strict=True))
                    best[a][r] = _best(joined, k)
                limits.append(best[a][r][1][-1] if len(best[a][r][1]) == k else span["low"])
            least[a] = min(limits)
    return [
        {"anchor_id": anchor["anchor_id"][a], "key": span["key"], "key_score": span["score"], "vec_id": i, "score": s}
        for a, ranges in enumerate(anchor["ranges"])
        for span, (ids, scores) in zip(ranges, best[a], strict=True)
        for i, s in zip(ids.tolist(), scores.tolist(), strict=True)
    ]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), dtype=np.int32)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _first_in_range(blocks: DataFrame, anchors: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows for each range of each anchor, over all blocks: ``(anchor_id, key, key_score, vec_id, score, rank)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, buckets = None, [], None
        for batch in batches:
            kinds = batch.column("block").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if kinds[start] // 2 != block:
                    block, rows, buckets = kinds[start] // 2, [], None
                vectors = _matrix(part.column("vector"), width)
                if not kinds[start] % 2:
                    rows.append((part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors))
                    continue
                if buckets is None:
                    buckets = _buckets(*(np.concatenate(c) for c in zip(*rows, strict=True))) if rows else []
                    rows = []
                for at in range(0, part.num_rows, BUCKET_ROWS):
                    some = part.slice(at, BUCKET_ROWS)
                    anchor = {"anchor_id": some.column("vec_id").to_pylist(), "label": some.column("label").to_pylist(), "ranges": some.column("ranges").to_pylist()}
                    yield pa.RecordBatch.from_pylist(search(buckets, anchor, vectors[at : at + BUCKET_ROWS], k, same_label), _FOUND)

    # One row a block, so the table of their longest rows is small.
    reach = blocks.groupBy("block").agg(F.max("length").alias("longest"))
    least = F.array_min(F.transform("ranges", lambda r: r["low"]))
    visits = anchors.join(F.broadcast(reach), least <= F.col("length") * F.col("longest") + 1).drop("longest")
    rows = blocks.withColumn("ranges", F.lit(None).cast(anchors.schema["ranges"].dataType)).withColumn("is_anchor", F.lit(False))
    both = rows.unionByName(visits.withColumn("is_anchor", F.lit(True)))
    n = blocks.select("block").distinct().count()
    found = both.repartition(max(n, 1), "block").sortWithinPartitions("block", "is_anchor").drop("length")
    found = found.mapInArrow(run, "anchor_id long, key long, key_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _range(key, score, low, high):
    return F.struct(*(F.lit(v).cast("long").alias(n) for n, v in {"key": key, "score": score, "low": low, "high": high}.items()))


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives from ``rows``: ``vec_id``, ``vector`` (whole numbers) and ``label``.

    ``is_anchor`` is a condition on the rows. An anchor's positives are the
    first ``positives`` other rows of its label by score; for each, its
    negatives are the first ``negatives`` rows of other labels that have
    between ``low`` and ``high`` percent of the positive's score. Ties go to
    the smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in any of the three columns or in the vector, or with a
    component beyond ``LARGEST``, take no part. Shorter vectors count as
    ending in zeros. Exact copies of a row count once; an id must not have
    several vectors. Other columns are ignored.
    """
    usable = rows.where("vec_id is not null and label is not null and vector is not null").where(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    )
    usable = usable.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<int>"), is_anchor.alias("chosen"),
        F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("length"),
    )
    n = max(LEAST_BLOCKS, -(-rows.count() // BLOCK_ROWS))
    blocks = written(usable.repartitionByRange(n, F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id()), "blocks")
    width = blocks.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors = blocks.where("chosen").drop("block", "chosen").dropDuplicates(["vec_id"])
    blocks = blocks.drop("chosen")
    everything = _range(None, None, -(1 << 62), 1 << 62)
    found = _first_in_range(blocks, anchors.withColumn("ranges", F.array(everything)), width, positives, same_label=True)
    # A score s is in the range when low * p <= 100 * s <= high * p; whole numbers round inwards.
    p = F.col("score")
    span = _range(F.col("vec_id"), p, -F.floor(-p * low / 100), F.floor(p * high / 100))
    spans = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(span).alias("ranges"))  # at most ``positives`` of them
    found = _first_in_range(blocks, anchors.join(written(spans, "positives"), "vec_id"), width, negatives, same_label=False)
    return found.select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("key_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
