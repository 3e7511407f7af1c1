"""Remove long passages that repeat anywhere in a collection, byte for byte.

Every string of ``LENGTH`` bytes that starts at two places is a repeat, and
all bytes under one go. The strings aren't listed, since there are as many as
bytes. Instead:

1. From each window of ``LENGTH`` bytes, the ``GRAM``-byte string with the
   least hash is chosen as its anchor. Equal windows choose alike, so repeats
   meet at their anchors, and neighbouring windows mostly share one. An anchor
   stands for the region of its windows.
2. Regions that are equal as a whole are repeats throughout. Anchors that
   occur once hold none. Only the regions in between, at the ends of
   repeats, need their text.
3. Their texts are sorted by what follows the anchor: a suffix array of the
   places that matter. A scan with a stack walks through its tree of common
   prefixes. Where groups of suffixes meet, they are merged in the order of
   what precedes the anchor, and neighbours there show how far a repeat
   reaches to the left. This finds every occurrence, not just those next to
   each other in the array.

An anchor with more than ``GROUP`` different regions isn't gathered in one
task. The windows of its regions are counted by their hashes, which gives
the same result and is combined before the shuffle.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.graph import with_figures, work_table, written
from tillroll.llm.textbytes import mix, prefix_sums, range_hashes, text_slices
from tillroll.sources.tables import read_table

LENGTH = 400
GRAM = 120
GROUP = 1_000
_SPAN = "doc_id long, low int, high int"
_PLACE = "doc_id long, place int, low int, high int, anchor long, region long"


def anchors(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Anchors of a text: position, first and last window start, hash of the anchor, hash of its region."""
    windows = len(data) - length + 1
    if windows < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    sums = prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    hashes = range_hashes(sums, at, at + gram)
    # The hash decides and then the position, so the first of equal strings is chosen.
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    span = length - gram + 1
    padded = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    chosen = (np.minimum(after[:windows], before[span - 1 : span - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    high = np.append(low[1:], windows) - 1
    place = chosen[low]
    region = mix(range_hashes(sums, low, high + length) + (place - low).astype(np.uint64))
    return place, low, high, hashes[place], region


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "place", "low", "high", "anchor", "region"]
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for part in text_slices(batch.column("text")):
            found = [anchors(part.data[a:b]) for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)]
            owners = pa.array(np.arange(part.start, part.stop).repeat([len(f[0]) for f in found]))
            place, low, high, anchor, region = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [pa.array(ids, pa.int64()).take(owners)]
            columns += [pa.array(c.astype(np.int32)) for c in (place, low, high)] + [pa.array(c.view(np.int64)) for c in (anchor, region)]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two byte strings."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


def repeated_reaches(texts: list[tuple[bytes, int]], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For texts around a common anchor, which of their ``length``-byte strings others have at the same place.

    ``texts`` holds each text and the position of its anchor. Per text, the
    result lists ranges of the number of bytes that such strings have before the anchor.
    """
    after = [t[at:] for t, at in texts]
    before = [t[:at][::-1] for t, at in texts]
    suffixes = sorted(range(len(texts)), key=after.__getitem__)
    leftward = {k: rank for rank, k in enumerate(sorted(range(len(texts)), key=before.__getitem__))}
    by_rank = {rank: k for k, rank in leftward.items()}
    found: list[list[tuple[int, int]]] = [[] for _ in texts]

    def merged(group: list[int], more: list[int], depth: int) -> list[int]:
        """Join two groups of left ranks whose texts share ``depth`` bytes from the anchor on."""
        if len(group) < len(more):
            group, more = more, group
        for rank in more:
            k = bisect(group, rank)
            for other in group[max(k - 1, 0) : k + 1]:
                reach = _common(before[by_rank[rank]], before[by_rank[other]])
                if reach + depth >= length:
                    for text in (by_rank[rank], by_rank[other]):
                        found[text].append((max(length - depth, 0), reach))
            group.insert(k, rank)
        return group

    stack: list[tuple[int, list[int]]] = []
    for k, text in enumerate(suffixes):
        if k:
            shared = _common(after[suffixes[k - 1]], after[text])
            _, group = stack.pop()
            while stack and stack[-1][0] >= shared:
                depth, wider = stack.pop()
                group = merged(wider, group, depth)
            stack.append((shared, group))
        stack.append((length, [leftward[text]]))
    group = stack.pop()[1] if stack else []
    while stack:
        depth, wider = stack.pop()
        group = merged(wider, group, depth)
    return found


def _open_regions(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, list[dict]]]:
    """Per text with open regions: its key, its bytes and those regions."""
    wanted, ids = batch.column("open"), batch.column("doc")
    for part in text_slices(batch.column("text")):
        for k in range(part.start, part.stop):
            if wanted[k].is_valid:
                yield ids[k].as_py(), part.data[part.offsets[k - part.start] : part.offsets[k - part.start + 1]], wanted[k].as_py()


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut open regions out of their texts."""
    names = ["key", "doc_id", "place", "low", "high", "around"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        rows = []
        for doc, data, regions in _open_regions(batch):
            for r in regions:
                rows.append((r["anchor"], doc, r["place"], r["low"], r["high"], data[r["low"] : r["high"] + LENGTH].tobytes()))
                if len(rows) > 20_000:
                    yield made(rows)
                    rows = []
        yield made(rows)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the windows of open regions by their hashes."""
    for batch in batches:
        for doc, data, regions in _open_regions(batch):
            sums = prefix_sums(data)
            for r in regions:
                starts = np.arange(r["low"], r["high"] + 1)
                hashes = range_hashes(sums, starts, starts + LENGTH).view(np.int64)
                place = pa.array(starts.astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(starts), doc)), place, place], names=["key", "doc_id", "low", "high"])


def _reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of regions that come sorted by anchor."""

    def spans(group: list[tuple]) -> pa.RecordBatch:
        out = []
        if len(group) > 1:
            reaches = repeated_reaches([(around, place - low) for _, place, low, _, around in group])
            for (doc_id, place, low, high, _), ranges in zip(group, reaches, strict=True):
                out += [(doc_id, max(place - b, low), min(place - a, high)) for a, b in set(ranges) if max(place - b, low) <= min(place - a, high)]
        columns = list(zip(*out, strict=True)) or [[]] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], names=["doc_id", "low", "high"]
        )

    key, group = None, []
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "place", "low", "high", "around")), strict=True)
        for row in rows:
            if row[0] != key:
                if len(group) > 1:
                    yield spans(group)
                key, group = row[0], []
            group.append(row[1:])
    yield spans(group)


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """All places of the anchors that occur at more than one place."""
    places = docs.select(F.col("doc").alias("doc_id"), "text").mapInArrow(_anchored, _PLACE)
    with work_table(places, "anchors") as found:
        several = found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
        with work_table(several, "repeated-anchors") as several:
            return written(with_figures(found, several, ["anchor"], "places", found.count()).drop("places"), "shared-anchors")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Where strings of ``LENGTH`` bytes start that also start elsewhere: ``doc`` and ranges ``low`` to ``high``.

    ``docs`` has a key ``doc`` that is never null, and ``text``.
    """
    shared = _shared_anchors(docs)
    regions = shared.groupBy("anchor", "region").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "place", "low", "high")).alias("first")
    )
    regions = written(regions, "regions")
    copied = regions.where("copies > 1").select("anchor", "region", "copies")
    equal = with_figures(shared, copied, ["anchor", "region"], "copies", shared.count()).select("doc_id", "low", "high")
    # Of equal regions one stands for all, so that others can be compared with it.
    different = regions.groupBy("anchor").agg(F.count("*").alias("regions")).where("regions > 1")
    wanted = with_figures(regions.select("anchor", "first"), different, ["anchor"], "regions", regions.count())
    wanted = wanted.select(F.col("first.doc_id").alias("doc"), F.struct("anchor", "first.place", "first.low", "first.high").alias("region"), "regions")

    def by_text(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc").agg(F.collect_list("region").alias("open"))

    # A left join of all columns, with texts left out by a condition: so ``without_repeats`` shuffles the same table,
    # and Spark does it once for both.
    texts = docs.repartition("doc").join(by_text(wanted.where(F.col("regions") <= GROUP)), "doc", "left")
    texts = texts.withColumn("text", F.when(F.col("open").isNotNull(), F.col("text")))
    cut = texts.mapInArrow(_regions, "key long, doc_id long, place int, low int, high int, around binary")
    reached = cut.repartition("key").sortWithinPartitions("key").mapInArrow(_reached, _SPAN)

    # Few texts hold regions of very large groups. Written, so that Spark knows how few, and needn't shuffle all texts.
    many = written(by_text(wanted.where(F.col("regions") > GROUP)), "large-groups")
    listed = written(docs.join(many, "doc").mapInArrow(_windows, "key long, " + _SPAN), "windows")
    repeated = listed.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    counted = with_figures(listed, repeated, ["key"], "times", listed.count()).select("doc_id", "low", "high")
    return equal.union(reached).union(counted).withColumnRenamed("doc_id", "doc")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the bytes of repeated passages.

    Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept``, the remaining bytes. All copies of a passage go.
    A null text counts as empty, and texts under ``LENGTH`` bytes stay whole.
    Rows are told apart by id and text, so one id may have several texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            spans = batch.column("spans")
            for part in text_slices(batch.column("text")):
                removed, stretches, kept = [], [], []
                for k, (a, b) in enumerate(zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True), part.start):
                    change = np.zeros(b - a + 1, dtype=np.int32)
                    for r in spans[k].as_py() or ():
                        change[r["low"]] += 1
                        change[r["high"] + LENGTH] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    removed.append(int(gone.sum()))
                    stretches.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if b > a else 0)
                    kept.append(part.data[a:b][~gone].tobytes())
                ids = batch.column("doc_id").slice(part.start, part.stop - part.start)
                rest = [pa.array(c, pa.int64()) for c in (np.diff(part.offsets), removed, stretches)]
                yield pa.RecordBatch.from_arrays([ids, *rest, pa.array(kept, pa.binary())], names=names)

    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long"), "text")
    spans = repeated_windows(docs).groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return docs.repartition("doc").join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeat_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages that repeat over 400 bytes or more.

    ``kept_sha256`` is the digest of the exact bytes. In ``text``, a character that lost some of its bytes is U+FFFD.
    """
    left = without_repeats(read_table(spark, data_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)
