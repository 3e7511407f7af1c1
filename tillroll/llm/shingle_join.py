"""Groups of documents whose word-shingle sets overlap: an exact Jaccard self-join.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. The join runs in three steps:

1. Every document gets its set's hash and a few dozen keys, each a hash of
   several minima of the set. Documents that share a key are possible
   partners. The number of keys is chosen so that a pair just at the
   threshold shares none with a probability of ``MISS`` at most.
2. Possible partners are gathered into groups, and groups beyond
   ``BLOCK_SHINGLES`` are cut into blocks that meet pairwise, so a task's
   memory is bounded however large a group is.
3. In each task an inverted index answers one T-occurrence query per
   document, by DivideSkip: the short posting lists are merged and counted,
   and only documents with enough hits there are probed in the long lists
   by binary search. What remains has the exact overlap and becomes a link.

Equal sets are joined once, through their smallest document id. A document
already connected to another one in its task isn't compared with it again,
which leaves the groups the same and spares groups of copies their square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.graph import components, with_figures, written
from tillroll.llm.textbytes import TextSlice, mix, shingle_sets, text_slices
from tillroll.sources.tables import read_table

MISS = 1e-9
# Shingles in one block of a group; a task holds two blocks and their index at a time.
BLOCK_SHINGLES = 1_000_000
# Share of a document's posting lists that count as long and are probed, not merged.
LONG_SHARE = 0.5
_MINIMA_PER_KEY = {0.9: 8, 0.8: 6}
# Elements put in all orders at a time, few enough for the processor's cache.
_PICKED_AT_ONCE = 256


def key_plan(percent: int) -> tuple[int, int]:
    """(keys, minima per key) for a threshold in percent, missing at most ``MISS`` of pairs at it."""
    share = percent / 100
    minima = next((m for least, m in _MINIMA_PER_KEY.items() if share >= least), 3)
    return (1 if percent >= 100 else math.ceil(math.log(MISS) / math.log1p(-(share**minima)))), minima


@cache
def _orders(n: int) -> np.ndarray:
    """Odd factors; multiplying by one puts hashes in another order."""
    return np.random.default_rng(7).integers(1 << 20, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _group_keys(found: np.ndarray, keys: int, minima: int) -> np.ndarray:
    """``keys`` hashes, each of ``minima`` elements that two sets pick alike with their similarity.

    Each pick is the set's least element under an order of its own, whatever
    the size of the set, so sets of any two sizes can share keys.
    """
    short = (found >> np.uint64(32)).astype(np.uint32)
    orders = _orders(keys * minima)
    parts = (short[k : k + _PICKED_AT_ONCE] for k in range(0, len(short), _PICKED_AT_ONCE))
    picks = np.min([np.multiply.outer(part, orders).min(axis=0) for part in parts], axis=0).reshape(minima, keys)
    weights = mix(np.arange(1, minima + 1, dtype=np.uint64)) | np.uint64(1)
    return mix(weights @ picks.astype(np.uint64) + np.arange(keys, dtype=np.uint64)).view(np.int64)


def _set_hash(found: np.ndarray) -> int:
    return int((mix(found).sum(dtype=np.uint64) + np.uint64(len(found))).view(np.int64))


def _signed(words: int, percent: int):
    keys, minima = key_plan(percent)
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.int64()), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sets = shingle_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.start, part.stop - part.start).cast(pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                        pa.array([_group_keys(s, keys, minima) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    schema=schema,
                )

    return run


def t_occurrence_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``(i, j)`` that connect all sets whose Jaccard similarity reaches ``percent``.

    Enough links are returned to connect the same groups as all links would.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    lists, at = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes[order])
    by_list = np.argsort(at, kind="stable")
    owners = owner[by_list]  # posting lists one after the other, each ascending
    heads = np.searchsorted(at[by_list], np.arange(len(lists) + 1))
    places = at[by_list] * n + owners  # for binary search of (list, document)
    own = np.concatenate([[0], np.cumsum(sizes[order])])
    group = np.arange(n)
    links = []
    for q in range(1, n):
        mine = at[own[q] : own[q + 1]]
        size = len(mine)
        least = -(-percent * size // 100)  # overlap that any partner of at most this size needs
        lengths = heads[mine + 1] - heads[mine]
        long = min(int(LONG_SHARE * size), least - 1)
        ranked = mine[np.argsort(lengths, kind="stable")]
        short, probed = ranked[: size - long], ranked[size - long :]
        short = short[heads[short + 1] - heads[short] > 1]
        if not len(short):
            continue
        hits = np.bincount(np.concatenate([owners[a:b] for a, b in zip(heads[short], heads[short + 1], strict=True)]), minlength=n)
        partners = np.flatnonzero(hits[:q] >= least - long)
        partners = partners[np.argsort(-hits[partners], kind="stable")]
        while len(partners := partners[group[partners] != group[q]]):
            p, partners = int(partners[0]), partners[1:]
            want = probed * n + p
            found = np.searchsorted(places, want)
            shared = int(hits[p]) + int((places[np.minimum(found, len(places) - 1)] == want).sum())
            if 100 * shared >= percent * (size + int(own[p + 1] - own[p]) - shared):
                links.append((int(order[p]), int(order[q])))
                group[group == group[q]] = group[p]
    return links


def _search(words: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        pairs = [(ids[a], ids[b]) for a, b in t_occurrence_links(sets, percent)] if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []
        for batch in batches:
            cells = list(zip(*(batch.column(c).to_pylist() for c in ("group", "i", "j")), strict=True))
            numbers, hashes = batch.column("doc_id").to_pylist(), batch.column("set_hash").to_pylist()
            for part in text_slices(batch.column("text")):
                for k, found in enumerate(shingle_sets(part, words), part.start):
                    if cells[k] != cell:
                        yield linked(ids, sets)
                        cell, ids, sets = cells[k], [], []
                    if len(found) and _set_hash(found) == hashes[k]:  # else another text under the same id
                        ids.append(numbers[k])
                        sets.append(found)
        yield linked(ids, sets)

    return run


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by shingle-set similarity of at least ``percent``.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; other columns are
    ignored. One row per input row: ``doc_id``, ``n_shingles`` (distinct
    ``words``-word shingles; a shorter text is one shingle as a whole) and
    ``component_id``, the smallest ``doc_id`` reachable by links. A null or
    wordless text has no shingles and is linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = written(
        docs.mapInArrow(_signed(words, percent), "doc_id long, n_shingles long, set_hash long, keys array<long>"),
        "shingle-sets",
    )
    n = signed.count()
    filled = signed.where("set_hash is not null")
    keyed = filled.select("set_hash", F.explode("keys").alias("key"))
    hubs = (F.min("set_hash").alias("hub"), F.max("set_hash").alias("top"), F.count("*").alias("sets"))
    shared = keyed.groupBy("key").agg(*hubs).where("hub < top")
    partners = with_figures(keyed, shared, ["key"], "sets", n * key_plan(percent)[0])
    possible = components(
        partners.where("set_hash != hub").select(F.col("set_hash").alias("a"), F.col("hub").alias("b")), "possible-partners"
    )
    first = filled.groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies")
    )
    members = written(first.drop("copies").join(possible.withColumnRenamed("node", "set_hash"), "set_hash"), "members")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("sets")
    )
    members = with_figures(members, blocks, ["component"], "sets", n).withColumn("block", F.expr("pmod(xxhash64(set_hash), blocks)"))
    cells = (
        docs.join(members, "doc_id")
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(
            F.col("component").alias("group"),
            F.least("block", "other").alias("i"),
            F.greatest("block", "other").alias("j"),
            "doc_id",
            "set_hash",
            "text",
        )
    )
    links = cells.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j").mapInArrow(
        _search(words, percent), "a long, b long"
    )
    connected = components(links, "similar-documents").withColumnRenamed("node", "first_id")
    named = first.select("set_hash", "copies", F.col("doc_id").alias("first_id")).join(connected, "first_id", "left")
    named = named.select("set_hash", "copies", F.coalesce("component", "first_id").alias("component_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    alone = signed.where("set_hash is null").withColumn("component_id", F.col("doc_id"))
    return with_figures(filled, named, ["set_hash"], "copies", n).select(columns).union(alone.select(columns))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that a similar document with a smaller id stands for."""
    groups = similar_groups(docs, words, percent)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in ``documents``: 3-word shingles, similarity of 90 % or more."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)
