"""Which tokens of one tokenizer stand for which tokens of another, over a whole collection.

Both token sequences of a text cover the same bytes. Where tokens of both end
at the same byte, the text is cut into groups, and the tokens of a group are
linked with each other. Most groups hold one token of each, with equal bytes.
For those, an array fixed beforehand gives the second id for the first, so they
are counted in vectors as long as the vocabulary. Only pairs of other tokens
are shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import VOCABULARY, ChunkEncoder
from tillroll.llm.graph import with_figures, written
from tillroll.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
_IDS = 1 << 16  # more than either vocabulary has
_ARRAYS = ["same", "same_times", "pairs", "pairs_times"]


class Aligner:
    """Encodes texts with a byte-level BPE vocabulary file and a sentencepiece model, and links their tokens."""

    def __init__(self, vocabulary: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self._first = ChunkEncoder(vocabulary)
        self._second = SentencePieceProcessor(model_file=pieces)
        names = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self._second_bytes = [
            bytes([int(n[3:5], 16)]) if self._second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        n = max(self._first.token_bytes) + 1
        self._lengths = np.zeros(n, np.int64), np.array([len(b) for b in self._second_bytes])
        by_bytes = {}
        for i, b in enumerate(self._second_bytes):
            if not (self._second.is_control(i) or self._second.is_unknown(i)):
                by_bytes[b] = i  # a whole piece stands after the single byte with the same value
        self.same = np.full(n, -1)
        for i, b in self._first.token_bytes.items():
            self._lengths[0][i] = len(b)
            self.same[i] = by_bytes.get(b, -1)

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of space and text by both tokenizers, or None for an empty text or one that they don't keep."""
        if not text:
            return None
        data = (" " + text).encode()
        second = self._second.encode(text)
        if b"".join(map(self._second_bytes.__getitem__, second)) != data:
            return None
        # The first vocabulary has a token for every byte and changes none.
        return np.array(self._first.plain_ids(data), np.int64), np.array(second, np.int64)

    def align(self, text: str) -> dict:
        """Groups and links of one text. ``groups`` reads ``a1,a2|b1;a3|b2,b3`` in bytes, with the ids in text order."""
        ids = self.ids(text)
        if ids is None:
            return dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], 0) | {"groups": b""} | {c: [] for c in _ARRAYS}
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self._lengths, ids, strict=True)]
        stops = []
        for own, other in (ends, ends[::-1]):  # tokens that end where one of the other side does
            marked = np.zeros(other[-1] + 1, bool)
            marked[other] = True
            stops.append(np.flatnonzero(marked[own]) + 1)
        sizes = [np.diff(s, prepend=0) for s in stops]
        links = sizes[0] * sizes[1]
        single = links == 1
        a, b = (i[s[single] - 1] for i, s in zip(ids, stops, strict=True))
        keys, times = [], []
        small = (links <= _IDS) & ~single
        # All pairs of a group's tokens, for all groups of several tokens at once.
        group = np.repeat(np.flatnonzero(small), links[small])
        within = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
        more_a = ids[0][stops[0][group] - sizes[0][group] + within // sizes[1][group]]
        more_b = ids[1][stops[1][group] - sizes[1][group] + within % sizes[1][group]]
        found = np.unique(np.concatenate([a * _IDS + b, more_a * _IDS + more_b]), return_counts=True)
        keys.append(found[0])
        times.append(found[1])
        for g in np.flatnonzero(links > _IDS):  # long groups hold few different tokens
            (a, n_a), (b, n_b) = (np.unique(i[s[g] - z[g] : s[g]], return_counts=True) for i, s, z in zip(ids, stops, sizes, strict=True))
            keys.append((a[:, None] * _IDS + b).ravel())
            times.append((n_a[:, None] * n_b).ravel())
        if len(keys) > 1:
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            time = np.zeros(len(key), np.int64)
            np.add.at(time, at, np.concatenate(times))
        else:
            key, time = keys[0], times[0]
        a, b = key >> 16, key & (_IDS - 1)
        same = self.same[a] == b
        return {
            "n_a": len(ids[0]), "n_b": len(ids[1]), "n_groups": len(stops[0]), "n_links": int(links.sum()), "groups": _written(ids, stops),
            "same": a[same], "same_times": time[same], "pairs": key[~same], "pairs_times": time[~same],
        }


@cache
def _names() -> np.ndarray:
    """Every id after each of three marks, as rows of ASCII bytes filled up with zeros."""
    return np.array([f"{mark}{i}" for mark in ",;|" for i in range(_IDS)], "S6").view(np.uint8).reshape(-1, 6)


def _written(ids: tuple[np.ndarray, np.ndarray], stops: list[np.ndarray]) -> bytes:
    """Groups as text: each id after the mark that parts it from the one before."""
    codes = [i.copy() for i in ids]
    for mark, (side, stop) in enumerate(zip(codes, stops, strict=True), start=1):
        side[np.concatenate([[0], stop[:-1]])] += mark * _IDS
    order = np.empty(len(codes[0]) + len(codes[1]), dtype=np.int64)
    # A first-side token stands after all second-side tokens of earlier groups, and the other way round.
    group = [np.repeat(np.arange(len(s)), np.diff(s, prepend=0)) for s in stops]
    order[np.arange(len(codes[0])) + np.concatenate([[0], stops[1]])[group[0]]] = codes[0]
    order[np.arange(len(codes[1])) + stops[0][group[1]]] = codes[1]
    letters = _names()[order].ravel()
    return letters[letters != 0].tobytes()[1:]


@cache
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """The worker's aligner for two vocabulary files, built once."""
    return Aligner(vocabulary, pieces)


_FIELDS = [("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"), ("groups", "string")]


def aligned(docs: DataFrame, vocabulary: str, pieces: str, digest: bool = False) -> DataFrame:
    """Align the tokens of every text under a byte-level BPE vocabulary file and a sentencepiece model.

    Per document: ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups and of links; ``groups`` as text;
    and the different linked id pairs with how often each is linked: pairs of equal bytes by their first id in
    ``same``, others as first id * 65536 + second id in ``pairs``. A text that is null or empty, or that a tokenizer
    doesn't give back byte for byte, has no tokens. Special tokens in a text are plain text.

    The groups are a few times longer than their text. With ``digest``, ``groups`` is the SHA-256 of them in
    hexadecimal, taken where they are made, and stays '' without tokens.
    """
    schema = ", ".join(["doc_id long", *(f"{n} {t}" for n, t in _FIELDS), *(f"{n} array<long>" for n in _ARRAYS)])
    arrow = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n, _ in _FIELDS[:4]), ("groups", pa.string()), *((n, pa.list_(pa.int64())) for n in _ARRAYS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(vocabulary, pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                found = [both.align(t.as_py() or "") for t in some.column("text")]
                for f in found:
                    f["groups"] = hashlib.sha256(f["groups"]).hexdigest() if digest and f["groups"] else f["groups"].decode()
                columns = [some.column("doc_id"), *(pa.array([f[c] for f in found], arrow.field(c).type) for c in arrow.names[1:])]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per first id of a pair of equal bytes, counted in one vector a task."""
    counts = np.zeros(_IDS, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column("same").flatten().to_numpy(), minlength=_IDS)
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["a", "docs"])


def with_link_counts(documents: DataFrame) -> DataFrame:
    """Add to documents from ``aligned`` how common their links are in the collection.

    The count of an id pair is the number of documents that hold it linked. ``n_best`` is the number of links whose
    count is the highest of their first id, ties included, and ``count_sum`` the sum of counts over all links. Rows
    with the same ``doc_id`` count as separate documents.
    """
    documents = written(documents.withColumn("row", F.monotonically_increasing_id()), "aligned")
    equal = documents.select("same").mapInArrow(_tally, "a long, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))
    pairs = written(documents.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "pairs")
    # One row per id of the first vocabulary, whatever the size of the collection.
    equal = written(equal, "equal-pairs")
    first = F.floor(F.col("pair") / _IDS)
    highest = equal.unionByName(pairs.select(first.alias("a"), "docs")).groupBy("a").agg(F.max("docs").alias("highest"))
    highest = written(highest, "highest")
    figures = pairs.withColumn("a", first).join(F.broadcast(highest), "a").select("pair", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    counts, best = np.zeros(_IDS, np.int64), np.zeros(_IDS, np.int64)
    for r in equal.join(highest, "a").collect():
        counts[r.a], best[r.a] = r.docs, r.docs == r.highest

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = batch.column("same").flatten().to_numpy(), batch.column("same_times").flatten().to_numpy()
            stops = np.concatenate([[0], np.cumsum(np.diff(batch.column("same").offsets.to_numpy()))])
            totals = [np.concatenate([[0], np.cumsum(v[ids] * times)]) for v in (best, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(t[stops[1:]] - t[stops[:-1]]) for t in totals)], names=["row", "n_best", "count_sum"])

    own = documents.select("row", "same", "same_times").mapInArrow(sums, "row long, n_best long, count_sum long")
    links = documents.select("row", F.explode(F.arrays_zip("pairs", "pairs_times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.pairs_times").alias("times"))
    n = pairs.agg(F.sum("docs")).first()[0] or 0
    other = with_figures(links, figures, ["pair"], "docs", n).select("row", (F.col("times") * F.col("best")).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum"))
    totals = own.unionByName(other).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return documents.drop(*_ARRAYS).join(totals, "row").drop("row")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment of every text of ``documents``, with a digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES)
    found = aligned(read_table(spark, data_dir, "documents"), *files, digest=True)
    return with_link_counts(found.withColumnRenamed("groups", "groups_sha256"))
