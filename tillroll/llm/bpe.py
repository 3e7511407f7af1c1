"""Byte-pair encoding and decoding of whole documents, with reuse of chunks that documents share.

A text is cut where a hash of the last eight bytes hits a pattern, so equal
passages are cut alike wherever they stand, and the ids of a chunk seen
before are taken from a cache. A cut may fall inside a word. Each join is
therefore repaired: the stretch from the last sure token boundary before the
cut to the first one after it is encoded by itself. A single space between
two visible characters is such a boundary, because the split pattern always
begins a new piece there, whatever stands around it. Where the stretch
doesn't decode to its own bytes, or no sure boundary exists, the text is
encoded without cuts. So the ids are those of the uncut text.

A cache belongs to one Python worker and holds a bounded number of chunks.
Nothing is shuffled: ids carried from task to task would be more bytes than
the texts they stand for.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.textbytes import text_slices
from tillroll.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BITS = 9  # chunks of 512 bytes on average
CACHED_CHUNKS = 50_000
_LONGEST_CACHED = 2_000  # bytes of a kept chunk
# The split pattern of tiktoken gives up on longer runs of white space. The tokenizers library doesn't.
_LONG_SPACE = re.compile(r"\s{10000}")
# First bytes that a space is surely parted from what precedes it: visible characters. The
# bytes left out begin control characters or white space beyond ASCII.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def _byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: visible ones as themselves, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ChunkEncoder:
    """Encodes and decodes texts with one vocabulary file, keeping the ids of recent chunks."""

    def __init__(self, vocabulary: str):
        import tiktoken

        self._vocabulary, self._plain = vocabulary, None
        with open(vocabulary, encoding="utf-8") as f:
            content = json.load(f)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = {s.encode(): i for s, i in special.items()}
        self.token_bytes = {i: t for t, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        self._written = {i: str(i).encode() for i in self.token_bytes}
        self._chunks: dict[bytes, tuple[bytes, bytes]] = {}

    def ids(self, text: bytes) -> list[int]:
        """Token ids of a text encoded in one piece. Special tokens in it count as such."""
        if any(s in text for s in self._special):
            parts = re.split(b"(" + b"|".join(map(re.escape, self._special)) + b")", text)
            return [i for p in parts for i in ([self._special[p]] if p in self._special else self.plain_ids(p))]
        return self.plain_ids(text)

    def plain_ids(self, text: bytes) -> list[int]:
        """Token ids of a text in which special tokens are plain text."""
        written = text.decode()
        if not _LONG_SPACE.search(written):
            return self._encoding.encode_ordinary(written)
        if self._plain is None:
            from tokenizers import Tokenizer

            self._plain = Tokenizer.from_file(self._vocabulary)
            self._plain.encode_special_tokens = True
        return self._plain.encode(written, add_special_tokens=False).ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def written(self, ids: Iterable[int]) -> bytes:
        return b",".join(map(self._written.__getitem__, ids))

    def _chunk(self, text: bytes) -> tuple[bytes, bytes]:
        """Ids of a chunk joined by commas, and the bytes that they decode to."""
        known = self._chunks.get(text)
        if known is None:
            ids = self.ids(text)
            known = self.written(ids), self.decode(ids)
            if len(text) <= _LONGEST_CACHED:
                if len(self._chunks) >= CACHED_CHUNKS:
                    self._chunks.clear()
                self._chunks[text] = known
        return known

    def encode(self, text: bytes, bounds: list[int]) -> tuple[int, bytes, bytes]:
        """Encode a text in pieces that end at ``bounds``.

        Returns the number of tokens, their ids joined by commas, and the bytes that they decode to.
        """
        parts = [self._chunk(text[a:b]) for a, b in zip([0, *bounds], [*bounds, len(text)], strict=True) if a < b]
        ids, decoded = b",".join([p[0] for p in parts]), b"".join([p[1] for p in parts])
        if decoded != text:
            whole = self.ids(text)
            ids, decoded = self.written(whole), self.decode(whole)
        return (ids.count(b",") + 1 if ids else 0), ids, decoded


def piece_bounds(data: np.ndarray) -> np.ndarray:
    """Where to part a text: the sure token boundaries on both sides of each content-defined cut."""
    if len(data) < 16:
        return np.zeros(0, dtype=np.int64)
    data = np.ascontiguousarray(data)
    last = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))  # the 8 bytes up to each position
    cuts = np.flatnonzero(last * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CHUNK_BITS) == 0) + 8
    sure = np.flatnonzero((data[:-1] == 32) & _VISIBLE[data[1:]])
    if not len(sure) or not len(cuts):
        return np.zeros(0, dtype=np.int64)
    at = np.searchsorted(sure, cuts, side="right")
    return np.unique(np.concatenate([sure[at[at > 0] - 1], sure[at[at < len(sure)]]]))


@cache
def encoder(vocabulary: str) -> ChunkEncoder:
    """The worker's encoder for a vocabulary file, built once."""
    return ChunkEncoder(vocabulary)


def encoded(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Encode and decode every text with a byte-level BPE vocabulary file that all workers can read.

    Per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the text decoded from them),
    and ``ids``, the token ids themselves, if ``with_ids``.
    A null text counts as empty and has no tokens.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                counts, ids_hashes, text_hashes, tokens = [], [], [], []
                for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True):
                    data = part.data[a:b]
                    count, ids, decoded = bpe.encode(data.tobytes(), piece_bounds(data).tolist())
                    counts.append(count)
                    ids_hashes.append(hashlib.sha256(ids).hexdigest())
                    text_hashes.append(hashlib.sha256(decoded.decode(errors="replace").encode()).hexdigest())
                    if with_ids:
                        tokens.append(np.fromstring(ids, dtype=np.int32, sep=",") if ids else np.zeros(0, dtype=np.int32))
                numbers = batch.column("doc_id").slice(part.start, part.stop - part.start).cast(pa.int64())
                columns = {
                    "doc_id": numbers, "n_tokens": pa.array(counts, pa.int64()),
                    "ids_sha256": pa.array(ids_hashes, pa.string()), "decoded_sha256": pa.array(text_hashes, pa.string()),
                }
                if with_ids:
                    columns["ids"] = pa.array(tokens, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every text of ``documents``."""
    return encoded(read_table(spark, data_dir, "documents"), vocabulary_path())
