"""Packing of tokenized documents into training sequences of a fixed length.

Documents are placed by best fit, longest first. A local search then empties
sequences: the fuller ones take pieces from the emptier ones, by moving one
piece, exchanging one for one, or taking one for two. Each exchange raises the
sum of squared fills, so the search ends, and what is free gathers in few
sequences until they are empty.

The search runs in groups of ``GROUP`` pieces. The emptiest sequences of each
group, at most one piece in ``FAN_IN``, are taken apart and packed again
together with those of other groups, until one group is left. So free space is
not left behind in every group, and no task gets more than a group.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.bpe import _byte_letters
from tillroll.llm.graph import written
from tillroll.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096  # tokens of a sequence
END_ID = 1  # follows every document
GROUP = 20_000  # pieces packed in one task
FAN_IN = 50
_CACHED_BYTES = 100_000_000  # of the words whose ids a worker keeps
# Latin and Cyrillic letters that Unicode normalization leaves as they are and that have one lower-case letter each.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žА-яЁё"
_UNCOMMON = re.compile(rf"[^\t\n\r -~¡«»¿–—‘’“”…€{_LETTERS}]")
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s{_LETTERS}0-9]+")
_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


class WordEncoder:
    """Token ids of texts under a vocabulary that lower-cases them and ends words with ``</w>``.

    Words of common characters are merged by tiktoken, many at once: a space after each word stands for the ``</w>``.
    Words with other characters, or with special tokens, go to the tokenizers library, and their ids are kept.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids: dict[str, bytes] = {}
        self._size = 0
        with open(vocabulary, encoding="utf-8") as f:
            content = json.load(f)
        self._special = [t["content"] for t in content["added_tokens"]]
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in t.removesuffix("</w>")) + b" " * t.endswith("</w>"): i
            for t, i in content["model"]["vocab"].items() if t not in self._special
        }
        self._merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._uncommon_or_special = re.compile("|".join([_UNCOMMON.pattern, *map(re.escape, self._special)]))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers. A space always parts tokens, so texts are encoded between spaces."""
        uncommon = self._uncommon_or_special if any(s in text for s in self._special) else _UNCOMMON
        parts, done = [], 0
        while found := uncommon.search(text, done):
            start = text.rfind(" ", done, found.start()) + 1 or done
            end = text.find(" ", found.start())
            end = len(text) if end < 0 else end
            parts += [self._common(text[done:start]), self._word(text[start:end])]
            done = end
        return b"".join([*parts, self._common(text[done:])])

    def _common(self, text: str) -> bytes:
        words = _WORDS.findall(text.lower())
        return self._merges.encode_to_numpy(" ".join(words) + " ").astype("<u4").tobytes() if words else b""

    def _word(self, word: str) -> bytes:
        ids = self._ids.get(word)
        if ids is None:
            if self._size > _CACHED_BYTES:
                self._ids, self._size = {}, 0
            ids = self._ids[word] = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
            self._size += len(word) + len(ids) + 150
        return ids


@cache
def encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, built once."""
    return WordEncoder(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode every text, end it with ``END_ID``, and cut what is longer than ``capacity`` into pieces of that length.

    Per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). A null text counts as empty: one piece of one id. Rows with the same
    ``doc_id`` each have their own pieces.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append({"doc_id": doc_id, "piece": piece, "start": at // 4, "length": len(part) // 4, "ids": part})
                size += len(ids)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(rows, _PIECE)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _PIECE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``: each piece, longest first, goes where it leaves the least space."""
    lengths = list(lengths)
    bins: list[list[int]] = []
    by_space: dict[int, list[int]] = defaultdict(list)
    spaces = 0  # bit s is set when a bin has the space s
    for k in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = spaces >> lengths[k]
        if fitting:
            space = lengths[k] + (fitting & -fitting).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, at = capacity, len(bins)
            bins.append([])
        bins[at].append(k)
        left = space - lengths[k]
        if left:
            by_space[left].append(at)
            spaces |= 1 << left
    return bins


class _Lengths:
    """The pieces that emptier bins offer, by length."""

    def __init__(self):
        self.count: dict[int, int] = defaultdict(int)
        self.pieces: dict[int, list[int]] = defaultdict(list)
        self.present = 0  # bit n is set when a piece of length n is offered

    def add(self, length: int, piece: int) -> None:
        self.pieces[length].append(piece)
        self.count[length] += 1
        self.present |= 1 << length

    def remove(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.present ^= 1 << length

    def longest_up_to(self, length: int) -> int:
        return (self.present & ((1 << (length + 1)) - 1)).bit_length() - 1


def _given(bin_: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """What a bin can give for one piece: nothing, one piece or two, by their summed length."""
    one = {lengths[k]: k for k in bin_}
    given: dict[int, tuple[int, ...]] = {}
    seen: dict[int, int] = {}
    for k in bin_:
        for length, other in seen.items():
            given.setdefault(length + lengths[k], (other, k))
        if lengths[k] not in seen:
            seen[lengths[k]] = k
    return given | {length: (k,) for length, k in one.items()} | {0: ()}


def exchanged(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """One sweep of the local search over bins with free space; empty bins are left out.

    From the fullest to the emptiest, each bin makes the exchange that fills it most, until none fills it more. It
    takes from emptier bins only, so every exchange raises the sum of squared fills.
    """
    bins = sorted(([*b] for b in bins), key=lambda b: sum(lengths[k] for k in b), reverse=True)
    offered = _Lengths()
    home = {}
    for at, bin_ in enumerate(bins):
        for k in bin_:
            home[k] = at
            offered.add(lengths[k], k)
    for at, bin_ in enumerate(bins):
        for k in bin_:
            offered.remove(lengths[k])
        space = capacity - sum(lengths[k] for k in bin_)
        while space and bin_:
            gain, length, give = 0, 0, ()
            for size, pieces in _given(bin_, lengths).items():
                longest = offered.longest_up_to(size + space)
                if longest - size > gain:
                    gain, length, give = longest - size, longest, pieces
                    if gain == space:
                        break
            if not gain:
                break
            stack = offered.pieces[length]
            while home[stack[-1]] <= at:  # no longer offered: its bin has been filled
                stack.pop()
            taken = stack.pop()
            offered.remove(length)
            donor = home[taken]
            bins[donor].remove(taken)
            bin_.append(taken)
            home[taken] = at
            for k in give:
                bin_.remove(k)
                bins[donor].append(k)
                home[k] = donor
                offered.add(lengths[k], k)
            space -= gain
    return [b for b in bins if b]


def pack(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack pieces of the given lengths into few bins of ``capacity``: lists of positions in ``lengths``."""
    lengths = [int(n) for n in lengths]
    bins = best_fit(lengths, capacity)
    full = [b for b in bins if sum(lengths[k] for k in b) == capacity]
    rest = [b for b in bins if sum(lengths[k] for k in b) < capacity]
    while len(rest) > 1:
        better = exchanged(rest, lengths, capacity)
        fewer = len(better) < len(rest)
        full += [b for b in better if sum(lengths[k] for k in b) == capacity]
        rest = [b for b in better if sum(lengths[k] for k in b) < capacity]
        if not fewer:
            break
    return full + rest


def _packer(capacity: int, level: int, groups: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs the pieces of one group, and marks those to pack again with pieces of other groups."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins = sorted(pack(lengths, capacity), key=lambda b: -int(lengths[b].sum()))
        order = np.concatenate(bins)
        sizes = np.array([len(b) for b in bins])
        number = np.repeat(np.arange(len(bins)), sizes)
        ends = np.cumsum(lengths[order])
        first = np.cumsum(sizes) - sizes
        offsets = ends - lengths[order] - np.repeat(ends[first] - lengths[order[first]], sizes)
        fill = np.add.reduceat(lengths[order], first)
        after = np.cumsum(sizes[::-1])[::-1]  # pieces in this bin and all emptier ones
        handed_on = (fill < capacity) & (after <= max(len(rows) // FAN_IN, sizes[-1])) & (groups > 1)
        base = (level << 56) + (int(rows["packing_group"].iloc[0]) % groups << 20)
        return rows.iloc[order].assign(sequence_id=base + number, offset=offsets, packing_open=np.repeat(handed_on, sizes))

    return run


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece (``length``, and any other columns) in a sequence: adds ``sequence_id`` and ``offset``.

    Pieces of a sequence follow each other without gaps from offset 0. ``length`` must be from 1 to ``capacity``.
    Equal rows are separate pieces. Sequence ids are unique, without an order. Columns of ``pieces`` with the names of
    the added ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    rest = written(pieces.withColumn("packing_group", F.floor(F.rand(7) * (1 << 40))), "pieces")
    groups = max(-(-rest.count() // GROUP), 1)
    done = []
    level = 0
    while True:
        added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("packing_open", T.BooleanType())]
        schema = T.StructType([*rest.schema.fields, *added])
        key = F.pmod("packing_group", F.lit(groups))
        placed = written(rest.groupBy(key).applyInPandas(_packer(capacity, level, groups), schema), "packed")
        done.append(placed.where("not packing_open").select(*columns, "sequence_id", "offset"))
        if groups == 1:
            return reduce(DataFrame.unionByName, done)
        rest = placed.where("packing_open").drop("sequence_id", "offset", "packing_open")
        groups = max(groups // FAN_IN, 1)
        level += 1


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All texts of ``documents``, encoded and packed into sequences of ``CAPACITY`` tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
