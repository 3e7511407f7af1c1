"""Find benchmark passages in documents, also with small edits.

A passage of ``m`` bytes that stands in a text with at most ``k`` edits
shares at least ``m - Q + 1 - k * Q`` of its ``Q``-grams with the text, all
near one diagonal (text position minus passage position). So shared grams
are counted in diagonal bands that overlap by half, only bands with enough
of them are kept, and each kept region is aligned with the passage inside
its band to get the exact number of edits. Case and kind of white space
don't count.

A gram that a passage repeats, as a line of dashes does, counts once for each
place in the text, in all bands between its first and its last place in the
passage. That may keep more regions than needed, never fewer, and the work
grows with the text alone. Long texts are searched in overlapping pieces of
``PIECE_BYTES``, so a task needs little more memory for them than the text itself.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.textbytes import TextSlice, text_slices
from tillroll.sources.tables import read_table

Q = 12
# Edits allowed per byte of a passage.
EDIT_SHARE = 0.05
# Passages are searched in blocks of this many bytes, so what a task holds doesn't grow with their number.
BLOCK_BYTES = 4_000_000
PIECE_BYTES = 1 << 20
KNOWN_WINDOWS = 1_000  # regions of a passage whose alignment is remembered
_TABLE_BITS = 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[list(b"\t\n\v\f\r")] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position on, where so many follow."""
    n = max(len(data) - Q + 1, 0)
    if not n:
        return np.zeros(0, np.uint64)
    data = np.ascontiguousarray(data)
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))  # 8 bytes from each position
    mixed = words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ words[Q - 8 : Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed * np.uint64(0x7FB5D329728EA185)


def edit_budget(length: int) -> int:
    """Edits allowed in a passage of ``length`` bytes: few enough for one shared gram to remain."""
    return max(0, min(int(EDIT_SHARE * length), (length - Q) // Q))


@dataclass
class PassageIndex:
    """Distinct grams of each passage of a block, sorted, with their first and last place in it."""

    ids: list[int]
    passages: list[np.ndarray]
    grams: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    present: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray

    @staticmethod
    def of(items: list[tuple[int, str]]) -> PassageIndex:
        """Passages shorter than ``Q`` bytes are left out: they say too little to be recognised."""
        kept = [(i, _FOLD[np.frombuffer(t.encode(), np.uint8)]) for i, t in items if t and len(t.encode()) >= Q]
        grams = [_grams(p) for _, p in kept]
        everything = np.concatenate([*grams, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(kept)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)])
        order = np.argsort(everything, kind="stable")  # equal grams stay in the order of passage and place
        ranked, holder = everything[order], owner[order]
        new = np.ones(len(order) + 1, dtype=bool)
        new[1:-1] = (ranked[1:] != ranked[:-1]) | (holder[1:] != holder[:-1])
        first, last = place[order][new[:-1]], place[order][new[1:]]
        present = np.zeros(1 << _TABLE_BITS, dtype=bool)
        present[everything >> np.uint64(64 - _TABLE_BITS)] = True
        lengths = np.array([len(p) for _, p in kept], dtype=np.int64)
        budgets = np.array([edit_budget(n) for n in lengths], dtype=np.int64)
        ids, passages = [i for i, _ in kept], [p for _, p in kept]
        return PassageIndex(ids, passages, ranked[new[:-1]], holder[new[:-1]], first, last, present, lengths, budgets)


def _least_edits(passage: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Least edits from ``passage`` to a piece of ``window``, and where that piece ends.

    The window is longer than the passage by the width of the band: the
    piece may begin at any of the places that leaves.
    """
    steps = np.arange(len(window) - len(passage) + 1)
    cost = np.zeros(len(steps) + 1, dtype=np.int64)
    cost[-1] = len(window)
    for i, byte in enumerate(passage.tolist()):
        changed = cost[:-1] + (window[i : i + len(steps)] != byte)
        # A passage byte is missing from the text, or text bytes stand in between.
        np.minimum(changed, cost[1:] + 1, out=changed)
        cost[:-1] = np.minimum.accumulate(changed - steps) + steps
    k = int(np.argmin(cost[:-1]))
    return int(cost[k]), len(passage) + k


def aligned(passage: np.ndarray, text: np.ndarray, diagonal: int, width: int, known: dict[bytes, tuple[int, int, int]]) -> tuple[int, int, int]:
    """Least edits between ``passage`` and a piece of ``text`` that begins within ``width`` of ``diagonal``.

    Returns the edits and the piece's start and end. Beyond the ends of the text no byte matches.
    ``known`` keeps the results for this passage, since repetitive texts look alike in many places.
    """
    first = diagonal - width
    window = np.full(len(passage) + 2 * width, 256, dtype=np.int16)
    low, high = max(first, 0), max(min(first + len(window), len(text)), 0)
    window[low - first : max(high - first, low - first)] = text[low:high]
    verbatim = text[low:high].tobytes().find(passage.tobytes())
    if verbatim >= 0:
        return 0, low + verbatim, low + verbatim + len(passage)
    seen = window.tobytes()
    if seen not in known:
        if len(known) >= KNOWN_WINDOWS:
            known.clear()
        edits, end = _least_edits(passage, window)
        _, length = _least_edits(passage[::-1], np.append(window[:end][::-1], np.full(2 * width + len(passage), 256))[: len(window)])
        known[seen] = edits, end - length, end
    edits, start, end = known[seen]
    return edits, max(first + start, 0), min(first + end, len(text))


def _likely_bands(data: np.ndarray, begin: int, index: PassageIndex) -> np.ndarray:
    """Bands with enough shared grams in a piece of text that begins at ``begin``: ``passage << 40 | band``."""
    grams = _grams(data)
    at = np.flatnonzero(index.present[grams >> np.uint64(64 - _TABLE_BITS)])
    low, high = (np.searchsorted(index.grams, grams[at], side=s) for s in ("left", "right"))
    counts = high - low
    at, low, counts = at[counts > 0], low[counts > 0], counts[counts > 0]
    if not len(at):
        return np.zeros(0, np.int64)
    hits = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    owner = index.owner[hits]
    diagonal = np.repeat(at, counts) + begin + int(index.lengths.max())  # from 0 on
    half = index.budgets[owner] + 1
    # Band b holds the diagonals from b * half to (b + 2) * half. Each hit counts from its first band to its last.
    enters = owner << 40 | np.maximum((diagonal - index.last[hits]) // half - 1, 0)
    leaves = owner << 40 | ((diagonal - index.first[hits]) // half + 1)
    keys = np.concatenate([enters, leaves])
    order = np.argsort(keys)
    keys, shared = keys[order], np.cumsum(np.where(order < len(enters), 1, -1))
    final = np.append(keys[1:] != keys[:-1], True)
    keys, shared = keys[final], shared[final]
    owners = keys >> 40
    enough = np.flatnonzero(shared >= np.maximum(index.lengths[owners] - Q + 1 - index.budgets[owners] * Q, 1))
    widths = keys[np.minimum(enough + 1, len(keys) - 1)] - keys[enough]
    return np.repeat(keys[enough] - np.concatenate([[0], np.cumsum(widths)[:-1]])[: len(widths)], widths) + np.arange(widths.sum())


def passages_in(part: TextSlice, index: PassageIndex) -> list[tuple[int, int, int, int, int]]:
    """``(row, passage id, start, end, edits)`` of each passage found in the texts of a slice, in bytes."""
    if not index.ids:
        return []
    data = _FOLD[part.data]
    longest = int(index.lengths.max())
    overlap = longest + int(index.budgets.max())
    bands = [_likely_bands(data[k : k + PIECE_BYTES + overlap], k, index) for k in range(0, len(data), PIECE_BYTES)]
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    known: tuple[int, dict] = (-1, {})  # bands come sorted by passage
    verbatim: dict[tuple[int, int], int] = {}  # where the last passage without edits ends
    for key in np.unique(np.concatenate([*bands, np.zeros(0, np.int64)])).tolist():
        item = key >> 40
        if item != known[0]:
            known = item, {}
        passage, budget = index.passages[item], int(index.budgets[item])
        begin = (key & ((1 << 40) - 1)) * (budget + 1) - longest + budget + 1  # middle of the band
        # The text that holds the middle of the region.
        row = int(np.searchsorted(part.offsets, min(max(begin + len(passage) // 2, 0), len(data) - 1), side="right")) - 1
        begin, width = begin - int(part.offsets[row]), 2 * budget + 1
        if begin + 2 * width < verbatim.get((row, item), 0):
            continue  # whatever begins here overlaps a passage without edits, which counts before it
        edits, start, end = aligned(passage, data[part.offsets[row] : part.offsets[row + 1]], begin, width, known[1])
        if edits <= budget:
            found.setdefault((row, item), []).append((edits, start, end))
            if not edits and start >= verbatim.get((row, item), 0):
                verbatim[row, item] = end
    out = []
    for (row, item), regions in found.items():
        taken: list[tuple[int, int]] = []
        for edits, start, end in sorted(regions):  # bands overlap: of regions that do, the best counts
            k = bisect(taken, (start, end))
            if (not k or taken[k - 1][1] <= start) and (k == len(taken) or end <= taken[k][0]):
                taken.insert(k, (start, end))
                out.append((row, index.ids[item], start, end, edits))
    return sorted(out)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages found in documents: ``doc_id``, ``item_id``, ``start_byte``, ``end_byte``, ``edits``.

    One row per place where a passage stands; clean documents, null and empty
    texts have none. Each block of passages is compared with all documents.
    """
    schema = "doc_id long, item_id long, start_byte long, end_byte long, edits int"
    names = [c.split()[0] for c in schema.split(", ")]

    def search(items: list[tuple[int, str]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex.of(items)
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[part.start + r], *rest) for part in text_slices(batch.column("text")) for r, *rest in passages_in(part, index)]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = [pa.int64()] * 4 + [pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        return run

    texts = docs.select("doc_id", "text")
    found = None
    for items in _blocks(benchmark):
        more = texts.mapInArrow(search(items), schema)
        found = more if found is None else found.union(more)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in ``documents`` where a passage of ``benchmark`` stands."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
