"""Token alignment, sequence packing and hard negatives against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import alignment, hard_negatives, packing
from tillroll.llm.bpe import VOCABULARY, _byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND, WORDS = (os.path.join(FOLDER, f) for f in (VOCABULARY, alignment.PIECES, packing.VOCABULARY))


def _links(text, first, second):
    """Groups of two token lists ``(id, bytes)`` that cover the same text."""
    groups, a, b, p, q = [], [], [], 0, 0
    while p < len(first) or q < len(second):
        if sum(len(t[1]) for t in first[:p]) <= sum(len(t[1]) for t in second[:q]) and p < len(first):
            a.append(first[p][0])
            p += 1
        else:
            b.append(second[q][0])
            q += 1
        if a and b and b"".join(t[1] for t in first[:p]) == b"".join(t[1] for t in second[:q]):
            groups.append((a, b))
            a, b = [], []
    return groups


def test_alignment_equals_brute_force(spark, odd_docs, odd_texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    letters = _byte_letters()
    one = Tokenizer.from_file(FIRST)
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=SECOND)
    texts = {i: t for i, t in odd_texts.items() if len(t or "") < 5_000}
    texts |= {50: "a  b \n c\t<|endoftext|> <s>", 51: "keeps no ▁ mark", 52: "   ", 53: " x  y" + " " * 30}
    groups = {}
    for i, text in texts.items():
        a = [(k, bytes(letters[c] for c in one.id_to_token(k))) for k in one.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(k, bytes([int(p[3:5], 16)]) if two.is_byte(k) else p.replace("▁", " ").encode()) for k in (two.encode(text) if text else []) for p in [two.id_to_piece(k)]]
        whole = (" " + (text or "")).encode()
        groups[i] = _links(text, a, b) if b"".join(t[1] for t in a) == whole == b"".join(t[1] for t in b) else []
    links = {i: [pair for g in found for pair in product(*g)] for i, found in groups.items()}
    docs = Counter(pair for found in links.values() for pair in set(found))
    highest = Counter()
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    expected = {
        i: (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[i]),
            ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in g),
            sum(docs[p] == highest[p[0]] for p in links[i]), sum(docs[p] for p in links[i]),
        )
        for i, g in groups.items()
    }
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, pairs string").repartition(3)
    found = alignment.with_link_counts(alignment.aligned(rows, FIRST, SECOND)).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found} == expected
    assert not expected[51][0] and expected[1][0]
    digests = {r.doc_id: r.groups for r in alignment.aligned(rows, FIRST, SECOND, digest=True).collect()}
    assert digests == {i: hashlib.sha256(e[4].encode()).hexdigest() if e[4] else "" for i, e in expected.items()}


def test_long_groups_are_linked_without_listing_every_pair():
    found = alignment.Aligner(FIRST, SECOND).align("x" + " " * 2_000_000 + "y")
    assert found["n_links"] >= found["n_a"] and sum(found["same_times"]) + sum(found["pairs_times"]) == found["n_links"]


def test_alignment_of_no_documents(no_docs):
    assert alignment.with_link_counts(alignment.aligned(no_docs, FIRST, SECOND)).count() == 0


@pytest.mark.parametrize("group", [packing.GROUP, 4])
def test_packed_documents_hold_the_librarys_ids(spark, odd_docs, odd_texts, monkeypatch, group):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "GROUP", group)
    monkeypatch.setattr(packing, "FAN_IN", 3)
    words = Tokenizer.from_file(WORDS)
    rows = packing.packed(packing.token_pieces(odd_docs, WORDS, 512), 512).collect()
    ids = {i: words.encode(t or "", add_special_tokens=False).ids + [1] for i, t in odd_texts.items()}
    found = {(r.doc_id, r.piece): (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows}
    assert found == {(i, k // 512): (k, part[k : k + 512]) for i, part in ids.items() for k in range(0, len(part), 512)}
    assert len(found) == len(rows)
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 512
    if group == packing.GROUP:
        assert len(fill) == -(-sum(map(len, ids.values())) // 512)


def test_common_words_are_encoded_without_a_library_call_for_each(monkeypatch):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    common = "aeinrstéüñßÉДжё'’-.,!?07\n\t    "
    texts = ["".join(rng.choices(common, k=400)) for _ in range(20)]  # made up for the test, so hardly a word comes twice
    other = "It's one<|endoftext|> e\u0301t 中文 İΣ x² \u00a0 \u0301 a|b <|endoftext|"
    library, words = Tokenizer.from_file(WORDS), packing.WordEncoder(WORDS)
    assert np.frombuffer(words.encode(other), "<u4").tolist() == library.encode(other, add_special_tokens=False).ids
    monkeypatch.setattr(words, "_tokenizer", None)
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_exchanges_empty_bins_that_best_fit_leaves():
    rng = random.Random(5)
    lengths = [rng.randint(900, 1500) for _ in range(5_000)]
    first, better = packing.best_fit(lengths, 4096), packing.pack(lengths, 4096)
    assert sorted(k for b in better for k in b) == list(range(len(lengths)))
    assert all(sum(lengths[k] for k in b) <= 4096 for b in better)
    assert len(better) < len(first)


def test_packing_of_no_documents(no_docs):
    assert packing.packed(packing.token_pieces(no_docs, WORDS)).count() == 0


def _negatives(rows, anchors):
    found = set()
    for a in (r for r in rows if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(a[1], r[1])), r[0], r[2]) for r in rows if r[0] != a[0])
        for p, i, _ in [s for s in scored if s[2] == a[2]][:5]:
            near = [s for s in scored if s[2] != a[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found |= {(a[0], i, k + 1, s[1], -p, -s[0]) for k, s in enumerate(near)}
    return found


@pytest.mark.parametrize("bucket", [8, hard_negatives.BUCKET_ROWS])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
    rng = random.Random(3)
    centres = [[rng.randint(-99, 99) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.randint(-30, 30) for x in centres[i % 4]], rng.randrange(3)) for i in range(300)]
    rows += [(300, [0] * 6, 1), (301, rows[7][1], 1), (302, rows[7][1], 2), (303, [1 << 24] * 6, 0)]
    odd = [(400, None, 1), (401, [1, None, 1, 1, 1, 1], 1), (402, [9] * 6, None), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, label int").withColumn("length", F.lit("x"))
    anchors = {*range(0, 300, 10), 7, 300, 303}
    found = hard_negatives.hard_negatives(table, F.col("vec_id").isin(*anchors)).collect()
    assert sorted(map(tuple, found)) == sorted(_negatives(rows, anchors))


def test_coordinate_ranges_leave_out_rows_but_none_that_can_reach():
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 9, (500, 4)).round().astype(np.int32)
    lengths = np.sqrt((vectors**2).sum(axis=1))
    bucket = hard_negatives.Bucket(np.arange(500), np.zeros(500), vectors, lengths)
    for a in range(50):
        rows = bucket.candidates(vectors[a] / lengths[a], 0.9)
        reaching = np.flatnonzero(vectors @ vectors[a] >= 0.9 * lengths[a] * lengths.max())
        assert rows is not None and len(rows) < 250 and set(reaching) <= set(rows)


def test_hard_negatives_of_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<int>, label int")
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0


def test_long_white_space_is_encoded_as_by_the_library(spark):
    import hashlib

    from tokenizers import Tokenizer

    from tillroll.llm import bpe

    texts = {1: " " * 2_000_000 + "x", 2: "a<|endoftext|>" + "\n " * 20_000 + "b"}
    found = bpe.encoded(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), FIRST).collect()
    library = Tokenizer.from_file(FIRST)
    expected = {i: ",".join(map(str, library.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    assert {r.doc_id: r.ids_sha256 for r in found} == {i: hashlib.sha256(ids.encode()).hexdigest() for i, ids in expected.items()}
