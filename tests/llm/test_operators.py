"""The text-collection operators against brute force, exact round trips and planted cases."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, fingerprints, graph, pseudonyms, quality, repeats, shingle_join, token_totals, toxicity, warc
from tillroll.llm.textbytes import text_slices
from tillroll.sources.tables import read_table


def _shingles(text, words):
    found = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, 1))} - {()}


def _groups(texts, words, percent):
    sets = {i: _shingles(t, words) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(odd_docs, odd_texts, words, percent):
    found = {r[0]: tuple(r[1:]) for r in shingle_join.similar_groups(odd_docs, words, percent).collect()}
    assert found == _groups(odd_texts, words, percent)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies_of_slightly_different_length(spark, words, percent):
    texts = {}
    for n in range(120, 141):  # pairs of n and n + 1 shingles, and of n and n + 9
        for more in (1, 9):
            text = [f"w{n}-{more}-{k}" for k in range(n + more + words - 1)]
            texts |= {len(texts): " ".join(text[:-more]), len(texts) + 1: " ".join(text)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r[0]: tuple(r[1:]) for r in shingle_join.similar_groups(docs, words, percent).collect()}
    assert found == _groups(texts, words, percent)
    assert all(found[k][1] == found[k + 1][1] for k in range(0, len(texts), 2))


def test_similar_groups_in_several_blocks(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(60)]
    texts = {}
    for i in range(40):  # a chain of small edits: neighbours are similar, the ends aren't
        words[rng.randrange(60)] = f"x{i}"
        texts[i] = " ".join(words)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r[0]: tuple(r[1:]) for r in shingle_join.similar_groups(docs, 3, 80).collect()}
    assert found == _groups(texts, 3, 80)


def test_rows_keep_their_figures_whether_keys_are_frequent_or_not(spark, monkeypatch):
    rows = spark.createDataFrame([(k % 3 * (k % 2), k) for k in range(30)], "key int, row int")
    figures = rows.groupBy("key").agg(F.count("*").alias("times"), F.max("row").alias("last")).where("key != 2")
    expected = sorted(rows.join(figures, "key").collect())
    for frequent in (1, 2, 1_000):  # no key, one key, all keys
        monkeypatch.setattr(graph, "FREQUENT", frequent)
        found = graph.with_figures(rows, figures, ["key"], "times", 30)
        assert found.columns == ["key", "row", "times", "last"] and sorted(found.collect()) == expected


@pytest.mark.parametrize("frequent", [1, 10, 1_000])
def test_components_of_stars_and_chains(spark, monkeypatch, frequent):
    monkeypatch.setattr(graph, "FREQUENT", frequent)
    links = [(0, k) for k in range(10, 40)] + [(99, k) for k in range(50, 80)] + [(k, k + 1) for k in range(100, 120)]
    found = {tuple(r) for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = [[0, *range(10, 40)], [*range(50, 80), 99], range(100, 121)]
    assert found == {(node, min(group)) for group in groups for node in group}


def test_repeats_equal_brute_force(odd_docs, odd_texts, monkeypatch):
    data = {i: (t or "").encode() for i, t in odd_texts.items()}
    seen: dict[bytes, int] = {}
    for text in data.values():
        for p in range(len(text) - repeats.LENGTH + 1):
            part = hashlib.blake2b(text[p : p + repeats.LENGTH], digest_size=12).digest()
            seen[part] = seen.get(part, 0) + 1
    expected = {}
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - repeats.LENGTH + 1):
            if seen[hashlib.blake2b(text[p : p + repeats.LENGTH], digest_size=12).digest()] > 1:
                gone[p : p + repeats.LENGTH] = True
        expected[i] = (int(gone.sum()), bytes(b for b, g in zip(text, gone, strict=True) if not g))
    assert expected[1][0] and expected[9][0] and expected[12][0] and not expected[11][0]
    for largest_group in (repeats.GROUP, 1):  # with 1, every open region is counted by its windows
        monkeypatch.setattr(repeats, "GROUP", largest_group)
        found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(odd_docs).collect()}
        assert found == expected


def test_common_prefix_tree_equals_brute_force():
    rng = random.Random(8)
    length = 12
    for _ in range(200):
        texts = []
        for _ in range(rng.randint(2, 9)):
            left, right = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(2))
            texts.append(((left + "XYZ" + right).encode(), len(left)))
        found = repeats.repeated_reaches(texts, length)
        for k, (text, at) in enumerate(texts):
            for o in range(length - 2):
                part = text[at - o : at - o + length] if at >= o else b""
                others = (t[a - o : a - o + length] for j, (t, a) in enumerate(texts) if j != k and a >= o)
                repeated = len(part) == length and part in others
                assert repeated == any(a <= o <= b for a, b in found[k])


def test_encoding_equals_the_tokenizers_library(odd_docs, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    for r in bpe.encoded(odd_docs, bpe.vocabulary_path()).collect():
        ids = plain.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((odd_texts[r.doc_id] or "").encode()).hexdigest()


def test_token_totals_follow_changes_and_ignore_repeated_batches(spark, odd_docs):
    root = tempfile.mkdtemp(prefix="run-")
    assert token_totals.totals(spark, root).isEmpty()
    counts = token_totals.counted(odd_docs, bpe.vocabulary_path(), "v1")
    before = {r.doc_id: r.n_tokens for r in counts.collect()}
    for _ in range(2):
        token_totals.commit(token_totals.signed(counts, 1), root, 0)
    rest = counts.where("doc_id != 1").withColumn("n_tokens", F.expr("if(doc_id = 2, 7L, n_tokens)"))
    token_totals.commit(token_totals.changes(counts, rest), root, 1)
    totals = token_totals.totals(spark, root).collect()
    assert sum(r.n_tokens for r in totals) == sum(before.values()) - before[1] - before[2] + 7
    assert sum(r.n_documents for r in totals) == len(before) - 1
    token_totals.commit(token_totals.signed(rest, 1), root, 1)  # a complete batch is final
    assert token_totals.totals(spark, root).collect() == totals
    token_totals.commit(token_totals.signed(rest, -1), root, 2)
    assert token_totals.totals(spark, root).isEmpty()


def test_token_totals_of_no_documents(spark, no_docs):
    root = tempfile.mkdtemp(prefix="run-")
    token_totals.commit(token_totals.signed(token_totals.counted(no_docs, bpe.vocabulary_path(), "v1"), 1), root, 0)
    assert token_totals.totals(spark, root).isEmpty()


def test_pseudonyms_keep_format_links_and_other_text(spark):
    # Made up for this test; none of these belongs to anybody.
    texts = [
        "card 4111 1111 1111 1111, again 4111-1111-1111-1111 but not 4111111111111112",
        "mail bob.34@mail7.example.com from 97.51.17.173 not 300.1.1.1", "born 2024-02-29, not 2023-02-30",
        "call +1 (017) 555-7713", "number 123-45-6789 not 666-45-6789", None, "", "plain text 12 of 3.5",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    first, second = re.findall(r"(?:\d{4}[ -]){3}\d{4}", found[0])
    assert first.replace(" ", "") == second.replace("-", "") != "4111111111111111"
    assert sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(first.replace(" ", "")))) % 10 == 0
    for kept, text in (("4111111111111112", 0), ("300.1.1.1", 1), ("@mail7.example.com", 1), ("2023-02-30", 2), ("+1 (", 3), ("666-45-6789", 4)):
        assert kept in found[text]
    for gone, text in (("bob.34", 1), ("97.51.17.173", 1), ("2024-02-29", 2), ("555-7713", 3), ("123-45-6789", 4)):
        assert gone not in found[text]
    assert found[5:] == texts[5:]


def test_card_numbers_beside_other_numbers(spark):
    # Made up for this test: numbers that payment companies give for trials.
    texts = [
        "4111 1111 1111 1111", "4111 1111 1111 1111 12/27", "4111111111111111 123", "12 4111111111111111", "5555 4111-1111-1111-1111 7",
        "4111111111111111 378282246310005", "4111111111111111 555-123-4567", "\ufdd0 4111111111111111 \ufdd012\ufdd0", "10 12 14 16 18 20 22 24 26",
        "9111111111111110 123456789012",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    card = found[0].replace(" ", "")
    assert card != "4111111111111111"
    spaced, hyphened = found[0], found[0].replace(" ", "-")
    assert found[1:5] == [f"{spaced} 12/27", f"{card} 123", f"12 {card}", f"5555 {hyphened} 7"]
    assert found[5].startswith(f"{card} ") and "378282246310005" not in found[5] and len(found[5]) == len(texts[5])
    assert found[6].startswith(f"{card} ") and "123-4567" not in found[6]
    assert found[7:9] == [f"\ufdd0 {card} \ufdd012\ufdd0", texts[8]]
    assert found[9] != texts[9] and found[9].endswith(" 123456789012")


def test_phone_numbers_of_several_countries(spark):
    # Made up for this test; none of these belongs to anybody.
    phones = [
        "+49 30 12345678", "030 12345678", "(030) 123 456 78", "030/12345678", "+49 (0)30 12345678", "0049 30 12345678",
        "+33 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "+33612345678", "+34 612 345 678", "612 34 56 78",
        "+44 20 7946 0958", "020 7946 0958", "01 23 45 67 89", "91 123 45 67", "+1 555-123-4567", "(555) 123-4567",
    ]
    others = ["1 612 345 678 people", "650 000 000 euros", "ISSN 0378-5955", "ISBN 0-306-40615-2", "in 2019 2020 2021"]
    docs = spark.createDataFrame(list(enumerate([f"call {p}, or write" for p in phones] + others)), "doc_id long, text string")
    found = [r.text for r in pseudonyms.pseudonymised(docs, "k").orderBy("doc_id").collect()]
    own = []
    for phone, text in zip(phones, found, strict=False):
        new = text.removeprefix("call ").removesuffix(", or write")
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", phone) and new != phone
        country = re.match(r"(?:\+|00)(?:1|33|34|44|49)(?: \(0\))?|\(?0|", phone)[0]
        assert new.startswith(country)
        own.append(re.sub(r"\D", "", new[len(country) :]))
    assert [len(set(own[a:b])) for a, b in ((0, 6), (6, 12), (12, 14), (16, 18))] == [1, 1, 1, 1]
    assert found[len(phones) :] == others


def test_number_permutation_is_one_to_one(spark):
    rows, columns = F.lit(7).cast("long"), F.lit(31).cast("long")
    moved = spark.range(7 * 31).select(pseudonyms.permuted_number(F.col("id"), rows, columns, "k").alias("m")).collect()
    assert sorted(r.m for r in moved) == list(range(7 * 31)) != [r.m for r in moved]


def test_repeats_of_texts_that_share_an_id(spark, odd_texts):
    """Each text loses its own repeats, whatever other texts have its id, or none."""
    passage = odd_texts[1][:600]
    texts = [(1, "x" + passage), (1, "short"), (None, passage + "y"), (None, None), (2, "z" * 399)]
    found = repeats.without_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    kept = sorted(((r.doc_id or 0), bytes(r.kept)) for r in found)
    assert kept == [(0, b""), (0, b"y"), (1, b"short"), (1, b"x"), (2, b"z" * 399)]


def test_repeat_free_documents_hold_their_remaining_text(spark, odd_texts, tmp_path):
    """The text that is left comes with its counts; a character cut by a passage is marked."""
    passage = odd_texts[1][:600]
    # Both texts go on with the first byte of a two-byte character, so it belongs to the passage.
    texts = [(1, f"one:{passage}é end"), (2, f"two;{passage}è"), (3, "short"), (4, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeats.repeat_free_documents(spark, str(tmp_path)).collect()}
    assert {k: r.text for k, r in found.items()} == {1: "one:\ufffd end", 2: "two;\ufffd", 3: "short", 4: ""}
    assert found[1].n_removed == len(passage.encode()) + 1
    assert found[1].kept_sha256 == hashlib.sha256(b"one:\xa9 end").hexdigest()


def test_passages_in_long_repetitive_texts():
    """A line of three million dashes is searched piece by piece, and passages with dashes are found in it."""
    rule, table = "-" * 200, "| a | b |" + "-" * 120 + "| total |"
    index = decontamination.PassageIndex.of([(1, rule), (2, table), (3, "-" * 11)])
    text = "-" * 2_000_000 + table + "-" * 1_000_000
    (part,) = text_slices(pa.array([text]))
    found = decontamination.passages_in(part, index)
    assert [f[2:] for f in found if f[1] == 2] == [(2_000_000, 2_000_000 + len(table), 0)]
    rules = [f[2:] for f in found if f[1] == 1]
    # Only beside the table and at the end of the text are there too few dashes for a passage without edits.
    assert all(edits == 0 or min(abs(start - 2_000_000), len(text) - start) < 400 for start, _, edits in rules)
    # One passage after the other, each within a band's width of the one before, except where the table stands.
    gaps = [start - end for (_, end, _), (start, _, _) in zip(rules, rules[1:], strict=False)]
    assert min(gaps) >= 0 and sum(gap > 20 for gap in gaps) <= 1 and sum(gaps) < 300_000


def test_benchmark_passages_are_found_with_edits(spark, odd_docs, odd_texts):
    passage = odd_texts[11][5000:5300]
    edited = passage[:100] + "#" + passage[101:200] + passage[202:]
    items = spark.createDataFrame([(1, edited), (2, "nothing of this kind stands anywhere in these texts at all"), (3, None), (4, "one")], "item_id long, text string")
    found = decontamination.contaminated(odd_docs, items).collect()
    assert [(r.doc_id, r.item_id, r.edits) for r in found] == [(11, 1, 3)]
    assert abs(found[0].start_byte - 5000) <= 3 and abs(found[0].end_byte - 5300) <= 3
    assert decontamination.without_benchmark(odd_docs, items).count() == len(odd_texts) - 1


def test_fingerprints(odd_docs, odd_texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(odd_docs).collect()}
    ids = sorted(odd_texts)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = odd_texts[i] or "", odd_texts[following] or ""
        n = len(text) // 4
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - n] + other[:n]).encode()).hexdigest()
    assert rows[1].fingerprint == rows[2].fingerprint and rows[1].near_next == 1
    assert rows[2].near_next > 0.9 and rows[9].near_edited > 0.4 > rows[10].near_next


def test_fingerprints_without_common_words(spark):
    lists = [" ".join(["stock", "list", *(f"{name}{k}" for k in range(120))]) for name in ("bolt", "nail", "screw")]
    docs = spark.createDataFrame(list(enumerate(lists)), "doc_id long, text string")
    for r in fingerprints.fingerprint_edits(docs).collect():
        assert r.near_edited > 0.4 and r.near_next < 0.1


def test_archives_round_trip(spark):
    page = "<p>made-up page</p>" * 100
    pages = [(1, "http://a.example/x y", page), (2, None, page), (3, "http://b.example/", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "é" * 600)]
    root = tempfile.mkdtemp(prefix="run-") + "/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), root, "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, root).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 3) if i in (1, 2) else ("response", None))
    damaged = warc.record(1, "u", 4, "0" * 40, b"text", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.parsed(damaged)


@pytest.mark.parametrize("scores, label, least", [(quality.quality_scores, "quality", 0.9), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_classifiers_on_held_out_labels(spark, medium_dir, scores, label, least):
    labels = read_table(spark, medium_dir, "labels")
    rows = scores(spark, medium_dir).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r[label] for r in rows) >= least * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_empty_and_odd_tables(spark, odd_docs, no_docs, odd_texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for docs, n in ((no_docs, 0), (odd_docs, len(odd_texts))):
        assert quality.score(docs, quality.train(docs, labels)).count() == n
        assert toxicity.score(docs, toxicity.train(docs, labels)).count() == n
        assert decontamination.contaminated(docs, items).isEmpty()
        assert pseudonyms.pseudonymised(docs, "k").count() == n
    assert shingle_join.similar_groups(no_docs).isEmpty()
    assert repeats.without_repeats(no_docs).isEmpty()
    assert fingerprints.fingerprint_edits(no_docs).isEmpty()
    assert bpe.encoded(no_docs, bpe.vocabulary_path()).isEmpty()
