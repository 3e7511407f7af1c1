"""Odd documents, made up for the tests: null, empty, very long, repeated and tied texts, and clashing column names."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int) -> str:
    """Made-up running text, the same for the same seed."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "was"]
    return " ".join(rng.choice(common) if rng.random() < 0.3 else f"w{rng.randrange(5000)}" for _ in range(words))


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"


@pytest.fixture(scope="session")
def odd_texts():
    base = prose(1, 300)
    edited = base.replace(" the ", " a ", 1)
    passage = prose(2, 120)
    return {
        1: base, 2: base, 3: edited, 4: None, 5: "", 6: " \t\n ", 7: "one", 8: "Ünïcode 日本語 text 🙂",
        9: prose(3, 200) + "\n" + passage, 10: passage + " " + prose(4, 200), 11: prose(5, 30_000), 12: "spam " * 400,
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i, t, None if i == 7 else "en", "s", len(t or ""), None, "k") for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)
