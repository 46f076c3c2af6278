"""Small tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents with odd rows: null and empty texts, copies, near copies, a long text, extra columns."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    passage, long = text(40), text(9000)
    texts = [None, "", " \n\t ", "Ünï 世界 ́x", "a", long, long + " end", "<|endoftext|> " + text(5)]
    texts += [text(rng.randint(1, 120)) for _ in range(40)]
    texts += [text(20) + " " + passage + " " + text(20) for _ in range(6)]
    texts += [texts[10]] * 5 + [texts[11] + " tail"] + ["line one\nline one\n" * 6]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
