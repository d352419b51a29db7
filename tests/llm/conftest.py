"""Small documents made up for these tests, with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component long, words string, spans string"


def make_texts(seed: int = 0) -> list[str | None]:
    """Texts of random made-up words: copies, edited copies, shared passages, odd ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a b c", text(30_000)]
    for _ in range(12):
        base = text(120).split()
        texts.append(" ".join(base))
        for edits in (0, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy).capitalize())
    passage = text(40)
    texts += [f"{text(30)}\n{passage}.\n{text(30)}" for _ in range(10)]
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return make_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with further columns whose names operators use themselves."""
    rows = [(i, t, "xx" if i % 3 else None, "s", len(t or ""), 1, "w", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
