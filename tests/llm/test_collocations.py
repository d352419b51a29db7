"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from calltrail.llm import collocations, key_filter


def plain(rows, minimum=30, longest=4, covered=80, kept=2000):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for width in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    for lang, count in counts.items():
        phrases, longer, rows = {p: a for p, a in count.items() if len(p) > 1 and a >= minimum}, Counter(), []
        for p, a in phrases.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[part] = max(longer[part], a)
        for p, a in phrases.items():
            if 100 * longer[p] < covered * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:kept], 1)]
    return sorted(found)


def made_texts() -> list[tuple]:
    draw = random.Random(2)
    words = ["of", "The", "a", "sea", "é", "ß", "x\xa0y", "don't", "-", "\x1c", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(700):
        text = draw.choices(words, weights, k=draw.randint(0, 60))
        if i % 3 == 0:
            text[len(text) // 2 : 0] = draw.choice(["salt and pepper", "on the other hand", "New York City", "a a a a a"]).split()
        rows.append(("".join(w + draw.choice([" ", " ", " ", "\t ", ", ", "\n", ". "]) for w in text), ["xx", "yy", None, "und"][i % 4]))
    return [*rows, *rows[:50], (None, "xx"), ("", None), (" \t\n.", "zz"), ("one two " * 30_000, "xx")]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(text, lang, "w", "k", 1, 2) for text, lang in made_texts()]
    return spark.createDataFrame(rows, "text string, lang string, words string, key string, n int, a int").repartition(13)


def test_collocations_match_a_plain_count(texts):
    found = collocations.top_collocations(texts)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain(made_texts())
    assert len(expected) > 40 and sorted(map(tuple, found.collect())) == expected


def test_other_limits_and_pieces_of_a_long_text(texts, monkeypatch):
    cut = collocations._texts
    monkeypatch.setattr(collocations, "_texts", lambda batches: cut(batches, 500))
    phrases = collocations.find_collocations(texts, longest=3, minimum=12, covered=50)
    expected = plain(made_texts(), minimum=12, longest=3, covered=50, kept=10**6)
    assert sorted(map(tuple, phrases.select("lang", "phrase", "a", "l", "r", "n", "score").collect())) == sorted(row[:1] + row[2:] for row in expected)


@pytest.mark.parametrize("words, count", [
    (2_000, lambda keys: collocations._short_counts(keys, 2, [], 0)),
    (5, lambda keys: collocations._exact_counts(keys, 3, [])),
])
def test_counting_takes_little_memory(words, count):
    keys = np.random.default_rng(1).integers(0, words, 1 << 22).astype(np.uint64)
    tracemalloc.start()
    try:
        rows = [len(batch) for batch in count(keys)]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(rows) > 50 and max(rows) <= 1 << 17
    assert most < 4.5 * keys.nbytes


def test_phrases_across_spans_are_found_once():
    keys = np.random.default_rng(2).integers(0, 9, 1_000).astype(np.uint64)
    for width in (2, 3, 4):
        (starts, phrases), = collocations._phrases(keys, width, [])
        assert starts.tolist() == [i for i in range(1_001 - width) if keys[i : i + width].all()]
        parts = list(collocations._phrases(keys, width, [], span=7))
        assert np.concatenate([p[0] for p in parts]).tolist() == starts.tolist()
        assert np.concatenate([p[1] for p in parts]).tolist() == phrases.tolist()


def test_texts_are_handled_a_few_at_a_time():
    batch = pa.record_batch({"text": ["a" * n for n in (3, 0, 30, 2, 2, 9)]})
    parts = list(collocations._few_texts([batch, batch[:0]], 10))
    assert sum((p.column("text").to_pylist() for p in parts), []) == batch.column("text").to_pylist()
    assert len(parts) > 3


def test_no_texts(spark):
    nothing = spark.createDataFrame([], "text string, lang string")
    assert collocations.top_collocations(nothing).count() == 0


def test_key_filter_lets_every_key_through(spark):
    keys = spark.range(50_000).select(F.xxhash64("id").alias("key"))
    bits = key_filter.send_filter(keys).value
    assert key_filter.may_hold(bits, keys.toPandas().key.to_numpy().view(np.uint64)).all()
    others = spark.range(50_000, 90_000).select(F.xxhash64("id").alias("key")).toPandas().key.to_numpy().view(np.uint64)
    assert key_filter.may_hold(bits, others).mean() < 0.01
