"""The whole way from documents to packed sequences, over made-up English-like texts."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from calltrail.llm.token_ids import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, part int"
COMMON = "the of and to in is was for on that with as by at from it his an were are which this".split()


def sentence(draw, words):
    return " ".join(draw.choice(COMMON) if draw.random() < 0.45 else draw.choice(words) for _ in range(14)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: 120 documents, a copy, one with a benchmark passage, junk, and odd rows."""
    draw, folder = random.Random(5), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(draw.choices("aeiourstlnmdc", k=draw.randint(3, 9))) for _ in range(900)]
    texts = ["\n".join(sentence(draw, words) for _ in range(12)) for _ in range(120)]
    passage = " ".join(draw.choices(words, k=24))
    texts += [texts[3], f"{texts[4][:400]} {passage} {texts[5][:400]}", "#|# " * 300, "too short", "", None]
    rows = [(i, t, "en", None if i % 7 == 0 else "web", len(t or ""), "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_clean_documents_are_packed_and_the_rest_goes(spark, corpus):
    folder, texts, passage = corpus
    pieces = corpus_pipeline.run(spark, folder).toPandas().sort_values(["doc_id", "start"])
    # All clean texts stay, and one of the two copies.
    assert set(pieces.doc_id) == set(range(120)) | {121}
    tokenizer = Tokenizer.from_str(read_tokenizer())
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    packed = {doc_id: b"".join(own.ids) for doc_id, own in pieces.groupby("doc_id")}
    raw = lambda text: b"".join(i.to_bytes(4, "little") for i in ids(text))
    assert all(packed[i][:-4] == raw(texts[i]) for i in range(120))
    assert raw(" " + passage)[8:-8] in raw(texts[121]) and raw(" " + passage)[8:-8] not in packed[121]


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, corpus, tmp_path, monkeypatch):
    tables, folder, ran = corpus[0], str(tmp_path / "run"), []

    def keep(name, fails=False):
        def stage(spark, docs, tables_dir):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id != {len(name)}")
        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [keep("a"), keep("bb"), keep("ccc", fails=True)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, tables, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [keep("a"), keep("bb"), keep("ccc")])
    left = {r.doc_id for r in corpus_pipeline.run(spark, tables, folder).collect()}
    assert ran == ["a", "bb", "ccc", "ccc"] and left == set(range(len(corpus[1]))) - {1, 2, 3}


def test_a_table_without_documents(spark, corpus, tmp_path):
    folder = str(tmp_path / "empty")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{corpus[0]}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
