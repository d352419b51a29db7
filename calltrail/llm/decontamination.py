"""Finding and removing benchmark passages in training documents.

Every ten consecutive words of a benchmark item are a phrase; an item of fewer words is
one phrase. Each task gathers its documents into shards, builds a full-text index over a
shard's words and searches it for all phrases. Only stretches made of words that occur in
phrases can hold one, so only they enter the index; all words are looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.llm.fm_index import FmIndex
from calltrail.llm.words import split_words
from calltrail.storage import read_table

PHRASE_WORDS = 10
#: Indexed words of a shard, from which it is searched. A longer document is one shard.
SHARD_WORDS = 1_000_000
#: Benchmark characters handed to tasks at a time.
BLOCK_CHARACTERS = 16_000_000

#: Words are runs of digits, a-z (after lower-casing A-Z) and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "doc_id long, n_words long, items array<string>, spans array<struct<start:int,end:int>>"


def _words(texts: pa.Array):
    return split_words(pc.replace_substring_regex(pc.ascii_lower(texts), SEPARATORS, " "))


def phrase_blocks(benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> list[Broadcast]:
    """The items in blocks of about ``block_characters``, each sent to the executors.

    The driver holds one block at a time. A task reads the texts of all blocks, which are
    small next to the documents, but the phrases of one block at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-total // block_characters)
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast([tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()])
        for block in range(count)
    ]


class Phrases:
    """The phrases of one block of items, as symbols of the words that occur in them."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        words = _words(pa.array([text for _, text in items], pa.string()))
        self.vocabulary = words.distinct
        rows: dict[int, dict[tuple, set[str]]] = {}
        for (item, _), start, stop in zip(items, words.starts[:-1].tolist(), words.starts[1:].tolist()):
            own, size = (words.codes[start:stop] + 1).tolist(), min(width, stop - start)
            for at in range(stop - start - size + 1 if size else 0):
                rows.setdefault(size, {}).setdefault(tuple(own[at : at + size]), set()).add(item)
        self.by_size = {size: (np.array(list(found)), list(found.values())) for size, found in rows.items()}


def _shard_hits(codes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Which words lie in a phrase; and pairs of a place and the items found there.

    ``codes`` holds the words of a shard as symbols, 0 for words outside all phrases and
    between documents.
    """
    hit = np.zeros(len(codes) + 1, dtype=np.int64)
    places, items = [np.empty(0, np.int64)], []
    edges = np.flatnonzero(np.diff(np.concatenate([[0], codes != 0, [0]])))
    runs = edges.reshape(-1, 2)
    runs = runs[np.diff(runs, axis=1)[:, 0] >= min(phrases.by_size)]
    if len(runs):
        # The stretches end to end, each followed by a symbol that no phrase has.
        sizes = np.diff(runs, axis=1)[:, 0] + 1
        starts = np.cumsum(sizes) - sizes
        source = np.repeat(runs[:, 0] - starts, sizes) + np.arange(sizes.sum())
        text = codes[np.minimum(source, len(codes) - 1)].astype(np.int64)
        text[starts + sizes - 1] = len(phrases.vocabulary) + 1
        index = FmIndex(text, len(phrases.vocabulary) + 1)
        for size, (patterns, owners) in phrases.by_size.items():
            low, high = index.search(patterns)
            found = np.flatnonzero(high > low)
            counts = (high - low)[found]
            rows = np.repeat(low[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = source[index.locate(rows)]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + size, -1)
            places.append(at)
            items += [owners[i] for i in np.repeat(found, counts).tolist()]
    return np.cumsum(hit[:-1]) > 0, np.concatenate(places), items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = PHRASE_WORDS) -> DataFrame:
    """One row per document: its words, the benchmark items in it and where they lie.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. ``items`` holds the sorted ids of the items of which a phrase occurs.
    ``spans`` holds the word ranges (end exclusive) that phrases cover, merged where they
    touch or overlap. Null texts and texts without words have neither; items without an
    id or text are ignored; repeated rows are searched each on its own.
    """
    blocks = phrase_blocks(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, found in _searched(batches, _only_block(blocks, width), blocks, width):
            yield found.add_column(0, "doc_id", shard.column("doc_id"))

    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def _only_block(blocks: list[Broadcast], width: int) -> Phrases | None:
    """The phrases of the only block, which a task keeps; several blocks are taken in turn."""
    return Phrases(blocks[0].value, width) if len(blocks) == 1 else None


def _searched(
    batches: Iterator[pa.RecordBatch], loaded: Phrases | None, blocks: list[Broadcast], width: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Shards of the documents, each with what was found in it."""
    for batch in batches:
        at = 0
        while at < len(batch):
            sizes = np.cumsum(pc.binary_length(batch.column("text").slice(at)).fill_null(0).to_numpy(zero_copy_only=False))
            stop = max(1, int(np.searchsorted(sizes, 8 * SHARD_WORDS)))
            shard = batch.slice(at, stop)
            yield shard, _search_shard(shard, loaded, blocks, width)
            at += stop


def _search_shard(docs: pa.RecordBatch, loaded: Phrases | None, blocks: list[Broadcast], width: int) -> pa.RecordBatch:
    words = _words(docs.column("text"))
    n_words = np.diff(words.starts)
    # A word of no phrase stands between documents.
    place = np.arange(len(words.codes)) + np.repeat(np.arange(len(docs)), n_words)
    hit = np.zeros(len(words.codes) + len(docs), dtype=bool)
    starts = words.starts + np.arange(len(docs) + 1)
    items: dict[int, set[str]] = {}
    for block in blocks:
        phrases = loaded or Phrases(block.value, width)
        if phrases.by_size:
            known = pc.index_in(words.distinct, phrases.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False) + 1
            codes = np.zeros(len(hit), dtype=np.int64)
            codes[place] = known[words.codes]
            new, places, found = _shard_hits(codes, phrases)
            hit |= new
            for document, some in zip((np.searchsorted(starts, places, "right") - 1).tolist(), found):
                items.setdefault(document, set()).update(some)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
    owner = np.searchsorted(starts, edges[:, 0], "right") - 1
    spans = [[] for _ in range(len(docs))]
    for document, (start, end) in zip(owner.tolist(), (edges - starts[owner][:, None]).tolist()):
        spans[document].append({"start": start, "end": end})
    return pa.record_batch({
        "n_words": pa.array(n_words),
        "items": pa.array([sorted(items.get(i, ())) for i in range(len(docs))], pa.list_(pa.string())),
        "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    })


def cut_words(text: str, spans: list) -> str:
    """``text`` without the word ranges ``spans`` and the white space after them."""
    words = [match.span() for match in _WORD.finditer(text)]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at : words[span["start"]][0]])
        at = words[span["end"]][0] if span["end"] < len(words) else len(text)
    return "".join([*parts, text[at:]]).strip()


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts, and unchanged columns.

    Words on both sides of a cut become neighbours and may form another passage, so a text is
    searched and cut until it holds none. Documents of which no word remains are dropped; those
    without a passage, null texts among them, stay as they are. ``n_chars``, if there, follows
    the new text.
    """
    blocks = phrase_blocks(benchmark)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = _only_block(blocks, PHRASE_WORDS)
        for shard, found in _searched(batches, loaded, blocks, PHRASE_WORDS):
            texts, spans = shard.column("text").to_pylist(), found.column("spans")
            changed = left = np.flatnonzero(pc.list_value_length(spans).to_numpy())
            while len(left):
                for at, some in zip(left.tolist(), spans.filter(pc.greater(pc.list_value_length(spans), 0)).to_pylist()):
                    texts[at] = cut_words(texts[at], some)
                again = pa.record_batch({"text": pa.array([texts[at] for at in left.tolist()], pa.string())})
                spans = _search_shard(again, loaded, blocks, PHRASE_WORDS).column("spans")
                left = left[pc.list_value_length(spans).to_numpy() > 0]
            keep = np.ones(len(shard), dtype=bool)
            keep[changed] = [_WORD.search(texts[at]) is not None for at in changed.tolist()]
            names = shard.schema.names
            shard = shard.set_column(names.index("text"), "text", pa.array(texts, shard.schema.field("text").type))
            if "n_chars" in names:
                lengths = shard.column("n_chars").to_pylist()
                for at in changed.tolist():
                    lengths[at] = len(texts[at])
                shard = shard.set_column(names.index("n_chars"), "n_chars", pa.array(lengths, shard.schema.field("n_chars").type))
            yield shard.filter(pa.array(keep))

    return docs.mapInArrow(remove, docs.schema)


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the documents table what it shares with the benchmark table."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda total, span: total + span.end - span.start).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans",
    )
