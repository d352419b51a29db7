"""Phrases whose words occur together far more often than apart, in each language.

Frequent phrases are found in two passes (Savasere, Omiecinski and Navathe, 1995). The
documents are dealt into a fixed number of shards. A phrase with the wanted number of
occurrences has at least its share of them in some shard, so each shard is mined completely
at that lower support, longer phrases from shorter ones. What is frequent in any shard
is then counted exactly over all documents.

A shard is mined by many tasks, so it may be larger than any machine. Words are handled
as 64-bit hashes of language and word, and written once for all passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.llm.key_filter import may_hold, send_filter
from calltrail.llm.stored import stored
from calltrail.llm.words import Words, hash_words, split_words
from calltrail.storage import read_table

LONGEST, MINIMUM, KEPT = 4, 30, 2000
#: A phrase is dropped if one that contains it has this part of its occurrences.
COVERED_PERCENT = 80
#: More shards would lower the support in each, and so add phrases that are rare elsewhere.
SHARDS = 3
SCALE = 2_000_000
NO_LANGUAGE = "und"

#: Characters that end a piece of text. A full stop of its own stands for them among the words.
ENDS, END = "[.,;:!?\n\x0b\x0c\r]", "."
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(keys: np.ndarray, more: np.ndarray) -> np.ndarray:
    keys = (keys * _MIX) ^ more
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(32))


def _coded(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, pa.DictionaryArray]:
    """The words of a batch's texts, the key of each occurrence (0 for an end) and the languages."""
    words = split_words(pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), ENDS, f" {END} "))
    langs = batch.column("lang").dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy(), np.diff(words.starts))
    keys = _mixed(hash_words(langs.dictionary)[lang], hash_words(words.distinct)[words.codes])
    end = pc.index(words.distinct, END).as_py()
    keys[(keys == 0) & (words.codes != end)] = 1
    keys[words.codes == end] = 0
    return words, keys, langs


def _few_texts(batches: Iterator[pa.RecordBatch], size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``size`` bytes of text, as words take many times their room."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, its key and number of occurrences n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            words, keys, langs = _coded(batch)
            lang = np.repeat(langs.indices.to_numpy(), np.diff(words.starts))
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            there = keys[first] != 0
            first, n = first[there], n[there]
            yield pa.record_batch({
                "lang": langs.dictionary.take(pa.array(lang[first])), "word": words.distinct.take(pa.array(words.codes[first])),
                "key": keys[first].view(np.int64), "n": n,
            })

    counted = docs.mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def write_keys(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """The texts as word keys, each text followed by 0. Words that are not frequent, which no
    frequent phrase can hold, are 0 as well, and runs of 0 are one."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            words, keys, _ = _coded(batch)
            keys[~may_hold(frequent.value, keys)] = 0
            keys = np.insert(keys, words.starts[1:], 0)
            yield pa.record_batch({"key": keys[(keys != 0) | (np.concatenate([[0], keys[:-1]]) != 0)].view(np.int64)})

    # Room for two million different words, which are then stored as their numbers.
    return stored(docs.mapInArrow(write, "key long"), "word-keys", **{"compression": "zstd", "parquet.dictionary.page.size": str(1 << 24)})


def _phrases(keys: np.ndarray, width: int, known: list[np.ndarray], span: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and key of each phrase of ``width`` words, those of ``span`` words at a time. ``known``
    has, for each width from 2, a filter that a phrase's parts of that width must pass."""
    for at in range(0, len(keys), span):
        part = keys[at : at + span + width - 1]
        starts, phrase = np.flatnonzero(part), part
        for size in range(2, width + 1):
            # Both parts of one word less are phrases.
            there = np.zeros(len(part) + 1, dtype=bool)
            there[starts] = True
            starts = starts[there[starts + 1]]
            starts = starts[part[starts + size - 1] != 0]
            longer = np.zeros_like(part)
            longer[starts] = _mixed(phrase[starts], part[starts + size - 1])
            phrase = longer
            if size - 2 < len(known):
                starts = starts[may_hold(known[size - 2], phrase[starts])]
        starts = starts[starts < span]
        yield starts + at, phrase[starts]


def _groups(new: np.ndarray, size: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First row and number of rows of each group, ``size`` groups at a time. ``new`` tells of each
    row whether a group starts there."""
    first = np.append(np.flatnonzero(new), len(new))
    for at in range(0, len(first) - 1, size):
        part = first[at : at + size + 1]
        yield part[:-1], np.diff(part)


def _short_counts(keys: np.ndarray, width: int, known: list[np.ndarray], shard: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase of ``width`` words occurs, by a shortened key."""
    short, found = np.empty_like(keys), 0
    for _, phrases in _phrases(keys, width, known):
        # Shorter keys take less room in the shuffle; equal ones only add candidates.
        short[found : found + len(phrases)] = phrases & ~np.uint64(0xFFFFFF)
        found += len(phrases)
    short = short[:found]
    short.sort()
    new = np.ones(found, dtype=bool)
    new[1:] = short[1:] != short[:-1]
    for first, n in _groups(new):
        yield pa.record_batch({"phrase": short[first].view(np.int64), "shard": pa.array(np.full(len(n), shard), pa.int32()), "n": n})


def _exact_counts(keys: np.ndarray, width: int, known: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each phrase of ``width`` words occurs, told apart by all its words, not by a hash of them."""
    starts = np.concatenate([np.empty(0, np.int64), *(starts for starts, _ in _phrases(keys, width, known))])
    starts = starts[np.lexsort([keys[starts + i] for i in range(width)])]
    new = np.zeros(len(starts), dtype=bool)
    new[:1] = True
    for i in range(width):
        word = keys[starts + i]
        new[1:] |= word[1:] != word[:-1]
    for first, n in _groups(new):
        words = keys[starts[first][:, None] + np.arange(width)].view(np.int64)
        yield pa.record_batch({"words": pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * width, pa.int32()), pa.array(words.ravel())), "a": n})


def mine_shards(keys: DataFrame, width: int, known: list[Broadcast], support: int) -> DataFrame:
    """Keys of the phrases of ``width`` words that occur ``support`` times in one shard."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for values in _texts(batches):
            yield from _short_counts(values, width, [k.value for k in known], shard)

    counted = keys.mapInArrow(count, "phrase long, shard int, n long").groupBy("phrase", "shard").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= support).select("phrase")


def _texts(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[np.ndarray]:
    """The keys in pieces of about ``size`` that end where a phrase must end."""
    held, count = [np.empty(0, np.uint64)], 0
    for batch in batches:
        held.append(batch.column("key").to_numpy().view(np.uint64))
        count += len(batch)
        if count >= size:
            keys = np.concatenate(held)
            stop = len(keys) - int(np.argmax(keys[::-1] == 0)) if (keys == 0).any() else 0
            # A copy, as a view would keep the whole piece in memory.
            held, count = [keys[stop:].copy()], len(keys) - stop
            if stop:
                yield keys[:stop]
            del keys
    yield np.concatenate(held)


def count_phrases(keys: DataFrame, known: list[Broadcast]) -> DataFrame:
    """``words`` (their keys) and the exact number ``a`` of each phrase that passes the filters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _texts(batches):
            for width in range(2, len(known) + 2):
                yield from _exact_counts(values, width, [k.value for k in known])

    return keys.mapInArrow(count, "words array<long>, a long").groupBy("words").agg(F.sum("a").alias("a"))


def frequent_phrases(docs: DataFrame, words: DataFrame, longest: int, minimum: int) -> DataFrame:
    """``words`` and ``a`` of all phrases of 2 to ``longest`` words that occur ``minimum`` times."""
    keys = write_keys(docs, send_filter(words.where(F.col("n") >= minimum).select("key")))
    known = []
    for width in range(2, longest + 1):
        known.append(send_filter(mine_shards(keys, width, known, -(-minimum // SHARDS))))
    return count_phrases(keys, known).where(F.col("a") >= minimum)


def find_collocations(docs: DataFrame, longest: int = LONGEST, minimum: int = MINIMUM, covered: int = COVERED_PERCENT) -> DataFrame:
    """lang, phrase, a, l, r, n and score of the phrases that stand for themselves.

    ``docs`` has text and lang (null: 'und'); other columns are ignored. A-Z are lower-cased,
    texts are cut at line ends and ``.,;:!?``, and the pieces at spaces and tabs into words. A
    phrase of 2 to ``longest`` words occurs ``a`` times, at least ``minimum``, overlaps included.
    It is cut in two where the parts, which occur ``l`` and ``r`` times, make its ``score``
    2,000,000 * a / (l + r), rounded down, lowest; the first such place counts. ``n`` is the number
    of words of the language. Phrases within a longer one that has ``covered`` % of their
    occurrences are dropped. Repeated rows count each; null texts have no words.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    words = stored(count_words(docs), "words", compression="zstd")
    phrases = stored(frequent_phrases(docs, words, longest, minimum), "phrases", compression="zstd")

    single = words.where(F.col("n") >= minimum)
    counts = phrases.union(single.select(F.array("key"), "n"))
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    score = F.expr(f"cast({SCALE} as decimal(38, 0)) * a div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.slice("words", start, size))))
    within = phrases.where(F.size("words") > 2).select(F.explode(parts).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    kept = scored.join(within, "words", "left").where(F.coalesce(100 * F.col("longer").cast("decimal(20,0)") < covered * F.col("a").cast("decimal(20,0)"), F.lit(True)))

    spelt = kept.select("words", "a", "cut", F.posexplode("words").alias("at", "key")).join(single.select("key", "lang", "word"), "key")
    spelt = spelt.groupBy("words", "a", "cut", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrase = F.array_join(F.transform("spelt", lambda part: part.word), " ")
    return spelt.join(sizes, "lang").select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(docs: DataFrame, kept: int = KEPT) -> DataFrame:
    """The first ``kept`` phrases of each language by score, occurrences and spelling, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = find_collocations(docs).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return top_collocations(read_table(spark, tables_dir, "documents"))
