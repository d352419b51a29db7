"""Quality rules for documents: length, repetition and distance from their language.

A document is rejected when it is short or repeats itself, or when its mix of
characters or of common words lies far from that of its language. Both mixes are
compared with the language's own, counted over all documents, by the Jensen-Shannon
distance (0: equal, 1: nothing in common). Everything runs in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.llm.stored import stored
from calltrail.storage import read_table

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
#: Classes of characters that are compared, besides white space, the bytes that UTF-8
#: adds for characters beyond ASCII, and all other characters.
CHARACTER_CLASSES = ("[A-Z]", "[0-9]", "[.,;:!?'\"()-]", SYMBOLS)
N_CLASSES = len(CHARACTER_CLASSES) + 3
MIN_WORDS = 50
#: Percentage of words in repeated three-word windows above which a document fails.
MAX_REPEATED_PERCENT = 50
#: Distances above which a document is rejected.
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.4
#: Common words are compared in documents of so many words; below it chance rules.
MIN_WORDS_FOR_DISTANCE = 80
#: A word is common if it is at least one in so many words of its language. So a language
#: has at most 200 common words.
COMMON_WORD_SHARE = 200
#: A language has a mix of its own if it has so many words, whatever the size of the
#: corpus. Each common word then occurs ten times at least.
MIN_LANGUAGE_WORDS = 2000


def _with_classes(rows: DataFrame, text: str, word_chars: Column) -> DataFrame:
    """Adds ``classes``: the characters of ``text`` by class. Its end counts as white space."""
    # Most characters are in none of the classes looked for; without them the rest is quick.
    rows = rows.withColumn("_marks", F.regexp_replace(text, "[a-z \\t-\\r]+", ""))
    length = F.length("_marks")
    rows = rows.withColumn("_found", F.array(*[length - F.length(F.regexp_replace("_marks", c, "")) for c in CHARACTER_CLASSES]))
    found = [F.get("_found", F.lit(i)) for i in range(len(CHARACTER_CLASSES))]
    others = [F.length(text) - word_chars + 1, F.octet_length(text) - F.length(text), word_chars - reduce(Column.__add__, found)]
    return rows.withColumn("classes", F.array(*[c.cast("long") for c in found + others])).drop("_marks", "_found")


def _measures(docs: DataFrame) -> DataFrame:
    """``docs`` with its words, its counts of characters by class and the base counts."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    trimmed = F.nullif(F.btrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(""))
    docs = docs.withColumn("words", F.coalesce(F.split(trimmed, "[ \\t-\\r]+"), F.array().cast("array<string>")))
    # Each word has a space of its own on either side.
    docs = docs.withColumns({"n_words": F.size("words").cast("long"), "spaced": F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" "))})
    docs = docs.withColumn("word_chars", F.length("spaced") - 2 * F.greatest("n_words", F.lit(1)))
    return _with_classes(docs, "text", F.col("word_chars"))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in three-word windows that the text has twice or more."""
    def at(array: str, index: Column) -> Column:
        return F.get(F.col(array), index)

    windows = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    docs = docs.withColumn("_hashes", F.transform(windows, lambda w, i: F.xxhash64(w, at("words", i + 1), at("words", i + 2))))
    # Equal windows are neighbours once sorted; most texts have none and skip this.
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ))
    docs = docs.withColumn("_places", F.sort_array(F.transform(
        F.filter("_sorted", lambda s, k: F.coalesce(s.h == at("_sorted", k - 1).h, F.lit(False)) | F.coalesce(s.h == at("_sorted", k + 1).h, F.lit(False))),
        lambda s: s.i,
    )))
    # A window adds the words that the window before it does not cover.
    added = F.transform("_places", lambda p, k: F.least(F.lit(3), p - F.coalesce(at("_places", k - 1), p - 3)))
    total = F.aggregate(added, F.lit(0), lambda a, b: a + b)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_hashes", "_sorted", "_places")


def language_mixes(docs: DataFrame) -> DataFrame:
    """Per language its shares of character classes and its common words with theirs.

    Counted over all documents; at most 200 words a language, and null if it has none that
    are common. A null language counts as the language ''.
    """
    # Cut at each white space, so every piece stands for one, or for the end of its text.
    pieces = F.explode_outer(F.split(F.coalesce("text", F.lit("")), "[ \\t-\\r]")).alias("word")
    counts = stored(docs.select(F.coalesce("lang", F.lit("")).alias("lang"), pieces).groupBy("lang", "word").count(), "word-counts")
    # What a language has of each class follows from its different words and their counts.
    classes = _with_classes(counts, "word", F.length("word"))
    sums = [F.sum(F.get("classes", F.lit(i)) * F.col("count")).cast("double").alias(f"c{i}") for i in range(N_CLASSES)]
    counts = counts.where("word != ''")
    totals = classes.groupBy("lang").agg(F.sum(F.when(F.col("word") != "", F.col("count"))).alias("total"), *sums)
    all_classes = reduce(Column.__add__, [F.col(f"c{i}") for i in range(N_CLASSES)])
    languages = stored(totals.where(F.col("total") >= MIN_LANGUAGE_WORDS).select(
        "lang", "total", F.array(*[F.col(f"c{i}") / all_classes for i in range(N_CLASSES)]).alias("class_shares")
    ), "languages")
    lowered = counts.groupBy("lang", F.lower("word").alias("word")).agg(F.sum("count").alias("count"))
    common = lowered.join(languages, "lang").where(F.col("count") * COMMON_WORD_SHARE >= F.col("total")).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("word", (F.col("count") / F.col("total")).alias("share")))).alias("common")
    )
    # Stored, so that Spark knows the size when it chooses how to join the documents.
    return stored(languages.select("lang", "class_shares").join(common, "lang", "left"), "language-mixes")


def _distance(own: Column, other: Column) -> Column:
    """The Jensen-Shannon distance of two arrays of shares, each with sum 1."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(own, other, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def _scored(docs: DataFrame, row: Column) -> DataFrame:
    """``row`` of every document, with the measures and the verdict on its text."""
    mixes = language_mixes(docs)
    docs = _repeated_words(_measures(docs.select(row.alias("row"), "text", F.coalesce("lang", F.lit("")).alias("lang"))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    docs = docs.withColumns({
        "n_symbols": F.get("classes", F.lit(CHARACTER_CLASSES.index(SYMBOLS))),
        "_lines": lines,
        "spaced": F.lower("spaced"),
    }).withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    docs = docs.drop("_lines", "text", "words").join(mixes, "lang", "left")

    n_chars = reduce(Column.__add__, [F.get("classes", F.lit(i)) for i in range(N_CLASSES)])
    def share(word: Column) -> Column:
        wanted = F.concat(F.lit(" "), word, F.lit(" "))
        left = F.replace(F.col("spaced"), wanted, F.lit(""))
        return (F.octet_length("spaced") - F.octet_length(left)) / F.octet_length(wanted) / F.col("n_words")

    found = F.transform("common", lambda c: share(c.word))
    rest = lambda shares: F.array(F.greatest(1 - F.aggregate(shares, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))
    docs = docs.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        "own": F.when(F.col("n_words") >= MIN_WORDS_FOR_DISTANCE, found),
        "usual": F.transform("common", lambda c: c.share),
    })
    docs = docs.withColumns({
        "character_distance": F.when(F.col("n_words") >= MIN_WORDS, _distance(F.transform("classes", lambda c: c / n_chars), F.col("class_shares"))),
        "word_distance": _distance(F.concat("own", rest(F.col("own"))), F.concat("usual", rest(F.col("usual")))),
    })
    near = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return docs.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "character_distance", "word_distance",
    )


def score_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its measures, its distances and whether to keep it.

    ``docs`` has doc_id, text and lang; other columns are ignored. A null text has no
    words and fails. The distances are null where they are not judged: in short
    documents and in languages with too few words for a mix of their own, and the distance
    of words also where none is common; such documents are kept if they pass the other
    rules. Repeated rows are judged alike, each on its own.
    """
    return _scored(docs, F.col("doc_id")).withColumnRenamed("row", "doc_id")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that `score_quality` rejects, with unchanged columns."""
    # Not a filter: Spark would move it down and work out the measures anew for it.
    return _scored(docs, F.struct("*")).select(F.inline(F.when(F.col("kept"), F.array("row"))))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`score_quality` over the documents table."""
    return score_quality(read_table(spark, tables_dir, "documents"))
