"""Conversations from messages that quote each other, without the quotes.

Lines that start with '>' are quoted, one level for each '>'. What a message quotes is looked
up, by a hash of its normalised words, among the passages of earlier messages; the one that
accounts for most of it is what the message replies to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail.llm.asof import with_latest
from calltrail.llm.components import connected_components
from calltrail.llm.stored import stored

#: Passages in more messages than this are common. Messages that share others are compared
#: one by one, those that share only common ones by their sets of these.
COMMON = 50
#: The marks at the start of a quoted line.
MARKS = r"^[ \t]*((?:>[ \t]?)*)"


def with_passages(messages: DataFrame) -> DataFrame:
    """``messages`` with their ``passages`` in order: structs of quote level and text.

    A passage is a run of lines of one level; a blank line ends it.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("text"),
    ))
    blank = lambda line: F.trim(line.text) == ""
    before = lambda i: F.get(F.col("_lines"), i - 1)
    messages = messages.withColumn("_lines", lines).withColumn("_starts", F.filter(
        F.transform("_lines", lambda line, i: F.when(
            ~blank(line) & ((i == 0) | blank(before(i)) | (before(i).level != line.level)), i)),
        lambda i: i.isNotNull(),
    ))
    held = lambda start, k: F.slice("_lines", start + 1, F.coalesce(F.get("_starts", k + 1), F.size("_lines")) - start)
    return messages.withColumn("passages", F.transform("_starts", lambda start, k: F.struct(
        F.get("_lines", start).level.alias("level"),
        F.regexp_replace(F.array_join(F.transform(held(start, k), lambda line: line.text), "\n"), r"\s+$", "").alias("text"),
    ))).drop("_lines", "_starts")


def _words(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _value(shared: Column, level: Column) -> Column:
    """What makes an earlier message the better parent: level, passages, time, then id."""
    return F.struct((-level).alias("nearness"), shared.alias("shared"), F.col("time"), F.col("message_id"))


def find_parents(parts: DataFrame) -> DataFrame:
    """(message_id, reply_to) for each message of ``parts`` that quotes an earlier one.

    ``parts`` has message_id, time and passages.
    """
    items = parts.where("message_id is not null and time is not null").select("message_id", "time", F.explode("passages").alias("p"))
    # Passages of marks alone, such as a line of dashes, are all alike and say nothing.
    items = items.withColumn("words", _words(F.col("p.text"))).where("words != ''")
    items = items.groupBy("message_id", "time", F.xxhash64("words").alias("passage")).agg(
        (F.min("p.level") == 0).alias("written"), F.min(F.when(F.col("p.level") > 0, F.col("p.level"))).alias("quoted"))
    items = stored(items, "message-passages")
    common = stored(items.groupBy("passage").count().where(F.col("count") > COMMON).select("passage"), "common")
    sets = items.join(common, "passage").groupBy("message_id", "time").agg(
        F.sort_array(F.collect_list(F.when(F.col("quoted").isNotNull(), F.struct("passage", "quoted")))).alias("asks"),
        F.sort_array(F.collect_list(F.struct("passage", "written"))).alias("has"),
    )
    sets = stored(sets, "common-sets")
    wrote = lambda has: F.transform(F.filter(has, lambda h: h.written), lambda h: h.passage)
    shared = lambda asks, has: F.size(F.array_intersect(F.transform(asks, lambda a: a.passage), F.transform(has, lambda h: h.passage)))
    level = lambda asks, has: F.array_min(F.transform(F.filter(asks, lambda a: F.array_contains(wrote(has), a.passage)), lambda a: a.quoted))

    # Messages that share a passage which is not common, with all that they share.
    rare = items.join(common, "passage", "left_anti").join(sets, ["message_id", "time"], "left")
    asking = rare.where("quoted is not null").select("passage", "quoted", "asks", F.col("message_id").alias("reply"), F.col("time").alias("replied"))
    pairs = asking.join(rare.select("passage", "written", "has", "message_id", "time"), "passage").where("time < replied and message_id != reply")
    pairs = pairs.groupBy("reply", "replied", "message_id", "time").agg(
        F.count("*").alias("n"), F.min(F.when(F.col("written"), F.col("quoted"))).alias("level"), F.first("asks").alias("asks"), F.first("has").alias("has"))
    pairs = pairs.withColumns({
        "n": F.col("n") + F.coalesce(F.when(F.col("asks").isNotNull() & F.col("has").isNotNull(), shared(F.col("asks"), F.col("has"))), F.lit(0)),
        "level": F.least("level", level(F.col("asks"), F.col("has"))),
    }).where("level is not null")
    near = pairs.select(F.col("reply").alias("id"), _value(F.col("n"), F.col("level")).alias("best"))

    # Sets of common passages are few; each that asks meets each that has one of them written.
    asks = sets.where(F.size("asks") > 0).select("asks").distinct()
    has = sets.select("has").distinct().where(F.size(wrote(F.col("has"))) > 0)
    met = asks.select("asks", F.explode("asks.passage").alias("passage")).join(has.select("has", F.explode(wrote(F.col("has"))).alias("passage")), "passage")
    met = stored(met.select("asks", "has").distinct().select(
        "asks", "has", shared(F.col("asks"), F.col("has")).cast("long").alias("n"), level(F.col("asks"), F.col("has")).alias("level")), "met-sets")
    offers = sets.select("message_id", "time", "has").join(met, "has").select("asks", "time", "message_id", _value(F.col("n"), F.col("level")).alias("offer"))
    events = offers.unionByName(sets.where(F.size("asks") > 0).select("asks", "time", "message_id"), allowMissingColumns=True)
    far = with_latest(events, ["asks"], F.col("offer")).where("offer is null and latest is not null").select(F.col("message_id").alias("id"), F.col("latest").alias("best"))

    best = near.unionByName(far).groupBy("id").agg(F.max("best").alias("best"))
    return best.select(F.col("id").alias("message_id"), F.col("best.message_id").alias("reply_to"))


def link_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: its conversation, what it replies to and its own text.

    ``messages`` has message_id (long), sent_at and text; other columns are ignored.
    ``reply_to`` is an earlier message that wrote a passage which this one quotes, at the first
    level or, if no message is found for that, at the next one that has any. Of several, the
    one that holds most of the quoted passages counts, itself written or quoted, then the
    latest; null if there is none. ``conversation_id`` is the smallest message_id
    that replies connect. ``own_text`` has no quotes. Rows are sorted by conversation and time
    over all partitions, so that written files hold conversations in reply order. A
    null text quotes and writes nothing, nor does a passage without letters and digits; a message without an id or time is linked with none;
    repeated rows get the same result each.
    """
    parts = with_passages(messages.select("message_id", F.col("sent_at").alias("time"), "text")).drop("text")
    parts = stored(parts, "passages", compression="zstd")
    replies = stored(find_parents(parts), "replies")
    conversations = stored(connected_components(replies.toDF("a", "b")), "conversations")
    own = F.array_join(F.transform(F.filter("passages", lambda p: p.level == 0), lambda p: p.text), "\n\n")
    found = parts.select("message_id", F.col("time").alias("sent_at"), own.alias("own_text")).join(replies, "message_id", "left")
    found = found.join(conversations.withColumnRenamed("node", "message_id"), "message_id", "left").select(
        F.coalesce("component", "message_id").alias("conversation_id"), "message_id", "reply_to", "sent_at", "own_text"
    )
    order = ["conversation_id", "sent_at", "message_id"]
    return found.repartitionByRange(*order).sortWithinPartitions(*order)
