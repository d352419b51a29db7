"""What the calling circles of lines tell: who belongs together, and who came back with another SIM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.operators.joins import copied, default_pieces, hot_keys, skew_join, spread
from calltrail.storage import job_dir, read_table

#: Rounds in which lines take over the label of those they talk to, and how many are planned together.
ROUNDS, AT_ONCE = 10, 5
#: Circles at least this similar are taken for those of one person.
SIMILAR = 0.2
#: Lines with a common contact that one task compares with others; more are split.
LINES_AT_ONCE = 10_000


def line_links(contacts: DataFrame) -> DataFrame:
    """``strength`` of the link from each ``source`` line to each ``target``, both ways round.

    The strength is the number of months with contact. A line's link to itself is as strong as its
    strongest other one, or 1 if it has none.
    """
    lines = contacts.select(F.col("line").alias("other")).distinct()
    among = skew_join(contacts.where("line != other").select("line", "other", "month").distinct(), lines, "other", spread_by=["line"])
    months = among.groupBy(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).agg(F.count_distinct("month").alias("strength"))
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("target")), F.struct(F.col("b").alias("source"), F.col("a").alias("target")))
    links = months.select(F.inline(ways), "strength")
    alone = lines.select(F.col("other").alias("source"), F.col("other").alias("target"), F.lit(1).cast("long").alias("strength"))
    own = links.union(alone).groupBy("source").agg(F.max("strength").alias("strength"))
    return links.union(own.select("source", F.col("source").alias("target"), "strength"))


def calling_communities(contacts: DataFrame, folder: str) -> DataFrame:
    """The community of each line, found by label propagation, and its number of members.

    In each round every line gives its label to those it is linked with, as many votes as the link
    is strong, and takes the label with the most votes, the smallest of equals. All lines change
    at once, so the result does not depend on order. ``folder`` takes the links and the labels
    between rounds.
    """
    spark = contacts.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = written(line_links(contacts), "links")
    # A line with very many links is split in all rounds alike.
    hot = hot_keys(links, "source", default_pieces(spark))
    split = spread(links, hot, "source", ["target"])
    labels = links.where("source = target").select("source", F.col("source").alias("label"))
    for done in range(0, ROUNDS, AT_ONCE):
        for _ in range(min(AT_ONCE, ROUNDS - done)):
            votes = split.join(copied(labels, hot, "source"), ["source", "_salt"]).groupBy("target", "label").agg(F.sum("strength").alias("votes"))
            labels = votes.groupBy(F.col("target").alias("source")).agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("label"))
        labels = written(labels, f"round-{done + AT_ONCE}")
    found = labels.select(F.col("source").alias("line"), F.col("label").alias("community"))
    return skew_join(found, found.groupBy("community").agg(F.count("*").alias("members")), "community", spread_by=["line"])


def returning_subscribers(contacts: DataFrame, folder: str) -> DataFrame:
    """Pairs of an ended and a later line whose calling circles have a similarity of SIMILAR or more.

    A contact weighs 1 / (lines that have it); the similarity is the weight of the common contacts
    as a part of all. Lines are compared only if they have one of their rarer contacts in common:
    what a line leaves out for that, its most widespread contacts, weighs less than SIMILAR
    of its circle, too little for a pair. So no pair is missed, and a number that half of all lines
    call brings together only those that call hardly anyone else. ``folder`` takes the circles.
    """
    spark = contacts.sparkSession
    rows = contacts.groupBy("line", "other").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    popular = rows.groupBy("other").agg(F.count("*").alias("lines"))
    skew_join(rows, popular, "other", spread_by=["line"]).withColumn("weight", 1 / F.col("lines")).write.parquet(f"{folder}/circles")
    circles = spark.read.parquet(f"{folder}/circles")

    # Contacts as widespread as each other are left out together, so a line needs a row for each such level only.
    levels = circles.groupBy("line", "lines").agg(F.sum("weight").alias("weight"), F.min("first").alias("first"), F.max("last").alias("last"))
    from_here = F.sum("weight").over(Window.partitionBy("line").orderBy(F.desc("lines")))
    whole = F.sum("weight").over(Window.partitionBy("line"))
    levels = levels.withColumn("kept", F.when(from_here >= SIMILAR * whole, F.col("lines")))
    lines = levels.groupBy("line").agg(F.max("kept").alias("kept"), F.sum("weight").alias("circle"), F.min("first").alias("first"), F.max("last").alias("last"))
    asking = skew_join(circles.select("line", "other", "lines"), lines, "line", spread_by=["other"]).where("lines <= kept")

    pieces = F.ceil(F.col("lines") / LINES_AT_ONCE)
    old = asking.select("other", F.pmod(F.xxhash64("line"), pieces).alias("piece"), F.col("line").alias("old_line"), F.col("circle").alias("old_circle"), "last")
    new = asking.select("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece"), F.col("line").alias("new_line"), F.col("circle").alias("new_circle"), "first")
    # The common part is no heavier than the lighter circle.
    alike = (F.col("last") < F.col("first")) & (F.least("old_circle", "new_circle") >= SIMILAR * F.greatest("old_circle", "new_circle"))
    pairs = old.join(new, ["other", "piece"]).where(alike).select("old_line", "new_line", "old_circle", "new_circle").distinct()

    of_old = circles.select(F.col("line").alias("old_line"), "other", "weight")
    of_new = circles.select(F.col("line").alias("new_line"), "other")
    common = pairs.join(of_old, "old_line").join(of_new, ["new_line", "other"]).groupBy("old_line", "new_line", "old_circle", "new_circle").agg(
        F.count("*").alias("shared"), F.sum("weight").alias("both"))
    similarity = F.col("both") / (F.col("old_circle") + F.col("new_circle") - F.col("both"))
    return common.select("old_line", "new_line", "shared", similarity.alias("similarity")).where(F.col("similarity") >= SIMILAR)


def run_calling_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calling_communities(read_table(spark, tables_dir, "line_contacts"), job_dir(spark, "calling_communities"))


def run_returning_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returning_subscribers(read_table(spark, tables_dir, "line_contacts"), job_dir(spark, "returning_subscribers"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

CALLING_COMMUNITIES_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT line FROM line_contacts),
p AS (
  SELECT least(line, other) AS a, greatest(line, other) AS b, count(DISTINCT month) AS n
  FROM line_contacts WHERE line <> other AND other IN (SELECT line FROM l) GROUP BY 1, 2),
w AS (SELECT a AS s, b AS t, n FROM p UNION ALL SELECT b, a, n FROM p),
e AS (SELECT * FROM w UNION ALL SELECT line, line, coalesce((SELECT max(n) FROM w WHERE s = line), 1) FROM l),
r AS (
  SELECT 0 AS round, line, line AS label FROM l
  UNION ALL
  SELECT round, t, label FROM (
    SELECT round + 1 AS round, t, label, sum(n) AS votes FROM r JOIN e ON e.s = r.line WHERE round < {ROUNDS} GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY t ORDER BY votes DESC, label) = 1)
SELECT line, label AS community, count(*) OVER (PARTITION BY label) AS members FROM r WHERE round = {ROUNDS}
"""

RETURNING_SUBSCRIBERS_SQL = f"""
WITH c AS (SELECT DISTINCT line, other FROM line_contacts),
w AS (SELECT line, other, 1 / count(*) OVER (PARTITION BY other) AS w FROM c),
l AS (
  SELECT line, first, last, circle FROM (SELECT line, min(month) AS first, max(month) AS last FROM line_contacts GROUP BY 1)
  JOIN (SELECT line, sum(w) AS circle FROM w GROUP BY 1) USING (line)),
p AS (
  SELECT a.line AS o, b.line AS n, count(*) AS shared, sum(a.w) AS common FROM w a JOIN w b ON a.other = b.other GROUP BY 1, 2)
SELECT o AS old_line, n AS new_line, shared, common / (x.circle + y.circle - common) AS similarity
FROM p JOIN l x ON x.line = o JOIN l y ON y.line = n
WHERE x.last < y.first AND common / (x.circle + y.circle - common) >= {SIMILAR}
"""
