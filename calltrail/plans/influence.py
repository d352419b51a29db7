"""How much influence each subscriber has in the network of who calls whom.

An account is influential if influential accounts spend a large part of their contacts on it,
as in PageRank (Brin and Page, 1998). Contacts are reduced to one weighted edge for each
pair of accounts before anything iterates over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.storage import job_dir, read_table

#: Part of an account's influence that it passes on to those it contacts.
PASSED_ON = 0.85
#: Edges of one caller that a task handles; a caller with more is split.
EDGES_AT_ONCE = 100_000
#: Rounds planned together. Their result is written, so that a lost executor costs no more than these.
ROUNDS = 8
#: Iteration ends when what is still on its way is less than this part of all influence.
TOLERANCE = 1e-10


def plain_number(number: Column) -> Column:
    """A phone number without spaces, and with 0 in place of an international prefix."""
    return F.regexp_replace(F.replace(number, F.lit(" "), F.lit("")), r"^\+99", "0")


def _holders(accounts: DataFrame, key: Column, name: str) -> DataFrame:
    """The account that holds each number or SIM: the smallest id among those not closed."""
    held = accounts.where(F.col("status") != "closed").select(key.alias("_key"), "account_id").where("_key is not null")
    return held.groupBy("_key").agg(F.min("account_id").alias(name))


def contact_edges(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """``contacts`` from each ``caller`` to each ``receiver``, both accounts, by call or message.

    Only incoming records say who was reached by whom. Records without an account on either
    side, and those within one account, are left out.
    """
    reached = events.where(F.upper("record_type").isin("MTC", "SMS-MT")).select(plain_number(F.col("callingNumber")).alias("number"), F.trim("imsi").alias("sim"))
    pairs = reached.dropna().groupBy("number", "sim").agg(F.count("*").alias("n"))
    callers = _holders(accounts, plain_number(F.col("msisdn")), "caller").withColumnRenamed("_key", "number")
    receivers = _holders(accounts, F.trim("imsi"), "receiver").withColumnRenamed("_key", "sim")
    known = pairs.join(callers, "number").join(receivers, "sim").where("caller != receiver")
    return known.groupBy("caller", "receiver").agg(F.sum("n").alias("contacts"))


def influence(edges: DataFrame, folder: str) -> DataFrame:
    """contacts_in, contacts_out and influence of each account that ``edges`` names.

    Influence r solves r(v) = (1 - d) / N + d * (S / N + sum over callers u of r(u) * share(u, v)),
    where d is PASSED_ON, N the number of accounts, S what accounts without outgoing contacts
    hold, and share the part of u's contacts that goes to v. S reaches all accounts alike, so it
    only scales the solution without it: that one is summed up round by round, and divided by its
    total in the end. ``folder`` takes the edges and the state between rounds.
    """
    spark = edges.sparkSession
    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = written(edges, "edges")
    count = lambda key, name: edges.groupBy(F.col(key).alias("account_id")).agg(F.sum("contacts").alias(name), F.count("*").alias(f"{name}_edges"))
    nodes = count("receiver", "contacts_in").join(count("caller", "contacts_out"), "account_id", "full")
    pieces = F.ceil(F.coalesce("contacts_out_edges", F.lit(1)) / EDGES_AT_ONCE).cast("int")
    nodes = written(nodes.select(
        "account_id", F.coalesce("contacts_in", F.lit(0)).alias("contacts_in"), F.coalesce("contacts_out", F.lit(0)).alias("contacts_out"), pieces.alias("pieces")), "nodes")

    callers = nodes.select(F.col("account_id").alias("caller"), "contacts_out", "pieces")
    shares = edges.join(callers, "caller").select(
        "caller", F.pmod(F.xxhash64("receiver"), "pieces").cast("int").alias("piece"), "receiver", (PASSED_ON * F.col("contacts") / F.col("contacts_out")).alias("share"))
    # An edge to itself carries an account's own state from round to round.
    own = callers.select("caller", F.lit(0).alias("piece"), F.col("caller").alias("receiver"), F.lit(0.0).alias("share"))
    # Kept in place over all rounds; a part that is lost is read from the written edges again.
    shares = shares.union(own).repartition("caller", "piece").persist()

    state, rounds = nodes.select("account_id", "pieces", F.lit(1.0).alias("total"), F.lit(1.0).alias("moving")), 0
    while True:
        for _ in range(ROUNDS):
            senders = state.withColumnRenamed("account_id", "caller").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
            own = lambda name: F.max(F.when(F.col("receiver") == F.col("caller"), F.col(name))).alias(name)
            state = shares.join(senders, ["caller", "piece"]).groupBy(F.col("receiver").alias("account_id")).agg(
                own("pieces"), own("total"), F.sum(F.col("moving") * F.col("share")).alias("moving"))
            state = state.withColumn("total", F.col("total") + F.col("moving"))
        rounds += ROUNDS
        state = written(state, f"round-{rounds}")
        total, moving = state.agg(F.sum("total"), F.sum("moving")).first()
        if not moving or moving < TOLERANCE * total:
            shares.unpersist()
            found = state.select("account_id", (F.col("total") / F.lit(total or 1.0)).alias("influence"))
            return nodes.join(found, "account_id").select("account_id", "contacts_in", "contacts_out", "influence")


def run_contact_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The influence of each account with a contact in the call records."""
    edges = contact_edges(read_table(spark, tables_dir, "call_events"), read_table(spark, tables_dir, "accounts"))
    return influence(edges, job_dir(spark, "contact_influence"))
