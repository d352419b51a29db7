"""Erasing the call records of deleted accounts from a stored record table.

The store has one folder for each date of event. Only dates with records of a deleted account
are written anew, each replaced as a whole when the job commits; other dates keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.functions.time import START
from calltrail.plans.accounts import sim_owners
from calltrail.storage import job_dir, read_table

DATE, MARK = "event_date", "is_mark"


def _replace_dates(records: DataFrame, store: str) -> None:
    """Write ``records`` in place of the store's records of their dates.

    A date of which nothing is left would not be replaced; so each date gets a row that only
    marks it (``is_mark``).
    """
    # Gathers a date in few files, and splits a date that is too large for one task.
    records.hint("rebalance", DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE).parquet(store)


def write_record_store(events: DataFrame, store: str) -> None:
    """All records, repeats included, by the date of their start; those without one together."""
    _replace_dates(events.withColumns({DATE: F.to_date(START), MARK: F.lit(False)}), store)


def read_record_store(spark: SparkSession, store: str) -> DataFrame:
    """The records in ``store``, as they were written."""
    return spark.read.parquet(store).where(~F.col(MARK)).drop(DATE, MARK)


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Accounts whose last change, by time and then change_id, deletes them."""
    last = changes.groupBy("account_id").agg(F.max_by("op", F.struct("changed_at", "change_id")).alias("op"))
    return last.where("op = 'D'").select("account_id")


def erase_deleted_accounts(spark: SparkSession, store: str, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Erase the records that belong to deleted accounts; the dates that were written anew.

    A record belongs to the account that holds its SIM, as in the attribution of events. A
    second run finds nothing and writes nothing.
    """
    sims = sim_owners(accounts).join(deleted_accounts(changes), "account_id").select(F.col("imsi").alias("_sim"))
    stored = spark.read.parquet(store)
    sim = F.trim("imsi") == F.col("_sim")
    found = stored.where(~F.col(MARK)).join(sims, sim, "left_semi").select(DATE).distinct()
    # One row for each date, so the list is as short as the calendar.
    dates = spark.createDataFrame(found.collect(), found.schema)
    if dates.isEmpty():
        return dates
    of_dates = stored.join(F.broadcast(dates.withColumnRenamed(DATE, "_date")), F.col(DATE).eqNullSafe(F.col("_date")), "left_semi")
    marks = dates.withColumn(MARK, F.lit(True))
    kept = of_dates.where(~F.col(MARK)).join(sims, sim, "left_anti")
    _replace_dates(kept.unionByName(marks, allowMissingColumns=True), store)
    return dates


def run_subscriber_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the call records, erase those of deleted accounts and return the others."""
    events, accounts, changes = (read_table(spark, tables_dir, name) for name in ("call_events", "accounts", "account_changes"))
    store = job_dir(spark, "record_store")
    write_record_store(events, store)
    erase_deleted_accounts(spark, store, accounts, changes)
    return read_record_store(spark, store).select(events.columns)


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

SUBSCRIBER_ERASURE_SQL = """
WITH o AS (
  SELECT imsi, coalesce(min(account_id) FILTER (WHERE status <> 'closed'),
    arg_max(account_id, (activation_date, -account_id)) FILTER (WHERE status = 'closed')) AS account_id
  FROM accounts WHERE imsi IS NOT NULL GROUP BY imsi),
d AS (SELECT account_id FROM account_changes GROUP BY 1 HAVING arg_max(op, (changed_at, change_id)) = 'D')
SELECT * FROM call_events
WHERE imsi IS NULL OR trim(imsi) NOT IN (SELECT imsi FROM o WHERE account_id IN (SELECT account_id FROM d))
"""
