"""Subscriber accounts: change-feed merge, plan history, as-of lookups, attribution.

Accounts are keyed by ``account_id`` and linked to usage by SIM (``imsi``). SIMs are
recycled, so one imsi may belong to a current and to closed accounts; attribution
prefers an open account. Usage joins run the large record table against one row per
SIM, with the heaviest SIMs split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from calltrail.functions.time import START
from calltrail.operators.changefeed import final_state, timeline, versions
from calltrail.operators.joins import skew_join
from calltrail.storage import job_dir, read_table, shared_dir

ACCOUNT_COLUMNS = [
    "account_id",
    "imsi",
    "msisdn",
    "customer_segment",
    "tariff_plan",
    "payment_type",
    "activation_date",
    "contract_end_date",
    "monthly_fee",
    "home_region",
    "birth_year",
    "status",
    "updated_at",
]
# Columns a change can supply; the others come only from the accounts snapshot.
CHANGE_FIELDS = ["tariff_plan", "status", "msisdn", "imsi", "monthly_fee"]
HISTORY_FIELDS = ["tariff_plan", "status"]

# The default instant of an as-of lookup.
DEFAULT_AS_OF = "2024-02-15 00:00:00"


def _timeline(accounts: DataFrame, changes: DataFrame, fields: list[str]) -> DataFrame:
    return timeline(accounts, changes, "account_id", fields, "updated_at", "changed_at", "change_id")


def account_upsert(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each account's state after all changes, in the accounts columns.

    Changes apply per account in order of changed_at then change_id, repeats once.
    'U'/'I' on an existing account set the supplied (non-null) fields and updated_at;
    'I' on a missing account creates it with only those; 'U' on a missing account is
    ignored; 'D' removes the account.
    """
    state = final_state(_timeline(accounts, changes, CHANGE_FIELDS), "account_id")
    snapshot_only = [c for c in ACCOUNT_COLUMNS if c not in CHANGE_FIELDS + ["account_id", "updated_at"]]
    base = accounts.select("account_id", *[F.col(c).alias(f"_b_{c}") for c in snapshot_only])
    from_snapshot = F.col("life_opener") == F.lit("B")
    merged = state.join(base, "account_id", "left")
    cols = {c: F.col(c) for c in CHANGE_FIELDS}
    cols.update({c: F.when(from_snapshot, F.col(f"_b_{c}")) for c in snapshot_only})
    cols["updated_at"] = F.col("last_applied_ts")
    cols["account_id"] = F.col("account_id")
    return merged.select(*[cols[c].alias(c) for c in ACCOUNT_COLUMNS])


def unknown_account_updates(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates ('U') that found no account to apply to, as change rows."""
    rows = _timeline(accounts, changes, CHANGE_FIELDS)
    skipped = rows.filter((F.col("op") == "U") & ~F.col("applied")).select(
        F.col("_ord").alias("change_id")
    )
    return changes.dropDuplicates(["change_id"]).join(skipped, "change_id", "left_semi")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; none if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def merge_account_changes(accounts: DataFrame, changes: DataFrame, state_dir: str) -> DataFrame:
    """Merge a change batch into the accounts table kept under ``state_dir``.

    Changes already applied by earlier runs (by change_id) are skipped, so a rerun
    leaves the table unchanged. Only accounts touched by new changes are replayed,
    from the snapshot and their whole change log, which keeps late, out-of-order
    changes in order. Each run writes its table, quarantine and changes under a new
    version number and that number last; what a stopped run has written without it is
    ignored and overwritten by the next run.
    Updates for unknown accounts are written to ``<state_dir>/quarantine``.
    """
    spark = accounts.sparkSession
    shared_dir(spark)  # checkpoints below go to the session's shared folder
    runs = _read_or_none(spark, f"{state_dir}/versions")
    version = 0 if runs is None else runs.agg(F.max("version")).first()[0] + 1
    log = None
    if version:
        log = spark.read.parquet(f"{state_dir}/change_log").where(F.col("version") < version).drop("version")
    incoming = changes.dropDuplicates(["change_id"])
    new = incoming if log is None else incoming.join(log.select("change_id"), "change_id", "left_anti")
    new = new.checkpoint()
    current = accounts if runs is None else spark.read.parquet(f"{state_dir}/accounts/v{version - 1}")
    if new.isEmpty():
        return current
    touched = new.select("account_id").distinct()
    known = new if log is None else log.unionByName(new)
    known = known.join(touched, "account_id", "left_semi")
    snapshot = accounts.join(touched, "account_id", "left_semi")
    replayed = account_upsert(snapshot, known)
    merged = current.join(touched, "account_id", "left_anti").unionByName(replayed)
    merged.write.mode("overwrite").parquet(f"{state_dir}/accounts/v{version}")
    unknown_account_updates(snapshot, known).write.mode("overwrite").parquet(f"{state_dir}/quarantine/v{version}")
    new.write.mode("overwrite").parquet(f"{state_dir}/change_log/version={version}")
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(
        f"{state_dir}/versions"
    )
    return spark.read.parquet(f"{state_dir}/accounts/v{version}")


def account_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of each account's tariff plan and status.

    Each account opens a version at its updated_at; changes at one instant apply
    together; a version closes when plan or status changes or the account is deleted.
    """
    return versions(_timeline(accounts, changes, HISTORY_FIELDS), "account_id", HISTORY_FIELDS)


def account_state_asof(history: DataFrame, instant: str = DEFAULT_AS_OF) -> DataFrame:
    """Plan and status of every account that existed at ``instant``."""
    t = F.lit(instant).cast("timestamp_ntz")
    current = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.filter(current).select("account_id", "tariff_plan", "status")


def sim_owners(accounts: DataFrame) -> DataFrame:
    """One row per imsi: the account its usage belongs to and whether it is closed.

    An open (not 'closed') account wins, the smallest account_id among several;
    otherwise the closed account activated last, ties by smallest account_id.
    """
    acc = accounts.filter(F.col("imsi").isNotNull())
    is_closed = F.col("status") == F.lit("closed")
    return acc.groupBy("imsi").agg(
        F.min(F.when(~is_closed, F.col("account_id"))).alias("_open"),
        F.max_by(
            F.when(is_closed, F.col("account_id")),
            F.when(is_closed, F.struct(F.col("activation_date"), -F.col("account_id"))),
        ).alias("_closed"),
    ).select(
        "imsi",
        F.coalesce("_open", "_closed").alias("account_id"),
        F.when(F.col("_open").isNotNull(), F.lit(False))
        .when(F.col("_closed").isNotNull(), F.lit(True))
        .alias("matched_closed"),
    )


def attribute_events(events: DataFrame, accounts: DataFrame, *cols: str) -> DataFrame:
    """Every record (repeats kept) with the account holding its trimmed imsi.

    Adds ``account_id`` and ``matched_closed``; both null without a match. ``cols``
    are the record columns to keep besides record_id and file_name.
    """
    rec = events.select(
        "record_id", "file_name", *cols, F.trim(F.col("imsi")).alias("imsi")
    )
    owners = sim_owners(accounts)
    return skew_join(rec, owners, "imsi", "left", spread_by=["record_id", "file_name"])


def event_account_attribution(events: DataFrame, accounts: DataFrame) -> DataFrame:
    return attribute_events(events, accounts).select(
        "record_id", "file_name", "account_id", "matched_closed"
    )


def usage_by_plan_asof(events: DataFrame, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Events and charge per tariff plan, each event credited to the plan its account
    had when the event started (null when there is no account or version).

    The SIM-to-account choice and the account's plan versions are both small per-SIM
    tables, so they are joined first; the records then meet them in one interval join
    keyed by SIM, with the heaviest SIMs split over several tasks.
    """
    hist = account_history(accounts, changes).select(
        "account_id", "valid_from", "valid_to", "tariff_plan"
    )
    sim_versions = sim_owners(accounts).join(hist, "account_id").drop("matched_closed")
    rec = events.select(START, "chargeAmount", F.trim(F.col("imsi")).alias("imsi"))
    in_version = (F.col("valid_from") <= F.col(START)) & (
        F.col("valid_to").isNull() | (F.col(START) < F.col("valid_to"))
    )
    with_plan = skew_join(
        rec, sim_versions, "imsi", "left", spread_by=[START], condition=in_version
    )
    return with_plan.groupBy("tariff_plan").agg(
        F.count(F.lit(1)).alias("events"), F.sum("chargeAmount").alias("charge_sum")
    )


def active_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter((F.col("status") == F.lit("active")) & F.col("imsi").isNotNull())


def inactive_accounts(
    events: DataFrame,
    accounts: DataFrame,
    recent_start: str = "2024-03-02 00:00:00",
    end: str = "2024-04-01 00:00:00",
) -> DataFrame:
    """Active accounts with no usage in [``recent_start``, ``end``), with their last activity before.

    Usage is reduced to one row per trimmed imsi before it meets the accounts.
    """
    since = F.lit(recent_start).cast("timestamp_ntz")
    start = F.col(START)
    usage = (
        events.filter(start.isNotNull())
        .select(F.trim(F.col("imsi")).alias("imsi"), start)
        .groupBy("imsi")
        .agg(
            F.count(F.lit(1)).alias("all_time_events"),
            F.max(F.when(start < since, start)).alias("last_event"),
            F.count_if((start >= since) & (start < F.lit(end).cast("timestamp_ntz"))).alias("_recent"),
        )
    )
    acc = active_accounts(accounts).select("account_id", "imsi")
    joined = acc.join(usage, "imsi", "left")
    return joined.filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
        "account_id",
        "imsi",
        "last_event",
        F.coalesce(F.col("all_time_events"), F.lit(0)).cast("bigint").alias("all_time_events"),
    )


def _run_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def run_account_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts, changes = _run_tables(spark, tables_dir, "accounts", "account_changes")
    return merge_account_changes(accounts, changes, job_dir(spark, "account_upsert"))


def run_account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts, changes = _run_tables(spark, tables_dir, "accounts", "account_changes")
    out = job_dir(spark, "account_history")
    account_history(accounts, changes).write.parquet(out)
    return spark.read.parquet(out)


def run_account_state_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts, changes = _run_tables(spark, tables_dir, "accounts", "account_changes")
    return account_state_asof(account_history(accounts, changes))


def run_event_account_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_account_attribution(*_run_tables(spark, tables_dir, "call_events", "accounts"))


def run_usage_by_plan_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_by_plan_asof(
        *_run_tables(spark, tables_dir, "call_events", "accounts", "account_changes")
    )


def run_inactive_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactive_accounts(*_run_tables(spark, tables_dir, "call_events", "accounts"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

EVENT_ACCOUNT_ATTRIBUTION_SQL = """
WITH o AS (
  SELECT imsi,
    min(account_id) FILTER (WHERE status <> 'closed') AS open_id,
    arg_max(account_id, (activation_date, -account_id)) FILTER (WHERE status = 'closed') AS closed_id
  FROM accounts WHERE imsi IS NOT NULL GROUP BY imsi)
SELECT e.record_id, e.file_name, coalesce(o.open_id, o.closed_id) AS account_id,
  CASE WHEN o.open_id IS NOT NULL THEN false WHEN o.closed_id IS NOT NULL THEN true END AS matched_closed
FROM call_events e LEFT JOIN o ON o.imsi = trim(e.imsi)
"""

INACTIVE_ACCOUNTS_SQL = """
WITH u AS (
  SELECT trim(imsi) AS imsi, count(*) AS all_time_events,
    max(callEventStartTimeStamp) FILTER (WHERE callEventStartTimeStamp < TIMESTAMP '2024-03-02') AS last_event,
    count(*) FILTER (WHERE callEventStartTimeStamp >= TIMESTAMP '2024-03-02' AND callEventStartTimeStamp < TIMESTAMP '2024-04-01') AS recent
  FROM call_events WHERE callEventStartTimeStamp IS NOT NULL GROUP BY 1)
SELECT a.account_id, a.imsi, u.last_event, coalesce(u.all_time_events, 0) AS all_time_events
FROM accounts a LEFT JOIN u ON u.imsi = a.imsi
WHERE a.status = 'active' AND a.imsi IS NOT NULL AND coalesce(u.recent, 0) = 0
"""

# Plan and status versions: snapshot rows first, then changes (repeats once) in order;
# a life starts at the snapshot or at an insert on a missing account; fields keep the
# last supplied value within a life; an instant's state is that after its last change.
ACCOUNT_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id),
r AS (
  SELECT account_id, 'B' AS op, updated_at AS ts, 0 AS seq, CAST(NULL AS BIGINT) AS ord,
         tariff_plan, status FROM accounts
  UNION ALL
  SELECT account_id, op, changed_at, 1, change_id, tariff_plan, status FROM ch),
e AS (
  SELECT *, coalesce(last_value(CASE WHEN op IN ('B', 'I') THEN true WHEN op = 'D' THEN false END
                                IGNORE NULLS) OVER w, false) AS exists_after
  FROM r WINDOW w AS (PARTITION BY account_id ORDER BY seq, ts, ord
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
b AS (
  SELECT *, coalesce(lag(exists_after) OVER (PARTITION BY account_id ORDER BY seq, ts, ord), false)
            AS exists_before FROM e),
s AS (
  SELECT *, (op = 'B' OR (op = 'I' AND NOT exists_before)) AS starts,
         (op = 'B' OR (op IN ('U', 'I') AND (exists_before OR op = 'I'))) AS applied FROM b),
l AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY account_id ORDER BY seq, ts, ord
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS life
  FROM s),
f AS (
  SELECT account_id, seq, ts, ord, exists_after,
    last_value(CASE WHEN applied THEN tariff_plan END IGNORE NULLS) OVER v AS plan,
    last_value(CASE WHEN applied THEN status END IGNORE NULLS) OVER v AS st
  FROM l WINDOW v AS (PARTITION BY account_id, life ORDER BY seq, ts, ord
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
i AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, seq, ts ORDER BY ord DESC NULLS LAST) AS rn
    FROM f) WHERE rn = 1),
k AS (
  SELECT *, coalesce(lag(exists_after) OVER t, false) AS prev_open,
    (plan IS DISTINCT FROM lag(plan) OVER t OR st IS DISTINCT FROM lag(st) OVER t) AS differs
  FROM i WINDOW t AS (PARTITION BY account_id ORDER BY seq, ts)),
m AS (
  SELECT *, exists_after AND (NOT prev_open OR differs) AS opens,
         prev_open AND (NOT exists_after OR differs) AS closes FROM k),
v AS (
  SELECT *, first_value(CASE WHEN closes THEN ts END IGNORE NULLS) OVER (
      PARTITION BY account_id ORDER BY seq, ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    AS valid_to FROM m)
SELECT account_id, ts AS valid_from, valid_to, plan AS tariff_plan, st AS status,
       valid_to IS NULL AS is_current
FROM v WHERE opens
"""

ACCOUNT_STATE_ASOF_SQL = f"""
SELECT account_id, tariff_plan, status FROM ({ACCOUNT_HISTORY_SQL})
WHERE valid_from <= TIMESTAMP '2024-02-15 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-02-15 00:00:00')
"""

USAGE_BY_PLAN_ASOF_SQL = f"""
WITH o AS (
  SELECT imsi,
    coalesce(min(account_id) FILTER (WHERE status <> 'closed'),
             arg_max(account_id, (activation_date, -account_id)) FILTER (WHERE status = 'closed'))
      AS account_id
  FROM accounts WHERE imsi IS NOT NULL GROUP BY imsi),
h AS ({ACCOUNT_HISTORY_SQL}),
e AS (
  SELECT e.callEventStartTimeStamp AS ts, e.chargeAmount, o.account_id
  FROM call_events e LEFT JOIN o ON o.imsi = trim(e.imsi)),
p AS (
  SELECT e.*, h.tariff_plan FROM e LEFT JOIN h
    ON h.account_id = e.account_id AND h.valid_from <= e.ts AND (h.valid_to IS NULL OR e.ts < h.valid_to))
SELECT tariff_plan, count(*) AS events, CAST(sum(chargeAmount) AS DECIMAL(28,4)) AS charge_sum
FROM p GROUP BY tariff_plan
"""

# Each account's state after all changes: the last row of its timeline, when the
# account exists then; snapshot-only columns only when its life began at the snapshot.
ACCOUNT_UPSERT_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM account_changes ORDER BY change_id),
r AS (
  SELECT account_id, 'B' AS op, updated_at AS ts, 0 AS seq, CAST(NULL AS BIGINT) AS ord,
         tariff_plan, status, msisdn, imsi, monthly_fee FROM accounts
  UNION ALL
  SELECT account_id, op, changed_at, 1, change_id, tariff_plan, status, msisdn, imsi, monthly_fee
  FROM ch),
e AS (
  SELECT *, coalesce(last_value(CASE WHEN op IN ('B', 'I') THEN true WHEN op = 'D' THEN false END
                                IGNORE NULLS) OVER w, false) AS exists_after
  FROM r WINDOW w AS (PARTITION BY account_id ORDER BY seq, ts, ord
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
b AS (
  SELECT *, coalesce(lag(exists_after) OVER (PARTITION BY account_id ORDER BY seq, ts, ord), false)
            AS exists_before FROM e),
s AS (
  SELECT *, (op = 'B' OR (op = 'I' AND NOT exists_before)) AS starts,
         (op = 'B' OR (op IN ('U', 'I') AND (exists_before OR op = 'I'))) AS applied FROM b),
l AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY account_id ORDER BY seq, ts, ord
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS life
  FROM s),
f AS (
  SELECT account_id, seq, ts, ord, exists_after,
    last_value(CASE WHEN applied THEN tariff_plan END IGNORE NULLS) OVER v AS tariff_plan,
    last_value(CASE WHEN applied THEN status END IGNORE NULLS) OVER v AS status,
    last_value(CASE WHEN applied THEN msisdn END IGNORE NULLS) OVER v AS msisdn,
    last_value(CASE WHEN applied THEN imsi END IGNORE NULLS) OVER v AS imsi,
    last_value(CASE WHEN applied THEN monthly_fee END IGNORE NULLS) OVER v AS monthly_fee,
    last_value(CASE WHEN applied THEN ts END IGNORE NULLS) OVER v AS updated_at,
    first_value(op) OVER v AS opener
  FROM l WINDOW v AS (PARTITION BY account_id, life ORDER BY seq, ts, ord
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
z AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC, ts DESC, ord DESC NULLS LAST)
      AS rn FROM f) WHERE rn = 1 AND exists_after)
SELECT z.account_id, z.imsi, z.msisdn,
  CASE WHEN opener = 'B' THEN a.customer_segment END AS customer_segment, z.tariff_plan,
  CASE WHEN opener = 'B' THEN a.payment_type END AS payment_type,
  CASE WHEN opener = 'B' THEN a.activation_date END AS activation_date,
  CASE WHEN opener = 'B' THEN a.contract_end_date END AS contract_end_date, z.monthly_fee,
  CASE WHEN opener = 'B' THEN a.home_region END AS home_region,
  CASE WHEN opener = 'B' THEN a.birth_year END AS birth_year, z.status, z.updated_at
FROM z LEFT JOIN accounts a USING (account_id)
"""
