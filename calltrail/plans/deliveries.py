"""Delivery quality of switch files: repeats, re-deliveries, lateness, validation.

Switches deliver call records in quarter-hour files; a record may appear twice in a
file and be re-delivered days later in another. These jobs audit the deliveries and
produce the clean record set (first delivery of each record) the features build on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.functions.time import START
from calltrail.operators.dedupe import first_deliveries
from calltrail.schema import RECORD_TYPES
from calltrail.storage import job_dir, read_table

# Bounds of the event window a valid record's start time must fall in.
WINDOW_START = "2024-01-01 00:00:00"
WINDOW_END = "2024-04-01 00:00:00"


def _hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def _minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def cdr_dedupe(events: DataFrame) -> DataFrame:
    """One row per record_id, the first delivery, all columns unchanged."""
    return first_deliveries(events)


def file_manifest(events: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct records, repeats, arrival window, event-time
    range and rows received more than 24 hours after their start."""
    start = F.col(START)
    late = start.isNotNull() & (F.col("received_at") > start + _hours(24))
    per_file = events.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_records"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(start).alias("min_event_time"),
        F.max(start).alias("max_event_time"),
        F.count_if(late).alias("n_late"),
    )
    return per_file.select(
        "file_name",
        "n_rows",
        "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("n_repeated"),
        "first_received_at",
        "last_received_at",
        "min_event_time",
        "max_event_time",
        "n_late",
    )


def arrival_lag_by_day(events: DataFrame) -> DataFrame:
    """Per event date, first deliveries arrived within 15 minutes, an hour, a day or
    later (cumulative; a negative lag counts as small)."""
    recs = cdr_dedupe(events).filter(F.col(START).isNotNull())
    start, recv = F.col(START), F.col("received_at")

    def within(interval: Column) -> Column:
        return F.count_if(recv <= start + interval)

    return recs.groupBy(F.to_date(start).alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_records"),
        within(_minutes(15)).alias("lag_le_15m"),
        within(_hours(1)).alias("lag_le_1h"),
        within(_hours(24)).alias("lag_le_1d"),
        F.count_if(recv > start + _hours(24)).alias("lag_gt_1d"),
    )


def duplicate_delivery_report(events: DataFrame) -> DataFrame:
    """Records delivered more than once: rows, files and arrival span."""
    per_record = events.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_record.filter(F.col("n_rows") > 1)


def validation_reason(events: DataFrame) -> Column:
    """The first failed validation rule of a record, or null when all hold."""
    imsi_ok = F.coalesce(F.trim(F.col("imsi")).rlike(r"^[0-9]{15}\z"), F.lit(False))
    start = F.col(START)
    start_ok = F.coalesce(
        (start >= F.lit(WINDOW_START).cast("timestamp_ntz"))
        & (start < F.lit(WINDOW_END).cast("timestamp_ntz")),
        F.lit(False),
    )
    duration_ok = F.coalesce(F.col("callEventDuration") >= 0, F.lit(False))
    type_ok = F.coalesce(
        F.upper(F.trim(F.col("record_type"))).isin(*RECORD_TYPES), F.lit(False)
    )
    return (
        F.when(~imsi_ok, F.lit("imsi"))
        .when(~start_ok, F.lit("start_time"))
        .when(~duration_ok, F.lit("duration"))
        .when(~type_ok, F.lit("record_type"))
    )


def validate(events: DataFrame) -> DataFrame:
    """All columns plus ``valid`` and ``reason`` (the first failed rule)."""
    reason = validation_reason(events)
    return events.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_to(events: DataFrame, output_path: str) -> DataFrame:
    """Write valid records to ``<output>/valid=true`` and failing ones, with their
    reason, to ``<output>/valid=false``; return (record_id, file_name, valid, reason) of
    every row as written.

    Each folder is written from a scan of its own: splitting the rows in one write would
    sort all rows of a task in memory first.
    """
    spark, checked = events.sparkSession, validate(events)
    for valid in ("true", "false"):
        rows = checked.where(F.col("valid") == F.lit(valid == "true")).drop("valid")
        rows.write.parquet(f"{output_path}/valid={valid}")
    written = spark.read.parquet(output_path)
    return written.select(
        "record_id", "file_name", F.col("valid").cast("boolean").alias("valid"), "reason"
    )


def orphan_usage(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """SIMs with usage but no account (any status), by trimmed imsi.

    Usage is reduced to one row per SIM before the anti-join, so a SIM holding a
    large share of the rows costs one partial aggregate per task, not a skewed join.
    """
    usage = (
        events.select(F.trim(F.col("imsi")).alias("imsi"), F.col(START))
        .filter(F.col("imsi").isNotNull())
        .groupBy("imsi")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(START).alias("first_event"),
            F.max(START).alias("last_event"),
        )
    )
    known = accounts.select(F.trim(F.col("imsi")).alias("imsi")).filter(
        F.col("imsi").isNotNull()
    )
    return usage.join(known, "imsi", "left_anti")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_events")


def run_cdr_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdr_dedupe(_events(spark, tables_dir))


def run_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_manifest(_events(spark, tables_dir))


def run_arrival_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_lag_by_day(_events(spark, tables_dir))


def run_duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_delivery_report(_events(spark, tables_dir))


def run_cdr_validate_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_to(_events(spark, tables_dir), job_dir(spark, "cdr_validate_quarantine"))


def run_orphan_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_usage(_events(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

CDR_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at, file_name) AS rn
  FROM call_events) WHERE rn = 1
"""

FILE_MANIFEST_SQL = """
SELECT file_name, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       count(*) - count(DISTINCT record_id) AS n_repeated,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       min(callEventStartTimeStamp) AS min_event_time, max(callEventStartTimeStamp) AS max_event_time,
       count(*) FILTER (WHERE received_at > callEventStartTimeStamp + INTERVAL 24 HOUR) AS n_late
FROM call_events GROUP BY file_name
"""

ARRIVAL_LAG_BY_DAY_SQL = f"""
WITH d AS ({CDR_DEDUPE_SQL})
SELECT CAST(callEventStartTimeStamp AS DATE) AS event_date, count(*) AS n_records,
  count(*) FILTER (WHERE received_at <= callEventStartTimeStamp + INTERVAL 15 MINUTE) AS lag_le_15m,
  count(*) FILTER (WHERE received_at <= callEventStartTimeStamp + INTERVAL 1 HOUR) AS lag_le_1h,
  count(*) FILTER (WHERE received_at <= callEventStartTimeStamp + INTERVAL 24 HOUR) AS lag_le_1d,
  count(*) FILTER (WHERE received_at > callEventStartTimeStamp + INTERVAL 24 HOUR) AS lag_gt_1d
FROM d WHERE callEventStartTimeStamp IS NOT NULL GROUP BY 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT record_id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM call_events GROUP BY record_id HAVING count(*) > 1
"""

CDR_VALIDATE_QUARANTINE_SQL = """
SELECT record_id, file_name, reason IS NULL AS valid, reason FROM (
  SELECT record_id, file_name,
    CASE WHEN NOT coalesce(regexp_full_match(trim(imsi), '[0-9]{15}'), false) THEN 'imsi'
         WHEN NOT coalesce(callEventStartTimeStamp >= TIMESTAMP '2024-01-01'
                           AND callEventStartTimeStamp < TIMESTAMP '2024-04-01', false) THEN 'start_time'
         WHEN NOT coalesce(callEventDuration >= 0, false) THEN 'duration'
         WHEN NOT coalesce(upper(trim(record_type)) IN ('MOC', 'MTC', 'SMS-MO', 'SMS-MT', 'GPRS'), false)
              THEN 'record_type'
    END AS reason
  FROM call_events)
"""

ORPHAN_USAGE_SQL = """
SELECT trim(imsi) AS imsi, count(*) AS n_rows, min(callEventStartTimeStamp) AS first_event,
       max(callEventStartTimeStamp) AS last_event
FROM call_events
WHERE imsi IS NOT NULL
  AND trim(imsi) NOT IN (SELECT trim(imsi) FROM accounts WHERE imsi IS NOT NULL)
GROUP BY 1
"""
