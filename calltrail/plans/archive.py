"""Archiving first-delivery call records into one folder per event date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.functions.time import START
from calltrail.operators.dedupe import first_deliveries
from calltrail.storage import job_dir, read_table


def archive_by_event_date(events: DataFrame, archive: str) -> DataFrame:
    """Write first deliveries into ``archive/event_date=<date>/``, replacing only the
    dates this run writes (records without a start time share one null-date folder).

    Returns one row per folder written, with the number of records in it. The column
    ``archive_run`` names the run that wrote a record.
    """
    spark, run = events.sparkSession, uuid.uuid4().hex
    recs = first_deliveries(events).withColumns({"event_date": F.to_date(F.col(START)), "archive_run": F.lit(run)})
    (
        # Gathers a date in few files, and splits a date too large for one task.
        recs.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(archive)
    )
    written = spark.read.parquet(archive).where(F.col("archive_run") == run)
    return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("n_records"))


def read_archive(spark: SparkSession, archive: str, columns: list[str]) -> DataFrame:
    """All archived records, in the given column order."""
    return spark.read.parquet(archive).select(*columns)


def run_cdr_partitioned_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_by_event_date(
        read_table(spark, tables_dir, "call_events"), job_dir(spark, "cdr_archive")
    )


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

CDR_PARTITIONED_ARCHIVE_SQL = """
SELECT CAST(callEventStartTimeStamp AS DATE) AS event_date, count(*) AS n_records
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at, file_name) AS rn
      FROM call_events) WHERE rn = 1 GROUP BY 1
"""
