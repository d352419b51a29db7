"""Jobs over raw export files: scan, header audit, quarantine, export and entry jobs.

The entry jobs run on a cluster from raw '^'-delimited call-record files to a
feature table or subscriber profile written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltrail.plans.profile import feature_table, subscriber_profile
from calltrail.sources.export_files import export_lines, read_export_files, write_export_files
from calltrail.sources.export_lines import header_check, parse_export_lines, quarantine_lines
from calltrail.storage import job_dir, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cdr_lines")


def csv_to_features(lines: DataFrame, output_path: str, grain: str = "timestamp") -> DataFrame:
    """Parse export lines into ``<output>/records``, build the feature table from that
    typed table into ``<output>/features`` and return the written features.

    The feature table reads its input five times (profile and four frequency
    tables); parsing once and reading the typed columns back is cheaper than
    splitting every line five times.
    """
    spark = lines.sparkSession
    parse_export_lines(lines).write.parquet(f"{output_path}/records")
    records = spark.read.parquet(f"{output_path}/records")
    feature_table(records, grain).write.parquet(f"{output_path}/features")
    return spark.read.parquet(f"{output_path}/features")


def csv_to_profile(lines: DataFrame, output_path: str, grain: str = "timestamp") -> DataFrame:
    """Parse export lines, build the subscriber profile, write and return it."""
    spark = lines.sparkSession
    subscriber_profile(parse_export_lines(lines), grain).write.parquet(output_path)
    return spark.read.parquet(output_path)


def files_to_features(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The same entry job over '^'-delimited files on disk instead of a lines table."""
    read_export_files(spark, input_path).write.parquet(f"{output_path}/records")
    feature_table(spark.read.parquet(f"{output_path}/records")).write.parquet(f"{output_path}/features")
    return spark.read.parquet(f"{output_path}/features")


def quarantine_to(lines: DataFrame, output_path: str) -> DataFrame:
    """Write accepted records to ``<output>/accepted`` and quarantined lines with their
    reason to ``<output>/quarantine``; return the quarantined lines."""
    spark = lines.sparkSession
    accepted, quarantined = quarantine_lines(lines)
    accepted.write.parquet(f"{output_path}/accepted")
    quarantined.write.parquet(f"{output_path}/quarantine")
    return spark.read.parquet(f"{output_path}/quarantine")


def export_to(events: DataFrame, output_path: str) -> DataFrame:
    """Write call records as '^'-delimited files with headers into ``output_path`` and
    return the data lines written."""
    lines = export_lines(events)
    write_export_files(lines, output_path)
    return lines


def run_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_export_lines(_lines(spark, tables_dir))


def run_csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_check(_lines(spark, tables_dir))


def run_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_to(_lines(spark, tables_dir), job_dir(spark, "csv_quarantine"))


def run_csv_to_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_to_features(_lines(spark, tables_dir), job_dir(spark, "csv_to_features"))


def run_csv_to_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_to_profile(_lines(spark, tables_dir), job_dir(spark, "csv_to_profile"))


def run_files_to_features(spark: SparkSession, files_dir: str) -> DataFrame:
    """`files_to_features` for a folder of export files."""
    return files_to_features(spark, files_dir, job_dir(spark, "files_to_features"))


def run_cdr_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "call_events")
    return export_to(events, job_dir(spark, "cdr_csv_export"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

CSV_HEADER_CHECK_SQL = r"""
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM cdr_lines
), f AS (
  SELECT file_name, arg_min(t, line_no) AS header, count(*) FILTER (WHERE t <> '') AS non_empty
  FROM l GROUP BY file_name
)
SELECT file_name,
  CASE WHEN header = 'imsi^callEventStartTimeStamp^callEventDuration^dataVolumeIncoming^dataVolumeOutgoing^chargeAmount^callingNumber^locationArea^cellId' THEN 'ok'
       WHEN list_sort(string_split(header, '^')) = list_sort(['imsi', 'callEventStartTimeStamp',
            'callEventDuration', 'dataVolumeIncoming', 'dataVolumeOutgoing', 'chargeAmount',
            'callingNumber', 'locationArea', 'cellId']) THEN 'reordered'
       ELSE 'missing' END AS status,
  non_empty - CASE WHEN header <> '' THEN 1 ELSE 0 END AS data_lines
FROM f
"""


def _export_text_sql(col: str) -> str:
    return (
        f"coalesce(CASE WHEN contains({col}, '^') OR contains({col}, '\"') "
        f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END, '')"
    )


CDR_CSV_EXPORT_SQL = f"""
SELECT concat_ws('^',
  {_export_text_sql('imsi')},
  coalesce(strftime(callEventStartTimeStamp, '%Y-%m-%d %H:%M:%S')
    || CASE WHEN microsecond(callEventStartTimeStamp) % 1000000 <> 0
            THEN '.' || strftime(callEventStartTimeStamp, '%f') ELSE '' END, ''),
  coalesce(CAST(callEventDuration AS VARCHAR), ''),
  coalesce(CAST(dataVolumeIncoming AS VARCHAR), ''),
  coalesce(CAST(dataVolumeOutgoing AS VARCHAR), ''),
  coalesce(CAST(chargeAmount AS VARCHAR), ''),
  {_export_text_sql('callingNumber')},
  {_export_text_sql('locationArea')},
  {_export_text_sql('cellId')}) AS line
FROM call_events
"""
