"""Call records against the radio cell reference: enrichment, gaps, closures, mobility.

A cell is the pair (locationArea, cellId); a cell id alone is not unique. The cell
reference is sized by the radio network, not by traffic; Spark broadcasts it where its
bytes allow. Where the result allows it, records are counted per cell before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.functions.geo import haversine_km
from calltrail.functions.time import START
from calltrail.storage import read_table

CELL_KEY = ["locationArea", "cellId"]


def cell_enrichment(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Every record with cgi, site, position and technology of its cell (null if none)."""
    attrs = ["cgi", "site_id", "latitude", "longitude", "technology"]
    rec = events.select("record_id", "file_name", *CELL_KEY)
    return rec.join(cells.select(*CELL_KEY, *attrs), CELL_KEY, "left").select(
        "record_id", "file_name", *CELL_KEY, *attrs
    )


def unknown_cells(events: DataFrame, cells: DataFrame) -> DataFrame:
    """(area, cell) pairs used by records but absent from the reference, with traffic.

    Records are first reduced to one row per pair, so the anti-join sees one row per
    cell, not per record.
    """
    rec = events.filter(F.col("locationArea").isNotNull() & F.col("cellId").isNotNull())
    per_cell = rec.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("imsi").alias("subscribers"),
        F.min(START).alias("first_seen"),
        F.max(START).alias("last_seen"),
    )
    return per_cell.join(cells.select(*CELL_KEY), CELL_KEY, "left_anti")


def closed_cell_usage(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Per closed cell, records that started on a date after its closure."""
    closed = cells.filter(F.col("closed_on").isNotNull())
    rec = events.filter(F.col(START).isNotNull())
    per_day = rec.groupBy(*CELL_KEY, F.to_date(START).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.max(START).alias("last_seen")
    )
    joined = per_day.join(closed.select(*CELL_KEY, "cgi", "closed_on"), CELL_KEY)
    return joined.filter(F.col("day") > F.col("closed_on")).groupBy("cgi", "closed_on").agg(
        F.sum("events").alias("events"), F.max("last_seen").alias("last_seen")
    )


def subscriber_mobility(events: DataFrame, cells: DataFrame) -> DataFrame:
    """Per subscriber: located events, distinct located cells and radius of gyration.

    All records in one cell share its position, so records are counted per
    (subscriber, cell) first; the centre and the radius are then weighted sums over
    a subscriber's cells, exact and independent of how many records it has.
    """
    rec = events.filter(F.col("imsi").isNotNull())
    counts = rec.groupBy("imsi", *CELL_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_cell = counts.join(cells.select(*CELL_KEY, "latitude", "longitude"), CELL_KEY)
    w = Window.partitionBy("imsi")
    n = F.col("n")
    total = F.sum(n).over(w)
    centred = per_cell.select(
        "imsi",
        "n",
        "latitude",
        "longitude",
        (F.sum(n * F.col("latitude")).over(w) / total).alias("_clat"),
        (F.sum(n * F.col("longitude")).over(w) / total).alias("_clon"),
    )
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("_clat"), F.col("_clon"))
    return centred.groupBy("imsi").agg(
        F.sum(n).alias("n_located"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sqrt(F.sum(n * d * d) / F.sum(n)).alias("radius_km"),
    )


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "call_events"), read_table(spark, tables_dir, "cells")


def run_cell_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_enrichment(*_tables(spark, tables_dir))


def run_unknown_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_cells(*_tables(spark, tables_dir))


def run_closed_cell_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closed_cell_usage(*_tables(spark, tables_dir))


def run_subscriber_mobility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_mobility(*_tables(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

CELL_ENRICHMENT_SQL = """
SELECT e.record_id, e.file_name, e.locationArea, e.cellId, c.cgi, c.site_id, c.latitude,
       c.longitude, c.technology
FROM call_events e LEFT JOIN cells c ON e.locationArea = c.locationArea AND e.cellId = c.cellId
"""

UNKNOWN_CELLS_SQL = """
SELECT locationArea, cellId, count(*) AS events, count(DISTINCT imsi) AS subscribers,
       min(callEventStartTimeStamp) AS first_seen, max(callEventStartTimeStamp) AS last_seen
FROM call_events e
WHERE locationArea IS NOT NULL AND cellId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.locationArea = e.locationArea AND c.cellId = e.cellId)
GROUP BY 1, 2
"""

CLOSED_CELL_USAGE_SQL = """
SELECT c.cgi, c.closed_on, count(*) AS events, max(e.callEventStartTimeStamp) AS last_seen
FROM call_events e JOIN cells c ON e.locationArea = c.locationArea AND e.cellId = c.cellId
WHERE c.closed_on IS NOT NULL AND CAST(e.callEventStartTimeStamp AS DATE) > c.closed_on
GROUP BY 1, 2
"""

SUBSCRIBER_MOBILITY_SQL = """
WITH l AS (
  SELECT e.imsi, e.locationArea, e.cellId, c.latitude AS lat, c.longitude AS lon
  FROM call_events e JOIN cells c ON e.locationArea = c.locationArea AND e.cellId = c.cellId
  WHERE e.imsi IS NOT NULL),
ctr AS (SELECT imsi, avg(lat) AS clat, avg(lon) AS clon FROM l GROUP BY imsi),
d AS (
  SELECT l.imsi, l.locationArea, l.cellId,
    2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin((radians(ctr.clat) - radians(l.lat)) / 2), 2)
      + cos(radians(l.lat)) * cos(radians(ctr.clat))
        * pow(sin((radians(ctr.clon) - radians(l.lon)) / 2), 2)))) AS km
  FROM l JOIN ctr USING (imsi))
SELECT imsi, count(*) AS n_located, count(DISTINCT (locationArea, cellId)) AS n_cells,
       sqrt(avg(km * km)) AS radius_km
FROM d GROUP BY imsi
"""
