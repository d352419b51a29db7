"""Trips and routes of subscribers between location areas, for transport planning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.functions.time import START, in_range
from calltrail.operators.joins import skew_join
from calltrail.storage import job_dir, read_table

FIRST_DAY, END_DAY = "2024-01-01", "2024-04-01"
#: A route has at least this many areas, and is listed if at least this many subscribers travel it.
AREAS, TRAVELLERS = 3, 5


def area_sightings(events: DataFrame, first_day: str = FIRST_DAY, end_day: str = END_DAY) -> DataFrame:
    """The area of each subscriber (trimmed imsi) at each instant with a record, by day.

    Of several areas at one instant the smallest counts. Records without a subscriber, area or
    time in [``first_day``, ``end_day``) are left out. A subscriber's day is in one partition, a
    subscriber in several, so that a very busy one is spread.
    """
    seen = events.where(in_range(START, first_day, end_day)).select(
        F.trim("imsi").alias("imsi"), F.to_date(START).alias("day"), F.col(START).alias("at"), F.col("locationArea").alias("area")).dropna()
    return seen.repartition("imsi", "day").groupBy("imsi", "day", "at").agg(F.min("area").alias("area"))


def area_trips(events: DataFrame, first_day: str = FIRST_DAY, end_day: str = END_DAY) -> DataFrame:
    """Every trip: ``imsi`` was in ``from_area`` and next, on ``day``, in ``to_area``."""
    sightings = area_sightings(events, first_day, end_day)
    within = Window.partitionBy("imsi", "day").orderBy("at")
    moves = sightings.select("imsi", "day", F.lag("area").over(within).alias("from_area"), F.col("area").alias("to_area"))
    # A day's first area follows the last one of the subscriber's day before, whenever that was.
    days = sightings.groupBy("imsi", "day").agg(F.min_by("area", "at").alias("first"), F.max_by("area", "at").alias("last"))
    over_night = days.select("imsi", "day", F.lag("last").over(Window.partitionBy("imsi").orderBy("day")).alias("from_area"), F.col("first").alias("to_area"))
    return moves.union(over_night).where("from_area != to_area")


def area_trip_matrix(events: DataFrame, first_day: str = FIRST_DAY, end_day: str = END_DAY) -> DataFrame:
    """Trips, and subscribers who made them, for each day and pair of areas."""
    keys = ["day", "from_area", "to_area"]
    each = area_trips(events, first_day, end_day).groupBy("imsi", *keys).agg(F.count("*").alias("trips"))
    return each.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.count("*").alias("subscribers"))


def frequent_routes(events: DataFrame, folder: str, first_day: str = FIRST_DAY, end_day: str = END_DAY) -> DataFrame:
    """Routes over AREAS or more areas that at least TRAVELLERS subscribers travel within a day.

    ``times`` counts every place in a day at which a route begins, overlapping ones too. A route can
    only be frequent if it is so without its last and without its first area. So each step
    lengthens the places where frequent routes begin by one area, and keeps those where
    the next area begins a frequent route as well: the longer the routes, the fewer rows. Steps end with
    the longest frequent route. ``folder`` takes the result of each.
    """
    spark = events.sparkSession

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    in_time = Window.partitionBy("imsi", "day").orderBy("at")
    sightings = area_sightings(events, first_day, end_day).withColumn("before", F.lag("area").over(in_time))
    stays = sightings.where("before is null or before != area").withColumn("place", F.row_number().over(in_time))
    following = [F.lead("area", n).over(in_time) for n in range(1, AREAS)]
    places = stays.select("imsi", "day", "place", F.array("area", *following).alias("route")).where(F.col("route")[AREAS - 1].isNotNull())
    areas, found = AREAS, []
    while True:
        places = written(places, f"places-{areas}")
        each = places.groupBy("route", "imsi").agg(F.count("*").alias("times"))
        routes = each.groupBy("route").agg(F.count("*").alias("subscribers"), F.sum("times").alias("times"))
        found.append(written(routes.where(F.col("subscribers") >= TRAVELLERS), f"routes-{areas}"))
        if found[-1].isEmpty():
            return reduce(DataFrame.union, found)
        kept = skew_join(places, found[-1].select("route"), "route", spread_by=["imsi", "day"])
        by_place = Window.partitionBy("imsi", "day").orderBy("place")
        goes_on = F.lead("place").over(by_place) == F.col("place") + 1
        longer = F.when(goes_on, F.concat("route", F.slice(F.lead("route").over(by_place), -1, 1)))
        places, areas = kept.select("imsi", "day", "place", longer.alias("route")).where("route is not null"), areas + 1


def run_area_trip_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_trip_matrix(read_table(spark, tables_dir, "call_events"))


def run_frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_routes(read_table(spark, tables_dir, "call_events"), job_dir(spark, "frequent_routes"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

AREA_TRIP_MATRIX_SQL = f"""
WITH s AS (
  SELECT trim(imsi) AS imsi, callEventStartTimeStamp AS t, min(locationArea) AS area FROM call_events
  WHERE imsi IS NOT NULL AND locationArea IS NOT NULL
    AND callEventStartTimeStamp >= TIMESTAMP '{FIRST_DAY}' AND callEventStartTimeStamp < TIMESTAMP '{END_DAY}'
  GROUP BY 1, 2),
m AS (SELECT imsi, CAST(t AS DATE) AS day, lag(area) OVER (PARTITION BY imsi ORDER BY t) AS from_area, area AS to_area FROM s)
SELECT day, from_area, to_area, count(*) AS trips, count(DISTINCT imsi) AS subscribers
FROM m WHERE from_area <> to_area GROUP BY 1, 2, 3
"""

FREQUENT_ROUTES_SQL = f"""
WITH s AS (
  SELECT trim(imsi) AS imsi, callEventStartTimeStamp AS t, min(locationArea) AS area FROM call_events
  WHERE imsi IS NOT NULL AND locationArea IS NOT NULL
    AND callEventStartTimeStamp >= TIMESTAMP '{FIRST_DAY}' AND callEventStartTimeStamp < TIMESTAMP '{END_DAY}'
  GROUP BY 1, 2),
m AS (SELECT *, lag(area) OVER (PARTITION BY imsi, CAST(t AS DATE) ORDER BY t) AS before FROM s),
d AS (SELECT imsi, list(area ORDER BY t) AS areas FROM m WHERE before IS NULL OR before <> area GROUP BY imsi, CAST(t AS DATE)),
b AS (SELECT imsi, areas, unnest(range(1, len(areas) - {AREAS - 2})) AS i FROM d WHERE len(areas) >= {AREAS}),
r AS (SELECT imsi, areas, i, unnest(range(i + {AREAS - 1}, len(areas) + 1)) AS j FROM b)
SELECT areas[i:j] AS route, count(DISTINCT imsi) AS subscribers, count(*) AS times FROM r GROUP BY 1 HAVING count(DISTINCT imsi) >= {TRAVELLERS}
"""
