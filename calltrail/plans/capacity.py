"""Load of the radio cells, for capacity planning and fault finding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.functions.time import START
from calltrail.operators.dedupe import first_deliveries
from calltrail.storage import read_table

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-03-31"
#: Durations count up to this many seconds (3,168 years), so that a broken one can't pass the calendar's end.
LONGEST = 10**11
#: Traffic is unusual if it is this many spreads away from what is normal, for as many hours on end.
SPREADS, HOURS = 5, 3


def peak_concurrent_calls(events: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """The most calls and sessions that each cell carried at one instant of each day, and when first.

    A call is cut at midnight, and starts and ends are added up by instant before they are put in
    order, so a task orders no more than one cell's instants of one day, however busy the cell.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    seconds = F.make_dt_interval(secs=F.least("callEventDuration", F.lit(LONGEST)))
    calls = first_deliveries(events).where("callEventDuration > 0").select("locationArea", "cellId", F.col(START).alias("start"), (F.col(START) + seconds).alias("end")).dropna()
    until = F.to_date(F.col("end") - F.expr("INTERVAL 0.000001 SECOND"))
    calls = calls.where((F.to_date("start") <= last) & (until >= first))
    daily = calls.withColumn("day", F.explode(F.sequence(F.greatest(F.to_date("start"), first), F.least(until, last))))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    began = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"))
    ended = F.struct(F.when(F.col("end") < next_midnight, F.col("end")).alias("at"), F.lit(-1).alias("change"))
    cell_day = ["locationArea", "cellId", "day"]
    changes = daily.select(*cell_day, F.inline(F.array(began, ended))).where("at is not null")
    instants = changes.groupBy(*cell_day, "at").agg(F.sum("change").alias("change"))
    going_on = instants.withColumn("n", F.sum("change").over(Window.partitionBy(*cell_day).orderBy("at")))
    return going_on.groupBy(*cell_day).agg(F.max("n").alias("peak"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_at"))


def cell_load_anomalies(counters: DataFrame) -> DataFrame:
    """Spells of at least HOURS hours in which a cell's attempts are far below or above normal.

    Normal is the median of the cell's attempts at that hour of the week; the spread is the median
    distance from it, so that the spells themselves hardly move either. All steps share one
    shuffle by cell, whose rows are bounded by the hours observed.
    """
    hours = counters.select("cgi", "hour", "attempts").repartition("cgi").dropDuplicates(["cgi", "hour"])
    same_hour = Window.partitionBy("cgi", F.weekday("hour"), F.hour("hour"))
    hours = hours.withColumn("base", F.median("attempts").over(same_hour))
    hours = hours.withColumn("spread", F.greatest(F.median(F.abs(F.col("attempts") - F.col("base"))).over(same_hour), F.lit(1.0)))
    away = F.col("attempts") - F.col("base")
    kind = F.when(away < -SPREADS * F.col("spread"), "low").when(away > SPREADS * F.col("spread"), "high")
    unusual = hours.withColumn("kind", kind).where("kind is not null")
    in_time = Window.partitionBy("cgi").orderBy("hour")
    goes_on = (F.lag("kind").over(in_time) == F.col("kind")) & (F.lag("hour").over(in_time) + F.make_dt_interval(hours=F.lit(1)) == F.col("hour"))
    spells = unusual.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("spell", F.sum("new").over(in_time))
    found = spells.groupBy("cgi", "spell", "kind").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.sum("attempts").alias("attempts"), F.sum("base").alias("expected"), F.count("*").alias("hours"))
    return found.where(F.col("hours") >= HOURS).drop("spell", "hours")


def run_peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_concurrent_calls(read_table(spark, tables_dir, "call_events"))


def run_cell_load_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_load_anomalies(read_table(spark, tables_dir, "cell_counters"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

PEAK_CONCURRENT_CALLS_SQL = f"""
WITH d AS (
  SELECT locationArea, cellId, callEventStartTimeStamp AS s, callEventStartTimeStamp + to_seconds(callEventDuration) AS e
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at, file_name) AS rn FROM call_events)
  WHERE rn = 1 AND callEventDuration > 0 AND locationArea IS NOT NULL AND cellId IS NOT NULL AND callEventStartTimeStamp IS NOT NULL),
days AS (SELECT CAST(g AS DATE) AS day, g AS midnight FROM generate_series(TIMESTAMP '{FIRST_DAY}', TIMESTAMP '{LAST_DAY}', INTERVAL 1 DAY) t(g)),
p AS (SELECT locationArea, cellId, day, greatest(s, midnight) AS s, e FROM d JOIN days ON s < midnight + INTERVAL 1 DAY AND e > midnight),
n AS (
  SELECT a.locationArea, a.cellId, a.day, a.s, count(*) AS n
  FROM (SELECT DISTINCT locationArea, cellId, day, s FROM p) a
  JOIN p b ON a.locationArea = b.locationArea AND a.cellId = b.cellId AND a.day = b.day AND b.s <= a.s AND b.e > a.s
  GROUP BY 1, 2, 3, 4)
SELECT locationArea, cellId, day, n AS peak, s AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY locationArea, cellId, day ORDER BY n DESC, s) = 1
"""

CELL_LOAD_ANOMALIES_SQL = f"""
WITH h AS (SELECT DISTINCT cgi, hour, attempts FROM cell_counters),
b AS (SELECT *, median(attempts) OVER (PARTITION BY cgi, dayofweek(hour), hour(hour)) AS base FROM h),
s AS (SELECT *, greatest(1, median(abs(attempts - base)) OVER (PARTITION BY cgi, dayofweek(hour), hour(hour))) AS s FROM b),
k AS (
  SELECT *, CASE WHEN attempts < base - {SPREADS} * s THEN 'low' WHEN attempts > base + {SPREADS} * s THEN 'high' END AS kind FROM s),
r AS (SELECT *, hour - to_hours(row_number() OVER (PARTITION BY cgi, kind ORDER BY hour)) AS run FROM k WHERE kind IS NOT NULL)
SELECT cgi, kind, min(hour) AS first_hour, max(hour) AS last_hour, sum(attempts) AS attempts, sum(base) AS expected
FROM r GROUP BY cgi, kind, run HAVING count(*) >= {HOURS}
"""
