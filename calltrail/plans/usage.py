"""Usage summaries by time, service and network element, top-k and pivots.

All are grouped aggregations over call records: partial aggregation on the map side
keeps a subscriber or cell holding a large share of the rows from reaching one task
as raw rows. Pivots over a fixed value list are conditional aggregations in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.functions.stats import measure_stats
from calltrail.functions.time import START, in_range
from calltrail.operators.aggregates import summarize, summary_columns
from calltrail.operators.dedupe import first_deliveries
from calltrail.operators.pivots import pivot_stats
from calltrail.operators.topk import top_k, top_k_per_group
from calltrail.schema import DIMENSIONS, MEASURES, RECORD_TYPES
from calltrail.storage import read_table

SUMS = [
    ("callEventDuration", "duration_sum"),
    ("dataVolumeIncoming", "volume_in_sum"),
    ("dataVolumeOutgoing", "volume_out_sum"),
    ("chargeAmount", "charge_sum"),
]

# The last 30 days of the quarter, for recency features.
RECENT_START = "2024-03-02 00:00:00"
RECENT_END = "2024-04-01 00:00:00"

# Months of the quarter, as pivot columns.
QUARTER_MONTHS = ["2024-01", "2024-02", "2024-03"]

DAY_DISTINCT = DIMENSIONS + [("_day", "n_active_days")]


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("_day", F.to_date(F.col(START)))


def _usage_sums(sums: Sequence[tuple[str, str]] = SUMS) -> list:
    return [F.count(F.lit(1)).alias("events")] + [F.sum(c).alias(n) for c, n in sums]


def daily_usage(events: DataFrame) -> DataFrame:
    """Per subscriber and day: events and totals of duration, volumes and charge."""
    rec = events.filter(F.col("imsi").isNotNull() & F.col(START).isNotNull())
    return rec.groupBy("imsi", F.to_date(START).alias("day")).agg(*_usage_sums())


def monthly_profile(events: DataFrame) -> DataFrame:
    """The subscriber profile per calendar month; active days count dates."""
    rec = _with_day(events.filter(F.col("imsi").isNotNull() & F.col(START).isNotNull()))
    month = F.trunc(F.col("_day"), "month").alias("month")
    return rec.groupBy("imsi", month).agg(*summary_columns(MEASURES, DAY_DISTINCT))


def profile_with_active_days(rec: DataFrame) -> DataFrame:
    """Profile keyed ``imsi_id`` whose period count is distinct calendar dates."""
    return summarize(_with_day(rec), "imsi", MEASURES, DAY_DISTINCT).withColumnRenamed(
        "imsi", "imsi_id"
    )


def recent_profile(events: DataFrame, start: str = RECENT_START, end: str = RECENT_END) -> DataFrame:
    """The profile over records starting in [start, end), for recency features."""
    rec = events.filter(F.col("imsi").isNotNull() & in_range(START, start, end))
    return profile_with_active_days(rec)


def deduped_profile(events: DataFrame) -> DataFrame:
    """The profile over first deliveries, subscriber ids trimmed, active days by date."""
    rec = first_deliveries(events).withColumn("imsi", F.trim(F.col("imsi")))
    rec = rec.filter(F.col("imsi").isNotNull() & (F.col("imsi") != F.lit("")))
    return profile_with_active_days(rec)


def normalized_record_type() -> Column:
    return F.upper(F.trim(F.col("record_type")))


def record_type_profile(events: DataFrame) -> DataFrame:
    """Per subscriber and service (trimmed, upper-cased record type): usage totals."""
    rec = events.filter(F.col("imsi").isNotNull())
    return rec.groupBy("imsi", normalized_record_type().alias("record_type")).agg(*_usage_sums())


def record_type_duration_pivot(events: DataFrame, types: Sequence[str] = RECORD_TYPES) -> DataFrame:
    """Duration statistics per subscriber, one column group per service type."""
    rtype = normalized_record_type()
    rec = events.filter(F.col("imsi").isNotNull() & rtype.isin(*types)).withColumn("_type", rtype)
    aggs = []
    for t in types:
        prefix = t.lower().replace("-", "_")
        aggs += measure_stats("callEventDuration", prefix, F.col("_type") == F.lit(t))
    return rec.groupBy("imsi").agg(*aggs)


def month_pivot_events(events: DataFrame, months: Sequence[str] = QUARTER_MONTHS) -> DataFrame:
    """Per subscriber events and total duration in each month, as fixed columns."""
    first = F.lit(f"{months[0]}-01").cast("date")
    last = F.add_months(F.lit(f"{months[-1]}-01").cast("date"), 1)
    day = F.to_date(F.col(START))
    rec = events.filter(F.col("imsi").isNotNull() & (day >= first) & (day < last))
    rec = rec.withColumn("_month", F.date_format(day, "yyyy-MM"))
    in_month = {m: F.col("_month") == F.lit(m) for m in months}
    counts = [F.count_if(in_month[m]).alias(f"events_{m.replace('-', '_')}") for m in months]
    sums = [
        F.sum(F.when(in_month[m], F.col("callEventDuration"))).alias(
            f"duration_sum_{m.replace('-', '_')}"
        )
        for m in months
    ]
    return rec.groupBy("imsi").agg(*counts, *sums)


def cell_daily_load(events: DataFrame) -> DataFrame:
    """Traffic per cell (area, cell id) and day, with exact distinct subscribers."""
    rec = events.filter(
        F.col("locationArea").isNotNull() & F.col("cellId").isNotNull() & F.col(START).isNotNull()
    )
    return rec.groupBy("locationArea", "cellId", F.to_date(START).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("imsi").alias("subscribers"),
        *[F.sum(c).alias(n) for c, n in SUMS[:3]],
    )


def location_area_load(events: DataFrame) -> DataFrame:
    """Per location area: events, distinct subscribers and distinct cell ids."""
    rec = events.filter(F.col("locationArea").isNotNull())
    return rec.groupBy("locationArea").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("imsi").alias("subscribers"),
        F.count_distinct("cellId").alias("cells"),
    )


def top_cell_per_subscriber(events: DataFrame) -> DataFrame:
    """Each subscriber's most used cell (area, cell id), its events and share.

    Ties go to the smallest area, then cell id. Counting per (subscriber, cell) first
    shrinks the input to one row per pair before the per-subscriber ranking.
    """
    rec = events.filter(
        F.col("imsi").isNotNull() & F.col("locationArea").isNotNull() & F.col("cellId").isNotNull()
    )
    counts = rec.groupBy("imsi", "locationArea", "cellId").agg(F.count(F.lit(1)).alias("events"))
    totals = counts.groupBy("imsi").agg(F.sum("events").alias("_total"))
    top = top_k_per_group(
        counts, "imsi", [F.col("events").desc(), F.col("locationArea"), F.col("cellId")], 1
    )
    return top.join(totals, "imsi").select(
        "imsi",
        "locationArea",
        "cellId",
        "events",
        (F.col("events") / F.col("_total")).alias("share"),
    )


def top_calling_numbers(events: DataFrame, k: int = 3) -> DataFrame:
    """Each subscriber's k most frequent calling numbers, ranked 1..k."""
    rec = events.filter(F.col("imsi").isNotNull() & F.col("callingNumber").isNotNull())
    counts = rec.groupBy("imsi", "callingNumber").agg(F.count(F.lit(1)).alias("events"))
    top = top_k_per_group(counts, "imsi", [F.col("events").desc(), F.col("callingNumber")], k)
    return top.select("imsi", "rank", "callingNumber", "events")


def top_calling_numbers_global(events: DataFrame, k: int = 100) -> DataFrame:
    """The k calling numbers seen with the most distinct subscribers network-wide."""
    rec = events.filter(F.col("imsi").isNotNull() & F.col("callingNumber").isNotNull())
    per_number = rec.groupBy("callingNumber").agg(
        F.count_distinct("imsi").alias("subscribers"), F.count(F.lit(1)).alias("events")
    )
    order = [F.col("subscribers").desc(), F.col("events").desc(), F.col("callingNumber")]
    return top_k(per_number, order, k).select("rank", "callingNumber", "subscribers", "events")


def _estimated_distinct(column: str, lg_k: int) -> Column:
    """A HyperLogLog estimate: a sketch takes few bytes until it has seen many values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column).cast("string"), lg_k))


def approx_distinct_counts(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of the profile's four distinct counts per subscriber.

    Sketches merge partially on the map side, so memory per subscriber is bounded
    however many values it has. ``lg_k`` sets the standard error: 0.8 % for 14.
    """
    rec = events.filter(F.col("imsi").isNotNull())
    cols = [c for c, _ in DIMENSIONS] + [START]
    names = [n for _, n in DIMENSIONS] + ["n_periods"]
    return rec.groupBy(F.col("imsi").alias("imsi_id")).agg(
        *[_estimated_distinct(c, lg_k).alias(n) for c, n in zip(cols, names)]
    )


def duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of duration per subscriber.

    ``percentile_approx`` keeps a bounded quantile summary per group; its rank error
    is at most n / ``accuracy``.
    """
    rec = events.filter(F.col("imsi").isNotNull() & F.col("callEventDuration").isNotNull())
    q = F.percentile_approx("callEventDuration", [0.5, 0.95], accuracy)
    out = rec.groupBy("imsi").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return out.select(
        "imsi",
        "n_values",
        F.get(F.col("_q"), 0).alias("duration_p50"),
        F.get(F.col("_q"), 1).alias("duration_p95"),
    )


def approx_cell_daily_subscribers(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per cell and day: exact events and estimated distinct subscribers."""
    rec = events.filter(
        F.col("locationArea").isNotNull() & F.col("cellId").isNotNull() & F.col(START).isNotNull()
    )
    return rec.groupBy("locationArea", "cellId", F.to_date(START).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        _estimated_distinct("imsi", lg_k).alias("subscribers"),
    )


def location_area_pivot(events: DataFrame) -> DataFrame:
    """Duration statistics per subscriber, one group per location area in ``areas``."""
    return pivot_stats(events, [F.col("imsi")], F.col("locationArea"), "callEventDuration", "locationArea", "areas")


def cell_pivot(events: DataFrame) -> DataFrame:
    """Duration statistics per subscriber, one group per cell id in ``cells``."""
    return pivot_stats(events, [F.col("imsi")], F.col("cellId"), "callEventDuration", "cellId", "cells")


def period_pivot(events: DataFrame) -> DataFrame:
    """Duration statistics per subscriber and day, one group per start instant in ``periods``."""
    day = F.to_date(START).alias("day")
    return pivot_stats(events, [F.col("imsi"), day], F.col(START), "callEventDuration", "period", "periods")


def _pivot_sql(keys: str, value: str, name: str, groups: str) -> str:
    stats = "duration_avg, duration_min, duration_max, duration_sum"
    return f"""
WITH stats AS (
  SELECT {keys}, {value} AS {name}, sum(callEventDuration)::DOUBLE / nullif(count(callEventDuration), 0) AS duration_avg,
    min(callEventDuration) AS duration_min, max(callEventDuration) AS duration_max,
    sum(callEventDuration)::BIGINT AS duration_sum
  FROM call_events GROUP BY ALL)
SELECT * EXCLUDE ({name}, {stats}),
  list(struct_pack({name}, {stats}) ORDER BY {name} NULLS FIRST) AS {groups}
FROM stats GROUP BY ALL"""


LOCATION_AREA_PIVOT_SQL = _pivot_sql("imsi", "locationArea", "locationArea", "areas")
CELL_PIVOT_SQL = _pivot_sql("imsi", "cellId", "cellId", "cells")
PERIOD_PIVOT_SQL = _pivot_sql("imsi, callEventStartTimeStamp::DATE AS day", "callEventStartTimeStamp", "period", "periods")


# The 60 days before the recent window, as the baseline of a usage trend.
PRIOR_START = "2024-01-02 00:00:00"


def _days_between(start: str, end: str) -> Column:
    return F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date"))


def usage_trend(
    events: DataFrame,
    prior_start: str = PRIOR_START,
    recent_start: str = RECENT_START,
    end: str = RECENT_END,
) -> DataFrame:
    """Per subscriber: usage in the recent window against the window before it.

    A falling rate of use is a churn signal. ``events_trend`` is the recent daily
    event rate divided by the prior daily rate (null without prior events); all
    windows are [start, end) on the start time, and one pass computes both.
    """
    recent = in_range(START, recent_start, end)
    prior = in_range(START, prior_start, recent_start)
    rec = events.filter(F.col("imsi").isNotNull() & (recent | prior))
    d, c = F.col("callEventDuration"), F.col("chargeAmount")
    out = rec.groupBy("imsi").agg(
        F.count_if(prior).alias("events_prior"),
        F.count_if(recent).alias("events_recent"),
        F.sum(F.when(prior, d)).alias("duration_prior"),
        F.sum(F.when(recent, d)).alias("duration_recent"),
        F.sum(F.when(prior, c)).alias("charge_prior"),
        F.sum(F.when(recent, c)).alias("charge_recent"),
    )
    rate_recent = F.col("events_recent") / _days_between(recent_start, end)
    rate_prior = F.col("events_prior") / _days_between(prior_start, recent_start)
    return out.withColumn("events_trend", rate_recent / F.nullif(rate_prior, F.lit(0.0)))


def activity_gaps(events: DataFrame, since: str = "2024-01-01", as_of: str = "2024-04-01") -> DataFrame:
    """Per subscriber: first and last active day, active days, the longest run of
    inactive days between two active days, and days from the last active day to
    ``as_of``. Only days in [``since``, ``as_of``) count, so clock errors do not. Records are first reduced to one row per (subscriber, day), so the
    per-subscriber window holds at most one row per calendar day.
    """
    days = (
        events.filter(F.col("imsi").isNotNull() & in_range(START, since, as_of))
        .select("imsi", F.to_date(START).alias("day"))
        .distinct()
    )
    w = Window.partitionBy("imsi").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff("day", F.lag("day").over(w)) - 1)
    return gaps.groupBy("imsi").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_days"),
        F.datediff(F.lit(as_of).cast("date"), F.max("day")).alias("days_since_last"),
    )


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_events")


def run_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_usage(_events(spark, tables_dir))


def run_monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_profile(_events(spark, tables_dir))


def run_recent_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_profile(_events(spark, tables_dir))


def run_deduped_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped_profile(_events(spark, tables_dir))


def run_record_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_type_profile(_events(spark, tables_dir))


def run_record_type_duration_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_type_duration_pivot(_events(spark, tables_dir))


def run_month_pivot_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_pivot_events(_events(spark, tables_dir))


def run_cell_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_daily_load(_events(spark, tables_dir))


def run_location_area_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_area_load(_events(spark, tables_dir))


def run_top_cell_per_subscriber(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_cell_per_subscriber(_events(spark, tables_dir))


def run_top_calling_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_calling_numbers(_events(spark, tables_dir))


def run_top_calling_numbers_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_calling_numbers_global(_events(spark, tables_dir))


def run_usage_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_trend(_events(spark, tables_dir))


def run_activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_gaps(_events(spark, tables_dir))


def run_approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_counts(_events(spark, tables_dir))


def run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_quantiles(_events(spark, tables_dir))


def run_approx_cell_daily_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_cell_daily_subscribers(_events(spark, tables_dir))


def run_location_area_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_area_pivot(_events(spark, tables_dir))


def run_cell_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_pivot(_events(spark, tables_dir))


def run_period_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_pivot(_events(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.


def _stats_sql(col: str, prefix: str, where: str = "", sum_type: str = "BIGINT") -> str:
    f = f" FILTER (WHERE {where})" if where else ""
    return (
        f"CAST(sum({col}){f} AS DOUBLE) / NULLIF(count({col}){f}, 0) AS {prefix}_avg, "
        f"min({col}){f} AS {prefix}_min, max({col}){f} AS {prefix}_max, "
        f"CAST(sum({col}){f} AS {sum_type}) AS {prefix}_sum"
    )


_PROFILE_DAYS_SQL = ", ".join(
    [
        _stats_sql("callEventDuration", "duration"),
        _stats_sql("dataVolumeIncoming", "volume_in"),
        _stats_sql("dataVolumeOutgoing", "volume_out"),
        _stats_sql("chargeAmount", "charge", sum_type="DECIMAL(28,4)"),
        "count(DISTINCT callingNumber) AS n_calling_numbers",
        "count(DISTINCT locationArea) AS n_location_areas",
        "count(DISTINCT cellId) AS n_cells",
        "count(DISTINCT CAST(callEventStartTimeStamp AS DATE)) AS n_active_days",
    ]
)

_SUMS_SQL = (
    "count(*) AS events, CAST(sum(callEventDuration) AS BIGINT) AS duration_sum, "
    "CAST(sum(dataVolumeIncoming) AS BIGINT) AS volume_in_sum, "
    "CAST(sum(dataVolumeOutgoing) AS BIGINT) AS volume_out_sum, "
    "CAST(sum(chargeAmount) AS DECIMAL(28,4)) AS charge_sum"
)

DAILY_USAGE_SQL = f"""
SELECT imsi, CAST(callEventStartTimeStamp AS DATE) AS day, {_SUMS_SQL}
FROM call_events WHERE imsi IS NOT NULL AND callEventStartTimeStamp IS NOT NULL GROUP BY ALL
"""

MONTHLY_PROFILE_SQL = f"""
SELECT imsi, CAST(date_trunc('month', callEventStartTimeStamp) AS DATE) AS month, {_PROFILE_DAYS_SQL}
FROM call_events WHERE imsi IS NOT NULL AND callEventStartTimeStamp IS NOT NULL GROUP BY 1, 2
"""

RECENT_PROFILE_SQL = f"""
SELECT imsi AS imsi_id, {_PROFILE_DAYS_SQL}
FROM call_events
WHERE imsi IS NOT NULL AND callEventStartTimeStamp >= TIMESTAMP '2024-03-02'
  AND callEventStartTimeStamp < TIMESTAMP '2024-04-01'
GROUP BY imsi
"""

DEDUPED_PROFILE_SQL = f"""
WITH d AS (
  SELECT * EXCLUDE (rn, imsi), trim(imsi) AS imsi FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at, file_name) AS rn
    FROM call_events) WHERE rn = 1)
SELECT imsi AS imsi_id, {_PROFILE_DAYS_SQL}
FROM d WHERE imsi IS NOT NULL AND imsi <> '' GROUP BY imsi
"""

RECORD_TYPE_PROFILE_SQL = f"""
SELECT imsi, upper(trim(record_type)) AS record_type, {_SUMS_SQL}
FROM call_events WHERE imsi IS NOT NULL GROUP BY ALL
"""

RECORD_TYPE_DURATION_PIVOT_SQL = (
    "SELECT imsi, "
    + ", ".join(
        _stats_sql("callEventDuration", t.lower().replace("-", "_"), f"t = '{t}'")
        for t in RECORD_TYPES
    )
    + """
FROM (SELECT *, upper(trim(record_type)) AS t FROM call_events)
WHERE imsi IS NOT NULL AND t IN ('MOC', 'MTC', 'SMS-MO', 'SMS-MT', 'GPRS') GROUP BY imsi
"""
)

MONTH_PIVOT_EVENTS_SQL = """
SELECT imsi,
  count(*) FILTER (WHERE m = '2024-01') AS events_2024_01,
  count(*) FILTER (WHERE m = '2024-02') AS events_2024_02,
  count(*) FILTER (WHERE m = '2024-03') AS events_2024_03,
  CAST(sum(callEventDuration) FILTER (WHERE m = '2024-01') AS BIGINT) AS duration_sum_2024_01,
  CAST(sum(callEventDuration) FILTER (WHERE m = '2024-02') AS BIGINT) AS duration_sum_2024_02,
  CAST(sum(callEventDuration) FILTER (WHERE m = '2024-03') AS BIGINT) AS duration_sum_2024_03
FROM (SELECT *, strftime(callEventStartTimeStamp, '%Y-%m') AS m FROM call_events)
WHERE imsi IS NOT NULL AND m IN ('2024-01', '2024-02', '2024-03') GROUP BY imsi
"""

CELL_DAILY_LOAD_SQL = """
SELECT locationArea, cellId, CAST(callEventStartTimeStamp AS DATE) AS day, count(*) AS events,
  count(DISTINCT imsi) AS subscribers, CAST(sum(callEventDuration) AS BIGINT) AS duration_sum,
  CAST(sum(dataVolumeIncoming) AS BIGINT) AS volume_in_sum,
  CAST(sum(dataVolumeOutgoing) AS BIGINT) AS volume_out_sum
FROM call_events
WHERE locationArea IS NOT NULL AND cellId IS NOT NULL AND callEventStartTimeStamp IS NOT NULL
GROUP BY 1, 2, 3
"""

LOCATION_AREA_LOAD_SQL = """
SELECT locationArea, count(*) AS events, count(DISTINCT imsi) AS subscribers,
       count(DISTINCT cellId) AS cells
FROM call_events WHERE locationArea IS NOT NULL GROUP BY 1
"""

TOP_CELL_PER_SUBSCRIBER_SQL = """
WITH c AS (
  SELECT imsi, locationArea, cellId, count(*) AS events FROM call_events
  WHERE imsi IS NOT NULL AND locationArea IS NOT NULL AND cellId IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY imsi ORDER BY events DESC, locationArea, cellId) AS rn,
         sum(events) OVER (PARTITION BY imsi) AS total FROM c)
SELECT imsi, locationArea, cellId, events, events / total AS share FROM r WHERE rn = 1
"""

TOP_CALLING_NUMBERS_SQL = """
WITH c AS (
  SELECT imsi, callingNumber, count(*) AS events FROM call_events
  WHERE imsi IS NOT NULL AND callingNumber IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY imsi ORDER BY events DESC, callingNumber) AS INT) AS rank FROM c)
SELECT imsi, rank, callingNumber, events FROM r WHERE rank <= 3
"""

TOP_CALLING_NUMBERS_GLOBAL_SQL = """
WITH c AS (
  SELECT callingNumber, count(DISTINCT imsi) AS subscribers, count(*) AS events FROM call_events
  WHERE imsi IS NOT NULL AND callingNumber IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY subscribers DESC, events DESC, callingNumber) AS INT) AS rank,
       callingNumber, subscribers, events
FROM c ORDER BY rank LIMIT 100
"""

USAGE_TREND_SQL = """
WITH r AS (
  SELECT *, callEventStartTimeStamp >= TIMESTAMP '2024-03-02' AS recent FROM call_events
  WHERE imsi IS NOT NULL AND callEventStartTimeStamp >= TIMESTAMP '2024-01-02'
    AND callEventStartTimeStamp < TIMESTAMP '2024-04-01'),
a AS (
  SELECT imsi,
    count(*) FILTER (WHERE NOT recent) AS events_prior,
    count(*) FILTER (WHERE recent) AS events_recent,
    CAST(sum(callEventDuration) FILTER (WHERE NOT recent) AS BIGINT) AS duration_prior,
    CAST(sum(callEventDuration) FILTER (WHERE recent) AS BIGINT) AS duration_recent,
    CAST(sum(chargeAmount) FILTER (WHERE NOT recent) AS DECIMAL(28,4)) AS charge_prior,
    CAST(sum(chargeAmount) FILTER (WHERE recent) AS DECIMAL(28,4)) AS charge_recent
  FROM r GROUP BY imsi)
SELECT *, (events_recent / 30.0) / NULLIF(events_prior / 60.0, 0) AS events_trend FROM a
"""

ACTIVITY_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT imsi, CAST(callEventStartTimeStamp AS DATE) AS day FROM call_events
  WHERE imsi IS NOT NULL AND callEventStartTimeStamp >= TIMESTAMP '2024-01-01' AND callEventStartTimeStamp < TIMESTAMP '2024-04-01'),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY imsi ORDER BY day) - 1 AS gap FROM d)
SELECT imsi, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
       coalesce(max(gap), 0) AS longest_gap_days, DATE '2024-04-01' - max(day) AS days_since_last
FROM g GROUP BY imsi
"""
