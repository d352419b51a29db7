"""Per-subscriber features: statistics, distinct counts, frequency tables, feature table.

All statistics and distinct counts of a subscriber come from one aggregation over
one scan, rather than one scan and one join per statistic; the feature table joins
that profile with the four frequency tables on the subscriber key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.functions.columns import rename_key
from calltrail.functions.time import period_of, with_period
from calltrail.operators.aggregates import (
    distinct_count,
    in_small_tasks,
    summarize,
    value_counts,
)
from calltrail.operators.joins import SALT, SPLITS, copied, default_pieces, spread
from calltrail.schema import CDR_COLUMNS, DIMENSIONS, MEASURES, conform
from calltrail.storage import read_table, shared_dir

KEY = "imsi"
OUT_KEY = "imsi_id"

# Frequency tables of the feature table, in join order: dimension and count column.
FREQUENCY_TABLES: list[tuple[str, str]] = [
    ("callingNumber", "calling_number_events"),
    ("locationArea", "location_area_events"),
    ("cellId", "cell_events"),
    ("period", "period_events"),
]


_COUNT_NAMES = ["n_calling_numbers", "n_location_areas", "n_cells", "n_periods"]


def _records(events: DataFrame, grain: str | None = None) -> DataFrame:
    cols = [F.col(c) for c in CDR_COLUMNS]
    if grain is not None:
        cols.append(period_of(grain).alias("period"))
    return events.select(*cols)


# ---------------------------------------------------------------------------
# Single-block summaries; the null subscriber is a group of its own.


def measure_block(events: DataFrame, measure: str, prefix: str) -> DataFrame:
    """avg/min/max/sum of one measure per subscriber, null subscriber included."""
    return summarize(events, KEY, [(measure, prefix)], [])


def duration_stats(events: DataFrame) -> DataFrame:
    return measure_block(events, "callEventDuration", "duration")


def volume_in_stats(events: DataFrame) -> DataFrame:
    return measure_block(events, "dataVolumeIncoming", "volume_in")


def volume_out_stats(events: DataFrame) -> DataFrame:
    return measure_block(events, "dataVolumeOutgoing", "volume_out")


def charge_stats(events: DataFrame) -> DataFrame:
    return measure_block(events, "chargeAmount", "charge")


def distinct_calling_numbers(events: DataFrame) -> DataFrame:
    return distinct_count(events, KEY, "callingNumber", "n_calling_numbers")


def distinct_location_areas(events: DataFrame) -> DataFrame:
    return distinct_count(events, KEY, "locationArea", "n_location_areas")


def distinct_cells(events: DataFrame) -> DataFrame:
    """Distinct cell ids per subscriber; a cell id seen in two areas counts once."""
    return distinct_count(events, KEY, "cellId", "n_cells")


def distinct_periods(
    events: DataFrame, grain: str = "timestamp", name: str = "n_periods"
) -> DataFrame:
    """Distinct periods per subscriber: start instants, or calendar days at ``"day"``."""
    return distinct_count(events, KEY, period_of(grain), name)


def calling_number_counts(events: DataFrame) -> DataFrame:
    return value_counts(events, KEY, "callingNumber")


def location_area_counts(events: DataFrame) -> DataFrame:
    return value_counts(events, KEY, "locationArea")


def cell_counts(events: DataFrame) -> DataFrame:
    return value_counts(events, KEY, "cellId")


def period_counts(events: DataFrame, grain: str = "timestamp") -> DataFrame:
    return value_counts(events, KEY, period_of(grain), alias="period")


def period_key(events: DataFrame) -> DataFrame:
    """All columns plus ``period``, an untruncated copy of the start timestamp."""
    return with_period(events, "timestamp")


# ---------------------------------------------------------------------------
# Joined blocks, one row per non-null subscriber.


def join_measure_stats(events: DataFrame) -> DataFrame:
    """The four measure blocks side by side, from one aggregation instead of four joins."""
    rec = _records(events).filter(F.col(KEY).isNotNull())
    return summarize(rec, KEY, MEASURES, []).withColumnRenamed(KEY, OUT_KEY)


def subscriber_profile(
    events: DataFrame, grain: str = "timestamp", periods_name: str = "n_periods"
) -> DataFrame:
    """One row per non-null subscriber: 16 measure statistics and 4 distinct counts.

    ``grain`` sets what a period is: the untruncated start instant, or its calendar day.
    The null subscriber is filtered out explicitly, as the inner joins of the
    unfused form would drop it.
    """
    rec = in_small_tasks(_records(events, grain)).filter(F.col(KEY).isNotNull())
    distinct = DIMENSIONS + [("period", periods_name)]
    return summarize(rec, KEY, MEASURES, distinct).withColumnRenamed(KEY, OUT_KEY)


def join_blocks(blocks: list[DataFrame], key: str = KEY, output_key: str = OUT_KEY) -> DataFrame:
    """Per-key blocks (one row per key each) joined side by side on ``key``.

    Joining by column name keeps a single key column, so no key copies are left to
    drop; the key is then renamed to ``output_key``. Each block has one row per key,
    so no key can hold more than one row per side: the joins cannot be skewed.
    """
    out = blocks[0]
    for block in blocks[1:]:
        out = out.join(block, key, "inner")
    return rename_key(out, key, output_key)


def join_distinct_counts(events: DataFrame, grain: str = "timestamp") -> DataFrame:
    """The subscriber profile assembled from separate blocks: the four measure blocks,
    then the four distinct counts, joined on the subscriber (the unfused form)."""
    rec = _records(events, grain).filter(F.col(KEY).isNotNull())
    blocks = [summarize(rec, KEY, [m], []) for m in MEASURES]
    blocks += [distinct_count(rec, KEY, c, n) for c, n in DIMENSIONS + [("period", "n_periods")]]
    return join_blocks(blocks)


def feature_table(
    events: DataFrame,
    grain: str = "timestamp",
    pieces: int | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """The profile of each subscriber crossed with its four frequency tables.

    A subscriber yields (numbers x areas x cells x periods) rows, a null value counting
    as a group. Each subscriber's numbers, areas and cells are gathered in lists, which meet
    its periods in one join; the product is then made by unfolding the lists, row by row,
    so it is neither joined, sorted nor shuffled. A subscriber with more than one in
    ``pieces`` of all output rows is split: its periods are spread over several tasks, and
    its lists are copied to each. A precomputed ``profile`` (keyed ``imsi_id``) can be passed.

    Building the table runs two jobs: the profile and lists are checkpointed to the session's
    shared folder, and the output rows of the subscribers are added up.
    """
    rec = _records(events, grain).filter(F.col(KEY).isNotNull())
    spark = rec.sparkSession
    counts = {dim: value_counts(rec, KEY, dim, name=name) for dim, name in FREQUENCY_TABLES}
    subscribers = summarize(rec, KEY, MEASURES, []) if profile is None else rename_key(profile, OUT_KEY, KEY)
    rows = F.lit(1.0)
    for (dim, name), n_values in zip(FREQUENCY_TABLES, _COUNT_NAMES):
        # Distinct values leave out the null group; output rows do not.
        aggs = [F.count(F.lit(1)).alias(f"_g_{dim}")]
        if profile is None:
            aggs.append(F.count(dim).alias(n_values))
        if dim != "period":
            aggs.append(F.collect_list(F.struct(dim, name)).alias(f"_l_{dim}"))
        subscribers = subscribers.join(counts[dim].groupBy(KEY).agg(*aggs), KEY)
        rows = rows * F.col(f"_g_{dim}")
    # One row per subscriber, materialised once in the shared folder.
    shared_dir(spark)
    subscribers = subscribers.checkpoint()
    limit = (subscribers.agg(F.sum(rows)).first()[0] or 1.0) / (pieces or default_pieces(spark))
    splits = F.least(F.ceil(rows / limit), F.col("_g_period"))
    # At most ``pieces`` subscribers exceed the limit, so the list is small.
    hot = subscribers.where(rows > limit).select(KEY, splits.alias(SPLITS))

    # The output is many times larger than the inputs Spark sizes its partitions by; an
    # explicit partition count keeps adaptive execution from merging the partitions.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    subscribers = subscribers.drop(*[f"_g_{dim}" for dim in counts])
    periods = spread(counts["period"], hot, KEY, ["period"]).repartition(parts, KEY, SALT)
    copies = copied(subscribers, hot, KEY).repartition(parts, KEY, SALT)
    out = periods.hint("merge").join(copies, [KEY, SALT])
    for dim in counts:
        if dim != "period":
            out = out.select("*", F.inline(f"_l_{dim}")).drop(f"_l_{dim}")
    profile_cols = [c for c in subscribers.columns if c != KEY and not c.startswith("_l_")]
    dim_cols = [c for pair in FREQUENCY_TABLES for c in pair]
    return out.select(F.col(KEY).alias(OUT_KEY), *profile_cols, *dim_cols)


def subscriber_dimension_counts(events: DataFrame) -> DataFrame:
    """The four frequency tables in one long table: (imsi, dimension, value, events).

    ``day`` values are calendar dates as yyyy-MM-dd. One aggregation over an exploded
    (dimension, value) pair replaces four, and avoids the cross product of the
    feature table.
    """
    rec = events.filter(F.col(KEY).isNotNull())
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
            for d in ("callingNumber", "locationArea", "cellId")
        ],
        F.struct(
            F.lit("day").alias("dimension"),
            F.date_format(F.to_date("callEventStartTimeStamp"), "yyyy-MM-dd").alias(
                "value"
            ),
        ),
    )
    exploded = rec.select(KEY, F.inline(pairs))
    return exploded.groupBy(KEY, "dimension", "value").agg(
        F.count(F.lit(1)).alias("events")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_events")


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_stats(_events(spark, tables_dir))


def run_volume_in_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_in_stats(_events(spark, tables_dir))


def run_volume_out_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_out_stats(_events(spark, tables_dir))


def run_charge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charge_stats(_events(spark, tables_dir))


def run_distinct_calling_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_calling_numbers(_events(spark, tables_dir))


def run_distinct_location_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_location_areas(_events(spark, tables_dir))


def run_distinct_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_cells(_events(spark, tables_dir))


def run_distinct_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_periods(_events(spark, tables_dir))


def run_distinct_periods_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_periods(_events(spark, tables_dir), "day", "n_active_days")


def run_calling_number_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calling_number_counts(_events(spark, tables_dir))


def run_location_area_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_area_counts(_events(spark, tables_dir))


def run_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_counts(_events(spark, tables_dir))


def run_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_counts(_events(spark, tables_dir))


def run_period_counts_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_counts(_events(spark, tables_dir), "day")


def run_conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(_events(spark, tables_dir))


def run_period_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_key(_events(spark, tables_dir))


def run_join_measure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_measure_stats(_events(spark, tables_dir))


def run_subscriber_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_profile(_events(spark, tables_dir))


def run_subscriber_profile_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_profile(_events(spark, tables_dir), "day")


def run_join_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_distinct_counts(_events(spark, tables_dir))


def run_join_frequency_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return feature_table(events, profile=join_distinct_counts(events))


def run_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_table(_events(spark, tables_dir))


def run_feature_table_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_table(_events(spark, tables_dir), "day")


def run_subscriber_dimension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_dimension_counts(_events(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names.


def _stats_sql(col: str, prefix: str, sum_type: str = "BIGINT") -> str:
    return (
        f"CAST(sum({col}) AS DOUBLE) / NULLIF(count({col}), 0) AS {prefix}_avg, "
        f"min({col}) AS {prefix}_min, max({col}) AS {prefix}_max, "
        f"CAST(sum({col}) AS {sum_type}) AS {prefix}_sum"
    )


_ALL_STATS_SQL = ", ".join(
    [
        _stats_sql("callEventDuration", "duration"),
        _stats_sql("dataVolumeIncoming", "volume_in"),
        _stats_sql("dataVolumeOutgoing", "volume_out"),
        _stats_sql("chargeAmount", "charge", "DECIMAL(28,4)"),
    ]
)

DURATION_STATS_SQL = (
    f"SELECT imsi, {_stats_sql('callEventDuration', 'duration')} "
    "FROM call_events GROUP BY imsi"
)
VOLUME_IN_STATS_SQL = (
    f"SELECT imsi, {_stats_sql('dataVolumeIncoming', 'volume_in')} "
    "FROM call_events GROUP BY imsi"
)
VOLUME_OUT_STATS_SQL = (
    f"SELECT imsi, {_stats_sql('dataVolumeOutgoing', 'volume_out')} "
    "FROM call_events GROUP BY imsi"
)
CHARGE_STATS_SQL = (
    f"SELECT imsi, {_stats_sql('chargeAmount', 'charge', 'DECIMAL(28,4)')} "
    "FROM call_events GROUP BY imsi"
)
DISTINCT_CALLING_NUMBERS_SQL = (
    "SELECT imsi, count(DISTINCT callingNumber) AS n_calling_numbers "
    "FROM call_events GROUP BY imsi"
)
DISTINCT_LOCATION_AREAS_SQL = (
    "SELECT imsi, count(DISTINCT locationArea) AS n_location_areas "
    "FROM call_events GROUP BY imsi"
)
DISTINCT_CELLS_SQL = (
    "SELECT imsi, count(DISTINCT cellId) AS n_cells FROM call_events GROUP BY imsi"
)
DISTINCT_PERIODS_SQL = (
    "SELECT imsi, count(DISTINCT callEventStartTimeStamp) AS n_periods "
    "FROM call_events GROUP BY imsi"
)
DISTINCT_PERIODS_DAY_SQL = (
    "SELECT imsi, count(DISTINCT CAST(callEventStartTimeStamp AS DATE)) AS n_active_days "
    "FROM call_events GROUP BY imsi"
)
CALLING_NUMBER_COUNTS_SQL = (
    "SELECT imsi, callingNumber, count(*) AS events FROM call_events GROUP BY ALL"
)
LOCATION_AREA_COUNTS_SQL = (
    "SELECT imsi, locationArea, count(*) AS events FROM call_events GROUP BY ALL"
)
CELL_COUNTS_SQL = "SELECT imsi, cellId, count(*) AS events FROM call_events GROUP BY ALL"
PERIOD_COUNTS_SQL = (
    "SELECT imsi, callEventStartTimeStamp AS period, count(*) AS events "
    "FROM call_events GROUP BY ALL"
)
PERIOD_COUNTS_DAY_SQL = (
    "SELECT imsi, CAST(callEventStartTimeStamp AS DATE) AS period, count(*) AS events "
    "FROM call_events GROUP BY ALL"
)
CONFORM_SCHEMA_SQL = (
    "SELECT imsi, callEventStartTimeStamp, callEventDuration, dataVolumeIncoming, "
    "dataVolumeOutgoing, chargeAmount, callingNumber, locationArea, cellId FROM call_events"
)
PERIOD_KEY_SQL = "SELECT *, callEventStartTimeStamp AS period FROM call_events"
JOIN_MEASURE_STATS_SQL = (
    f"SELECT imsi AS imsi_id, {_ALL_STATS_SQL} "
    "FROM call_events WHERE imsi IS NOT NULL GROUP BY imsi"
)


def _profile_sql(period: str, periods_name: str) -> str:
    # Written as separate aggregates joined on the key, the unfused form, so
    # that it checks the fused aggregation.
    return f"""
WITH e AS (SELECT *, {period} AS period FROM call_events WHERE imsi IS NOT NULL),
m AS (SELECT imsi, {_ALL_STATS_SQL} FROM e GROUP BY imsi),
n AS (SELECT imsi, count(DISTINCT callingNumber) AS n_calling_numbers FROM e GROUP BY imsi),
a AS (SELECT imsi, count(DISTINCT locationArea) AS n_location_areas FROM e GROUP BY imsi),
c AS (SELECT imsi, count(DISTINCT cellId) AS n_cells FROM e GROUP BY imsi),
p AS (SELECT imsi, count(DISTINCT period) AS {periods_name} FROM e GROUP BY imsi)
SELECT m.imsi AS imsi_id, m.* EXCLUDE (imsi), n_calling_numbers, n_location_areas,
       n_cells, {periods_name}
FROM m JOIN n USING (imsi) JOIN a USING (imsi) JOIN c USING (imsi) JOIN p USING (imsi)
"""


SUBSCRIBER_PROFILE_SQL = _profile_sql("callEventStartTimeStamp", "n_periods")
SUBSCRIBER_PROFILE_DAY_SQL = _profile_sql(
    "CAST(callEventStartTimeStamp AS DATE)", "n_periods"
)


def _feature_table_sql(period: str) -> str:
    profile = _profile_sql(period, "n_periods")
    return f"""
WITH prof AS ({profile}),
e AS (SELECT *, {period} AS period FROM call_events WHERE imsi IS NOT NULL),
fn AS (SELECT imsi, callingNumber, count(*) AS calling_number_events FROM e GROUP BY ALL),
fa AS (SELECT imsi, locationArea, count(*) AS location_area_events FROM e GROUP BY ALL),
fc AS (SELECT imsi, cellId, count(*) AS cell_events FROM e GROUP BY ALL),
fp AS (SELECT imsi, period, count(*) AS period_events FROM e GROUP BY ALL)
SELECT prof.*, callingNumber, calling_number_events, locationArea, location_area_events,
       cellId, cell_events, period, period_events
FROM prof
JOIN fn ON fn.imsi = prof.imsi_id
JOIN fa ON fa.imsi = prof.imsi_id
JOIN fc ON fc.imsi = prof.imsi_id
JOIN fp ON fp.imsi = prof.imsi_id
"""


FEATURE_TABLE_SQL = _feature_table_sql("callEventStartTimeStamp")
FEATURE_TABLE_DAY_SQL = _feature_table_sql("CAST(callEventStartTimeStamp AS DATE)")

SUBSCRIBER_DIMENSION_COUNTS_SQL = """
SELECT imsi, dimension, value, count(*) AS events FROM (
  SELECT imsi, 'callingNumber' AS dimension, callingNumber AS value FROM call_events
  UNION ALL SELECT imsi, 'locationArea', locationArea FROM call_events
  UNION ALL SELECT imsi, 'cellId', cellId FROM call_events
  UNION ALL SELECT imsi, 'day', strftime(CAST(callEventStartTimeStamp AS DATE), '%Y-%m-%d')
  FROM call_events
) WHERE imsi IS NOT NULL GROUP BY ALL
"""
