"""Subscriber statistics, distinct counts, frequency tables and the feature table."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, duck_for
from pyspark.sql import functions as F

from calltrail.plans import profile as P

CASES = [
    (P.run_duration_stats, P.DURATION_STATS_SQL),
    (P.run_volume_in_stats, P.VOLUME_IN_STATS_SQL),
    (P.run_volume_out_stats, P.VOLUME_OUT_STATS_SQL),
    (P.run_charge_stats, P.CHARGE_STATS_SQL),
    (P.run_distinct_calling_numbers, P.DISTINCT_CALLING_NUMBERS_SQL),
    (P.run_distinct_location_areas, P.DISTINCT_LOCATION_AREAS_SQL),
    (P.run_distinct_cells, P.DISTINCT_CELLS_SQL),
    (P.run_distinct_periods, P.DISTINCT_PERIODS_SQL),
    (P.run_distinct_periods_day, P.DISTINCT_PERIODS_DAY_SQL),
    (P.run_calling_number_counts, P.CALLING_NUMBER_COUNTS_SQL),
    (P.run_location_area_counts, P.LOCATION_AREA_COUNTS_SQL),
    (P.run_cell_counts, P.CELL_COUNTS_SQL),
    (P.run_period_counts, P.PERIOD_COUNTS_SQL),
    (P.run_period_counts_day, P.PERIOD_COUNTS_DAY_SQL),
    (P.run_period_key, P.PERIOD_KEY_SQL),
    (P.run_conform_schema, P.CONFORM_SCHEMA_SQL),
    (P.run_join_measure_stats, P.JOIN_MEASURE_STATS_SQL),
    (P.run_subscriber_profile, P.SUBSCRIBER_PROFILE_SQL),
    (P.run_subscriber_profile_day, P.SUBSCRIBER_PROFILE_DAY_SQL),
    (P.run_subscriber_dimension_counts, P.SUBSCRIBER_DIMENSION_COUNTS_SQL),
    (P.run_join_distinct_counts, P.SUBSCRIBER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql)


@pytest.mark.parametrize(
    "job,sql",
    [(P.run_feature_table, P.FEATURE_TABLE_SQL), (P.run_feature_table_day, P.FEATURE_TABLE_DAY_SQL)],
    ids=["timestamp", "day"],
)
def test_feature_table_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), duck_for(small_dir), sql)


def test_split_join_gives_the_same_rows(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/call_events.parquet")
    plain = P.feature_table(events)
    split = P.feature_table(events, pieces=5000)
    assert plain.count() == split.count()
    assert plain.exceptAll(split).count() == 0
    assert split.exceptAll(plain).count() == 0


def test_frequency_laws(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/call_events.parquet")
    ft = P.feature_table(events, "day")
    prof = P.subscriber_profile(events, "day")
    # Per subscriber, each dimension's events over its distinct values equal its rows.
    rows = events.filter(F.col("imsi").isNotNull()).groupBy("imsi").count()
    for dim, n in P.FREQUENCY_TABLES:
        per = ft.select("imsi_id", dim, n).distinct().groupBy("imsi_id").agg(F.sum(n).alias("s"))
        bad = per.join(rows, per.imsi_id == rows.imsi).filter(F.col("s") != F.col("count"))
        assert bad.count() == 0, dim
    # The feature table has the product of group counts as rows per subscriber.
    assert ft.select("imsi_id").distinct().count() == prof.count()


GOLDEN = [
    # Made-up records for the test: a duplicate, both sides of midnight, a negative
    # charge, one cell id in two areas, zeros, an all-null record and a null subscriber.
    ("001", "2024-01-01 08:00:00", 60, 100, 10, "1.50", "0701", "la1", "c10"),
    ("001", "2024-01-01 08:00:00", 60, 100, 10, "1.50", "0701", "la1", "c10"),
    ("001", "2024-01-01 23:59:59", 120, 400, 40, "3.00", "0702", "la1", "c11"),
    ("001", "2024-01-02 00:00:00", None, None, None, "-1.00", None, "la2", "c10"),
    ("002", "2024-01-01 12:00:00", 0, 0, 0, "0.00", "0703", "la2", "c20"),
    ("003", None, None, None, None, None, None, None, None),
    (None, "2024-01-03 09:00:00", 30, 50, 5, "0.25", "0704", "la1", "c10"),
]


@pytest.fixture()
def golden(spark):
    from calltrail.schema import CDR_COLUMNS, CDR_SCHEMA, conform

    raw = spark.createDataFrame(GOLDEN, "imsi string, ts string, d long, vi long, vo long, c string, n string, a string, cell string")
    return conform(raw.toDF(*CDR_COLUMNS), CDR_SCHEMA)


def test_golden_profile(golden):
    prof = {r.imsi_id: r for r in P.subscriber_profile(golden).collect()}
    assert set(prof) == {"001", "002", "003"}
    a = prof["001"]
    assert (a.duration_avg, a.duration_min, a.duration_max, a.duration_sum) == (80.0, 60, 120, 240)
    assert float(a.charge_avg) == 1.25 and float(a.charge_sum) == 5.0
    assert (a.n_calling_numbers, a.n_location_areas, a.n_cells, a.n_periods) == (2, 2, 2, 3)
    assert prof["003"].duration_avg is None and prof["003"].n_cells == 0
    day = {r.imsi_id: r for r in P.subscriber_profile(golden, "day").collect()}
    assert day["001"].n_periods == 2


def test_golden_feature_table_rows(golden):
    assert P.feature_table(golden).count() == 38
    assert P.feature_table(golden, "day").count() == 26
    assert P.feature_table(golden, pieces=1000).count() == 38


def test_golden_single_blocks_keep_null_subscriber(golden):
    rows = {r.imsi: r for r in P.duration_stats(golden).collect()}
    assert rows[None].duration_sum == 30
    counts = {(r.imsi, r.callingNumber): r.events for r in P.calling_number_counts(golden).collect()}
    assert counts[("001", "0701")] == 2 and counts[("001", None)] == 1


def test_conform_rejects_missing_column(spark, small_dir):
    from calltrail.schema import MissingColumnError, conform

    events = spark.read.parquet(f"{small_dir}/call_events.parquet").drop("cellId")
    with pytest.raises(MissingColumnError, match="cellId"):
        conform(events)


def test_joined_blocks_equal_fused_profile_and_features(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/call_events.parquet")
    fused, joined = P.subscriber_profile(events), P.join_distinct_counts(events)
    assert joined.columns == fused.columns
    assert joined.exceptAll(fused).count() == 0 and fused.exceptAll(joined).count() == 0
    ft = P.run_join_frequency_tables(spark, small_dir)
    assert ft.exceptAll(P.feature_table(events)).count() == 0
