"""Usage summaries, top-k, fixed pivots, approximations and value pivots."""

from __future__ import annotations

import math

import pytest
from compare import assert_matches_sql, duck_for
from pyspark.sql import functions as F

from calltrail.plans import deliveries as D
from calltrail.plans import usage as U

CASES = [
    (U.run_daily_usage, U.DAILY_USAGE_SQL),
    (U.run_monthly_profile, U.MONTHLY_PROFILE_SQL),
    (U.run_recent_profile, U.RECENT_PROFILE_SQL),
    (U.run_deduped_profile, U.DEDUPED_PROFILE_SQL),
    (U.run_record_type_profile, U.RECORD_TYPE_PROFILE_SQL),
    (U.run_record_type_duration_pivot, U.RECORD_TYPE_DURATION_PIVOT_SQL),
    (U.run_month_pivot_events, U.MONTH_PIVOT_EVENTS_SQL),
    (U.run_location_area_pivot, U.LOCATION_AREA_PIVOT_SQL),
    (U.run_cell_pivot, U.CELL_PIVOT_SQL),
    (U.run_period_pivot, U.PERIOD_PIVOT_SQL),
    (U.run_cell_daily_load, U.CELL_DAILY_LOAD_SQL),
    (U.run_location_area_load, U.LOCATION_AREA_LOAD_SQL),
    (U.run_top_cell_per_subscriber, U.TOP_CELL_PER_SUBSCRIBER_SQL),
    (U.run_top_calling_numbers, U.TOP_CALLING_NUMBERS_SQL),
    (U.run_top_calling_numbers_global, U.TOP_CALLING_NUMBERS_GLOBAL_SQL),
    (U.run_usage_trend, U.USAGE_TREND_SQL),
    (U.run_activity_gaps, U.ACTIVITY_GAPS_SQL),
    (D.run_cdr_dedupe, D.CDR_DEDUPE_SQL),
    (D.run_file_manifest, D.FILE_MANIFEST_SQL),
    (D.run_arrival_lag_by_day, D.ARRIVAL_LAG_BY_DAY_SQL),
    (D.run_duplicate_delivery_report, D.DUPLICATE_DELIVERY_REPORT_SQL),
    (D.run_cdr_validate_quarantine, D.CDR_VALIDATE_QUARANTINE_SQL),
    (D.run_orphan_usage, D.ORPHAN_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql)


def _within(est, exact, tight, loose):
    return abs(est - exact) <= tight * exact + 1, abs(est - exact) <= loose * exact + 1


def test_approx_distinct_counts_error(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/call_events.parquet")
    from calltrail.plans.profile import subscriber_profile

    exact = subscriber_profile(events).select("imsi_id", "n_calling_numbers", "n_location_areas", "n_cells", "n_periods")
    est = U.approx_distinct_counts(events)
    rows = est.join(exact, "imsi_id").collect()
    assert len(rows) == exact.count() == est.count()
    close = 0
    for r in rows:
        ok_all = True
        for i, name in enumerate(["n_calling_numbers", "n_location_areas", "n_cells", "n_periods"]):
            e, x = r[1 + i], r[name]
            tight, loose = _within(e, x, 0.05, 0.15)
            assert loose and (x != 0 or e == 0)
            ok_all &= tight
        close += ok_all
    assert close >= 0.99 * len(rows)


def test_duration_quantiles_rank_error(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/call_events.parquet")
    got = {r.imsi: r for r in U.duration_quantiles(events).collect()}
    pdf = events.filter("imsi IS NOT NULL AND callEventDuration IS NOT NULL").select("imsi", "callEventDuration").toPandas()
    assert len(got) == pdf.imsi.nunique()
    for imsi, g in pdf.groupby("imsi"):
        vals = sorted(g.callEventDuration.tolist())
        n = len(vals)
        r = got[imsi]
        assert r.n_values == n
        for q, v in ((0.5, r.duration_p50), (0.95, r.duration_p95)):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_approx_cell_daily_subscribers(spark, mid_dir):
    events = spark.read.parquet(f"{mid_dir}/call_events.parquet")
    exact = U.cell_daily_load(events).select("locationArea", "cellId", "day", F.col("events").alias("x_events"), F.col("subscribers").alias("x"))
    rows = U.approx_cell_daily_subscribers(events).join(exact, ["locationArea", "cellId", "day"]).collect()
    assert len(rows) == exact.count()
    assert all(r.events == r.x_events for r in rows)
    assert all(abs(r.subscribers - r.x) <= 0.15 * r.x + 1 for r in rows)


def test_activity_gaps_leave_out_clock_errors(spark, small_dir):
    gaps = U.run_activity_gaps(spark, small_dir).agg(F.min("days_since_last"), F.max("longest_gap_days")).first()
    assert gaps[0] >= 1 and gaps[1] <= 91

