"""Cell reference joins, account change feeds, attribution and churn features."""

from __future__ import annotations

import brute
import pytest
from compare import assert_matches_sql, assert_rows_equal, duck_for
from pyspark.sql import functions as F

from calltrail.plans import accounts as A
from calltrail.plans import cells as C
from calltrail.plans import churn as CH
from calltrail.storage import job_dir

CASES = [
    (C.run_cell_enrichment, C.CELL_ENRICHMENT_SQL),
    (C.run_unknown_cells, C.UNKNOWN_CELLS_SQL),
    (C.run_closed_cell_usage, C.CLOSED_CELL_USAGE_SQL),
    (C.run_subscriber_mobility, C.SUBSCRIBER_MOBILITY_SQL),
    (A.run_event_account_attribution, A.EVENT_ACCOUNT_ATTRIBUTION_SQL),
    (A.run_inactive_accounts, A.INACTIVE_ACCOUNTS_SQL),
    (A.run_account_upsert, A.ACCOUNT_UPSERT_SQL),
    (A.run_account_history, A.ACCOUNT_HISTORY_SQL),
    (A.run_account_state_asof, A.ACCOUNT_STATE_ASOF_SQL),
    (A.run_usage_by_plan_asof, A.USAGE_BY_PLAN_ASOF_SQL),
    (CH.run_churn_feature_set, CH.CHURN_FEATURE_SET_SQL),
    (CH.run_churn_training_set, CH.CHURN_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql)


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture()
def feed(spark, odd_dir):
    accounts = spark.read.parquet(f"{odd_dir}/accounts.parquet")
    changes = spark.read.parquet(f"{odd_dir}/account_changes.parquet")
    return accounts, changes


def test_upsert_matches_replay(spark, feed):
    accounts, changes = feed
    state, quarantined = brute.upsert(_rows(accounts), _rows(changes))
    got = A.account_upsert(accounts, changes)
    assert got.columns == A.ACCOUNT_COLUMNS
    expected = [tuple(row[c] for c in A.ACCOUNT_COLUMNS) for row in state.values()]
    assert_rows_equal(got.collect(), expected)
    unknown = [r.change_id for r in A.unknown_account_updates(accounts, changes).collect()]
    assert sorted(unknown) == sorted(quarantined)


def test_merge_is_incremental_and_rerunnable(spark, feed):
    accounts, changes = feed
    state_dir = job_dir(spark, "merge-test")
    first = changes.filter(F.col("change_id") % 2 == 0)
    A.merge_account_changes(accounts, first, state_dir)
    A.merge_account_changes(accounts, changes, state_dir)
    again = A.merge_account_changes(accounts, changes, state_dir)
    full = A.account_upsert(accounts, changes)
    assert again.count() == full.count()
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_history_matches_replay(spark, feed):
    accounts, changes = feed
    got = A.account_history(accounts, changes)
    assert got.columns == ["account_id", "valid_from", "valid_to", "tariff_plan", "status", "is_current"]
    assert_rows_equal(got.collect(), brute.history(_rows(accounts), _rows(changes)))


def test_state_asof_and_usage_by_plan(spark, odd_dir, feed):
    import datetime as dt

    accounts, changes = feed
    hist = brute.history(_rows(accounts), _rows(changes))
    t = dt.datetime(2024, 2, 15)
    expected = [(a, p, s) for a, f, to, p, s, _ in hist if f <= t and (to is None or to > t)]
    assert_rows_equal(A.account_state_asof(A.account_history(accounts, changes)).collect(), expected)
    # Usage per plan: attribution from the SQL-checked job, versions from the replay.
    events = spark.read.parquet(f"{odd_dir}/call_events.parquet")
    # Rows equal in (record_id, file_name) are copies; other copies may differ.
    owner = {
        (r.record_id, r.file_name): r.account_id
        for r in A.event_account_attribution(events, accounts).collect()
    }
    by_account = {}
    for a, f, to, p, s, _ in hist:
        by_account.setdefault(a, []).append((f, to, p))
    totals = {}
    for r in events.select("record_id", "file_name", "callEventStartTimeStamp", "chargeAmount").collect():
        plan = None
        a, ts = owner[(r.record_id, r.file_name)], r.callEventStartTimeStamp
        if a is not None and ts is not None:
            for f, to, p in by_account.get(a, []):
                if f <= ts and (to is None or ts < to):
                    plan = p
        n, s = totals.get(plan, (0, None))
        c = r.chargeAmount
        totals[plan] = (n + 1, s if c is None else (c if s is None else s + c))
    assert_rows_equal(A.usage_by_plan_asof(events, accounts, changes).collect(), [(p, n, s) for p, (n, s) in totals.items()])


def test_churn_model_beats_chance(spark, mid_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = CH.run_churn_model_train(spark, mid_dir)
    assert scored.columns == ["account_id", "churned", "churn_score"]
    assert scored.filter((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    assert scored.filter(F.pmod("account_id", F.lit(5)) != 0).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="churned").evaluate(
        scored.withColumn("churned", F.col("churned").cast("double"))
    )
    assert auc >= 0.62, auc


def test_segments_cover_every_subscriber(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/call_events.parquet")
    seg = CH.subscriber_segments(events)
    assert seg.count() == events.filter("imsi IS NOT NULL").select("imsi").distinct().count()
    assert seg.select("segment").distinct().count() > 1
