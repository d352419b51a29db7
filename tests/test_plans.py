"""Physical plans: one scan for the profile, pruned reads, no Cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from calltrail.operators.aggregates import in_small_tasks
from calltrail.plans import accounts, cells, churn, deliveries, profile, usage


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture()
def events(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/call_events.parquet")


def test_profile_is_one_scan_and_no_join(events):
    plan = _plan(profile.subscriber_profile(events))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Join" not in plan


def test_profile_reads_only_its_columns(events):
    plan = _plan(profile.subscriber_profile(events))
    schema = plan[plan.index("ReadSchema:") :].splitlines()[0]
    for unused in ("extensions", "switch_id", "record_type", "received_at"):
        assert unused not in schema


def test_filters_reach_the_scan(events):
    plan = _plan(usage.recent_profile(events))
    pushed = plan[plan.index("PushedFilters:") :].splitlines()[0]
    assert "IsNotNull(imsi)" in pushed and "GreaterThanOrEqual(callEventStartTimeStamp" in pushed


@pytest.mark.parametrize(
    "build",
    [
        lambda e, a, c: profile.feature_table(e),
        lambda e, a, c: accounts.event_account_attribution(e, a),
        lambda e, a, c: cells.subscriber_mobility(e, c),
        lambda e, a, c: usage.top_cell_per_subscriber(e),
        lambda e, a, c: deliveries.cdr_dedupe(e),
    ],
)
def test_no_cartesian_product_or_python_udf(spark, small_dir, events, build):
    acc = spark.read.parquet(f"{small_dir}/accounts.parquet")
    cel = spark.read.parquet(f"{small_dir}/cells.parquet")
    plan = _plan(build(events, acc, cel))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedupe_limits_before_the_shuffle(events):
    plan = _plan(deliveries.cdr_dedupe(events))
    assert "WindowGroupLimit" in plan


def _steps(plan: str, name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {name}\b.*?(?:\n\n|\Z)", plan, re.M | re.S)


def test_usage_profile_keeps_measures_out_of_the_distinct_pairs(events):
    pairs = _steps(_plan(churn.usage_profile(events)), "Expand")
    assert len(pairs) == 1 and "callingNumber" in pairs[0] and "chargeAmount" not in pairs[0]


def test_a_summary_reads_few_rows_in_each_task(spark):
    rows = spark.range(300_000, numPartitions=1)
    assert in_small_tasks(rows).rdd.getNumPartitions() >= 3
