"""Influence, trips, erasure and the churn backtest against plain versions and made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest
from compare import assert_matches_sql, duck_for
from pyspark.sql import functions as F

from calltrail.plans import churn_backtest, erasure, influence, trips
from calltrail.storage import job_dir, read_table


@pytest.mark.parametrize("pieces", [100_000, 2])
def test_influence_equals_the_dense_solution(spark, tmp_path, pieces, monkeypatch):
    monkeypatch.setattr(influence, "EDGES_AT_ONCE", pieces)  # callers with more edges are split
    draw = np.random.default_rng(1)
    weights = {(int(u), int(v)): int(n) for u, v, n in zip(draw.integers(0, 30, 90), draw.integers(0, 40, 90), draw.integers(1, 9, 90)) if u != v}
    weights |= {(0, v): v for v in range(1, 40)}  # one account calls all others
    weights = {edge: n for edge, n in weights.items() if edge[0] % 7}  # several call nobody
    weights |= {(1, v): v for v in range(2, 40)}
    nodes = sorted({node for edge in weights for node in edge})
    moves = np.zeros((len(nodes), len(nodes)))
    for (u, v), n in weights.items():
        moves[nodes.index(v), nodes.index(u)] = n
    sent = moves.sum(axis=0)
    shares = np.where(sent > 0, moves / np.where(sent > 0, sent, 1), 1 / len(nodes))
    expected = np.linalg.solve(np.eye(len(nodes)) - 0.85 * shares, np.full(len(nodes), 0.15 / len(nodes)))
    edges = spark.createDataFrame([(u, v, n) for (u, v), n in weights.items()], "caller long, receiver long, contacts long")
    found = {r.account_id: r for r in influence.influence(edges, str(tmp_path / "state")).collect()}
    assert sorted(found) == nodes
    assert [found[n].influence for n in nodes] == pytest.approx(expected, rel=1e-8)
    assert sum(r.influence for r in found.values()) == pytest.approx(1)
    assert [found[n].contacts_out for n in nodes] == sent.tolist() and [found[n].contacts_in for n in nodes] == moves.sum(axis=1).tolist()


def test_contacts_go_by_plain_numbers_and_open_accounts(spark):
    accounts = spark.createDataFrame(
        [(1, "0 12", "s1", "active"), (2, "+9912", "s2", "active"), (3, "034", " s3", "suspended"), (4, "034", "s4", "closed"), (5, "056", None, "active")],
        "account_id long, msisdn string, imsi string, status string")
    events = spark.createDataFrame(
        [("mtc", "+99 12", "s3 "), ("SMS-MT", "012", "s3"), ("MOC", "012", "s3"), ("MTC", "034", "s1"), ("MTC", "034", "s4"), ("MTC", "056", "s2"), ("MTC", "012", "s1"), ("MTC", None, "s1")],
        "record_type string, callingNumber string, imsi string")
    assert sorted(map(tuple, influence.contact_edges(events, accounts).collect())) == [(1, 3, 2), (3, 1, 1), (5, 2, 1)]


def test_no_contacts(spark, tmp_path):
    nothing = spark.createDataFrame([], "caller long, receiver long, contacts long")
    assert influence.influence(nothing, str(tmp_path / "state")).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_trip_matrix_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(trips.run_area_trip_matrix(spark, tables), duck_for(tables), trips.AREA_TRIP_MATRIX_SQL)


def test_trips_of_a_busy_subscriber_equal_a_replay(spark):
    draw, start = np.random.default_rng(2), dt.datetime(2024, 1, 30)
    rows = [("9 ", start + dt.timedelta(seconds=int(s)), "abc"[a]) for s, a in zip(draw.integers(0, 400_000, 3000), draw.integers(0, 3, 3000))]
    last, expected = None, {}
    for at in sorted({r[1] for r in rows}):
        area = min(r[2] for r in rows if r[1] == at)
        if last not in (None, area):
            expected[at.date(), last, area] = expected.get((at.date(), last, area), 0) + 1
        last = area
    events = spark.createDataFrame(rows * 2, "imsi string, callEventStartTimeStamp timestamp_ntz, locationArea string")
    found = {(r.day, r.from_area, r.to_area): r.trips for r in trips.area_trip_matrix(events).collect()}
    assert found == expected


def test_erasure_rewrites_only_dates_with_deleted_accounts(spark, small_dir, tmp_path):
    events, accounts, changes = (read_table(spark, small_dir, name) for name in ("call_events", "accounts", "account_changes"))
    day = dt.date(2024, 2, 10)
    sims = erasure.sim_owners(accounts).join(erasure.deleted_accounts(changes), "account_id").select(F.col("imsi").alias("sim"))
    of_deleted = events.join(sims, F.trim("imsi") == F.col("sim"), "left_semi")
    # Deleted accounts were active on two days only, on one of them alone.
    others = events.join(sims, F.trim("imsi") == F.col("sim"), "left_anti").where(F.coalesce(F.to_date("callEventStartTimeStamp") != day, F.lit(True)))
    times = F.array(F.lit("2024-02-10 10:00:00"), F.lit("2024-02-11 10:00:00")).cast("array<timestamp_ntz>")
    few = of_deleted.limit(40).withColumn("callEventStartTimeStamp", F.explode(times))
    few.write.parquet(str(tmp_path / "few"))
    few, store = spark.read.parquet(str(tmp_path / "few")), str(tmp_path / "store")
    erasure.write_record_store(others.union(few), store)
    files = lambda: {path: os.path.getmtime(path) for path in glob.glob(f"{store}/*/*.parquet")}
    before = files()
    dates = [r[0] for r in erasure.erase_deleted_accounts(spark, store, accounts, changes).collect()]
    assert sorted(dates) == [day, dt.date(2024, 2, 11)]
    after = files()
    changed = {os.path.basename(os.path.dirname(path)) for path, _ in set(before.items()) ^ set(after.items())}
    assert changed == {"event_date=2024-02-10", "event_date=2024-02-11"}
    kept = erasure.read_record_store(spark, store).select(events.columns)
    assert kept.exceptAll(others).isEmpty() and others.exceptAll(kept).isEmpty()
    assert erasure.erase_deleted_accounts(spark, store, accounts, changes).isEmpty() and files() == after


def test_erasure_matches_sql(spark, odd_dir):
    assert_matches_sql(erasure.run_subscriber_erasure(spark, odd_dir), duck_for(odd_dir), erasure.SUBSCRIBER_ERASURE_SQL)


def test_backtest_ranks_notices_and_knows_nothing_of_later_records(spark, mid_dir):
    notices, accounts, events = (read_table(spark, mid_dir, name) for name in ("churn_notices", "accounts", "call_events"))
    folder = job_dir(spark, "backtest")
    scores = churn_backtest.backtest(churn_backtest.monthly_examples(notices, accounts, events), folder)
    quality = spark.read.parquet(f"{folder}/quality").orderBy("label_month").collect()
    assert [q.label_month.month for q in quality] == [3, 4] and all(q.area_under_roc >= 0.6 for q in quality)

    # What starts or arrives in a month or later leaves the month's examples as they were.
    march = dt.date(2024, 3, 1)
    late = events.withColumn("received_at", F.lit("2024-03-01 00:00:00").cast("timestamp_ntz"))
    earlier = lambda records: churn_backtest.monthly_examples(notices, accounts, records).where(F.col("label_month") <= F.lit(march))
    assert earlier(events.union(late)).exceptAll(earlier(events)).isEmpty()

    duck = duck_for(mid_dir)
    duck.execute(f"CREATE VIEW churn_notices AS SELECT * FROM '{mid_dir}/churn_notices.parquet'")
    assert_matches_sql(scores.drop("churn_score"), duck, """
        SELECT n.account_id, n.label_month, count(e.record_id) AS n_events, CAST(sum(e.callEventDuration) AS BIGINT) AS duration_sum, any_value(n.gave_notice) AS gave_notice
        FROM churn_notices n JOIN accounts a ON a.account_id = n.account_id AND a.imsi IS NOT NULL
        LEFT JOIN call_events e ON e.imsi = a.imsi AND e.callEventStartTimeStamp < n.label_month AND e.received_at < n.label_month
        WHERE n.label_month > DATE '2024-02-01' GROUP BY 1, 2""")
