"""Cell load, calling circles, routes and tenure against SQL and plain versions over made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from compare import assert_matches_sql, duck_for

from calltrail.plans import capacity, circles, tenure, trips
from calltrail.storage import job_dir

CASES = [
    (capacity.run_peak_concurrent_calls, capacity.PEAK_CONCURRENT_CALLS_SQL),
    (capacity.run_cell_load_anomalies, capacity.CELL_LOAD_ANOMALIES_SQL),
    (circles.run_calling_communities, circles.CALLING_COMMUNITIES_SQL),
    (circles.run_returning_subscribers, circles.RETURNING_SUBSCRIBERS_SQL),
    (trips.run_frequent_routes, trips.FREQUENT_ROUTES_SQL),
    (tenure.run_tenure_survival, tenure.TENURE_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, request, job, sql, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), duck_for(tables), sql)


def calls(spark, rows):
    received = dt.datetime(2024, 5, 1)
    return spark.createDataFrame(
        [(n, "f", received, "a", "c", start, seconds) for n, (start, seconds) in enumerate(rows)],
        "record_id long, file_name string, received_at timestamp_ntz, locationArea string, cellId string, callEventStartTimeStamp timestamp_ntz, callEventDuration long")


def test_calls_end_before_others_start_and_run_past_midnight(spark):
    day = dt.datetime(2024, 1, 10)
    rows = [(day, 60), (day + dt.timedelta(seconds=60), 60), (day + dt.timedelta(hours=23), 3600), (day + dt.timedelta(hours=23, minutes=30), 1801)]
    events = calls(spark, rows)
    found = {r.day.day: (r.peak, r.peak_at) for r in capacity.peak_concurrent_calls(events.union(events)).collect()}
    assert found == {10: (2, day + dt.timedelta(hours=23, minutes=30)), 11: (1, day + dt.timedelta(days=1))}


def test_calls_without_end_count_on_every_day(spark):
    found = capacity.peak_concurrent_calls(calls(spark, [(dt.datetime(1970, 1, 1), 2**62), (dt.datetime(2034, 1, 1), 5), (dt.datetime(2024, 1, 1), 0)])).collect()
    assert len(found) == 91 and all(r.peak == 1 and r.peak_at.time() == dt.time() for r in found)


def test_planted_outage_and_crowd_are_found_and_a_steady_cell_is_quiet(spark):
    start, rows = dt.datetime(2024, 1, 1), []
    for cell in ("steady", "faulty"):
        for n in range(24 * 7 * 10):
            attempts = 100 + 10 * (n % 24) + (n // 168) % 3
            if cell == "faulty":
                attempts = 0 if 500 <= n < 504 else 900 if 504 <= n < 507 else 0 if 700 <= n < 702 else attempts
            rows.append((cell, start + dt.timedelta(hours=n), attempts))
    found = capacity.cell_load_anomalies(spark.createDataFrame(rows + rows[:50], "cgi string, hour timestamp_ntz, attempts long")).collect()
    hour = lambda n: start + dt.timedelta(hours=n)
    assert sorted((r.cgi, r.kind, r.first_hour, r.last_hour, r.attempts) for r in found) == [
        ("faulty", "high", hour(504), hour(506), 2700), ("faulty", "low", hour(500), hour(503), 0)]


def contacts(spark, rows):
    return spark.createDataFrame([(line, dt.date(2023, month, 1), other) for line, month, other in rows], "line long, month date, other long")


def test_groups_that_call_each_other_share_a_community(spark, monkeypatch):
    monkeypatch.setattr(circles, "default_pieces", lambda _: 40)  # lines with many links are split
    groups = [range(10, 16), range(20, 27), range(30, 35)]
    rows = [(a, month, b) for group in groups for a, b in combinations(group, 2) for month in (7, 8, 9)]
    rows += [(b, 7, b) for group in groups for b in group]  # calls to oneself link nobody
    rows += [(15, 7, 20), (26, 7, 30), (99, 7, 1)]  # weak links between groups, and a line that none of the others calls
    found = {r.line: (r.community, r.members) for r in circles.calling_communities(contacts(spark, rows * 2), job_dir(spark, "communities")).collect()}
    assert all(len({found[line] for line in group}) == 1 and found[group[0]][1] == len(group) for group in groups)
    assert len({found[group[0]][0] for group in groups}) == 3 and found[99] == (99, 1)


@pytest.mark.parametrize("at_once", [10_000, 7])
def test_returning_subscribers_equal_an_all_pairs_comparison(spark, monkeypatch, at_once):
    monkeypatch.setattr(circles, "LINES_AT_ONCE", at_once)
    draw, rows = np.random.default_rng(3), []
    for line in range(160):
        months = (7, 8) if line % 2 else (9, 10)
        circle = {int(c) for c in (line // 4 * 6 + draw.integers(0, 9, draw.integers(1, 7)))} if line % 5 else set()
        circle |= {1000} if line % 3 else {1001, 1002}  # numbers that very many lines call
        rows += [(line, int(draw.choice(months)), other) for other in circle]
    rows += [(200, 7, other) for other in range(240)]  # one line with contact to everybody
    circle, months = defaultdict(set), defaultdict(set)
    for line, month, other in rows:
        circle[line].add(other)
        months[line].add(month)
    lines_of = Counter(other for others in circle.values() for other in others)
    weight = lambda others: sum(1 / lines_of[other] for other in others)
    alike = {(a, b): weight(circle[a] & circle[b]) / weight(circle[a] | circle[b]) for a in circle for b in circle if max(months[a]) < min(months[b])}
    expected = {pair: (len(circle[pair[0]] & circle[pair[1]]), s) for pair, s in alike.items() if s >= 0.2 + 1e-9}
    found = {(r.old_line, r.new_line): (r.shared, r.similarity) for r in circles.returning_subscribers(contacts(spark, rows * 2), job_dir(spark, "returning")).collect()}
    found = {pair: v for pair, v in found.items() if v[1] >= 0.2 + 1e-9}
    assert len(expected) > 50 and found.keys() == expected.keys()
    assert all(found[pair] == pytest.approx(expected[pair]) for pair in expected)


def test_routes_equal_a_plain_count(spark):
    draw, day, rows = np.random.default_rng(4), dt.datetime(2024, 2, 1), []
    for subscriber in range(12):
        path = "ABABABAC" if subscriber < 6 else "".join("ABCD"[i] for i in draw.integers(0, 4, 9))
        rows += [(f" {subscriber}", day + dt.timedelta(hours=n), area) for n, area in enumerate(path)]
        rows += [(f"{subscriber}", day + dt.timedelta(days=1, hours=n), area) for n, area in enumerate("AAB")]
    travellers, times = defaultdict(set), Counter()
    for subscriber in {r[0].strip() for r in rows}:
        path = ""
        for _, at, area in sorted(r for r in rows if r[0].strip() == subscriber and r[1].day == 1):
            path += area if path[-1:] != area else ""
        for i, j in combinations(range(len(path) + 1), 2):
            if j - i >= 3:
                travellers[path[i:j]].add(subscriber)
                times[path[i:j]] += 1
    expected = {route: (len(who), times[route]) for route, who in travellers.items() if len(who) >= 5}
    events = spark.createDataFrame(rows * 2, "imsi string, callEventStartTimeStamp timestamp_ntz, locationArea string")
    found = {"".join(r.route): (r.subscribers, r.times) for r in trips.frequent_routes(events, job_dir(spark, "routes")).collect()}
    assert "ABABABAC" in expected and found == expected


def test_accounts_count_only_while_they_are_watched(spark):
    accounts = spark.createDataFrame(
        [(1, dt.date(2023, 12, 22), "active"), (2, dt.date(2024, 1, 1), "active"), (3, dt.date(2024, 3, 20), "active"), (4, dt.date(2023, 1, 1), "active"),
         (5, dt.date(2024, 2, 1), "closed"), (6, dt.date(2024, 2, 1), "suspended"), (7, dt.date(2024, 6, 1), "active")],
        "account_id long, activation_date date, status string").selectExpr("*", "'prepaid' AS payment_type")
    time = lambda *day: dt.datetime(2024, *day, 12)
    history = spark.createDataFrame(
        [(1, time(1, 1), time(1, 11), "active"), (1, time(1, 11), None, "closed"),  # leaves after 20 days
         (2, time(1, 1), time(1, 11), "active"), (2, time(1, 11), time(1, 31), "active"),  # another plan, then deleted after 30 days
         (6, time(2, 1), None, "suspended"), (5, time(2, 1), time(2, 9), "active")],
        "account_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, status string")
    found = [tuple(r) for r in tenure.tenure_survival(accounts, history).orderBy("tenure_days").collect()]
    assert found == [("prepaid", 20, 3, 1, pytest.approx(2 / 3)), ("prepaid", 30, 2, 1, pytest.approx(1 / 3))]


def test_tables_without_rows(spark):
    nothing = contacts(spark, [])
    assert circles.calling_communities(nothing, job_dir(spark, "communities")).isEmpty()
    assert circles.returning_subscribers(nothing, job_dir(spark, "returning")).isEmpty()
    assert capacity.peak_concurrent_calls(calls(spark, [])).isEmpty()
