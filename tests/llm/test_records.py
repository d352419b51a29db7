"""Operators on messages, captures and archive records, on rows made up for these tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from calltrail.llm import quotations, url_lists
from calltrail.llm.asof import with_latest
from calltrail.llm.components import connected_components
from calltrail.llm.quotations import link_conversations
from calltrail.llm.revisits import resolve_revisits
from calltrail.llm.url_lists import filter_captures

DAY = datetime(2024, 1, 1)


def at(days: float) -> datetime:
    return DAY + timedelta(days=days)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (201, 200), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_quotes_link_to_the_message_that_holds_most_of_them(spark):
    rows = [
        (1, at(0), "First words.\n\nMore words here."),
        (2, at(1), "> more  WORDS here\n\nAn answer."),
        (3, at(2), ">> More words here.\n> An answer.\nA last word.\n\nBye."),
        (4, at(3), "> nobody wrote this\nAlone."),
        (5, at(1), "An answer."),
        (6, None, "> An answer.\nNo time."),
        (7, at(4), None),
        (7, at(4), None),
    ]
    found = link_conversations(spark.createDataFrame(rows, "message_id long, sent_at timestamp, text string")).collect()
    by_id = {r.message_id: (r.conversation_id, r.reply_to, r.own_text) for r in found}
    assert len(found) == len(rows) and by_id == {
        1: (1, None, "First words.\n\nMore words here."),
        2: (1, 1, "An answer."),
        3: (1, 2, "A last word.\n\nBye."),  # 5 wrote the answer too, but does not quote 1
        4: (4, None, "Alone."),
        5: (5, None, "An answer."),
        6: (6, None, "No time."),
        7: (7, None, ""),
    }


@pytest.mark.parametrize("common", [quotations.COMMON, 2, 0])
def test_parents_match_brute_force(spark, common, monkeypatch):
    # Made-up messages of few passages, so that many share some; parents may be missing.
    monkeypatch.setattr(quotations, "COMMON", common)
    draw, messages = random.Random(3), []
    for i in range(150):
        parts = [(0, f"word{draw.randrange(25)}") for _ in range(draw.randint(1, 2))]
        if messages and draw.random() < 0.8:
            parts = [(level + 1, text) for level, text in draw.choice(messages)[2]] + parts
        messages.append((i, draw.randrange(i // 2, i + 1), parts))
    messages = [m for m in messages if m[0] % 5]
    expected = {}
    for i, time, parts in messages:
        quoted, offers = {text: min(n for n, t in parts if n and t == text) for level, text in parts if level}, []
        for other, earlier, held in messages:
            levels = [quoted[text] for level, text in held if level == 0 and text in quoted]
            if earlier < time and levels:
                offers.append((-min(levels), len({text for _, text in held} & set(quoted)), earlier, other))
        expected[i] = max(offers)[3] if offers else None
    rows = [(i, at(time), "\n\n".join(f"{'>' * level} {text}" for level, text in parts)) for i, time, parts in messages]
    found = link_conversations(spark.createDataFrame(rows, "message_id long, sent_at timestamp, text string")).collect()
    assert {r.message_id: r.reply_to for r in found} == expected


def test_a_missing_parent_leaves_the_link_to_older_messages(spark):
    # Made-up messages; the one that 2 answers is missing.
    rows = [(1, at(0), "First words."), (2, at(2), ">> First words.\n> Lost words.\nAn answer.")]
    found = link_conversations(spark.createDataFrame(rows, "message_id long, sent_at timestamp, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to) for r in found} == {1: (1, None), 2: (1, 1)}


def test_quotes_of_marks_alone_link_nothing(spark):
    # Made-up messages: 1 and 2 share nothing but marks, 3 quotes words too.
    rows = [(1, at(0), "---\n\nOne thing."), (2, at(2), "> :-)\n\nAnother thing."), (3, at(3), "> ---\n> One thing.\nYes.")]
    found = link_conversations(spark.createDataFrame(rows, "message_id long, sent_at timestamp, text string")).collect()
    assert {r.message_id: r.reply_to for r in found} == {1: None, 2: None, 3: 1}


def test_captures_match_brute_force(spark):
    draw = random.Random(4)
    domains = ["a.example", "b.a.example", "c.b.a.example", "example", "b.example"]
    entries = [(draw.choice(domains), draw.choice(["block", "allow", "remove"]), at(draw.randrange(60))) for _ in range(60)]
    captures = [(i, f"http://{draw.choice(['', 'x.', 'ba.'])}{draw.choice(domains)}/", at(draw.randrange(70)), "e", "h", "t", "l") for i in range(300)]
    expected = {}
    for i, url, time, *_ in captures:
        host, holds = url[7:-1], {}
        for domain in domains:
            past = [(when, action) for d, action, when in entries if d == domain and when <= time]
            if past and max(past)[1] != "remove" and (host == domain or host.endswith("." + domain)):
                holds[len(domain), domain] = max(past)
        expected[i] = (max(holds)[1], holds[max(holds)][1] == "block") if holds else (None, False)
    # Further columns whose names the operator uses itself.
    named = spark.createDataFrame(captures, "id long, url string, fetched_at timestamp, _entry string, host string, time string, latest string")
    found = filter_captures(named, spark.createDataFrame(entries, "domain string, action string, changed_at timestamp"))
    assert found.columns == [*named.columns, "matched_domain", "listed_since", "blocked"]
    assert {r.id: (r.matched_domain, r.blocked) for r in found.collect()} == expected
    assert filter_captures(named.limit(0), spark.createDataFrame([], "domain string, action string, changed_at timestamp")).count() == 0


def test_captures_meet_the_entries_of_their_time(spark):
    entries = [
        ("bad.example", "block", at(10)), ("bad.example", "remove", at(200)), ("good.bad.example", "allow", at(20)),
        ("Bad.Example", "block", at(10)), (None, "block", at(0)), ("other.example", "block", None),
    ]
    captures = [
        (1, "http://bad.example/x", at(9)), (2, "HTTPS://user@www.BAD.example:8080/", at(10)), (3, "http://bad.example", at(199)),
        (4, "http://bad.example", at(200)), (5, "http://good.bad.example/", at(30)), (6, "http://good.bad.example/", at(15)),
        (7, None, at(50)), (8, "http://bad.example", None), (9, "nonsense", at(50)), (3, "http://bad.example", at(199)),
    ]
    found = filter_captures(
        spark.createDataFrame(captures, "id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "domain string, action string, changed_at timestamp"),
    ).collect()
    assert len(found) == len(captures)
    assert {r.id for r in found if r.blocked} == {2, 3, 6}
    assert {r.id: r.matched_domain for r in found if r.matched_domain} == {
        2: "bad.example", 3: "bad.example", 5: "good.bad.example", 6: "bad.example"}


def test_only_listed_domains_are_looked_up(spark, monkeypatch):
    asked = set()

    def recorded(events, *args, **options):
        asked.update(r.domain for r in events.where("host is not null").collect())
        return with_latest(events, *args, **options)

    monkeypatch.setattr(url_lists, "with_latest", recorded)
    captures = spark.createDataFrame([("http://a.bad.example/", at(2)), ("http://fine.example/", at(2))], "url string, fetched_at timestamp")
    entries = spark.createDataFrame([("Bad.example", "block", at(1))], "domain string, action string, changed_at timestamp")
    assert sorted(r.blocked for r in filter_captures(captures, entries).collect()) == [False, True]
    assert asked == {"bad.example"}


def test_revisits_take_the_latest_earlier_response(spark):
    header = lambda **h: [(k.replace("_", "-"), v) for k, v in h.items()]
    rows = [
        (1, "http://A.example:80/x#top", at(0), 200, header(ETag='"1"', Content_Type="text/html", Date="0")),
        (2, "http://a.example/x", at(40), 200, header(ETag='"2"', Content_Type="text/plain", Date="40")),
        (3, "http://a.example/x", at(20), 304, header(ETag='W/"1"', Date="20", Content_Type="no")),
        (4, "http://a.example/x", at(90), 304, header(ETag='"1"')),
        (5, "http://a.example/X", at(90), 304, header(ETag='"1"')),
        (6, "http://a.example/x", at(40), 304, None),
        (7, None, at(40), 304, None),
    ]
    schema = "record_id long, url string, fetched_at timestamp, status int, headers array<struct<name:string,value:string>>"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.response_id, r.validated) for i, r in found.items()} == {
        3: (1, True), 4: (2, False), 5: (None, None), 6: (1, None), 7: (None, None)}
    assert dict(map(tuple, found[3].headers)) == {"etag": 'W/"1"', "date": "20", "content-type": "text/html"}
    assert found[4].headers is None and len(found[6].headers) == 3
