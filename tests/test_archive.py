"""Archive of first deliveries by event date: contents and partial reruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from calltrail.plans.archive import archive_by_event_date, read_archive
from calltrail.plans.deliveries import cdr_dedupe
from calltrail.storage import job_dir


def test_archive_reads_back_and_reruns_replace_only_their_dates(spark, odd_dir):
    events = spark.read.parquet(f"{odd_dir}/call_events.parquet")
    path = job_dir(spark, "archive-test")
    counts = archive_by_event_date(events, path)
    want = cdr_dedupe(events)
    back = read_archive(spark, path, events.columns)
    assert back.count() == want.count() and back.exceptAll(want).count() == 0
    assert counts.agg(F.sum("n_records")).first()[0] == want.count()
    assert counts.filter(F.col("event_date").isNull()).count() == 1
    # A rerun over January only rewrites January's folders.
    january = events.filter(F.month("callEventStartTimeStamp") == 1)
    rerun = archive_by_event_date(january, path)
    assert rerun.filter(F.month("event_date") != 1).count() == 0
    again = read_archive(spark, path, events.columns)
    assert again.count() == want.count() and again.exceptAll(want).count() == 0
