"""The command-line entry runs a job over a table folder and writes its result."""

from __future__ import annotations

from calltrail.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert {"feature_table", "subscriber_profile", "csv_to_features", "account_upsert"} <= set(names)
    assert all(callable(f) for f in names.values())


def test_main_writes_the_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "stats")
    main(["duration_stats", "--tables", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["imsi", "duration_avg", "duration_min", "duration_max", "duration_sum"]
    assert written.count() > 0
