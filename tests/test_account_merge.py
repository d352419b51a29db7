"""The rerunnable merge of account changes, stopped at every write."""

from __future__ import annotations

import pytest
from compare import assert_rows_equal
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from calltrail.plans.accounts import account_upsert, merge_account_changes, unknown_account_updates


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_stopped_merge_loses_nothing(spark, small_dir, tmp_path, monkeypatch, writes):
    accounts = spark.read.parquet(f"{small_dir}/accounts.parquet")
    changes = spark.read.parquet(f"{small_dir}/account_changes.parquet")
    state, write, done = str(tmp_path / "state"), DataFrameWriter.parquet, []
    middle = changes.approxQuantile("change_id", [0.5], 0.0)[0]
    merge_account_changes(accounts, changes.where(F.col("change_id") <= middle), state)

    def stopping(self, path, *args, **options):
        if len(done) == writes:
            raise Stopped
        done.append(path)
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(Stopped):
        merge_account_changes(accounts, changes, state)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    merged = merge_account_changes(accounts, changes, state)
    assert_rows_equal(merged.collect(), account_upsert(accounts, changes).select(merged.columns).collect())
    unknown = {r.change_id for r in unknown_account_updates(accounts, changes).collect()}
    assert {r.change_id for r in spark.read.parquet(f"{state}/quarantine/v1").collect()} <= unknown
