"""Shared operators: hot-key lists, top-k, dedupe."""

from __future__ import annotations

from pyspark.sql import functions as F
from calltrail.operators.pivots import pivot_columns
from calltrail.operators.topk import top_k, top_k_per_group


def test_top_k_orders_ties_by_the_given_columns(spark):
    df = spark.createDataFrame([("x", "b", 2), ("x", "a", 2), ("x", "c", 1), ("y", "z", 5)], "g string, n string, c long")
    top = top_k_per_group(df, "g", [F.col("c").desc(), F.col("n")], 2)
    assert [(r.g, r.n, r.rank) for r in top.orderBy("g", "rank").collect()] == [("x", "a", 1), ("x", "b", 2), ("y", "z", 1)]
    glob = top_k(df, [F.col("c").desc(), F.col("n")], 2)
    assert [(r.n, r.rank) for r in glob.orderBy("rank").collect()] == [("z", 1), ("a", 2)]


def test_shared_dir_is_the_configured_folder(spark):
    from calltrail.storage import job_dir, shared_dir

    folder = shared_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir()
    assert job_dir(spark, "x").startswith(folder + "/x-")


def test_pivot_columns_for_wanted_values(spark):
    rows = [("s", "A 1", 4), ("s", "A 1", 8), ("s", "b", None), ("s", "other", 5), ("t", "b", 3), ("u", "other", 1), ("u", None, 1)]
    found = pivot_columns(spark.createDataFrame(rows, "imsi string, area string, seconds long"), "imsi", "area", ["A 1", "b"], "seconds")
    assert found.columns == ["imsi", "A 1_avg", "A 1_min", "A 1_max", "A 1_sum", "b_avg", "b_min", "b_max", "b_sum"]
    assert sorted(map(tuple, found.collect())) == [("s", 6.0, 4, 8, 12, None, None, None, None), ("t", None, None, None, None, 3.0, 3, 3, 3)]
