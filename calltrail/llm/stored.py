"""Intermediate results kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from calltrail.storage import job_dir


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    What is built on it never repeats the work, also after executors are lost.
    """
    path = job_dir(frame.sparkSession, name)
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
