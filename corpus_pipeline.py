"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the folder of
the tables, and is written before the next one starts. A run that is given the folder of
one that stopped goes on after that one's last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from calltrail.llm.decontamination import remove_benchmark_passages
from calltrail.llm.near_duplicates import drop_near_duplicates
from calltrail.llm.packing import pack_documents
from calltrail.llm.quality import keep_good_documents
from calltrail.llm.token_ids import read_tokenizer
from calltrail.storage import job_dir, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark table."""
    return remove_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of training sequences, with their token ids."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def _finished(spark: SparkSession, record: str) -> str | None:
    """Where the stage with this ``record`` was written; none if it did not finish."""
    try:
        row = spark.read.schema("path string").parquet(record).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row.path


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents table.

    ``folder`` holds what the stages write, by default a new one in the shared folder. Each attempt
    at a stage has a place of its own there, which is recorded once it is written whole. Stages
    with a record are not run again, so a folder serves one state of the tables only.
    """
    docs, folder = read_table(spark, tables_dir, "documents"), folder or job_dir(spark, "corpus")
    for name, stage in STAGES:
        record = f"{folder}/{name}-finished"
        path = _finished(spark, record)
        if path is None:
            path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, tables_dir).write.parquet(path)
            spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(record)
        docs = spark.read.parquet(path)
    return docs
