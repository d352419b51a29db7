"""Token ids of a corpus as Parquet files that can be read in part.

Files follow the document id. Ids are dictionary-encoded list columns; ids of documents
and positions are delta-encoded. Row groups and pages are small, and Parquet keeps
minimum and maximum of each page, so a reader that filters on ``doc_id`` or ``part`` or
selects only the metadata columns skips the other pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.llm.token_ids import read_tokenizer, word_encoder
from calltrail.storage import job_dir, read_table

END_ID = 2
#: Documents encoded at a time, which bounds a task's memory.
BATCH = 4096

FILE_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 18),
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#part_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), in ascending doc_id order.

    Columns: ``part`` (number of the range of documents), ``part_start`` (ids of the
    part before the document), ``doc_id``, ``n_tokens``, ``ids``. ``end_id`` ends each
    document; a null text has nothing else. Documents without an id come first; rows that repeat
    an id are all written, in the order of their texts' hashes.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                some = batch.slice(at, BATCH)
                ids, starts = encoder.encode(some.column("text"))
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.record_batch({
                    "part": pa.array(np.full(len(some), part, np.int32)),
                    "part_start": pa.array(before + starts[:-1]),
                    "doc_id": some.column("doc_id"),
                    "n_tokens": pa.array(np.diff(starts)),
                    "ids": lists,
                })
                before += int(starts[-1])

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, "part int, part_start long, doc_id long, n_tokens long, ids array<int>").write.options(**FILE_FORMAT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (the ids of all documents before), n_tokens and ids of `write_token_files`.

    Ids are read only if they are selected.
    """
    files = spark.read.parquet(path)
    # One row for each part: the ids it holds are those before its last document and that one's.
    parts = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("held"))
    before = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    return files.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def id_checksums(documents: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<u4")).cast("B")
            ends = lists.offsets.to_numpy().astype(np.int64) * 4
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "start": batch.column("start"),
                "n_tokens": pa.array(np.diff(ends) // 4),
                "ids_crc32": pa.array(sums, pa.int64()),
            })

    return documents.select("doc_id", "start", "ids").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the documents table as token files and checks what can be read back."""
    path = job_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, read_tokenizer())
    return id_checksums(read_token_files(spark, path))
