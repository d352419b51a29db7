"""Packing documents into training sequences so that like documents share a sequence.

Each document's ids are summed into a vector of hashed signs, projected to a few
dimensions. Documents are sorted by their place on a Hilbert curve through that space,
which keeps near vectors near, and are laid end to end along it into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.llm.stored import stored
from calltrail.llm.token_ids import read_tokenizer, word_encoder
from calltrail.storage import read_table

SEQUENCE_LENGTH = 2048
END_ID = 1
DIMENSIONS, BITS = 4, 12
#: Documents encoded at a time, which bounds a task's memory.
BATCH = 4096

PIECES = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of non-negative integers below 2**bits.

    Skilling's method ("Programming the Hilbert curve", 2004), for all rows at once.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit) & 1 == 1
            swapped = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(1, bits):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flips) >> bit) & 1)
    return keys


def _curve_places(ids: np.ndarray, starts: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The Hilbert key of each document, whose last id is its end."""
    sums = np.stack([np.add.reduceat(row[ids], starts[:-1], dtype=np.int64) for row in signs], axis=1)
    means = sums / np.sqrt(np.diff(starts))[:, None]
    return hilbert_keys(((np.tanh(means / 16) + 1) * ((1 << BITS) - 1) / 2).astype(np.int64), BITS)


def encode_along_curve(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, place on the curve and ids (16-bit where the vocabulary allows) of each document."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        signs = np.random.default_rng(0).choice(np.array([-1, 1], dtype=np.int8), (DIMENSIONS, len(encoder.ends)))
        width = np.dtype("<u2" if len(encoder.ends) <= 1 << 16 else "<u4")
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                some = batch.slice(at, BATCH)
                ids, starts = encoder.encode(some.column("text"))
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                raw = pa.py_buffer(ids.astype(width).tobytes())
                offsets = pa.py_buffer((starts * width.itemsize).astype(np.int32).tobytes())
                yield pa.record_batch({
                    "doc_id": some.column("doc_id"),
                    "place": pa.array(_curve_places(ids, starts, signs)),
                    "n_tokens": pa.array(np.diff(starts)),
                    "ids": pa.Array.from_buffers(pa.binary(), len(some), [None, offsets, raw]),
                })

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, place long, n_tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` ids.

    One row per piece of a document: ``sequence_id`` and ``offset`` say where it lies,
    ``start`` is its first id's position in the document and ``ids`` holds its ids as
    little-endian unsigned 32-bit integers. ``end_id`` ends each document; a null text
    has nothing else. Each task fills whole sequences and cuts what remains into
    sequences whose lengths are powers of two, so none needs padding. Repeated rows are
    packed each on its own; documents without an id are packed with a null doc_id.
    """
    encoded = stored(encode_along_curve(docs, tokenizer_json, end_id), "curve", compression="zstd")
    # Copies share a place; the further columns let them spread over several ranges.
    order = ["place", "doc_id", "n_tokens", F.crc32("ids")]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 33, []  # pieces not yet in a full sequence
        held = 0
        for batch in batches:
            rows = []
            for doc_id, size, raw in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "ids"))):
                ids = np.frombuffer(raw, dtype=f"<u{len(raw) // size}").astype("<u4")
                start = 0
                while start < size:
                    piece = ids[start : start + length - held]
                    waiting.append((doc_id, start, size, piece))
                    start, held = start + len(piece), held + len(piece)
                    if held == length:
                        rows += _placed(number, waiting)
                        number, waiting, held = number + 1, [], 0
            yield _pieces(rows)
        rows = []
        while held:
            size = 1 << (held.bit_length() - 1)
            first, waiting = _cut(waiting, size)
            rows += _placed(number, first)
            number, held = number + 1, held - size
        yield _pieces(rows)

    return encoded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(fill, PIECES)


def _cut(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
    """``pieces`` up to ``size`` ids, and the rest."""
    first, rest = [], []
    for doc_id, start, total, ids in pieces:
        if size:
            first.append((doc_id, start, total, ids[:size]))
        if len(ids) > size:
            rest.append((doc_id, start + size, total, ids[size:]))
        size = max(0, size - len(ids))
    return first, rest


def _placed(number: int, pieces: list[tuple]) -> list[tuple]:
    offset, rows = 0, []
    for doc_id, start, total, ids in pieces:
        rows.append((number, offset, doc_id, start, len(ids), total, ids.tobytes()))
        offset += len(ids)
    return rows


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document of the documents table lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
