"""A filter of fixed size that tells which 64-bit keys may be in a large set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One bit for each value of a key's top bits: 16 MB, in parts that tasks fill one by one.
BITS, PART_BITS = 27, 21


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) >> np.uint64(64 - BITS)


def send_filter(keys: DataFrame) -> Broadcast:
    """The keys of the one column of ``keys``, as a filter sent to all executors.

    Its size does not depend on the number of keys. With very many it lets more through
    that is not in the set, but always all that is.
    """
    name = keys.columns[0]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, part = np.zeros(1 << PART_BITS, dtype=bool), 0
        for batch in batches:
            slots = _slots(batch.column(name).to_numpy())
            bits[slots & np.uint64((1 << PART_BITS) - 1)] = True
            part = int(slots[0]) >> PART_BITS if len(slots) else part
        yield pa.record_batch({"part": [part], "bits": [np.packbits(bits).tobytes()]})

    part = F.shiftrightunsigned(name, 64 - BITS + PART_BITS)
    parts = keys.groupBy(part).applyInArrow(fill, "part long, bits binary").collect()
    whole = np.zeros((1 << BITS - PART_BITS, (1 << PART_BITS) // 8), dtype=np.uint8)
    for row in parts:
        whole[row.part] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(whole.reshape(-1))


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set; false for none that is."""
    slots = _slots(keys)
    return bits[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
