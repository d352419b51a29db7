"""A stated set of queries against all rows, tile by tile.

The queries are cut into blocks that fit a task's memory and the rows into pieces. Each
task holds one block and lets its piece stream past, keeping the best of what it has seen.
Rows are therefore shuffled once for each block of queries, and queries once for each piece.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vector components of the queries that one task holds, and of what is multiplied at a time.
BLOCK_VALUES, STEP_VALUES = 1 << 25, 1 << 21


def query_blocks(values: int | None) -> int:
    """Blocks needed for queries of ``values`` components in all."""
    return max(1, -(-(values or 0) // BLOCK_VALUES))


def in_tiles(queries: DataFrame, rows: DataFrame, blocks: int, piece: Column) -> DataFrame:
    """One partition for each block of queries and piece of rows, the queries first.

    ``queries`` has ``block``; ``rows`` has ``blocks``, the array of blocks that it must meet.
    Both keep their other columns, which are null in rows of the other kind, and ``asks`` tells
    them apart. ``piece`` is a hash of a row's columns.
    """
    pieces = -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks)
    asking = queries.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))).withColumn("asks", F.lit(True))
    answering = rows.withColumn("block", F.explode("blocks")).withColumn("asks", F.lit(False))
    both = asking.unionByName(answering.drop("blocks").withColumn("piece", F.pmod(piece, F.lit(pieces)).cast("int")), allowMissingColumns=True)
    tile = (F.col("block") * pieces + F.col("piece")).cast("int")
    placed = both.repartitionById(blocks * pieces, tile).sortWithinPartitions(F.col("asks").desc())
    return placed.drop("piece")


def split_roles(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, Iterator[pa.RecordBatch]]:
    """The queries of a tile as one table, None if it has none, and the batches of rows after them."""
    asking, rest = [], iter(())
    for batch in batches:
        asks = batch.column("asks")
        count = pc.sum(asks).as_py() or 0
        if count:
            asking.append(batch.slice(0, count))
        if count < len(batch):
            first = batch.slice(count)
            rest = (b for part in ([first], batches) for b in part)
            break
    return (pa.Table.from_batches(asking) if asking else None), rest


def vectors_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and values of the vectors in ``column``, for each length of its own.

    Null and empty vectors, and those with a null or non-finite component, are left out. At
    most ``STEP_VALUES`` values are given at a time.
    """
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        positions = np.flatnonzero(sizes == size)
        step = max(1, STEP_VALUES // size)
        for at in range(0, len(positions), step):
            some = positions[at : at + step]
            matrix = values[starts[some][:, None] + np.arange(size)].astype(np.float64)
            fine = np.isfinite(matrix).all(axis=1)
            yield some[fine], matrix[fine]


def without_surplus_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest ids of each different vector: no others can be among the ``k`` best."""
    raw = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * 8)))[:, 0]
    same = np.unique(raw, return_inverse=True)[1]
    order = np.lexsort((ids, same))
    new = np.concatenate([[True], (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0)])
    order = order[new]
    starts = np.flatnonzero(np.concatenate([[True], np.diff(same[order]) != 0]))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
    return order[rank < k]


class Best:
    """A heap of the ``k`` best entries for each of several places: greatest score, then smallest id."""

    def __init__(self, places: int, k: int):
        self.k = k
        self.heaps: list[list[tuple]] = [[] for _ in range(places)]
        #: The score that an entry needs to get in.
        self.least = np.full(places, -np.inf)

    def push(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Entries that are there already, as repeated rows are, count once."""
        for place, score, row in zip(places.tolist(), scores.tolist(), ids.tolist()):
            heap, entry = self.heaps[place], (score, -row)
            if len(heap) == self.k and entry <= heap[0] or entry in heap:
                continue
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.least[place] = heap[0][0]
