"""The nearest vectors of many queries, by products of 8-bit codes.

Each vector is rounded to 8-bit codes with a scale of its own, and the length of the rounding
error is kept. The product of two codes then gives their distance up to a known bound. Only
pairs that may be among a query's nearest by that bound are measured on the original
vectors, so the result is exact. What tasks find is merged by heaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltrail.llm.tiles import STEP_VALUES, Best, in_tiles, query_blocks, split_roles, vectors_of, without_surplus_copies
from calltrail.storage import read_table

NEIGHBOURS = 10
#: Products of 8-bit codes over this many components are whole numbers that 32-bit floats hold.
EXACT_COMPONENTS = 1024


class Codes:
    """Vectors with their 8-bit codes: ``vectors`` is about ``scale * codes``, ``error`` off in length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(vectors - self.scale[:, None] * self.codes, axis=1)
        self.length = np.linalg.norm(vectors, axis=1)

    def part(self, start: int, stop: int) -> Codes:
        some = object.__new__(Codes)
        some.__dict__ = {name: values[start:stop] for name, values in self.__dict__.items()}
        return some


def squared_distances(one: Codes, other: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances by codes, and how far off each may be."""
    products = np.zeros((len(one.ids), len(other.ids)))
    for at in range(0, one.codes.shape[1], EXACT_COMPONENTS):
        part = slice(at, at + EXACT_COMPONENTS)
        products += one.codes[:, part].astype(np.float32) @ other.codes[:, part].astype(np.float32).T
    products *= -2 * one.scale[:, None]
    products *= other.scale
    squares = one.length[:, None] ** 2 + other.length**2
    products += squares
    squares *= 1e-9  # rounding of the sums themselves
    squares += 2 * one.error[:, None] * (other.length + other.error)
    squares += 2 * one.length[:, None] * other.error
    return products, squares


def _meet(queries: Codes, rows: Codes, best: Best, first: int) -> None:
    """Add to ``best`` what is near enough in ``rows``; the queries' heaps start at ``first``."""
    distances, slack = squared_distances(queries, rows)
    for column in np.flatnonzero(np.isin(rows.ids, queries.ids)).tolist():
        distances[queries.ids == rows.ids[column], column] = np.inf  # a query is not its own neighbour
    limit = best.least[first : first + len(queries.ids)] ** 2
    open_ = np.flatnonzero(np.isinf(limit))
    if len(open_) and len(rows.ids) > best.k:
        limit[open_] = np.partition(distances[open_] + slack[open_], best.k - 1, axis=1)[:, best.k - 1]
    distances -= slack
    query, row = np.nonzero((distances <= limit[:, None] * (1 + 1e-9)) & (distances < np.inf))
    step = max(1, STEP_VALUES // rows.vectors.shape[1])
    for at in range(0, len(query), step):
        q, r = query[at : at + step], row[at : at + step]
        exact = np.sqrt(((queries.vectors[q] - rows.vectors[r]) ** 2).sum(axis=1))
        best.push(first + q, -exact, rows.ids[r])


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of each row for which ``queries`` holds, by Euclidean distance.

    ``vectors`` has vec_id (long) and embedding (an array of floats or doubles); other columns are
    ignored. One row per query and neighbour: query_id, rank (from 1), vec_id and score, the
    distance; ties go to the smaller vec_id, and a query with fewer candidates has them all.
    Rows without an id, and null, empty and zero vectors and those with a null or non-finite
    component, take no part. Vectors are compared with those of their own length. Repeated rows
    count once; an id with several vectors asks with each.
    """
    usable = vectors.where("vec_id is not null and embedding is not null").select("vec_id", "embedding", queries.alias("queries"))
    blocks = query_blocks(usable.where("queries").agg(F.sum(F.size("embedding").cast("long"))).first()[0])
    place = F.xxhash64("vec_id")
    asking = usable.where("queries").select("vec_id", "embedding", F.pmod(place, F.lit(blocks)).cast("int").alias("block"))
    rows = usable.select("vec_id", "embedding", F.sequence(F.lit(0), F.lit(blocks - 1)).alias("blocks"))

    def coded(batch: pa.RecordBatch | pa.Table) -> Iterator[Codes]:
        ids = batch.column("vec_id").to_numpy()
        column = batch.column("embedding")
        for at, values in vectors_of(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column):
            there = values.any(axis=1)
            if there.any():
                yield Codes(ids[at[there]], values[there])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, answers = split_roles(batches)
        held = [(some, Best(len(some.ids), k)) for some in coded(asked)] if asked else []
        for batch in answers if held else ():
            for rows in coded(batch):
                near = without_surplus_copies(rows.ids, rows.vectors, k + 1)
                rows = Codes(rows.ids[near], rows.vectors[near])
                for some, best in held:
                    step = max(1, STEP_VALUES // len(rows.ids))
                    for at in range(0, len(some.ids) if some.vectors.shape[1] == rows.vectors.shape[1] else 0, step):
                        _meet(some.part(at, at + step), rows, best, at)
        for some, best in held:
            found = [(query, -row, -score) for query, heap in zip(some.ids.tolist(), best.heaps) for score, row in heap]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else ([], [], []), (pa.int64(), pa.int64(), pa.float64()))],
                                  ["query_id", "vec_id", "score"])

    tiles = in_tiles(asking, rows, blocks, place)
    found = tiles.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of the embeddings table, among all rows."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
