"""Hard negatives: rows of another label that score almost as high as a true match.

Rows are laid out along a Hilbert curve and written as Parquet in blocks, one file row each,
beside the least and greatest value of every component (the block's zone map). From the zone
maps alone, interval arithmetic bounds the scores that a block can give an anchor. A block is
read only for the anchors that have a window of scores within these bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.llm.packing import hilbert_keys
from calltrail.llm.stored import stored
from calltrail.llm.tiles import STEP_VALUES, Best, in_tiles, query_blocks, split_roles, vectors_of, without_surplus_copies
from calltrail.storage import read_table

POSITIVES = NEGATIVES = 5
#: A negative scores at least this part of its positive's score.
WINDOW_PERCENT = 80
#: Components are multiplied by this and rounded down.
STEPS = 256
BLOCK_ROWS = 512
DIMENSIONS, BITS = 4, 12
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1

PLACED = "size int, place long, vec_id long, label long, anchor boolean, steps array<long>"
BLOCKS = "id long, size int, low array<long>, high array<long>, rows array<struct<vec_id:long,label:long,anchor:boolean>>, steps binary"
ANCHORS = "vec_id long, label long, steps array<long>, places array<long>, lows array<long>, highs array<long>"


def exact_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors. No partial sum exceeds the product of the
    longest lengths, which decides how wide the numbers must be."""
    longest = np.prod([np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for m in (one, other)])
    kind = np.float32 if longest < 2**23 else np.float64 if longest < 2**52 else np.int64
    return one.astype(kind) @ other.astype(kind).T


def along_curve(vectors: DataFrame, anchors: Column) -> DataFrame:
    """Usable rows in whole steps, each with its place on a Hilbert curve through a projection."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values in vectors_of(batch.column("embedding")):
                signs = np.random.default_rng(0).choice([-1.0, 1.0], (values.shape[1], DIMENSIONS))
                lengths = np.linalg.norm(values, axis=1, keepdims=True)
                shares = np.tanh(values @ signs / np.where(lengths > 0, lengths, 1))
                places = hilbert_keys(((shares + 1) * ((1 << BITS) - 1) / 2).astype(np.int64), BITS)
                steps = np.floor(STEPS * values).astype(np.int64)
                some = batch.take(pa.array(at))
                yield pa.record_batch({
                    "size": pa.array(np.full(len(at), values.shape[1]), pa.int32()), "place": places, "vec_id": some.column("vec_id"),
                    "label": some.column("label"), "anchor": some.column("anchor"), "steps": _lists(steps),
                })

    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    return usable.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", anchors.alias("anchor")).mapInArrow(place, PLACED)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _packed(steps: np.ndarray) -> bytes:
    """The numbers in as few bytes each as the greatest needs; :func:`_unpacked` tells by the length."""
    width = next(kind for kind in ("<i2", "<i4", "<i8") if kind == "<i8" or np.abs(steps).max() < np.iinfo(kind).max)
    return steps.astype(width).tobytes()


def _unpacked(raw: bytes, rows: int, size: int) -> np.ndarray:
    return np.frombuffer(raw, f"<i{len(raw) // (rows * size)}").reshape(rows, size).astype(np.int64)


def write_blocks(placed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of neighbouring rows with their zone maps, written and read back."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(sizes)) + 1, [len(batch)]]).tolist()
            for start, stop in zip(edges, edges[1:]):
                for at in range(start, stop, block_rows):
                    some = batch.slice(at, min(block_rows, stop - at))
                    steps = _matrix(some.column("steps"), int(sizes[at]))
                    yield pa.record_batch({
                        "id": [number], "size": pa.array([steps.shape[1]], pa.int32()),
                        "low": [steps.min(axis=0)], "high": [steps.max(axis=0)],
                        "rows": pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.select(["vec_id", "label", "anchor"]).to_struct_array()),
                        "steps": [_packed(steps)],
                    })
                    number += 1

    # Copies share a place; their ids let them spread over several ranges.
    order = ["size", "place", "vec_id"]
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, BLOCKS), "blocks", compression="zstd")


def _block_rows(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and steps of a block's rows."""
    rows = block["rows"]
    return np.array([r["vec_id"] for r in rows]), np.array([r["label"] for r in rows]), _unpacked(block["steps"], len(rows), block["size"])


def first_windows(blocks: DataFrame, k: int) -> DataFrame:
    """Each anchor with one window, for its positives: from the ``k``-th best score in its own
    block, if that has so many rows of its label, upwards."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, labels, steps = _block_rows(block)
                at = np.flatnonzero([row["anchor"] for row in block["rows"]])
                scores = exact_products(steps[at], steps).astype(np.int64)
                lows = []
                for anchor, own in zip(at, scores):
                    like = (labels == labels[anchor]) & (ids != ids[anchor])
                    ranked = sorted(set(zip(own[like].tolist(), ids[like].tolist())), reverse=True)
                    lows.append([ranked[k - 1][0] if len(ranked) >= k else LOWEST])
                yield pa.record_batch([
                    pa.array(ids[at], pa.int64()), pa.array(labels[at], pa.int64()), _lists(steps[at]), pa.array([[0]] * len(at), pa.list_(pa.int64())),
                    pa.array(lows, pa.list_(pa.int64())), pa.array([[HIGHEST]] * len(at), pa.list_(pa.int64())),
                ], [field.split()[0] for field in ANCHORS.split(", ")])

    return blocks.where(F.exists("rows", lambda row: row.anchor)).mapInArrow(look, ANCHORS)


class Anchors:
    """Anchors of one vector length, with the windows of each and what was found for them."""

    def __init__(self, rows: pa.Table, size: int, k: int):
        self.ids, self.labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        self.steps = _matrix(rows.column("steps"), size)
        windows = [rows.column(name).to_pylist() for name in ("places", "lows", "highs")]
        self.count = np.array([len(places) for places in windows[0]])
        self.first = np.cumsum(self.count) - self.count
        self.places, self.lows, self.highs = (np.array([value for own in some for value in own], np.int64) for some in windows)
        self.owner = np.repeat(np.arange(len(self.ids)), self.count)
        self.best = Best(len(self.owner), k)

    def wanted(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Positions of the anchors with a window that rows between ``low`` and ``high`` may get into."""
        up, down = np.maximum(self.steps, 0).astype(np.float64), np.minimum(self.steps, 0).astype(np.float64)
        most, least = up @ high + down @ low, up @ low + down @ high
        slack = 1e-9 * (np.abs(most) + np.abs(least))
        floor = np.maximum(self.lows, self.best.least)
        meets = ((most + slack)[self.owner] >= floor) & ((least - slack)[self.owner] <= self.highs)
        return np.unique(self.owner[meets])

    def meet(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, steps: np.ndarray, same_label: bool) -> None:
        """Look for rows in the windows of the anchors ``at``."""
        scores = exact_products(self.steps[at], steps)
        floor = np.maximum(self.lows, self.best.least)
        for window in range(self.count[at].max(initial=0)):
            own = np.flatnonzero(self.count[at] > window)
            place = self.first[at[own]] + window
            anchor, row = np.nonzero((scores[own] >= floor[place, None]) & (scores[own] <= self.highs[place, None]))
            who = at[own[anchor]]
            fits = (self.ids[who] != ids[row]) & ((self.labels[who] == labels[row]) == same_label)
            self.best.push(place[anchor[fits]], scores[own[anchor[fits]], row[fits]].astype(np.int64), ids[row[fits]])


def _held(asked: pa.Table | None, k: int) -> dict[int, Anchors]:
    if asked is None:
        return {}
    sizes = pc.list_value_length(asked.column("steps"))
    return {size: Anchors(asked.filter(pc.equal(sizes, size)), size, k) for size in pc.unique(sizes).to_pylist()}


def best_in_windows(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Up to ``k`` best rows, by score and then id, in each window of each anchor.

    Columns: anchor_id, place (the window's) and found, structs of score and vec_id, best first.
    """
    count = query_blocks(anchors.agg(F.sum(F.size("steps").cast("long"))).first()[0])
    asking = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    everywhere = F.sequence(F.lit(0), F.lit(count - 1))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, zones = split_roles(batches)
        held = _held(asked, k)
        for batch in zones if held else ():
            chosen = [(zone["id"], zone["block"]) for zone in batch.select(["id", "size", "low", "high", "block"]).to_pylist()
                      if zone["size"] in held and len(held[zone["size"]].wanted(np.array(zone["low"]), np.array(zone["high"])))]
            yield pa.record_batch({"id": pa.array([c[0] for c in chosen], pa.int64()), "block": pa.array([c[1] for c in chosen], pa.int32())})

    # Only the zone maps are read here, and then only the blocks that some anchor needs.
    zones = blocks.select("id", "size", "low", "high", everywhere.alias("blocks"))
    chosen = in_tiles(asking, zones, count, F.xxhash64("id")).mapInArrow(choose, "id long, block int")
    chosen = stored(chosen.groupBy("id").agg(F.collect_list("block").alias("blocks")), "chosen-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, answers = split_roles(batches)
        held = _held(asked, k)
        for batch in answers if held else ():
            for at in range(len(batch)):
                block = batch.slice(at, 1).select(["size", "low", "high", "rows", "steps_"]).to_pylist()[0]
                some = held[block["size"]]
                wanted = some.wanted(np.array(block["low"]), np.array(block["high"]))
                ids, labels, steps = _block_rows(block | {"steps": block["steps_"]})
                near = without_surplus_copies(ids, np.column_stack([steps, labels]), k + 1)
                ids, labels, steps = ids[near], labels[near], steps[near]
                step = max(1, STEP_VALUES // len(ids))
                for start in range(0, len(wanted), step):
                    some.meet(wanted[start : start + step], ids, labels, steps, same_label)
        found = [(some.ids[owner], place, score, -row)
                 for some in held.values() for owner, place, heap in zip(some.owner.tolist(), some.places.tolist(), some.best.heaps) for score, row in heap]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], ["anchor_id", "place", "score", "vec_id"])

    needed = blocks.withColumnRenamed("steps", "steps_").join(chosen, "id")
    found = in_tiles(asking, needed, count, F.xxhash64("id")).mapInArrow(search, "anchor_id long, place long, score long, vec_id long")
    order = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("score"), "vec_id")))
    best = found.groupBy("anchor_id", "place").agg(F.slice(order, 1, k).alias("found"))
    return best.withColumn("found", F.transform("found", lambda row: F.struct((-row.score).alias("score"), row.vec_id.alias("vec_id"))))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = WINDOW_PERCENT) -> DataFrame:
    """Rows of another label that score from ``percent`` % of a positive's score up to all of it.

    ``vectors`` has vec_id (long), label (a whole number) and embedding; other columns are
    ignored. Components are rounded down to 1/256, and a row's score is its inner product with
    the anchor in these steps, which must fit 64 bits. ``anchors`` says which rows are anchors;
    an anchor's positives are the ``positives`` best other rows of its label. One row per anchor,
    positive and negative: anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; the smaller vec_id goes first among equal scores. Rows with a null id,
    label or vector, and empty vectors and those with a null or non-finite component, take no
    part. Vectors are compared with those of their own length. Repeated rows count once.
    """
    blocks = write_blocks(along_curve(vectors, anchors))
    asking = stored(first_windows(blocks, positives).distinct(), "anchors")
    matched = stored(best_in_windows(asking, blocks, True, positives), "positives")

    found = matched.select(F.col("anchor_id").alias("vec_id"), "found").where(F.size("found") > 0)
    windows = found.select(
        "vec_id", F.transform("found", lambda row: row.vec_id).alias("places"),
        F.transform("found", lambda row: F.ceil(row.score * F.lit(percent).cast("decimal(3,0)") / 100).cast("long")).alias("lows"),
        F.transform("found", lambda row: row.score).alias("highs"),
    )
    near = best_in_windows(asking.select("vec_id", "label", "steps").join(windows, "vec_id"), blocks, False, negatives)
    pairs = found.select(F.col("vec_id").alias("anchor_id"), F.inline("found").alias("positive_score", "place"))
    return near.join(pairs, ["anchor_id", "place"]).select("anchor_id", F.col("place").alias("positive_id"), "positive_score", F.posexplode("found").alias("at", "row")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"), "positive_score", F.col("row.score").alias("negative_score"))


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of the embeddings table. Every seventh row carries
    the label after its own, so that some labels disagree with their vectors."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)
