"""Near-duplicate documents: groups linked by the overlap of their word shingles.

1. Each document gets the minima of many universal hash functions over its shingles.
   Documents with equal shingle sets are one from here on.
2. The minima are cut into bands. Documents that agree in a band are compared, by their
   signatures, with the first document there; those at least loosely alike form families.
   Where some are unlike the first, they are compared with one another in blocks.
3. Within a family all full shingle sets are compared, in blocks of bounded size; links
   at the wanted similarity are confirmed there.
4. Links are followed to connected components.

Most bands hold copies of one text, which meet the band's first document only, so the
number of candidates stays in proportion to the documents. Since families are formed at
a much lower similarity than links, linked documents are in one family.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.llm.components import connected_components
from calltrail.llm.stored import stored
from calltrail.llm.words import shingle_sets
from calltrail.storage import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: 32 bands of four minima: two documents at the wanted similarity share a band with
#: probability 0.999995.
BANDS, ROWS = 32, 4
#: Estimated similarity from which documents belong to one family.
FAMILY_SIMILARITY = 0.5
#: Estimated similarity from which a document is a close copy of a band's first one: what is
#: linked with such a copy is at least loosely like the first one too.
CLOSE_SIMILARITY = 0.9
#: Documents in a block; two blocks are compared at a time. Signatures are small.
BLOCK, SIGNATURE_BLOCK = 96, 1024

SKETCH = "doc_id long, n_shingles long, content binary, signature binary, bands array<long>"


def sketch(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per document the size and a hash of its shingle set, a signature and band keys."""
    def minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(factors), 2**32 - 1, np.uint32)
        for at in range(0, len(values), 512):
            hashed = factors * values[at : at + 512]
            hashed += shifts
            np.minimum(least, hashed.min(axis=1), out=least)
        return least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        factors = random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
        shifts = random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
        mix = random.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            for at in range(0, len(batch), 2048):
                some = batch.slice(at, 2048)
                sizes, contents, signatures, bands = [], [], [], []
                for shingles in shingle_sets(some.column("text"), width):
                    least = minima(shingles, factors, shifts)
                    keys = (least.reshape(BANDS, ROWS) + np.uint64(1)) * mix
                    keys = (keys ^ (keys >> np.uint64(31))).sum(axis=1, dtype=np.uint64) * mix[:, 0]
                    sizes.append(len(shingles))
                    contents.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    signatures.append(least.astype(np.uint8).tobytes())
                    bands.append(keys.view(np.int64))
                yield pa.record_batch({
                    "doc_id": some.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "content": pa.array(contents, pa.binary()),
                    "signature": pa.array(signatures, pa.binary()),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.arange(0, BANDS * len(some) + 1, BANDS, dtype=np.int32)),
                        pa.array(np.concatenate(bands) if bands else np.empty(0, np.int64)),
                    ),
                })

    return docs.select("doc_id", "text").mapInArrow(run, SKETCH)


def _similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated similarity of signatures: each minimum is kept as its last byte, which
    one in 256 pairs share by chance."""
    return ((one == other).mean(axis=-1) - 1 / 256) / (1 - 1 / 256)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """``members``, with ``block`` and ``blocks``, once for every pair (low, high) of blocks
    of their group that includes their own. So every two of a group meet."""
    return members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("block", "blocks", "other").groupBy(group, "low", "high")


def _families(distinct: DataFrame) -> DataFrame:
    """(node, component) of documents that are alike at least loosely."""
    banded = distinct.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    met = stored(banded.join(stored(shared.select("band", "first"), "shared-bands"), "band").where("node > first"), "met")
    signatures = distinct.select("node", "signature")
    pairs = met.select("first", "node").distinct().join(signatures, "node").join(signatures.toDF("first", "other"), "first")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _similarity(_signatures(batch.column("signature")), _signatures(batch.column("other")))
            yield pa.record_batch({"first": batch.column("first"), "node": batch.column("node"), "similarity": found})

    judged = stored(pairs.mapInArrow(judge, "first long, node long, similarity double"), "judged")
    alike = judged.where(F.col("similarity") >= FAMILY_SIMILARITY).select(F.col("node").alias("a"), F.col("first").alias("b"))
    return connected_components(alike.union(_alike_beside_first(met, judged, signatures)))


def _alike_beside_first(met: DataFrame, judged: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs that are alike in bands whose first document is unlike some of the others.

    Those others may be alike, to each other or to one that is only loosely like the first.
    All but the first's close copies are therefore compared, by signatures, in blocks.
    """
    rest = met.join(judged.where(F.col("similarity") < CLOSE_SIMILARITY), ["first", "node"])
    unlike = F.count_if(F.col("similarity") < FAMILY_SIMILARITY)
    mixed = rest.groupBy("band").agg(unlike.alias("unlike"), F.count("*").alias("n")).where("unlike > 0 and n > 1")
    mixed = stored(mixed.select("band", F.ceil(F.col("n") / SIGNATURE_BLOCK).alias("blocks")), "mixed-bands")
    members = rest.join(mixed, "band").join(signatures, "node").select(
        "band", "node", "signature", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")
    )

    def compare(group: pa.Table) -> pa.Table:
        nodes, known = group.column("node").to_numpy(), _signatures(group.column("signature"))
        a, b = _spanning(np.array([_similarity(own, known) >= FAMILY_SIMILARITY for own in known]))
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return _in_blocks(members, "band").applyInArrow(compare, "a long, b long")


def _links(docs: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Enough pairs of linked documents to connect all that are linked within a family."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = families.join(stored(sizes, "family-sizes"), "component").select(
        F.col("node").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", shingles)

    kind = "doc_id long, component long, blocks long, block long, shingles binary"
    # Families grow with the corpus, so they are merged with the texts at every size.
    members = docs.select("doc_id", "text").join(stored(placed, "families").hint("merge"), "doc_id")
    members = members.select("doc_id", "component", "blocks", "block", "text").mapInArrow(sets, kind)

    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("doc_id").to_numpy()
        kept = [np.frombuffer(raw, np.uint64) for raw in group.column("shingles").to_pylist()]
        a, b = _spanning_links(kept, percent)
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return _in_blocks(members, "component").applyInArrow(compare, "a long, b long")


def _spanning_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that connect whatever sets are linked, directly or by others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    # Only shingles of several sets add to what two of them have in common.
    number = np.cumsum(count > 1) - 1
    several = count[column] > 1
    owner, column = owner[several], number[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(number[-1]) + 1, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[owner[part], column[part] - start] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    return _spanning(linked)


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that connect whatever the matrix ``linked`` connects."""
    a, b, left = [], [], np.ones(len(linked), dtype=bool)
    for root in range(len(linked)):
        wave = np.array([root]) if left[root] else np.empty(0, int)
        left[root] = False
        while len(wave):
            new = np.flatnonzero(linked[wave].any(axis=0) & left)
            left[new] = False
            a.append(new)
            b.append(np.full(len(new), root))
            wave = new
    return np.concatenate(a), np.concatenate(b)


def find_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and whether it is kept.

    ``docs`` has doc_id and text; other columns are ignored. Two documents are linked if
    100 times the number of shingles they share is at least ``percent`` times the number
    that either has. ``component_id`` is the smallest doc_id that links reach, and that
    document is kept. A document without words is linked with none. A document without
    an id belongs to the group of an equal one that has an id; else its component_id is null
    and it is kept. Repeated rows get the same result each.
    """
    sketches = stored(sketch(docs, width), "sketches", compression="zstd")
    first = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("node")), "contents")
    # One row for each different shingle set; the others follow it at the end.
    distinct = stored(
        sketches.join(first, "content", "left_semi").join(first.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), "signature", "bands"),
        "distinct", compression="zstd",
    )
    components = connected_components(_links(docs, _families(distinct), width, percent))
    of_content = stored(first.join(components, "node", "left").select("content", F.coalesce("component", "node").alias("component_id")), "components")
    found = sketches.select("doc_id", "n_shingles", "content").join(of_content, "content", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, and unchanged columns.

    Documents without an id cannot be looked up and stay; so do rows that repeat a kept one.
    """
    dropped = find_near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`find_near_duplicates` over the documents table."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents"))
