"""Nearest neighbours and hard negatives against plain comparisons of all pairs."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from calltrail.llm import hard_negatives, nearest_neighbours, tiles
from calltrail.llm.nearest_neighbours import Codes, squared_distances

# Further columns whose names the operators use themselves.
SCHEMA = "vec_id long, embedding array<double>, label int, rank string, block string, asks string, score string"


def made_vectors() -> list[tuple]:
    """Random vectors in groups, with copies, near copies, ties and unusable rows."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(scale=0.4, size=8)).tolist(), i % 4) for i in range(900)]
    rows += [(i, rows[40][1], i % 3) for i in range(900, 1500)]  # one vector 600 times
    rows += [(i, [float(v) for v in np.eye(8)[i % 8]], i % 2) for i in range(1500, 1600)]  # many equal distances
    rows += [(1600 + i, [1.0, 2.0, float(i % 5)], i % 2) for i in range(40)]  # shorter vectors
    rows += [(1700, None, 1), (1800, [], 1), (1900, [0.0] * 8, 1), (2000, [math.nan] + [1.0] * 7, 1), (2100, [math.inf] * 8, 1), (2200, [None] + [1.0] * 7, 1)]
    rows += [(2300, [3e4] * 8, 2), (2400, [1e-3] * 8, None), (2500, [-2.0] * 8, 1), (None, [1.0] * 8, 1)]
    return rows + rows[100:120] + rows[950:960]  # repeated rows


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*row, "r", "b", "a", "s") for row in made_vectors()], SCHEMA).repartition(5)


def usable(zero: bool) -> dict[int, tuple[np.ndarray, int]]:
    return {
        i: (np.array(v, float), label) for i, v, label in made_vectors()
        if i is not None and v and None not in v and np.isfinite(v).all() and (zero or any(v))
    }


@pytest.mark.parametrize("block_values", [1 << 25, 40])
def test_nearest_neighbours_match_all_pairs(vectors, block_values, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_VALUES", block_values)
    rows, expected = usable(zero=False), []
    for query in (i for i in rows if i % 100 == 0):
        near = sorted((float(np.sqrt(((v - rows[query][0]) ** 2).sum())), i) for i, (v, _) in rows.items() if i != query and len(v) == len(rows[query][0]))
        expected += [(query, rank, i, distance) for rank, (distance, i) in enumerate(near[:10], 1)]
    found = nearest_neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_code_distances_stay_within_their_bounds():
    draw = np.random.default_rng(5)
    for size, scale in ((3, 1), (64, 1e-6), (2500, 1e4)):
        one, other = (Codes(np.arange(50), draw.normal(scale=scale, size=(50, size))) for _ in range(2))
        exact = ((one.vectors[:, None] - other.vectors[None]) ** 2).sum(axis=2)
        distances, slack = squared_distances(one, other)
        assert (np.abs(distances - exact) <= slack).all()
        assert slack.max() < np.median(exact) / 5  # narrow enough to leave most pairs out


@pytest.mark.parametrize("block_values", [1 << 25, 40])
def test_hard_negatives_match_all_pairs(vectors, block_values, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_VALUES", block_values)
    rows, expected = {i: row for i, row in usable(zero=True).items() if row[1] is not None}, []
    steps = {i: [math.floor(256 * x) for x in v] for i, (v, _) in rows.items()}
    for anchor in (i for i in rows if i % 100 == 0):
        ranked = defaultdict(list)
        for i in rows:
            if i != anchor and len(steps[i]) == len(steps[anchor]):
                ranked[rows[i][1] == rows[anchor][1]].append((-sum(a * b for a, b in zip(steps[i], steps[anchor])), i))
        for high, positive in sorted(ranked[True])[:5]:
            fits = [(s, i) for s, i in sorted(ranked[False]) if 80 * -high <= 100 * -s <= 100 * -high]
            expected += [(anchor, positive, rank, i, -high, -s) for rank, (s, i) in enumerate(fits[:5], 1)]
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert len(expected) > 50 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_zone_maps_leave_out_blocks_of_other_groups(spark):
    # Two groups far apart: an anchor of one has no window that the other's scores reach.
    rows = [(i, [1.0 + i / 1e4, 0.0] if i % 2 else [0.0, 1.0 + i / 1e4], i // 2 % 2) for i in range(2000)]
    placed = hard_negatives.along_curve(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 100)
    blocks = hard_negatives.write_blocks(placed, block_rows=50)
    anchor = hard_negatives.Anchors(hard_negatives.first_windows(blocks, 5).toArrow(), 2, 5)
    wanted = [len(anchor.wanted(np.array(b.low), np.array(b.high))) for b in blocks.collect()]
    assert 0 < sum(wanted) <= len(wanted) / 2


def test_empty_vector_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours.nearest_neighbours(nothing, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(nothing, F.lit(True)).count() == 0
