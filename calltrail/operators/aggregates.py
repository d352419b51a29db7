"""Grouped summaries: measure statistics, exact distinct counts and frequency tables.

Every function here is one ``groupBy().agg()``: Spark combines partial aggregates on
the map side, so a subscriber holding a third of all rows still reaches the shuffle as
one partial row per map task. Exact distinct counts are rewritten by Spark into a
first aggregation keyed by (key, value), which spreads a hot key over its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail.functions.stats import measure_stats
from calltrail.schema import DIMENSIONS, MEASURES


# Rows that one task of a summary reads: with exact distinct counts beside other statistics,
# each takes up to 2 KB.
ROWS_PER_TASK = 100_000


def in_small_tasks(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` spread so that no task holds many more than ``rows_per_task`` rows.

    An exact distinct count first keeps every (key, value) pair of a task in memory, and a
    well compressed file can hold millions of rows in one task. The rows are counted once,
    which for Parquet tables reads only the footers; few rows stay where they are.
    """
    tasks = -(-df.count() // rows_per_task)
    if tasks <= 1:
        return df
    # Dealt by all columns: no key's rows are together, and no sort is needed first.
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *df.columns)


def summary_columns(
    measures: Sequence[tuple[str, str]] = MEASURES,
    distinct: Sequence[tuple[str, str]] = DIMENSIONS,
) -> list[Column]:
    """Aggregates of :func:`summarize`, for callers that group by other keys."""
    aggs: list[Column] = []
    for col, prefix in measures:
        aggs += measure_stats(col, prefix)
    for col, name in distinct:
        aggs.append(F.count_distinct(F.col(col)).alias(name))
    return aggs


def summarize(
    df: DataFrame,
    key: str | Sequence[str] = "imsi",
    measures: Sequence[tuple[str, str]] = MEASURES,
    distinct: Sequence[tuple[str, str]] = DIMENSIONS,
) -> DataFrame:
    """One row per ``key`` with avg/min/max/sum of each measure and exact distinct counts.

    ``measures`` pairs a column with its output prefix; ``distinct`` pairs a column with
    its output name. Nulls are skipped by every statistic; a distinct count with only
    nulls is 0. A null key forms its own group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*summary_columns(measures, distinct))


def profile_of(df: DataFrame, key: str, aggs: Sequence[Column], distinct: Sequence[tuple[str, str]]) -> DataFrame:
    """``aggs`` and exact ``distinct`` counts of every non-null ``key``, aggregated apart.

    In one aggregation, Spark keeps room for every one of ``aggs`` with each distinct
    (key, value) pair. Apart, a pair takes little more than its own text, and only the
    counted columns are spread over small tasks. ``df`` is read twice.
    """
    rows = df.filter(F.col(key).isNotNull())
    pairs = in_small_tasks(rows.select(key, *[c for c, _ in distinct]), 2 * ROWS_PER_TASK)
    counts = pairs.groupBy(key).agg(*[F.count_distinct(c).alias(name) for c, name in distinct])
    return rows.groupBy(key).agg(*aggs).join(counts, key)


def value_counts(
    df: DataFrame,
    key: str | Sequence[str],
    dimension: str | Column,
    name: str = "events",
    alias: str | None = None,
) -> DataFrame:
    """Rows per (key, dimension value); a null key or value is a group of its own."""
    keys = [key] if isinstance(key, str) else list(key)
    dim = F.col(dimension) if isinstance(dimension, str) else dimension
    if alias:
        dim = dim.alias(alias)
    return df.groupBy(*keys, dim).agg(F.count(F.lit(1)).alias(name))


def distinct_count(
    df: DataFrame, key: str, column: str | Column, name: str
) -> DataFrame:
    """Exact number of distinct non-null values of ``column`` per ``key`` (0 if none)."""
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(key).agg(F.count_distinct(c).alias(name))
