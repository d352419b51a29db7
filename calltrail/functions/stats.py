"""Aggregate expressions shared by the subscriber summaries.

All are built-in Spark aggregates, so they run inside whole-stage code generation
and combine partially on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(col: Column | str) -> Column:
    """Sum divided by the count of non-null values, as a double; null when none.

    A decimal average in Spark is rounded to the input scale plus four digits, so the
    mean is taken from the exact sum instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))


def measure_stats(col: str, prefix: str, where: Column | None = None) -> list[Column]:
    """``<prefix>_avg``, ``_min``, ``_max`` and ``_sum`` of the non-null values of ``col``.

    With ``where``, only rows for which it holds are counted (conditional aggregation,
    used for fixed pivots). A 64-bit sum overflow fails the job under ANSI mode.
    """
    c = F.col(col)
    if where is not None:
        c = F.when(where, c)
    return [
        exact_mean(c).alias(f"{prefix}_avg"),
        F.min(c).alias(f"{prefix}_min"),
        F.max(c).alias(f"{prefix}_max"),
        F.sum(c).alias(f"{prefix}_sum"),
    ]


def stat_names(prefix: str) -> list[str]:
    return [f"{prefix}_{s}" for s in ("avg", "min", "max", "sum")]

