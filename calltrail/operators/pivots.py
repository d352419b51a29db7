"""Spreading a statistic over the values of a dimension, side by side in one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail.functions.stats import measure_stats


def pivot_stats(df: DataFrame, keys: Sequence[Column], dimension: Column, measure: str, name: str, groups: str) -> DataFrame:
    """One row per distinct ``keys``, with a group of statistics for each dimension value.

    ``groups`` is an array of structs in ascending order, null first: the value as
    ``name``, then ``duration_avg``, ``duration_min``, ``duration_max`` and ``duration_sum`` of the non-null
    ``measure``. The row's columns do not depend on the data, so any number of values fits.
    Rows are reduced to one per key and value before values are gathered.
    """
    m = F.col("_m")
    keyed = df.select(*keys, dimension.alias(name), F.col(measure).alias("_m"))
    names = [c for c in keyed.columns if c not in (name, "_m")]
    stats = keyed.groupBy(*names, name).agg(
        (F.sum(m).cast("double") / F.nullif(F.count(m), F.lit(0))).alias("duration_avg"),
        F.min(m).alias("duration_min"),
        F.max(m).alias("duration_max"),
        F.sum(m).alias("duration_sum"),
    )
    group = F.struct(name, "duration_avg", "duration_min", "duration_max", "duration_sum")
    return stats.groupBy(*names).agg(F.sort_array(F.collect_list(group)).alias(groups))


def pivot_columns(df: DataFrame, key: str, dimension: str, values: Sequence[str], measure: str) -> DataFrame:
    """One row per ``key``, with ``<value>_avg``, ``_min``, ``_max`` and ``_sum`` for each of ``values``.

    For callers who know which values they want as columns. Rows of other values are not read
    further; a key without any of them has no row. One aggregation, whatever the number of values.
    """
    columns = [c for value in values for c in measure_stats(measure, value, F.col(dimension) == F.lit(value))]
    return df.where(F.col(dimension).isin(*values)).groupBy(key).agg(*columns)
