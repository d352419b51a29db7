"""Time keys derived from the event start timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "callEventStartTimeStamp"

GRAINS = ("timestamp", "day")


def period_of(grain: str = "timestamp", source: str = START) -> Column:
    """The time dimension of a record.

    ``"timestamp"`` keeps the start instant untruncated, so two events one second apart
    are two periods; ``"day"`` reduces it to its calendar date.
    """
    if grain == "timestamp":
        return F.col(source)
    if grain == "day":
        return F.to_date(F.col(source))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def with_period(
    df: DataFrame, grain: str = "timestamp", source: str = START, name: str = "period"
) -> DataFrame:
    """All columns of ``df`` plus ``name``, the record's period at ``grain``."""
    return df.withColumn(name, period_of(grain, source))


def in_range(col: str, start: str, end: str) -> Column:
    """``start <= col < end`` for timestamp text bounds, comparing without time zones."""
    return (F.col(col) >= F.lit(start).cast("timestamp_ntz")) & (
        F.col(col) < F.lit(end).cast("timestamp_ntz")
    )
