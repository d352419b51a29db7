"""For each row that asks, the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltrail.llm.stored import stored


def with_latest(events: DataFrame, keys: list[str], value: Column, inclusive: bool = False, hours: int = 24) -> DataFrame:
    """``events`` with ``latest``: the last non-null ``value`` before the row's time.

    ``value`` is a struct whose first field is the row's ``time``; among values of equal
    time the greatest counts. If it starts with another field, the greatest earlier value
    counts instead of the last. With ``inclusive``, values of the same instant count too.
    Rows without a time or with a null key have none. A key's rows are handled in spans of
    ``hours``, so that a very frequent key is spread over many tasks; what earlier spans
    leave is joined to each span.
    """
    instant = F.unix_micros(F.col("time").cast("timestamp"))
    events = events.withColumns({"_value": value, "_instant": instant, "_span": F.floor(instant / (hours * 3_600_000_000))})
    spans = events.groupBy(*keys, "_span").agg(F.max("_value").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(spans.select(*keys, "_span", F.max("_last").over(before).alias("_carried")).where("_carried is not null"), "carried")
    within = Window.partitionBy(*keys, "_span").orderBy("_instant").rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    found = events.withColumn("_near", F.max("_value").over(within)).join(carried, [*keys, "_span"], "left")
    there = F.col("_instant").isNotNull()
    for key in keys:
        there &= F.col(key).isNotNull()
    return found.withColumn("latest", F.when(there, F.coalesce("_near", "_carried"))).drop("_value", "_instant", "_span", "_near", "_carried")
