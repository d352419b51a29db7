"""Applying an insert/update/delete change feed to a keyed snapshot, with windows.

Changes are replayed per key in order. A key's timeline is cut into *lives*: a life
starts with the snapshot row or with an insert on a missing key, and a delete ends
it. Within a life a field's value is the last non-null value supplied so far, so
the whole replay is a few window functions partitioned by the key: no per-key
Python, and the work per key is bounded by that key's changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_OP = "B"

# Replay order within a key: snapshot first, then changes by time and change order.
ORDER_COLUMNS = ["_seq", "ts", "_ord"]


def _order() -> list[Column]:
    return [F.col(c) for c in ORDER_COLUMNS]


def timeline(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    fields: Sequence[str],
    snapshot_time: str,
    change_time: str,
    change_order: str,
) -> DataFrame:
    """Snapshot rows and changes of each key, in order, with the state after each row.

    Repeated changes (equal ``change_order``) are applied once. Output columns:
    ``key``, ``op``, ``ts``, ``_seq`` (0 for snapshot rows), ``_ord`` (the change
    order), ``applied`` (the change took effect), ``exists_after``, ``life``,
    ``last_applied_ts``, ``life_opener`` (op that started the life) and, for each
    field, its value after the row.
    """
    base = snapshot.select(
        F.col(key),
        F.lit(SNAPSHOT_OP).alias("op"),
        F.col(snapshot_time).alias("ts"),
        F.lit(0).alias("_seq"),
        F.lit(None).cast("bigint").alias("_ord"),
        *[F.col(f) for f in fields],
    )
    feed = changes.dropDuplicates([change_order]).select(
        F.col(key),
        F.col("op"),
        F.col(change_time).alias("ts"),
        F.lit(1).alias("_seq"),
        F.col(change_order).alias("_ord"),
        *[F.col(f) for f in fields],
    )
    rows = base.unionByName(feed)
    order = _order()
    upto = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    op = F.col("op")
    # Existence after a row follows the last snapshot, insert or delete before it.
    presence = F.when(op.isin(SNAPSHOT_OP, "I"), F.lit(True)).when(op == "D", F.lit(False))
    rows = rows.withColumn(
        "exists_after", F.coalesce(F.last(presence, ignorenulls=True).over(upto), F.lit(False))
    )
    before = F.coalesce(
        F.lag("exists_after").over(Window.partitionBy(key).orderBy(*order)), F.lit(False)
    )
    rows = rows.withColumn("_exists_before", before)
    starts = (op == SNAPSHOT_OP) | ((op == "I") & ~F.col("_exists_before"))
    applied = (op == SNAPSHOT_OP) | (op.isin("U", "I") & (F.col("_exists_before") | starts))
    rows = rows.withColumn("_starts", starts).withColumn("applied", applied)
    rows = rows.withColumn("life", F.sum(F.col("_starts").cast("int")).over(upto))
    in_life = Window.partitionBy(key, "life").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    for f in fields:
        supplied = F.when(F.col("applied"), F.col(f))
        rows = rows.withColumn(f, F.last(supplied, ignorenulls=True).over(in_life))
    applied_ts = F.when(F.col("applied"), F.col("ts"))
    rows = rows.withColumn("last_applied_ts", F.last(applied_ts, ignorenulls=True).over(in_life))
    rows = rows.withColumn("life_opener", F.first("op").over(in_life))
    return rows.drop("_exists_before", "_starts")


def final_state(rows: DataFrame, key: str) -> DataFrame:
    """The last row of each key of a :func:`timeline`, for keys that exist at the end."""
    last = Window.partitionBy(key).orderBy(*[c.desc() for c in _order()])
    return (
        rows.withColumn("_rn", F.row_number().over(last))
        .filter((F.col("_rn") == 1) & F.col("exists_after"))
        .drop("_rn")
    )


def changed(a: Column, b: Column) -> Column:
    """True when two values differ, nulls compared as values."""
    return ~a.eqNullSafe(b)


def versions(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Validity intervals of the tracked ``fields`` from a :func:`timeline`.

    Changes at one instant are applied together: the state after an instant is the
    state after its last change. A version opens when a key comes to exist or a
    field changes, and closes when it is deleted or a field changes.
    """
    last_at_instant = Window.partitionBy(key, "_seq", "ts").orderBy(*[c.desc() for c in _order()])
    instants = (
        rows.withColumn("_rn", F.row_number().over(last_at_instant))
        .filter(F.col("_rn") == 1)
        .select(key, "_seq", "ts", F.col("exists_after").alias("open"), *fields)
    )
    by_time = Window.partitionBy(key).orderBy("_seq", "ts")
    prev_open = F.coalesce(F.lag("open").over(by_time), F.lit(False))
    differs = F.lit(False)
    for f in fields:
        differs = differs | changed(F.col(f), F.lag(f).over(by_time))
    instants = instants.withColumn("_prev_open", prev_open).withColumn("_differs", differs)
    opens = F.col("open") & (~F.col("_prev_open") | F.col("_differs"))
    closes = F.col("_prev_open") & (~F.col("open") | F.col("_differs"))
    instants = instants.withColumn("_opens", opens).withColumn("_closes", closes)
    after = by_time.rowsBetween(1, Window.unboundedFollowing)
    instants = instants.withColumn(
        "valid_to", F.first(F.when(F.col("_closes"), F.col("ts")), ignorenulls=True).over(after)
    )
    return instants.filter(F.col("_opens")).select(
        key,
        F.col("ts").alias("valid_from"),
        "valid_to",
        *fields,
        F.col("valid_to").isNull().alias("is_current"),
    )
