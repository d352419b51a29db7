"""Filtering captures by URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltrail.llm.asof import with_latest


def host_of(url: Column) -> Column:
    """The lower-case host of ``url``, without user, port and a last dot; null if none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries as intervals: each holds from its date until the domain's next entry.

    ``entries`` has domain, action ('block', 'allow' or 'remove') and changed_at. Of
    several entries of a domain at one instant the greatest action counts. Incomplete
    entries are ignored. ``until`` is null for the last one.
    """
    entries = entries.where("domain is not null and action is not null and changed_at is not null")
    entries = entries.groupBy(F.lower("domain").alias("domain"), "changed_at").agg(F.max("action").alias("action"))
    following = F.lead("changed_at").over(Window.partitionBy("domain").orderBy("changed_at"))
    return entries.select("domain", F.col("changed_at").alias("from"), following.alias("until"), "action").where("action != 'remove'")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with the entry that decided on each, and whether it is blocked.

    ``captures`` has url and fetched_at; all its columns are kept, and ``matched_domain``,
    ``listed_since`` and ``blocked`` are added or replaced. An entry holds for its domain
    and all hosts below it; the longest domain with an entry at the fetch time decides.
    Captures without a host or time match nothing and are not blocked. Repeated rows are
    judged alike.
    """
    # The captures' own columns stay in one struct, where no name can clash.
    fetched = captures.select(F.struct("*").alias("capture"), host_of(F.col("url")).alias("host"), F.col("fetched_at").alias("time"))
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fetches = fetched.select("host", "time").dropna().distinct()
    # Most hosts share tails such as 'com' that no entry names.
    named = entries.select(F.lower("domain").alias("domain")).distinct()
    asked = fetches.select("host", "time", F.explode(tails).alias("domain")).join(named, "domain", "left_semi")
    listed = validity_intervals(entries).select(
        F.lit(None).cast("string").alias("host"), F.col("from").alias("time"), "domain", "until", "action"
    )
    value = F.when(F.col("action").isNotNull(), F.struct("time", "until", "action"))
    active = with_latest(asked.unionByName(listed, allowMissingColumns=True), ["domain"], value, inclusive=True, hours=24 * 7)
    active = active.where("host is not null and latest is not null and (latest.until is null or time < latest.until)")
    decided = active.groupBy("host", "time").agg(F.max(F.struct(F.length("domain"), "domain", "latest")).alias("entry"))
    added = {
        "matched_domain": F.col("entry.domain"),
        "listed_since": F.col("entry.latest.time"),
        "blocked": F.coalesce(F.col("entry.latest.action") == "block", F.lit(False)),
    }
    kept = [F.col("capture")[name].alias(name) for name in captures.columns if name not in added]
    return fetched.join(decided, ["host", "time"], "left").select(*kept, *[value.alias(name) for name, value in added.items()])
