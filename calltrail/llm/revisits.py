"""Resolving "not modified" records of a web archive to the responses they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail.llm.asof import with_latest

#: Headers that a 304 answer may renew in the stored response (RFC 9110, 15.4.5).
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """``url`` with scheme and host in lower case, and without default port and fragment."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    start = F.regexp_extract(url, "^[^:/?#]+://[^/?#]*", 0)
    rest = F.substr(url, F.length(start) + 1)
    start = F.regexp_replace(F.regexp_replace(F.lower(start), "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    return F.nullif(F.concat(start, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))), F.lit("/"))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record: the response it stands for, and its merged headers.

    ``records`` has record_id (long), url, fetched_at, status (int) and headers (an array
    of structs of name and value). A full response has status 200, a revisit 304. A revisit
    is resolved to the latest earlier response of the same canonical URL. ``validated``
    tells whether their entity tags agree (a weak tag's mark aside) or, where the revisit has
    none, their modification dates; it is null if the revisit has neither. Only where it
    is not false the headers are merged: those that a 304 may renew come from the revisit,
    all others from the response. ``response_id`` is null if there is no earlier response
    or the record lacks a URL or time. Repeated rows are resolved each on its own.
    """
    headers = F.transform(F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>")),
                          lambda h: F.struct(F.lower(h["name"]).alias("name"), h["value"].alias("value")))
    events = records.where("status in (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("url"), F.col("fetched_at").alias("time"), "status", headers.alias("headers")
    )
    value = F.when(F.col("status") == 200, F.struct("time", "record_id", "headers"))
    found = with_latest(events, ["url"], value).where("status = 304")

    stored_headers = F.col("latest.headers")
    tag = lambda h: F.regexp_replace(_header(h, "etag"), "^W/", "")
    own, date = tag(F.col("headers")), _header(F.col("headers"), "last-modified")
    validated = F.when(own.isNotNull(), F.coalesce(own == tag(stored_headers), F.lit(False))).when(
        date.isNotNull(), F.coalesce(date == _header(stored_headers, "last-modified"), F.lit(False))
    )
    renewed = F.filter("headers", lambda h: h["name"].isin(*RENEWED_HEADERS))
    names = F.transform(renewed, lambda h: h["name"])
    merged = F.array_sort(F.concat(F.filter(stored_headers, lambda h: ~F.array_contains(names, h["name"])), renewed))
    found = found.withColumn("validated", F.when(F.col("latest").isNotNull(), validated))
    return found.select(
        "record_id", "url", F.col("time").alias("fetched_at"), F.col("latest.record_id").alias("response_id"),
        F.col("latest.time").alias("response_fetched_at"), "validated",
        F.when(F.col("latest").isNotNull() & F.coalesce("validated", F.lit(True)), merged).alias("headers"),
    )
