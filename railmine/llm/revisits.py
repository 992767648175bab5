"""Resolve the "not modified" records of web archives to the response that they stand for.

A crawler that is told that a page hasn't changed stores a revisit record without the page. This finds for
each one the latest full response to the same address before it, makes sure that both mean the same version,
and merges the headers that a "304 Not Modified" answer may renew.

The search is an as-of join in two steps. Records are sorted only within an address and an hour; what earlier
hours hold is carried over by their last full response alone. An address that is fetched all the time is
thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "304 Not Modified" answer sends to renew those of the stored response (RFC 9110, 15.4.5).
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for an address: no scheme, default port or fragment, host in lower case, sorted parameters."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"(:80|:443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda x: x != "")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """(record_id, url, response_id, outcome, headers) for each revisit.

    ``records`` has record_id, url, captured_at (timestamp), kind ("response" or "revisit"), status and headers
    (map with names in lower case). Full responses are those with status 200. A response of the same instant
    counts as earlier; of several, that with the largest record_id.

    outcome is "resolved", "no response", or "changed" if etags, or else the last-modified dates, are known on
    both sides and differ (a weak etag equals the strong one); only resolved revisits have a response_id. headers are those of the response,
    renewed by the revisit, or the revisit's own. Revisits without an address or a time find no response.
    Repeated rows are resolved as often as they come. Other columns are ignored.
    """
    full = F.when((F.col("kind") == "response") & (F.col("status") == 200), F.struct("captured_at", "record_id", F.col("headers").alias("stored")))
    seen = records.where("kind in ('response', 'revisit')").select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "kind", "headers", full.alias("full"),
        F.date_trunc("hour", "captured_at").alias("hour"),
    )
    unplaced = seen.where("kind = 'revisit' and (url is null or captured_at is null)")
    seen = seen.where("url is not null and captured_at is not null and (kind = 'revisit' or full is not null)")
    order = ["captured_at", "kind", "record_id"]
    in_hour = Window.partitionBy("url", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max_by("full", F.when(F.col("full").isNotNull(), F.struct("captured_at", "record_id")))
    hours = seen.groupBy("url", "hour").agg(latest.alias("latest"))
    earlier = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("url", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    found = seen.withColumn("within", F.last("full", ignorenulls=True).over(in_hour)).where("kind = 'revisit'")
    found = found.join(carried, ["url", "hour"]).withColumn("response", F.coalesce("within", "carried"))
    found = found.select("record_id", "url", "headers", "response").unionByName(
        unplaced.select("record_id", "url", "headers", F.col("full").alias("response"))
    )
    own = F.coalesce("headers", F.expr("cast(map() as map<string, string>)"))
    stored = F.coalesce("response.stored", F.expr("cast(map() as map<string, string>)"))
    # Etags are compared weakly, as a server does that answers "not modified".
    version = lambda headers, name: F.regexp_replace(headers[name], r"^\s*W/", "")
    differ = [version(own, name) != version(stored, name) for name in ("etag", "last-modified")]
    outcome = F.when(F.col("response").isNull(), "no response").when(F.coalesce(*differ, F.lit(False)), "changed").otherwise("resolved")
    renewed = F.map_filter(own, lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", F.when(resolved, F.col("response.record_id")).alias("response_id"), "outcome",
        F.when(resolved, merged).otherwise(own).alias("headers"),
    )
