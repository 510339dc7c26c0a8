"""Web archive records that say "not modified", completed from the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Headers of a "not modified" answer that describe that message or a body it doesn't have; the stored ones stay.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
                "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: str) -> Column:
    """The URL without scheme, fragment and default port, with its host in lower case and its query parameters sorted."""
    part = lambda k: F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*://)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", k)
    host = F.regexp_replace(F.lower(part(1)), r":(80|443)?$", "")
    path = F.when(part(2) == "", F.lit("/")).otherwise(part(2))
    query = F.array_join(F.array_sort(F.split(part(3), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; the last of equal names counts."""
    none = F.create_map().cast("map<string,string>")
    return F.aggregate(F.map_entries(F.coalesce(headers, none)), none, lambda seen, h: F.map_concat(
        F.map_filter(seen, lambda name, _: name != F.lower(h["key"])), F.create_map(F.lower(h["key"]), h["value"])))


def _tag(headers: str) -> Column:
    return F.regexp_replace(F.col(headers)["etag"], "^W/", "")


def resolve_revisits(records: DataFrame, time_parts: int = 64) -> DataFrame:
    """For every revisit, the latest earlier full response of its URL, if the validators agree.

    ``records`` has ``record_id, url, captured_at`` (timestamp), ``kind`` (``response`` or ``revisit``), ``headers``
    (map) and ``payload``. Returns a row for each revisit: ``record_id, url, captured_at, status, response_id, headers, payload``.
    ``status`` is ``resolved``, ``changed`` (the entity tags, or without them the modification dates, differ or are missing) or
    ``no response``; only a resolved one has headers of the response, updated by those a revisit may change, and
    its payload. Of responses at the same time the largest ``record_id`` counts; one at the revisit's own time isn't earlier.
    Records without URL or time have no earlier response.

    The records of a URL are dealt out over ``time_parts`` spans of time, so that a URL with very many captures is no single
    task's work; the last response of each span is handed on to the later ones.
    """
    own = records.select("record_id", "url", "captured_at", "kind", _lower_names(F.col("headers")).alias("headers"), canonical_url("url").alias("page"))
    low, high = own.agg(F.min("captured_at"), F.max("captured_at")).select(
        F.unix_micros("min(captured_at)"), F.unix_micros("max(captured_at)")).first()
    width = max(1, ((high or 0) - (low or 0)) // time_parts + 1)
    own = own.withColumn("part", F.floor((F.unix_micros("captured_at") - F.lit(low or 0)) / width))
    response = F.when((F.col("kind") == "response") & F.col("captured_at").isNotNull() & F.col("page").isNotNull(),
                      F.struct("captured_at", "record_id", "headers"))
    key = F.struct("captured_at", "record_id")
    by_part = own.where("kind = 'response'").groupBy("page", "part").agg(F.max_by(response, key).alias("last"))
    parts = own.select("page", "part").distinct().join(by_part, ["page", "part"], "left")
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("page", "part", F.last("last", ignorenulls=True).over(before).alias("carried")).where("carried is not null")
    earlier = Window.partitionBy("page", "part").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = (own.withColumn("near", F.max(F.when(response.isNotNull(), F.struct("captured_at", "record_id"))).over(earlier))
             .where("kind = 'revisit'").join(carried, ["page", "part"], "left"))
    target = F.coalesce("near.record_id", "carried.record_id")
    asked = found.select("record_id", "url", "captured_at", F.col("headers").alias("new"), target.alias("response_id"))
    stored = records.where("kind = 'response'").select(F.col("record_id").alias("response_id"), _lower_names(F.col("headers")).alias("old"), "payload")
    joined = asked.join(stored, "response_id", "left")
    same = F.when(_tag("new").isNotNull(), _tag("new") == _tag("old")).otherwise(F.col("new")["last-modified"] == F.col("old")["last-modified"])
    status = F.when(F.col("response_id").isNull(), "no response").when(F.coalesce(same, F.lit(False)), "resolved").otherwise("changed")
    changed = F.map_filter("new", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(changed), name)), changed)
    resolved = F.col("status") == "resolved"
    return joined.withColumn("status", status).select(
        "record_id", "url", "captured_at", "status", "response_id", F.when(resolved, merged).alias("headers"), F.when(resolved, F.col("payload")).alias("payload"))
