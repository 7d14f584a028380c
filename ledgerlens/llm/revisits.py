"""Web archive records: not-modified revisits completed from earlier responses.

A revisit record says that a page had not changed since it was fetched last.
It is completed from the latest earlier full response for the same canonical
address. Records are compared inside slices of time; each slice also knows the
last response before it. An address with very many records is therefore spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import settle

#: Headers that describe the stored body or one connection; a not-modified answer never changes them.
FIXED = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)"


def canonical_url(url: Column) -> Column:
    """An address without scheme, ``www.``, default port, fragment, tracking parameters and closing slash, its host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.rlike(f"^(?i:{TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def parse_headers(block: Column) -> Column:
    """A map of lower-case header names to values from a raw header block; the last of a repeated name counts."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^:\s]+:"))
    pairs = F.transform(lines, lambda x: F.struct(F.lower(F.regexp_extract(x, r"^([^:]+):", 1)).alias("key"), F.trim(F.regexp_extract(x, r"^[^:]+:(.*)$", 1)).alias("value")))
    last = F.filter(pairs, lambda x, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda y: y["key"] == x["key"]))
    return F.map_from_entries(last)


def _validators_agree(revisit: Column, response: Column) -> Column:
    """Entity tags decide if both sides have one, weak or not; else the dates of change; without either, records agree."""
    tag = [F.regexp_replace(h["etag"], "^W/", "") for h in (revisit, response)]
    return F.coalesce(tag[0] == tag[1], revisit["last-modified"] == response["last-modified"], F.lit(True))


def merged_headers(revisit: Column, response: Column) -> Column:
    """The response's headers, updated by those that a not-modified answer may change."""
    new = F.map_filter(revisit, lambda k, v: ~k.isin(FIXED))
    return F.map_concat(F.map_filter(response, lambda k, v: ~F.map_contains_key(new, k)), new)


def resolve_revisits(records: DataFrame, slices: int = 64) -> DataFrame:
    """Every revisit in ``records`` with what it stands for.

    ``records`` has ``record_id`` (unique), ``record_type`` (``response`` or
    ``revisit``), ``url``, ``fetched`` (timestamp), ``status``, ``headers`` (the
    raw block) and ``body``; other columns are ignored. A full response has
    status 200. Of several at one time, the one with the largest id counts.

    Returns ``record_id``, ``url``, ``fetched``, ``outcome``, ``response_id``,
    ``headers`` (a map) and ``body``. The outcome is ``resolved``,
    ``validator_mismatch`` or ``no_response``; the last two have the revisit's
    own headers and no body. Without address or time there is no response.
    """
    address = F.coalesce(canonical_url(F.col("url")), F.lit(""))
    known = settle(
        records.where("record_type = 'revisit' OR (record_type = 'response' AND status = 200)").select(
            "record_id", (F.col("record_type") == "revisit").alias("revisit"), "url", "fetched", parse_headers(F.col("headers")).alias("own"), address.alias("address")
        )
    )
    # Records without address or time meet nothing; under one key they would be a group of any size.
    has_place = (F.col("address") != "") & F.col("fetched").isNotNull()
    placed, lost = known.where(has_place), known.where(F.col("revisit") & ~has_place)
    limits = placed.agg(F.percentile_approx(F.unix_micros("fetched"), [k / slices for k in range(1, slices)], 10_000)).head()[0] or []
    time = F.unix_micros("fetched")
    in_slice = placed.withColumn("slice", F.size(F.filter(F.array(*[F.lit(x) for x in sorted(set(limits))]).cast("array<bigint>"), lambda x: x <= time)))
    stored = F.when(~F.col("revisit"), F.struct("fetched", "record_id"))
    timed = in_slice.withColumn("stored", stored)
    ends = timed.groupBy("address", "slice").agg(F.max("stored").alias("last"))
    earlier = Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("address", "slice", F.max("last").over(earlier).alias("carried"))
    before = Window.partitionBy("address", "slice").orderBy(F.unix_micros("fetched")).rangeBetween(Window.unboundedPreceding, -1)
    matched = timed.withColumn("inside", F.max("stored").over(before)).where("revisit").join(ends, ["address", "slice"])
    matched = matched.withColumn("response_id", F.coalesce("inside", "carried")["record_id"])

    responses = placed.where(~F.col("revisit")).select(F.col("record_id").alias("response_id"), F.col("own").alias("stored_headers"))
    checked = matched.select("record_id", "url", "fetched", "own", "response_id").join(responses, "response_id", "left")
    agree = _validators_agree(F.col("own"), F.col("stored_headers"))
    outcome = F.when(F.col("response_id").isNull(), "no_response").when(agree, "resolved").otherwise("validator_mismatch")
    checked = checked.withColumn("outcome", outcome)
    done = F.col("outcome") == "resolved"
    bodies = records.select(F.col("record_id").alias("_stored"), "body")
    out = checked.withColumn("_use", F.when(done, F.col("response_id"))).join(bodies, F.col("_use") == F.col("_stored"), "left")
    headers = F.when(done, merged_headers(F.col("own"), F.col("stored_headers"))).otherwise(F.col("own"))
    out = out.select("record_id", "url", "fetched", "outcome", "response_id", headers.alias("headers"), "body")
    nothing = {"response_id": out.schema["response_id"].dataType, "body": out.schema["body"].dataType}
    lost = lost.select("record_id", "url", "fetched", F.lit("no_response").alias("outcome"), F.col("own").alias("headers"), *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])
    return out.unionByName(lost)
