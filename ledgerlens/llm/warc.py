"""Give web archive revisits the content that their server reported as not modified.

A crawler that gets "304 Not Modified" archives a revisit record with headers
but no content. The content is that of the latest earlier full response for
the same page, provided the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Query parameters that say where a visitor came from, not which page it is.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"
# A cache keeps its stored fields of these names: they describe the stored
# content, or only the connection that the update came over.
KEPT_FIELDS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
               "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One spelling for all URLs of a page; null without a host.

    Scheme, "www", default port, fragment, tracking parameters, their order and
    a final slash make no difference.
    """
    parts = r"^\s*[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\d*\.|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), r"/+$", "")
    wanted = F.filter(F.split(F.trim(F.regexp_extract(url, parts, 3)), "&"),
                      lambda x: (x != "") & ~F.lower(x).rlike(TRACKING))
    query = F.array_join(F.array_sort(wanted), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def header_fields(block: Column) -> Column:
    """The fields of an HTTP header block, as an array of ``name`` and ``value``."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    return F.transform(lines, lambda x: F.struct(
        F.substring_index(x, ":", 1).alias("name"), F.trim(F.regexp_replace(x, r"^[^:]*:", "")).alias("value")))


def field_value(fields: Column, name: str) -> Column:
    """The first value of a header field, or null."""
    return F.get(F.filter(fields, lambda x: F.lower(x["name"]) == name), F.lit(0))["value"]


def merge_fields(stored: Column, update: Column) -> Column:
    """The stored header fields, with those that a 304 response may change replaced by its own."""
    named = F.filter(F.split(F.lower(F.coalesce(field_value(update, "connection"), F.lit(""))), r"\s*,\s*"),
                     lambda x: x != "")
    kept = F.concat(F.array(*map(F.lit, KEPT_FIELDS)), named)
    allowed = F.filter(update, lambda x: ~F.array_contains(kept, F.lower(x["name"])))
    replaced = F.transform(allowed, lambda x: F.lower(x["name"]))
    return F.concat(F.filter(stored, lambda x: ~F.array_contains(replaced, F.lower(x["name"]))), allowed)


def validators_agree(stored: Column, update: Column) -> Column:
    """Whether both entity tags are equal or, when one has none, both modification dates.

    Null if there is nothing to compare.
    """
    tags = [F.regexp_replace(field_value(x, "etag"), "^W/", "") for x in (stored, update)]
    dates = [field_value(x, "last-modified") for x in (stored, update)]
    return F.coalesce(tags[0] == tags[1], dates[0] == dates[1])


def _latest_earlier_response(records: DataFrame) -> DataFrame:
    """Columns ``record_id`` and ``source_id``: for each revisit, the response it may refer to.

    A page's records are searched hour by hour, and hours through their latest
    response, so a page that is archived very often isn't searched in one task.
    """
    at = F.unix_micros("warc_date")
    response = F.when(F.col("is_full"), F.struct(at.alias("at"), F.col("record_id").alias("source_id")))
    timed = records.select("record_id", "page", "is_full", at.alias("at"), F.date_trunc("hour", "warc_date").alias("hour"),
                           response.alias("response")).dropna(subset=["page", "at"])
    hours = timed.groupBy("page", "hour").agg(F.max("response").alias("latest"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("page", "hour", F.max("latest").over(before).alias("earlier_hour"))
    same_hour = Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return timed.withColumn("same_hour", F.max("response").over(same_hour)).filter("not is_full") \
        .join(hours, ["page", "hour"]) \
        .select("record_id", F.coalesce("same_hour", "earlier_hour")["source_id"].alias("source_id")).distinct()


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Complete every revisit record from the latest earlier full response for its page.

    ``records`` has ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``,
    ``http_status``, ``http_header`` (the header block as archived) and
    ``payload``. Full responses are those of type ``response`` with status 200.
    Returns a row for each record of type ``revisit``: ``record_id``,
    ``target_uri``, ``warc_date``, ``source_id``, ``outcome``, and the completed
    ``fields`` and ``payload``. The outcome is ``resolved``; ``unverified`` when
    the records have no validators in common to compare; ``modified`` when
    they differ, so the content is unknown; or ``missing`` when there is no earlier
    response. The last two have the revisit's own fields and no payload. Of
    responses at the same instant the one with the greater id counts. A record
    without a date or a URL with a host refers to nothing and is referred to
    by nothing. Repeated revisits are each completed, once for every copy of
    the response.
    """
    is_full = (F.col("warc_type") == "response") & (F.col("http_status") == 200)
    known = records.select("record_id", "target_uri", "warc_date", "warc_type", "http_header", "payload",
                           canonical_url(F.col("target_uri")).alias("page"),
                           F.coalesce(is_full, F.lit(False)).alias("is_full"))
    revisits = known.filter("warc_type = 'revisit'")
    sources = _latest_earlier_response(known.filter("is_full or warc_type = 'revisit'").drop("payload", "http_header"))
    responses = known.filter("is_full").select(
        F.col("record_id").alias("source_id"), F.col("http_header").alias("stored_header"),
        F.col("payload").alias("stored_payload"))
    stored, update = header_fields(F.col("stored_header")), header_fields(F.col("http_header"))
    agree = validators_agree(F.col("stored"), F.col("update"))
    outcome = F.when(F.col("source_id").isNull(), "missing").when(agree, "resolved") \
        .when(~agree, "modified").otherwise("unverified")
    complete = F.col("outcome").isin("resolved", "unverified")
    return revisits.drop("payload").join(sources, "record_id", "left").join(responses, "source_id", "left") \
        .withColumns({"stored": stored, "update": update}).withColumn("outcome", outcome) \
        .select("record_id", "target_uri", "warc_date", "source_id", "outcome",
                F.when(complete, merge_fields(F.col("stored"), F.col("update"))).otherwise(F.col("update")).alias("fields"),
                F.when(complete, F.col("stored_payload")).alias("payload"))
