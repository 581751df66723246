"""Reconstruction of full responses from a crawl's "304 Not Modified" revisit records.

A crawler stores no body when the server reports that a page has not changed. The body is recovered
from the latest prior full response for the same URL, provided that the cache validators match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.joins import lookup_join
from fundlake.operators.series import Series
from fundlake.session import materialize

# Headers that a 304 may not update (RFC 9111, section 3.2): hop-by-hop headers, and headers that
# describe the stored body.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type")
_SLICE_SECONDS = 300
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid)(=|$)"
_URL_PATTERN = r"^([A-Za-z][\w+.-]*://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    The scheme and host are lowercased. User info, default port, fragment and tracking parameters
    are dropped, the remaining query parameters are sorted, and an empty path becomes ``/``.
    """
    trimmed = F.btrim(url, F.lit("<> "))
    scheme, host, path, query = (
        F.regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    base_url = F.concat(origin, F.regexp_replace(path, "^$", "/"))
    full_url = F.concat(
        base_url, F.lit("?"), F.array_join(F.sort_array(query_params), "&")
    )
    return F.when(host != "", F.regexp_replace(full_url, r"^([^?]*)\?$", "$1"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the not-modified revisits in ``records``, the output of :func:`warc.parse_archives`.

    Returns one row per revisit with its ``record_id``, ``target_uri``, canonical ``url``,
    ``captured_at`` and ``status``, plus the ``original_id`` and ``original_at`` of the latest
    strictly earlier full response (HTTP 200 and not truncated). Timestamp ties are broken by the
    greatest id. The status is one of:

    - ``resolved``: ``http_headers`` are the original's, updated with those that a 304 may change,
      and ``payload`` is the original's body. For every other status both are null;
    - ``no_original``: there is no such response, or the revisit's URL or timestamp is null;
    - ``mismatch``: the ETag (falling back to Last-Modified) differs, or the revisit references a
      different record or payload digest;
    - ``unverified``: the revisit has a validator, but the original has none to compare it with.

    Duplicate revisits are preserved and responses are deduplicated. Empty input returns no rows,
    and other columns are ignored. ``records`` is scanned twice so that bodies are shuffled only once.
    """
    is_full_response = (
        (F.col("record_type") == "response")
        & (F.col("http_status") == 200)
        & F.col("truncated").isNull()
    )
    is_revisit = (F.col("record_type") == "revisit") & (
        F.col("profile").contains("/server-not-modified")
        | (F.col("http_status") == 304)
    )
    body_key = F.concat_ws(" ", "record_id", "payload_digest").alias("body_key")
    metadata = records.where(is_full_response | is_revisit).select(
        *(
            "record_id",
            "record_type",
            "target_uri",
            "captured_at",
            "refers_to",
            "stated_digest",
        ),
        *("http_headers", "payload_digest", body_key),
        canonicalize_url(F.col("target_uri")).alias("url"),
    )
    metadata = materialize(metadata, "record-heads", "zstd")
    responses = metadata.where(F.col("record_type") == "response")

    original = F.struct("record_id", "body_key", "payload_digest", "http_headers")
    originals = responses.groupBy("url", F.col("captured_at").alias("original_at")).agg(
        F.max(original).alias("original")
    )
    revisits = metadata.where(F.col("record_type") == "revisit")
    joined = lookup_join(
        revisits, _find_latest_prior_response(metadata), ["url", "captured_at"], "left"
    )
    joined = lookup_join(joined, originals, ["url", "original_at"], "left")
    joined = joined.withColumn("status", _classify_revisit())

    is_resolved = F.col("status") == "resolved"
    merged_headers = _merge_headers(
        F.col("original.http_headers"), F.col("http_headers")
    )
    # Give each unresolved revisit its own non-matching join key. Null would be a hot key.
    unmatched_key = F.concat_ws(
        " ", F.lit("unresolved"), "record_id", "target_uri", "captured_at"
    )
    joined = joined.withColumns(
        {
            "original_id": F.col("original.record_id"),
            "http_headers": F.when(is_resolved, merged_headers),
            "body_key": F.when(is_resolved, F.col("original.body_key")).otherwise(
                unmatched_key
            ),
        }
    )
    bodies = records.where(is_full_response).select(body_key, "payload")
    if responses.agg(F.count("*") > F.count_distinct("body_key")).first()[0]:
        bodies = bodies.dropDuplicates(["body_key"]).hint("rebalance")
    return joined.join(bodies, "body_key", "left").select(
        *("record_id", "target_uri", "url", "captured_at", "status"),
        *("original_id", "original_at", "http_headers", "payload"),
    )


def _find_latest_prior_response(metadata: DataFrame) -> DataFrame:
    """Return the latest prior response timestamp, ``original_at``, per ``url`` and ``captured_at``.

    To limit skew, each URL's timeline is bucketed by day and by five-minute slice. Even for the
    hottest URL, a task gets at most the distinct timestamps of one slice, or one row per slice of
    a day.
    """
    captured_at = F.col("captured_at")
    captures = (
        metadata.dropna(subset=["url", "captured_at"])
        .groupBy("url", "captured_at")
        .agg(
            F.max(F.when(F.col("record_type") == "response", captured_at)).alias(
                "responded"
            )
        )
        .withColumn("slice", F.floor(F.unix_seconds(captured_at) / _SLICE_SECONDS))
        .withColumn("day", F.floor(F.unix_seconds(captured_at) / 86_400))
    )
    timeline = Series(("url",), ("captured_at",), ("day", "slice"))
    prior_responses = timeline.running(
        captures, "original_at", F.col("responded"), F.max, until=-1
    )
    return prior_responses.select("url", "captured_at", "original_at")


def _classify_revisit() -> Column:
    """Derive a revisit's status by comparing it with its ``original``. ETags use weak comparison."""
    header_cols = F.col("http_headers"), F.col("original.http_headers")
    etag, original_etag = (
        F.regexp_replace(_get_header(headers, "etag"), "^W/", "")
        for headers in header_cols
    )
    modified_at, original_modified_at = (
        _get_header(headers, "last-modified") for headers in header_cols
    )
    comparable_digest = F.when(
        F.col("stated_digest").rlike("(?i)^sha1:[A-Z2-7]{32}$"),
        F.upper("stated_digest"),
    )
    # F.least acts as an AND that skips nulls: false if any check fails, null if none applies.
    is_match = F.least(
        F.coalesce(etag == original_etag, modified_at == original_modified_at),
        F.col("refers_to") == F.col("original.record_id"),
        comparable_digest == F.upper("original.payload_digest"),
    )
    return (
        F.when(F.col("original").isNull(), "no_original")
        .when(~is_match, "mismatch")
        .when(is_match | F.coalesce(etag, modified_at).isNull(), "resolved")
        .otherwise("unverified")
    )


def _merge_headers(stored: Column, updates: Column) -> Column:
    """Append the allowed ``updates`` to the ``stored`` headers, dropping any they replace."""
    stored, updates = F.coalesce(stored, F.array()), F.coalesce(updates, F.array())
    connection_values = F.filter(
        updates, lambda header: header["name"] == "connection"
    )["value"]
    hop_by_hop_names = F.split(
        F.lower(F.array_join(connection_values, ",")), r"\s*,\s*"
    )
    excluded_names = F.concat(
        F.lit([*CONNECTION_HEADERS, *BODY_HEADERS]), hop_by_hop_names
    )

    def merge(allowed_names: Column) -> Column:
        return F.concat(
            F.filter(
                stored, lambda header: ~F.array_contains(allowed_names, header["name"])
            ),
            F.filter(
                updates, lambda header: F.array_contains(allowed_names, header["name"])
            ),
        )

    # Bind the allowed names as a lambda argument so they are computed once, not per header.
    return F.transform(F.array(F.array_except(updates["name"], excluded_names)), merge)[
        0
    ]


def _get_header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]
