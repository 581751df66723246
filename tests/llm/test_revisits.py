"""Tests for WARC parsing and revisit resolution. All archives, valid or corrupt, are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

from fundlake.llm.revisits import canonicalize_url, resolve_revisits
from fundlake.llm.warc import parse_archives
from tests.builders import make_value_df, write_files, make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import add_conflicting_columns

START = datetime(2024, 1, 1, tzinfo=UTC)


def record(kind, name, url, second, message, **fields):
    timestamp = (
        None if second is None else (START + timedelta(seconds=second)).isoformat()
    )
    warc_fields = {
        "Type": kind,
        "Record-ID": name,
        "Target-URI": url,
        "Date": timestamp,
    } | fields
    lines = [
        f"WARC-{key.replace('_', '-')}: {value}"
        for key, value in warc_fields.items()
        if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(message)}"])
    return header.encode() + b"\r\n\r\n" + message + b"\r\n\r\n"


def make_http_response(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body


def response(name, url, second, *headers, status=200, **fields):
    return record(
        "response",
        name,
        url,
        second,
        make_http_response(status, headers, name.encode()),
        **fields,
    )


def revisit(name, url, second, *headers, **fields):
    return record(
        "revisit", name, url, second, make_http_response(304, headers), **fields
    )


def parse_archive_bytes(*archives):
    return parse_archives(make_df("content binary", zip(archives)).coalesce(2))


def test_records_round_trip_through_plain_and_gzipped_files(spark, tmp_path):
    body = bytes(range(256)) * 40_000 + b"\r\n\r\nWARC/1.1\r\n"
    message = make_http_response(200, ["A: 1", "Long: x", "\ty", "a: 2"], body)
    warcinfo = record("warcinfo", "i", "", 0, b"")
    records = [record("response", "r", "http://a/é", 5, message), warcinfo]
    files = {
        "a.warc": b"".join(records),
        "b.warc.gz": b"".join(map(gzip.compress, records)),
    }
    result_df = parse_archives(
        spark.read.format("binaryFile").load(write_files(tmp_path, files))
    )
    rows = result_df.selectExpr("*", "unix_seconds(captured_at) AS second").collect()
    assert [row.record_id for row in rows] == ["r", "i"] * 2
    for row in rows[::2]:
        assert (row.target_uri, row.second) == ("http://a/é", START.timestamp() + 5)
        assert row.http_headers == [("a", "1"), ("long", "x y"), ("a", "2")]
        assert row.payload == body


def test_corrupt_archives_yield_readable_records_and_an_error_row(spark):
    valid_record = response("sound", "http://a/", 1)
    corrupt_archives = [
        valid_record + valid_record[:-9],
        valid_record + b"?",
        gzip.compress(valid_record) + b"\x1f\x8b\x08",
        b"WARC/",
    ]
    result_df = parse_archive_bytes(None, b"", *corrupt_archives).selectExpr(
        "record_id", "error IS NOT NULL"
    )
    assert_rows(result_df, [("sound", False)] * 3 + [(None, True)] * 4)


def test_canonicalize_url_normalizes_url_variants(spark):
    expected_by_url = {
        "HTTP://me@Example.COM:80": "http://example.com/",
        "<https://example.com:443/A?b=2&utm_source=x&a=1#top>": "https://example.com/A?a=1&b=2",
        "https://example.com:80/?utm_medium=x": "https://example.com:80/",
        "example.com/a": None,
        None: None,
    }
    urls_df = make_value_df("string", expected_by_url)
    assert [
        url for (url,) in urls_df.select(canonicalize_url(urls_df.value)).collect()
    ] == [*expected_by_url.values()]


def test_resolve_revisits_checks_validators_and_updates_only_allowed_headers(spark):
    stored_headers = ['ETag: "1"', "Last-Modified: Mon", "Content-Length: 1"]
    stored_headers += ["Link: a", "Link: b", "X: old"]
    revisit_headers = [
        'ETag: W/"1"',
        "Content-Length: 0",
        "Link: c",
        "Connection: close, X",
        "X: new",
    ]
    records = [
        *[response("full", "http://a/", 10, *stored_headers)] * 2,
        response("also", "http://a/", 10, 'ETag: "0"'),
        response("error", "http://a/", 11, status=500),
        response("cut", "http://a/", 12, Truncated="length"),
        response("bare", "http://b/", 10),
        response("timeless", "http://c/", None),
        revisit("merged", "HTTP://A:80#x", 20, *revisit_headers),
        *[revisit("by date", "http://a/", 21, "Last-Modified: Mon")] * 2,
        revisit("other tag", "http://a/", 22, 'ETag: "2"', "Last-Modified: Mon"),
        revisit("other record", "http://a/", 23, 'ETag: "1"', Refers_To="also"),
        revisit("other digest", "http://a/", 24, Payload_Digest="sha1:" + "A" * 32),
        revisit("same instant", "http://a/", 10),
        revisit("nothing to compare", "http://b/", 20, 'ETag: "1"'),
        record(
            "revisit",
            "no headers",
            "http://b/",
            21,
            b"",
            Profile="x/server-not-modified",
        ),
        record(
            "revisit",
            "other kind",
            "http://b/",
            22,
            b"",
            Profile="x/identical-payload-digest",
        ),
        revisit("no url", None, 20),
        revisit("no time", "http://c/", None),
    ]
    rows = resolve_revisits(
        add_conflicting_columns(parse_archive_bytes(b"".join(records), None, b"junk"))
    ).collect()
    assert sorted((row.record_id, row.status, row.payload) for row in rows) == [
        *[("by date", "resolved", b"full")] * 2,
        ("merged", "resolved", b"full"),
        ("no headers", "resolved", b"bare"),
        ("no time", "no_original", None),
        ("no url", "no_original", None),
        ("nothing to compare", "unverified", None),
        *(
            (f"other {field}", "mismatch", None)
            for field in ("digest", "record", "tag")
        ),
        ("same instant", "no_original", None),
    ]
    (merged_headers,) = (row.http_headers for row in rows if row.record_id == "merged")
    unchanged_headers = [
        ("last-modified", "Mon"),
        ("content-length", "1"),
        ("x", "old"),
    ]
    assert merged_headers == [*unchanged_headers, ("etag", 'W/"1"'), ("link", "c")]


def test_revisits_match_latest_prior_response_across_seconds_and_days(spark):
    rng = random.Random(4)
    offsets = {
        day * 86_400 + rng.randrange(30) / 4
        for day in range(0, 40, 3)
        for _ in range(20)
    }
    events = [
        (rng.choice("aaab"), offset, rng.random() < 0.08) for offset in sorted(offsets)
    ]
    latest_by_host, expected, records = {}, [], []
    for host, offset, is_response in events:
        records.append(
            (response if is_response else revisit)(
                str(offset), f"http://{host}/", offset
            )
        )
        if is_response:
            latest_by_host[host] = str(offset)
        else:
            expected.append((str(offset), latest_by_host.get(host)))
    rng.shuffle(records)
    assert_rows(
        resolve_revisits(parse_archive_bytes(*records)).select(
            "record_id", "original_id"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(resolve_revisits(parse_archive_bytes())) == []
