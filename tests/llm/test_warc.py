"""All records in this file, including the malformed ones, are synthetic test data."""

import gzip
import io
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from staylytics.llm.warc import canonical_url, parse_records, resolve_revisits
from staylytics.llm.warc_files import read_records, split_records
from tests.compare import collect_by_key, values
from tests.plan_checks import assert_scalable

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
ETAG_HEADER = 'ETag: "1"'
LAST_MODIFIED_HEADER = "Last-Modified: Wed, 01 Jan 2020 00:00:00 GMT"


def record(
    record_id: str,
    url: str,
    minute: int,
    status: int,
    *headers: str,
    body: bytes = b"",
    **warc_fields: str,
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    default_fields = {
        "Type": "revisit" if status == 304 else "response",
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": f"{datetime(2024, 1, 1) + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}",
        "Profile": REVISIT_PROFILE if status == 304 else None,
    }
    lines = [
        f"WARC-{field}: {value}"
        for field, value in (default_fields | warc_fields).items()
        if value
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def parsed(spark, records):
    return parse_records(
        spark.createDataFrame(
            [(raw_record,) for raw_record in records], "record binary"
        )
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://user@Example.ORG:80?b=2&utm_source=x&a=1#top": "http://example.org/?a=1&b=2",
        "<https://example.org:443/Path>": "https://example.org/Path",
        "https://example.org:80/?gclid=1": "https://example.org:80/",
        "not a url": None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        dict(values(urls_df.withColumn("canonical", canonical_url(F.col("url")))))
        == expected
    )


def test_revisits_resolve_by_http_validator_and_merge_only_allowed_headers(spark):
    payload = bytes(range(256)) * 8000 + b"\r\n\r\n"
    original_headers = (
        ETAG_HEADER,
        "Content-Length: 9",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Server: one\r\n two",
    )
    revisit_headers = (
        'etag: W/"1"',
        "Content-Length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    )
    records = [
        record("full", "http://a.example/é", 0, 200, *original_headers, body=payload),
        record("error", "http://a.example/é", 1, 503, 'ETag: "2"'),
        record("cut", "http://a.example/é", 2, 200, 'ETag: "2"', Truncated="length"),
        record("merged", "http://A.example:80/é#x", 3, 304, *revisit_headers),
        record("too early", "http://a.example/é", 0, 304, ETAG_HEADER),
        record("silent", "http://a.example/é", 3, 304),
        record(
            "other profile",
            "http://a.example/é",
            3,
            304,
            ETAG_HEADER,
            Profile="identical-payload-digest",
        ),
        record(
            "dated",
            "http://b.example",
            0,
            200,
            ETAG_HEADER,
            LAST_MODIFIED_HEADER,
            body=b"old",
        ),
        record("by date", "http://b.example", 1, 304, LAST_MODIFIED_HEADER),
        record(
            "newer",
            "http://b.example",
            2,
            200,
            'ETag: "2"',
            LAST_MODIFIED_HEADER,
            body=b"new",
        ),
        record("stale", "http://b.example", 3, 304, ETAG_HEADER, LAST_MODIFIED_HEADER),
    ]
    rows = collect_by_key(resolve_revisits(parsed(spark, records)), "record_id")
    assert {
        record_id: (row["outcome"], row["original_id"], row["payload"])
        for record_id, row in rows.items()
    } == {
        "merged": ("resolved", "full", payload),
        "too early": ("no_original", None, None),
        "silent": ("no_validator", "full", None),
        "by date": ("resolved", "dated", b"old"),
        "stale": ("validator_mismatch", "newer", None),
    }
    merged_headers = [
        f"{field['name']}: {field['value']}" for field in rows["merged"]["http_headers"]
    ]
    assert merged_headers == [
        "Content-Length: 9",
        "X-Hop: old",
        "Server: one two",
        'etag: W/"1"',
        "set-cookie: c",
        "Age: 5",
    ]
    assert rows["merged"]["url"] == "http://a.example/é"


def test_skewed_urls_with_tied_timestamps_match_brute_force(spark, spread_out, plans):
    rng = random.Random(1)
    urls = ["http://hot.example/"] * 8 + [
        f"http://{host}.example/" for host in "abcdefgh"
    ]
    events = [
        (f"{i:03}", *map(rng.choice, (urls, range(90), (200, 304, 304))))
        for i in range(400)
    ]

    def find_original_id(url: str, minute: int) -> str | None:
        candidates = [
            (ts, record_id)
            for record_id, event_url, ts, status in events
            if (event_url, status) == (url, 200) and ts < minute
        ]
        return max(candidates, default=(None, None))[1]

    result_df = resolve_revisits(
        parsed(
            spark,
            [record(*event, ETAG_HEADER, body=event[0].encode()) for event in events],
        )
    )
    expected = [
        (record_id, find_original_id(url, minute))
        for record_id, url, minute, status in events
        if status == 304
    ]
    assert values(result_df.selectExpr("record_id", "string(payload)")) == expected
    assert_scalable(plans)


def test_handles_malformed_records_duplicates_column_collisions_and_empty_input(spark):
    duplicates = [
        record("full", "http://a.example/", 0, 200, ETAG_HEADER),
        record("twin", "http://a.example/", 1, 304, ETAG_HEADER),
    ] * 2
    malformed = [
        None,
        b"",
        b"\xff\xfe",
        record("no url", "", 1, 304, ETAG_HEADER),
        record("", "", 0, 200, ETAG_HEADER),
    ]
    malformed += [
        record("no date", "http://a.example/", 1, 304, ETAG_HEADER, Date="soon")
    ]
    malformed += [record("", "http://a.example/", 1, 304)]
    records_df = parsed(spark, duplicates + malformed).withColumns(
        {name: F.lit(0) for name in ("url", "capture", "outcome")}
    )
    assert values(resolve_revisits(records_df), "record_id", "outcome") == [
        (None, "no_validator"),
        ("no date", "no_original"),
        ("no url", "no_original"),
        *[("twin", "resolved")] * 2,
    ]
    assert resolve_revisits(records_df.limit(0)).count() == 0


def test_revisits_resolve_across_plain_and_compressed_files(spark, tmp_path):
    # A payload can contain bytes that look like a WARC record.
    payload = (
        bytes(range(256)) * 9000
        + b"\r\n\r\n"
        + record("forged", "http://a.example/", 1, 200, ETAG_HEADER)
    )
    files = {
        "first day.warc.gz": [
            record("full", "http://a.example/", 0, 200, ETAG_HEADER, body=payload),
            record("b", "", 0, 200),
        ],
        "second.warc": [record("again", "http://a.example/", 2, 304, ETAG_HEADER)] * 2,
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(
            b"".join(map(gzip.compress if name.endswith(".gz") else bytes, records))
        )
    (tmp_path / "empty.warc").touch()
    raw_df = read_records(spark, str(tmp_path))
    assert [row.record for row in raw_df.orderBy("file", "record_no").collect()] == sum(
        files.values(), []
    )
    assert (
        values(resolve_revisits(parse_records(raw_df)), "original_id", "payload")
        == [("full", payload)] * 2
    )


@pytest.mark.parametrize(
    "damage, error",
    [
        (b"<html>\r\n", "does not start"),
        (b"WARC/1.1\r\nWARC-Type: response\r\n\r\n", "Content-Length"),
        (b"WARC/1.1\r\nWARC-Type: resp", "header"),
        (b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\nshort", "ends inside"),
    ],
)
def test_reports_corruption_after_preceding_valid_records(damage, error):
    valid_record = record("good", "http://a.example/", 0, 200)
    first_result, (corrupt_record, error_message) = split_records(
        io.BytesIO(valid_record + damage)
    )
    assert (
        first_result == (valid_record, None)
        and corrupt_record is None
        and error in error_message
    )


def test_reader_resumes_after_invalid_data_and_stops_at_truncated_gzip():
    valid_record = record("good", "http://a.example/", 0, 200)
    assert [
        data
        for data, _ in split_records(
            io.BytesIO(valid_record + b"junk\nmore\n" + valid_record)
        )
    ] == [valid_record, None, valid_record]
    truncated_gzip = gzip.compress(valid_record) + gzip.compress(valid_record)[:60]
    assert [data for data, _ in split_records(io.BytesIO(truncated_gzip))] == [
        valid_record,
        None,
    ]
