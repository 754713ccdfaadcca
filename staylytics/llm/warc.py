"""Resolve "not modified" revisit records in a web archive (WARC, ISO 28500) to their original responses.

A crawler that receives a 304 stores only the headers. The payload comes from the latest prior full response for
the same URL, provided the validators match, and its headers are updated according to RFC 9111 section 3.2.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.llm.columns import let, pushdown_barrier
from staylytics.llm.staging import stage, with_prefix_sums
from staylytics.operators.joins import join_skewed_to_summary

# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
)

_BLANK_LINE = b"\r\n\r\n"
_URL = r"^<?([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#@]*@)?([^/?#>]*)([^?#>]*)\??([^#>]*)"
_DEFAULT_PORT = r"^(http://.*):80$|^(https://.*):443$"
_TRACKING_PARAMETER = r"(?i)^(?:$|(?:utm_\w+|gclid|fbclid)(?:=|$))"


def canonical_url(url: Column) -> Column:
    """Normalize a URL: lowercase the scheme and host, sort the query parameters, and strip credentials, the
    default port, tracking parameters and the fragment. Return null if the input is not an absolute URL.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(F.nullif(scheme, F.lit("")), host)), _DEFAULT_PORT, "$1$2"
    )
    parameters = F.sort_array(
        F.filter(F.split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER))
    )
    canonical_query = F.nullif(F.array_join(parameters, "&"), F.lit(""))
    return F.concat(
        origin, F.concat_ws("?", F.regexp_replace(path, "^$", "/"), canonical_query)
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is absent."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _parse_message(data: Column) -> Column:
    """Parse the bytes of a WARC or HTTP message into `first_line`, `headers` and `body`."""

    def split_message(head_length: Column) -> Column:
        head = F.make_valid_utf8(F.substring(data, 1, head_length).cast("string"))
        unfolded = F.regexp_replace(head, r"\r\n[ \t]+", " ")
        body = F.substr(data, head_length + len(_BLANK_LINE) + 1).alias("body")
        return let(
            F.split(unfolded, "\r\n"),
            lambda lines: F.struct(
                lines[0].alias("first_line"), to_headers(lines), body
            ),
        )

    def to_headers(lines: Column) -> Column:
        header_lines = F.filter(lines, lambda line, i: (i > 0) & line.contains(":"))
        pairs = F.transform(header_lines, lambda line: F.split(line, ":", 2))
        return F.transform(pairs, to_header_struct).alias("headers")

    def to_header_struct(pair: Column) -> Column:
        return F.struct(pair[0].alias("name"), F.trim(pair[1]).alias("value"))

    # Casting arbitrary bytes to a string is safe here: the delimiter is ASCII and the length is measured in bytes.
    return let(
        F.octet_length(F.substring_index(data.cast("string"), _BLANK_LINE.decode(), 1)),
        split_message,
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the bytes of each uncompressed `record` into the columns that `resolve_revisits` expects.

    Missing or malformed fields become null, so a corrupt record does not fail the job.
    """
    records = raw_records.select(
        pushdown_barrier(_parse_message(F.col("record"))).alias("warc")
    )

    def get_warc_header(name: str) -> Column:
        return get_header(F.col("warc.headers"), name)

    length = F.coalesce(
        get_warc_header("content-length").try_cast("int"), F.length("warc.body")
    )
    return records.withColumn(
        "http",
        pushdown_barrier(let(F.substring("warc.body", 1, length), _parse_message)),
    ).select(
        get_warc_header("warc-record-id").alias("record_id"),
        get_warc_header("warc-type").alias("warc_type"),
        get_warc_header("warc-target-uri").alias("target_uri"),
        get_warc_header("warc-date").try_cast("timestamp").alias("warc_date"),
        get_warc_header("warc-profile").alias("profile"),
        get_warc_header("warc-truncated").alias("truncated"),
        F.regexp_extract("http.first_line", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        F.col("http.headers").alias("http_headers"),
        F.col("http.body").alias("payload"),
    )


def _compare_validators(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the outcome of matching a 304 to the stored response by weak ETag comparison, or else Last-Modified."""
    etags = [
        F.regexp_replace(get_header(headers, "etag"), "^W/", "")
        for headers in (stored_headers, revisit_headers)
    ]
    dates = [
        get_header(headers, "last-modified")
        for headers in (stored_headers, revisit_headers)
    ]
    is_match = F.coalesce(etags[0] == etags[1], dates[0] == dates[1])
    return (
        F.when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Merge a 304's updatable headers into the stored headers, replacing all stored values of the same name."""
    hop_by_hop = F.split(
        F.lower(F.coalesce(get_header(revisit_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(*NON_UPDATABLE_HEADERS) & ~F.array_contains(hop_by_hop, name)

    def apply_updates(updates: Column) -> Column:
        names = F.transform(updates, lambda h: F.lower(h["name"]))
        return F.concat(
            F.filter(
                stored_headers, lambda h: ~F.array_contains(names, F.lower(h["name"]))
            ),
            updates,
        )

    return let(F.filter(revisit_headers, is_updatable), apply_updates)


def _join_latest_prior_response(events: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest prior full response for its URL. A running count of full responses
    makes this an equi-join, and is computed over range partitions so that a hot URL is spread across tasks.
    """
    order_by = ["warc_date", "is_full", "capture"]
    numbered = stage(
        with_prefix_sums(
            events, order_by, ["url"], earlier=F.col("is_full").cast("long")
        )
    )
    original = F.struct("capture", "warc_date", "http_headers").alias("original")
    originals = numbered.filter("is_full").select(
        "url", (F.col("earlier") + 1).alias("earlier"), original
    )
    return numbered.filter("NOT is_full").join(originals, ["url", "earlier"], "left")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit record with the server-not-modified profile, given records as parsed above.

    `original_id` and `original_date` name the latest strictly earlier full response (status 200, not
    truncated) with the same canonical `url`; of several at one moment, that with the largest id. `outcome`
    is `resolved`, `no_original`, `validator_mismatch` or `no_validator`. Only a resolved row has the merged
    `http_headers` and the `payload`, whole at any length; an older response is never tried instead.

    A record without a usable URL or date matches nothing. Ids may be null, and a repeated revisit gives a
    repeated row. Other columns are ignored, and no rows give no rows. Payloads stay out of the as-of join.
    """
    has_join_keys = F.col("url").isNotNull() & F.col("warc_date").isNotNull()
    is_full = (
        F.expr("warc_type <=> 'response' AND http_status <=> 200 AND truncated IS NULL")
        & has_join_keys
    )
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").endswith(
        "/revisit/server-not-modified"
    )
    capture_key = F.struct(
        "record_id",
        F.xxhash64("target_uri", "warc_date", "http_headers", "payload").alias("mark"),
    )
    records = records.withColumns(
        {"url": canonical_url(F.col("target_uri")), "capture": capture_key}
    )
    flag_cols = (is_full.alias("is_full"), is_revisit.alias("is_revisit"))
    events = stage(
        records.select("url", "warc_date", "capture", "http_headers", *flag_cols)
    )
    matched = _join_latest_prior_response(
        events.filter("is_full OR is_revisit").drop("is_revisit")
    )

    stored_headers = F.col("original.http_headers")
    revisit_headers = F.col("http_headers")
    outcome = F.when(F.isnull("original"), "no_original").otherwise(
        _compare_validators(stored_headers, revisit_headers)
    )
    is_resolved = F.col("outcome") == "resolved"
    revisits = matched.withColumn("outcome", outcome).select(
        *("capture.record_id", "url", "warc_date", "outcome"),
        F.col("original.capture.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        F.when(is_resolved, _merge_headers(stored_headers, revisit_headers)).alias(
            "http_headers"
        ),
        # Unresolved revisits join on their own capture key, which matches no payload, to avoid null-key skew.
        F.when(is_resolved, F.col("original.capture"))
        .otherwise(F.col("capture"))
        .alias("capture"),
    )
    payloads = (
        records.filter("warc_type = 'response'")
        .select("capture", "payload")
        .dropDuplicates(["capture"])
    )
    return join_skewed_to_summary(revisits, payloads, ["capture"], "left").drop(
        "capture"
    )
