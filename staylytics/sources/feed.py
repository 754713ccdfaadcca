"""Parse raw property-management system (PMS) responses, landed as one row per API call with a text body.

`parse_responses` parses the response envelopes, and the other readers consume its output. Records are
ordered by `(batch, response_id, position)`, which is independent of file order and delivery order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.json_values import (
    as_identifier,
    as_string,
    json_at,
    json_elements,
    truthy_text,
    with_pushdown_barrier,
    with_json_values,
)
from staylytics.sources.scratch import COMPACT_CODEC, materialize

ARRIVAL_ORDER = ("batch", "response_id", "position")
_DETAIL_KEY = ("batch", "property_id", "reservation_id")


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add `data` for successful responses, and `reason` and `message` for failed ones.

    A response is `unreadable` unless it is a single JSON object, and `refused` if that object has a falsy
    `success`. A missing flag means success. Data in a refused response is untrusted and set to null.
    """
    envelopes = with_json_values(
        responses, "response", {key: key for key in ("success", "message", "data")}
    )
    is_refused = F.isnotnull("success") & truthy_text(F.col("success")).isNull()
    reason = F.when(~F.col("is_object"), "unreadable").when(is_refused, "refused")
    payload_columns = {
        "message": F.when(F.expr("reason = 'refused'"), as_string(F.col("message"))),
        "data": F.expr("if(reason IS NULL, data, NULL)"),
    }
    return (
        envelopes.withColumn("reason", reason)
        .withColumns(payload_columns)
        .drop("success", "is_object")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse their envelopes, keeping the raw body only for failures."""
    # Including the endpoint in the deduplication key lets filters on it be pushed down to the file scan.
    parsed = parse_envelopes(responses.dropDuplicates(["response_id", "endpoint"]))
    return parsed.withColumn(
        "response", F.when(F.isnotnull("reason"), F.col("response"))
    )


def parsed_table(responses: DataFrame) -> DataFrame:
    """Materialize `parse_responses`, sorted by endpoint so each reader loads only the rows and columns it needs."""
    # Wrap the variant in an array to prevent Parquet from shredding it into typed columns by key.
    wrapped = (
        parse_responses(responses)
        .withColumn("data", F.array("data"))
        .sortWithinPartitions("endpoint")
    )
    return materialize(wrapped, compression=COMPACT_CODEC).withColumn(
        "data", F.get("data", 0)
    )


def failed_pages(parsed: DataFrame) -> DataFrame:
    """Return refused and unreadable responses with the columns needed to debug and retry them."""
    return parsed.filter("reason IS NOT NULL").select(
        "response_id",
        "batch",
        "endpoint",
        "property_id",
        "page",
        "reservation_id",
        "reason",
        "message",
        "response",
    )


def _explode_records(parsed: DataFrame, endpoint: str) -> DataFrame:
    elements = F.posexplode(json_elements("data")).alias("position", "record")
    pages = parsed.filter(F.col("endpoint") == endpoint)
    return pages.select("response_id", "batch", "property_id", "page", elements)


def _with_external_id(records: DataFrame, path: str) -> DataFrame:
    return with_pushdown_barrier(
        records, {"external_id": as_identifier(json_at("record", path))}
    )


def read_reservation_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per booking record received, with its `external_id` if valid."""
    return _with_external_id(
        _explode_records(parsed, "reservations"), "$.reservationID"
    )


def read_room_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per room record received."""
    return _explode_records(parsed, "rooms")


def read_hotel_pages(parsed: DataFrame) -> DataFrame:
    """Return each property in the PMS account with its latest listed name."""
    hotels = _with_external_id(_explode_records(parsed, "hotels"), "$.propertyID")
    latest_name = F.max_by(
        as_string(json_at("record", "$.propertyName")), F.struct(*ARRIVAL_ORDER)
    )
    return (
        hotels.filter("external_id IS NOT NULL")
        .groupBy("external_id")
        .agg(latest_name.alias("listed_name"))
    )


def parse_detail_responses(parsed: DataFrame) -> DataFrame:
    """Extract `total` and `grand_total` as variants from each successful detail response."""
    details = parsed.filter("endpoint = 'detail' AND reason IS NULL").dropna(
        subset=_DETAIL_KEY
    )
    return details.select(
        *_DETAIL_KEY,
        "response_id",
        json_at("data", "$.total").alias("total"),
        json_at("data", "$.balanceDetailed.grandTotal").alias("grand_total"),
    )


def get_latest_details(details: DataFrame) -> DataFrame:
    """Return the latest `parse_detail_responses` row per batch and booking, even if it has no amounts."""
    latest = F.max_by(F.struct("response_id", "total", "grand_total"), "response_id")
    return (
        details.groupBy(*_DETAIL_KEY)
        .agg(latest.alias("last"))
        .select(*_DETAIL_KEY, "last.*")
    )


def read_reservation_details(parsed: DataFrame) -> DataFrame:
    """Return the latest successful detail response for each batch and booking."""
    return get_latest_details(parse_detail_responses(parsed))
