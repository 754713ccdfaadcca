"""Normalize raw PMS records into typed rows. Most fields have several aliases in the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.functions.formatting import coalesce_text
from staylytics.functions.json_values import (
    as_int,
    as_string,
    as_text,
    first_truthy,
    json_at,
    json_fields,
    parse_amount,
    parse_date,
    parse_timestamp,
    truthy_fields,
    truthy_text,
    with_pushdown_barrier,
)
from staylytics.operators.joins import join_skewed_to_summary
from staylytics.sources.feed import read_reservation_details, read_reservation_pages

LINEAGE_COLUMNS = ("response_id", "position", "batch", "property_id")

# Feed keys for each booking field, in order of precedence.
BOOKING_FIELD_ALIASES = {
    "room_key": ("roomID",),
    "source": ("sourceName", "source"),
    "status": ("status",),
    "check_in": ("startDate", "checkIn", "checkin", "arrivalDate", "start_date"),
    "check_out": ("endDate", "checkOut", "checkout", "departureDate", "end_date"),
    "guest_name": ("guestName",),
    "gross_amount": ("grandTotal", "totalRevenue", "roomRevenue", "total"),
    "net_amount": ("grandTotal", "total", "balance"),
    "booked_at": ("dateCreated", "bookedAt"),
    "modified_at": ("dateModified", "modifiedAt"),
}


def normalize_rooms(records: DataFrame) -> DataFrame:
    """Return typed room rows with their `raw_payload`. A room without an id is kept and marked `rejected`."""
    truthy = F.col("truthy")
    max_guests = F.when(
        F.map_contains_key(truthy, "maxGuests"), json_at("record", "$.maxGuests")
    )
    max_occupancy = F.coalesce(max_guests, json_at("record", "$.maxOccupancy"))
    return with_pushdown_barrier(records, {"truthy": truthy_fields("record")}).select(
        *LINEAGE_COLUMNS,
        first_truthy(truthy, "roomID", "roomTypeID").alias("external_room_id"),
        coalesce_text(first_truthy(truthy, "roomName", "roomTypeName"), "Unit").alias(
            "name"
        ),
        as_int(max_occupancy).alias("max_occupancy"),
        F.expr("external_room_id IS NULL AS rejected"),
        F.to_json("record").alias("raw_payload"),
    )


def backfill_totals(records: DataFrame, details: DataFrame) -> DataFrame:
    """Add a `patched` copy of each record, backfilled from its detail response only if it `lacks_total`.

    The detail's total overwrites the record's. Its grand total is used only if the key is missing
    from the record, so an explicit null or 0 is preserved. Values keep their JSON type.
    """

    def merge_field(key: Column, record_value: Column, detail_value: Column) -> Column:
        can_backfill = (key == "total") | record_value.isNull()
        return F.when(
            can_backfill & detail_value.isNotNull() & ~F.is_variant_null(detail_value),
            detail_value,
        ).otherwise(record_value)

    totals_map_sql = "map('total', total, 'grandTotal', grand_total) AS offer"
    detail_totals = details.selectExpr(
        "batch", "property_id", "reservation_id AS external_id", totals_map_sql
    )
    totals = F.array(
        *(
            json_at("record", f"$.{key}")
            for key in BOOKING_FIELD_ALIASES["gross_amount"]
        )
    )
    lacks_total = F.forall(totals, lambda value: truthy_text(value).isNull())
    fields = F.map_filter(
        F.map_zip_with(json_fields("record"), "offer", merge_field),
        lambda _, value: value.isNotNull(),
    )
    backfill_columns = {
        "lacks_total": lacks_total,
        "detail_found": F.isnotnull("offer"),
        "patched": F.when(
            F.isnotnull("offer") & lacks_total, F.to_variant_object(fields)
        ).otherwise(F.col("record")),
    }
    joined = join_skewed_to_summary(
        records, detail_totals, ["batch", "property_id", "external_id"], "left"
    )
    return joined.withColumns(backfill_columns).drop("offer")


def _amount_or_zero(value: Column) -> Column:
    """Return the amount as text, defaulting to 0 only for a missing key. Null or invalid values parse to null."""
    return F.when(value.isNull(), "0").otherwise(as_text(value))


def _extract_raw_booking_fields(record: Column, truthy: Column) -> dict[str, Column]:
    """Extract the raw text for each booking column, before type conversion."""
    resolved = {
        name: first_truthy(truthy, *aliases)
        for name, aliases in BOOKING_FIELD_ALIASES.items()
    }
    name_parts = (
        coalesce_text(as_text(json_at(record, path)), "")
        for path in ("$.firstName", "$.lastName")
    )
    return {
        "room_key": F.coalesce(
            resolved["room_key"], truthy_text(json_at(record, "$.assigned[0].roomID"))
        ),
        "source": F.lower(coalesce_text(resolved["source"], "direct")),
        "status": F.lower(coalesce_text(resolved["status"], "")),
        "check_in": resolved["check_in"],
        "check_out": resolved["check_out"],
        "guest_name": F.coalesce(resolved["guest_name"], F.concat_ws(" ", *name_parts)),
        "gross_amount": coalesce_text(resolved["gross_amount"], "0"),
        "net_amount": coalesce_text(resolved["net_amount"], "0"),
        "ota_commission": _amount_or_zero(json_at(record, "$.commissions.total")),
        "cleaning_fee_charged": _amount_or_zero(json_at(record, "$.cleaningFee")),
        "currency": as_text(json_at(record, "$.currency")),
        "booked_at": resolved["booked_at"],
        "modified_at": resolved["modified_at"],
    }


_PARSERS = {
    "check_in": parse_date,
    "check_out": parse_date,
    "gross_amount": parse_amount,
    "net_amount": parse_amount,
    "ota_commission": parse_amount,
    "cleaning_fee_charged": parse_amount,
    "booked_at": parse_timestamp,
    "modified_at": parse_timestamp,
}


def parse_booking_fields(records: DataFrame) -> DataFrame:
    """Parse `backfill_totals` output into typed columns, with a rejection `reason` for invalid records.

    Each field uses its first truthy alias, with no fallback to later aliases if parsing fails.
    """
    raw_fields = _extract_raw_booking_fields(F.col("patched"), F.col("truthy"))
    extracted = records.withColumn("truthy", truthy_fields("patched")).select(
        *LINEAGE_COLUMNS,
        "external_id",
        "record",
        as_string(json_at("record", "$.status")).alias("sent_status"),
        F.to_json("patched").alias("raw_payload"),
        F.struct(*(text.alias(name) for name, text in raw_fields.items())).alias(
            "text"
        ),
    )
    typed_columns = {name: F.col(f"text.{name}") for name in raw_fields}
    typed_columns.update(
        {name: parse(typed_columns[name]) for name, parse in _PARSERS.items()}
    )
    reason = (
        F.when(F.isnull("external_id"), "missing_id")
        .when(F.expr("text.check_in IS NULL OR text.check_out IS NULL"), "missing_date")
        .when(F.expr("check_in IS NULL OR check_out IS NULL"), "bad_date")
    )
    return (
        with_pushdown_barrier(extracted, typed_columns)
        .withColumn("reason", reason)
        .drop("text")
    )


def build_booking_records(parsed_feed: DataFrame) -> DataFrame:
    """Return all booking records in the feed, backfilled and typed."""
    backfilled = backfill_totals(
        read_reservation_pages(parsed_feed), read_reservation_details(parsed_feed)
    )
    return parse_booking_fields(backfilled).drop("record")


def normalize_reservations(records: DataFrame) -> DataFrame:
    """Return the valid records from `build_booking_records`."""
    return records.filter("reason IS NULL").drop("reason", "sent_status")


def get_rejected_reservations(records: DataFrame) -> DataFrame:
    """Return records from `build_booking_records` that lack an id or parseable stay dates, with their raw status."""
    return records.filter("reason IS NOT NULL").selectExpr(
        *LINEAGE_COLUMNS,
        "external_id",
        "sent_status AS status",
        "reason",
        "raw_payload",
    )


def get_undated_reservations(records: DataFrame) -> DataFrame:
    """Return bookings with a missing stay date, which can still be requested from the PMS."""
    undated = get_rejected_reservations(records).filter("reason = 'missing_date'")
    return undated.select("response_id", "position", "external_id", "status")
