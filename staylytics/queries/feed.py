"""Queries over the landed API responses from the property management system (PMS)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.json_values import as_text, json_at, json_fields, parse_amount
from staylytics.operators import feed_audit, normalize, upserts
from staylytics.plans import sync
from staylytics.queries.defaults import AS_OF, create_scratch_warehouse
from staylytics.sources import feed
from staylytics.sources.exports import scan_table


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_responses(scan_table(spark, data_dir, "pms_responses"))


def _quarantine_and_read(
    spark: SparkSession, data_dir: str, table: str, rows: DataFrame
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.publish(append=sync.get_new_quarantine_rows(warehouse, {table: rows}))
    return warehouse.read(table)


def _serialize_records(records: DataFrame) -> DataFrame:
    other_cols = [
        name
        for name in records.columns
        if name not in ("response_id", "position", "record")
    ]
    key_count = F.zeroifnull(F.array_size(F.map_keys(json_fields("record"))))
    return records.select(
        "response_id",
        "position",
        *other_cols,
        key_count.alias("key_count"),
        F.to_json("record").alias("record")
    )


def read_reservation_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking record from successful pages as JSON, with its property and position in the feed."""
    return _serialize_records(
        feed.read_reservation_pages(_read_parsed_responses(spark, data_dir))
    )


def read_room_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room record from successful pages as JSON, with its property and position in the feed."""
    return _serialize_records(
        feed.read_room_pages(_read_parsed_responses(spark, data_dir))
    )


def read_hotel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the PMS account's properties with the managed properties: matched, renamed or on one side only."""
    hotels = feed.read_hotel_pages(_read_parsed_responses(spark, data_dir))
    return feed_audit.reconcile_pms_properties(
        hotels, scan_table(spark, data_dir, "rental_properties")
    )


def read_reservation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals from the latest successful detail response for each batch and booking."""
    details = feed.read_reservation_details(_read_parsed_responses(spark, data_dir))
    return details.withColumns(
        {name: parse_amount(as_text(F.col(name))) for name in ("total", "grand_total")}
    )


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed and unparseable responses, and return them for retry."""
    failures = feed.failed_pages(_read_parsed_responses(spark, data_dir))
    return _quarantine_and_read(spark, data_dir, sync.FAILED_PAGES, failures).drop(
        "response"
    )


def missing_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's required API calls that have no successful response, including those that never landed."""
    parsed = feed.parsed_table(scan_table(spark, data_dir, "pms_responses"))
    return feed_audit.find_missing_api_calls(
        parsed, scan_table(spark, data_dir, "rental_properties")
    )


def normalize_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize room records into typed rows, handling alternative key names."""
    return normalize.normalize_rooms(
        feed.read_room_pages(_read_parsed_responses(spark, data_dir))
    ).drop("raw_payload")


def backfill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that arrived without a total, with totals backfilled from their detail responses."""
    parsed = _read_parsed_responses(spark, data_dir)
    backfilled = normalize.backfill_totals(
        feed.read_reservation_pages(parsed), feed.read_reservation_details(parsed)
    )
    return backfilled.filter("lacks_total").select(
        "response_id",
        "position",
        "external_id",
        "detail_found",
        parse_amount(as_text(json_at("patched", "$.total"))).alias("total"),
        parse_amount(as_text(json_at("patched", "$.grandTotal"))).alias("grand_total"),
    )


def normalize_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid booking records into typed rows, handling alternative key names and value types."""
    return normalize.normalize_reservations(
        normalize.build_booking_records(_read_parsed_responses(spark, data_dir))
    ).drop("raw_payload")


def rejected_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine booking records without an id or parseable stay dates, and return them with the rejection reason."""
    rejects = normalize.get_rejected_reservations(
        normalize.build_booking_records(_read_parsed_responses(spark, data_dir))
    )
    return _quarantine_and_read(
        spark, data_dir, sync.REJECTED_RESERVATIONS, rejects
    ).drop("raw_payload")


def reject_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and status of each booking that a sync skips because a stay date is missing."""
    return normalize.get_undated_reservations(
        normalize.build_booking_records(_read_parsed_responses(spark, data_dir))
    )


def sync_window(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the valid booking records with a check-in date within a year of `as_of`."""
    return upserts.sync_window(normalize_reservations(spark, data_dir), as_of)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in each batch of booking records to detect schema drift."""
    return feed_audit.profile_feed_fields(
        feed.read_reservation_pages(_read_parsed_responses(spark, data_dir))
    )
