"""Data quality checks for the PMS feed: schema drift, missing API calls and property reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.json_values import json_elements, json_fields, json_type
from staylytics.operators.joins import union_by_name
from staylytics.operators.normalize import backfill_totals
from staylytics.operators.scope import (
    get_active_properties,
    filter_by_active_properties,
)
from staylytics.sources.feed import read_reservation_details, read_reservation_pages
from staylytics.sources.scratch import checkpoint

# A full page implies that another page follows.
PAGE_SIZE = 100
_BATCH_PROPERTY_KEY = ["batch", "property_id"]
_PAGES_PER_BLOCK = 4096


def profile_feed_fields(records: DataFrame) -> DataFrame:
    """Count records by batch, top-level field and JSON type."""
    fields = records.select(
        "batch",
        F.posexplode_outer(json_fields("record")).alias("place", "field_name", "value"),
    )
    # For the batch size, count each record once: at its first field, or at its null row if it has no fields.
    field_counts = checkpoint(
        fields.groupBy(
            "batch", "field_name", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("records"),
            F.expr("count_if(zeroifnull(place) = 0) AS records_begun"),
        )
    )
    batch_sizes = field_counts.groupBy("batch").agg(
        F.sum("records_begun").alias("batch_size")
    )
    return (
        field_counts.filter("field_name IS NOT NULL")
        .join(batch_sizes, "batch")
        .select(
            "batch",
            "field_name",
            "json_type",
            "records",
            F.expr("records / batch_size AS share"),
            F.min("batch")
            .over(Window.partitionBy("field_name", "json_type"))
            .alias("first_batch"),
        )
    )


def _find_missing_page_ranges(
    valid_responses: DataFrame, expected_keys: DataFrame
) -> DataFrame:
    """Find missing page ranges, including leading gaps (via a sentinel page 0) and a missing page after a full one.

    Gaps are detected within each block of pages and then between blocks, so no task holds an entire page list.
    """
    pages = valid_responses.filter("endpoint = 'reservations' AND page >= 1").select(
        *_BATCH_PROPERTY_KEY,
        F.col("page").cast("long"),
        (F.array_size(json_elements("data")) >= PAGE_SIZE).alias("is_full"),
    )
    pages = pages.union(
        expected_keys.select(*_BATCH_PROPERTY_KEY, F.lit(0), F.lit(True))
    )
    blocks = pages.groupBy(
        *_BATCH_PROPERTY_KEY, F.floor(F.col("page") / _PAGES_PER_BLOCK).alias("block")
    ).agg(
        F.sort_array(F.collect_set("page")).alias("pages"),
        F.expr("max(page) FILTER (WHERE is_full) AS last_full"),
    )
    end_page_exclusive = F.expr(
        "array_max(pages) + if(last_full = array_max(pages), 2, 1)"
    )
    block_window = Window.partitionBy(_BATCH_PROPERTY_KEY).orderBy("block")
    next_page = F.coalesce(
        F.lead(F.array_min("pages")).over(block_window), end_page_exclusive
    )
    gaps_expr = "transform(pages, (page, at) -> struct(page + 1, coalesce(get(pages, at + 1), following) - 1))"
    page_ranges = blocks.withColumn("following", next_page).selectExpr(
        *_BATCH_PROPERTY_KEY, f"inline({gaps_expr}) AS (first_page, last_page)"
    )
    return page_ranges.filter("first_page <= last_page")


def find_missing_api_calls(
    parsed_responses: DataFrame, properties: DataFrame
) -> DataFrame:
    """Find expected API calls whose response is missing or invalid, per batch and active property.

    Covers room lists, reservation page ranges, and details for bookings without a total.
    """
    # Small enough to collect into an array: there is one batch number per daily run.
    batches = parsed_responses.agg(F.collect_set("batch")).scalar()
    expected_keys = get_active_properties(properties).select(
        "property_id", batches.alias("batches")
    )
    expected_keys = expected_keys.select(
        F.explode("batches").alias("batch"), "property_id"
    )
    valid_responses = filter_by_active_properties(
        parsed_responses.filter("reason IS NULL"), properties
    )

    missing_rooms = expected_keys.join(
        valid_responses.filter("endpoint = 'rooms'")
        .select(_BATCH_PROPERTY_KEY)
        .distinct(),
        _BATCH_PROPERTY_KEY,
        "left_anti",
    )
    bookings = backfill_totals(
        read_reservation_pages(valid_responses),
        read_reservation_details(valid_responses),
    )
    bookings_without_total = bookings.filter(
        "lacks_total AND NOT detail_found AND external_id IS NOT NULL"
    )
    missing_details = bookings_without_total.selectExpr(
        *_BATCH_PROPERTY_KEY, "external_id AS reservation_id"
    ).distinct()
    missing_by_endpoint = {
        "rooms": missing_rooms,
        "reservations": _find_missing_page_ranges(valid_responses, expected_keys),
        "detail": missing_details,
    }
    return union_by_name(
        df.withColumn("endpoint", F.lit(endpoint))
        for endpoint, df in missing_by_endpoint.items()
    )


def reconcile_pms_properties(
    pms_properties: DataFrame, properties: DataFrame
) -> DataFrame:
    """Reconcile the PMS account's property list with the managed properties, joining on the PMS ID."""
    managed_properties = properties.selectExpr(
        "external_id", "id AS property_id", "name AS stored_name"
    )
    state = (
        F.when(F.isnull("property_id"), "unmanaged")
        .when(F.isnull("is_listed"), "unlisted")
        .when(F.expr("stored_name = listed_name"), "matched")
        .otherwise("renamed")
    )
    joined = managed_properties.join(
        pms_properties.withColumn("is_listed", F.lit(True)), "external_id", "full"
    )
    return joined.withColumn("state", state).drop("is_listed")
