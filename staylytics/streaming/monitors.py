"""Streaming aggregates for forward occupancy, booking pickup and feed health."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylytics.functions.dates import utc_date, utc_hour
from staylytics.functions.json_values import json_elements, json_fields
from staylytics.functions.money import cast_intermediate, total
from staylytics.functions.stays import listed_units, nightly_rate, stay_nights
from staylytics.operators.pricing import HORIZON_DAYS, explode_upcoming_nights
from staylytics.operators.scope import get_active_properties, filter_live_reservations
from staylytics.sources.feed import parse_envelopes
from staylytics.sources.scratch import materialize
from staylytics.sources.warehouse import Warehouse, repartition_by_period
from staylytics.streaming.sinks import StreamState, start_aggregate, start_stream

BOOKING_PICKUP = "booking_pickup"
FEED_HEALTH = "feed_health"


def forward_occupancy_table_name(as_of: date, horizon: int = HORIZON_DAYS) -> str:
    """Return a table and stream name unique to the date range, since state cannot be reused across ranges."""
    return f"live_forward_occupancy/{as_of}_{horizon}"


def stream_forward_occupancy(
    reservations: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    horizon: int = HORIZON_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain stays and revenue per active property and upcoming booked night (see `forward_occupancy_table_name`)."""
    nightly_totals = (
        explode_upcoming_nights(reservations, as_of, horizon)
        .groupBy("property_id", "days_out")
        .agg(F.count("*").alias("stays"), F.sum(nightly_rate()).alias("revenue"))
    )
    properties = get_active_properties(warehouse.read("rental_properties")).select(
        "property_id", "total_units"
    )
    occupancy = nightly_totals.join(properties, "property_id").select(
        "property_id",
        F.date_add(F.lit(as_of), "days_out").alias("night"),
        "stays",
        cast_intermediate(F.zeroifnull("revenue")).alias("revenue"),
        (100 * F.col("stays") / listed_units()).alias("occupancy_pct"),
    )
    table_name = forward_occupancy_table_name(as_of, horizon)
    return start_aggregate(
        occupancy, warehouse, table_name, ["property_id", "night"], every
    )


def stream_booking_pickup(
    reservations: DataFrame,
    warehouse: Warehouse,
    days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain booking totals per property in `booking_pickup`, over windows that slide by one UTC day."""
    window_totals = (
        filter_live_reservations(reservations)
        .filter("property_id IS NOT NULL")
        .groupBy("property_id", F.window("booked_at", f"{days} days", "1 day"))
        .agg(
            F.count("*").alias("bookings"),
            F.sum(F.greatest(stay_nights(), F.lit(0))).alias("room_nights"),
            total("net_amount").alias("revenue"),
        )
    )
    pickup = window_totals.select(
        "property_id",
        utc_date("window.start").alias("period_start"),
        "bookings",
        "room_nights",
        "revenue",
    )
    return start_aggregate(
        pickup, warehouse, BOOKING_PICKUP, ["property_id", "period_start"], every
    )


def stream_feed_health(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain feed volume, duplicate and failure metrics per hour and endpoint in `feed_health`.

    Response bodies and duplicates are reduced to counts map-side, so neither is shuffled. The counts are
    partitioned by day, and only the partitions affected by a micro-batch are read and re-aggregated.
    """
    group_columns = ["hour_start", "endpoint"]
    state = StreamState(warehouse, FEED_HEALTH)
    call_columns = [*group_columns, "response_id", "reason", "records"]
    record_count = F.coalesce(
        F.array_size(json_elements("data")), json_fields("data").isNotNull().cast("int")
    )
    parsed = parse_envelopes(responses).withColumns(
        {"hour_start": utc_hour("fetched_at"), "records": record_count}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = (
            batch_df.groupBy(call_columns)
            .count()
            .withColumn("micro_batch", F.lit(batch_id).cast("long"))
        )
        batch_counts = materialize(batch_counts, warehouse.spark)
        affected_days = warehouse.periods_of(state.table("calls"), batch_counts)
        # A replayed micro-batch replaces its earlier counts, which keeps retries idempotent.
        prior_counts = state.read_or_empty("calls", batch_counts, affected_days).filter(
            F.col("micro_batch") != batch_id
        )
        counts = batch_counts.unionByName(prior_counts)
        calls = counts.groupBy(call_columns).agg(F.sum("count").alias("copies"))
        hourly_metrics = calls.groupBy(group_columns).agg(
            F.expr("count(*) AS responses"),
            F.expr("sum(copies - 1) AS repeats"),
            F.expr("count(reason) AS failed"),
            F.expr("count(reason) / count(*) AS failure_rate"),
            F.expr("sum(records) AS records"),
        )
        tables = {FEED_HEALTH: hourly_metrics, state.table("calls"): counts}
        repartitioned = {
            name: repartition_by_period(name, df) for name, df in tables.items()
        }
        warehouse.publish(repartitioned, periods=dict.fromkeys(tables, affected_days))

    return start_stream(
        parsed.select(call_columns), warehouse, FEED_HEALTH, process_batch, every
    )
