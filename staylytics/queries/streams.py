"""Streaming queries that process all available input and return the sink table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylytics.functions.money import cast_unrounded_to_double
from staylytics.queries.defaults import AS_OF, create_scratch_warehouse
from staylytics.sources.exports import ExportSource
from staylytics.streaming import cancellations, monitors, source_mix


def stream_source_mix(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate monthly revenue by channel from the response stream, retracting superseded booking versions."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    responses = ExportSource(spark, data_dir).stream("pms_responses")
    source_mix.stream_source_mix(responses, warehouse, as_of).awaitTermination()
    return cast_unrounded_to_double(warehouse.read(source_mix.SOURCE_MIX))


def stream_cancellations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Emit an event for each live booking cancelled in the feed, with the lost nights and revenue."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    responses = ExportSource(spark, data_dir).stream("pms_responses")
    cancellations.stream_cancellations(responses, warehouse, as_of).awaitTermination()
    return warehouse.read(cancellations.CANCELLATIONS)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed volume, duplicates and failures by hour and endpoint."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    responses = ExportSource(spark, data_dir).stream("pms_responses")
    monitors.stream_feed_health(responses, warehouse).awaitTermination()
    return warehouse.read(monitors.FEED_HEALTH)


def stream_forward_occupancy(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """The booked nights and revenue of the next 60 days, from a stream of reservations."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    reservations = ExportSource(spark, data_dir).stream("reservations")
    monitors.stream_forward_occupancy(reservations, warehouse, as_of).awaitTermination()
    return cast_unrounded_to_double(
        warehouse.read(monitors.forward_occupancy_table_name(as_of))
    )


def stream_booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickup (new bookings, nights and revenue) per property over seven-day sliding windows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    reservations = ExportSource(spark, data_dir).stream("reservations")
    monitors.stream_booking_pickup(reservations, warehouse).awaitTermination()
    return warehouse.read(monitors.BOOKING_PICKUP)
