"""Queries about sales channels, booking patterns and guests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylytics.operators import channels, guests
from staylytics.operators.channels import LOOK_BACK_DAYS
from staylytics.queries.defaults import AS_OF
from staylytics.sources.exports import scan_table


def _read_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "reservations")


def channel_mix(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    look_back: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return revenue, shares and estimated fees by channel for check-ins from `look_back` days ago onward."""
    return channels.channel_mix(
        channels.aggregate_channel_totals(
            _read_reservations(spark, data_dir), as_of, look_back
        )
    )


def channel_mix_to_date(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    look_back: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return `channel_mix` for the last `look_back` days only, excluding future bookings."""
    return channels.channel_mix(
        channels.aggregate_channel_totals(
            _read_reservations(spark, data_dir), as_of, look_back, until=as_of
        )
    )


def channel_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    look_back: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return total OTA fees, the direct share of revenue, and the savings if that share reached 25%."""
    return channels.summarize_channels(
        channels.aggregate_channel_totals(
            _read_reservations(spark, data_dir), as_of, look_back
        )
    )


def with_commission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard commission rate for each reservation's source."""
    return channels.with_commission_rate(
        _read_reservations(spark, data_dir).selectExpr("id AS reservation_id", "source")
    )


def commission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or under-recorded commission on OTA bookings."""
    return channels.compute_commission_variance(_read_reservations(spark, data_dir))


def source_quality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare channels by volume, booking value, length of stay and cancellation rate."""
    return channels.compute_source_metrics(_read_reservations(spark, data_dir), as_of)


def dow_profile(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Summarize bookings and nightly rates by check-in weekday over the last six months."""
    return channels.dow_profile(_read_reservations(spark, data_dir), as_of)


def lead_time_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return booking counts and mean booking value by lead time bucket."""
    return channels.compute_lead_time_distribution(
        _read_reservations(spark, data_dir), as_of
    )


def lead_time_distribution_corrected(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return `lead_time_distribution` for the past year only, with zero-day lead times bucketed as 'Same day'."""
    return channels.compute_lead_time_distribution(
        _read_reservations(spark, data_dir),
        as_of,
        until=as_of,
        same_day_includes_zero=True,
    )


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of nightly rate and lead time per currency, channel and year."""
    return channels.approx_rate_percentiles(_read_reservations(spark, data_dir))


def repeat_ota_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent repeat guests who do not book direct, as candidates for conversion."""
    return guests.find_repeat_ota_guests(_read_reservations(spark, data_dir))


def ota_to_direct_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the OTA guests who returned and those who later booked direct, by month of first stay."""
    return guests.compute_ota_to_direct_conversion(_read_reservations(spark, data_dir))


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct guest counts per property and year, with totals across both dimensions."""
    return guests.approx_distinct_guests(_read_reservations(spark, data_dir))


def approx_frequent_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter guest names, such as crew desks, that account for at least 0.1% of all stays."""
    return guests.approx_frequent_guests(_read_reservations(spark, data_dir))


def guest_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of guest names within each property, so that repeat guests are not missed."""
    return guests.cluster_guest_names(_read_reservations(spark, data_dir))
