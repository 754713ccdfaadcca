"""Queries that train models on historical stays and score later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylytics.functions.dates import report_month, shift_months
from staylytics.models import (
    cancellations,
    nightly_rates,
    occupancy,
    seasonality,
    segments,
)
from staylytics.queries.defaults import AS_OF
from staylytics.sources.exports import scan_table, scan_tables


def _read_stays_and_properties(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return scan_tables(spark, data_dir, "reservations", "rental_properties")


def rate_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baseline rates that separate property price level from location seasonality and day-of-week effects."""
    return seasonality.fit_rate_seasonality(
        *_read_stays_and_properties(spark, data_dir)
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict cancellation probability for bookings from six months ago onward, training on earlier bookings."""
    return cancellations.predict_cancellation_risk(
        scan_table(spark, data_dir, "reservations"), shift_months(as_of, -6)
    )


def nightly_rate_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict nightly rates for stays from three months ago onward, training on earlier stays."""
    return nightly_rates.predict_nightly_rates(
        *_read_stays_and_properties(spark, data_dir), shift_months(as_of, -3)
    )


def occupancy_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest a 30-night occupancy forecast from the first day of last month against actuals."""
    return occupancy.forecast_occupancy(
        *_read_stays_and_properties(spark, data_dir), report_month(as_of)
    )


def property_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster properties into four segments by length of stay, lead time, direct share and cancellations."""
    return segments.segment_properties(*_read_stays_and_properties(spark, data_dir))
