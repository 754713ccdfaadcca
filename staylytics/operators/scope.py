"""Common row filters shared by the operators."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.stays import is_live


def with_property_id(properties: DataFrame) -> DataFrame:
    """Rename `id` to `property_id`, the join key used by other tables."""
    return properties.withColumnRenamed("id", "property_id")


def get_active_properties(properties: DataFrame) -> DataFrame:
    """Return active properties, keyed by `property_id`. A null `active` flag is treated as inactive."""
    return with_property_id(properties.filter("active"))


def filter_by_active_properties(df: DataFrame, properties: DataFrame) -> DataFrame:
    """Filter to rows that belong to an active property."""
    return df.join(get_active_properties(properties), "property_id", "left_semi")


def active_units(units: DataFrame) -> DataFrame:
    """Return the `unit_id` and `property_id` of each active unit."""
    return units.filter("active").selectExpr("id AS unit_id", "property_id")


def filter_live_reservations(reservations: DataFrame) -> DataFrame:
    """Filter to revenue-generating reservations."""
    return reservations.filter(is_live())


def filter_by_check_in(
    reservations: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Filter reservations to an inclusive check-in date range, open-ended if `end_date` is None."""
    filtered = reservations.filter(F.col("check_in") >= start_date)
    return (
        filtered if end_date is None else filtered.filter(F.col("check_in") <= end_date)
    )


def filter_by_property(
    df: DataFrame, property_id: str | None = None, column: str = "property_id"
) -> DataFrame:
    """Filter to a single property if `property_id` is given. The predicate is pushed down to the scans."""
    return df if property_id is None else df.filter(F.col(column) == property_id)
