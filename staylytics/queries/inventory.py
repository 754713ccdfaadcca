"""Unit inventory and availability queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylytics.functions.money import cast_unrounded_to_double
from staylytics.operators import assignment, inventory, kpis
from staylytics.queries.defaults import AS_OF
from staylytics.sources.exports import scan_table, scan_tables


def _read_inventory_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return scan_tables(
        spark, data_dir, "reservations", "rental_units", "unit_availability"
    )


def strict_occupancy(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute occupancy and revenue per available room (RevPAR), excluding blocked nights from capacity."""
    reservations, units, availability = _read_inventory_tables(spark, data_dir)
    sales = kpis.aggregate_monthly_sales(
        kpis.build_stay_ledger(reservations, kpis.get_capacity_month_range(as_of))
    )
    return cast_unrounded_to_double(
        inventory.compute_net_occupancy(sales, units, availability, as_of)
    )


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of live stays that overlap in the same unit and therefore inflate occupancy."""
    return inventory.find_double_bookings(scan_table(spark, data_dir, "reservations"))


def vacancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between consecutive stays in each unit and count their sellable nights."""
    return inventory.find_vacancy_gaps(*_read_inventory_tables(spark, data_dir))


def assign_open_stays(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign available units to upcoming unassigned stays without creating double bookings."""
    return assignment.assign_stays_to_units(
        *_read_inventory_tables(spark, data_dir), as_of
    )
