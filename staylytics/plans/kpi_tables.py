"""Build and update the derived KPI tables used by reports and dashboards."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.dates import month_of
from staylytics.operators import kpis
from staylytics.operators.joins import build_bloom_filter, split_by_bloom_filter
from staylytics.operators.kpis import PROPERTY_MONTH_KEY, MonthRange
from staylytics.session import small_splits
from staylytics.sources.exports import TableSource
from staylytics.sources.scratch import materialize
from staylytics.sources.warehouse import Periods, Warehouse

LEDGER = "stay_ledger"


def has_current_ledger(tables: TableSource) -> bool:
    """Return whether the published ledger is up to date with the reservations table.

    Always False for exports, because changes to them cannot be detected.
    """
    return isinstance(tables, Warehouse) and 0 < tables.version(
        "reservations"
    ) <= tables.version(LEDGER)


def read_ledger(tables: TableSource, months: MonthRange | None = None) -> DataFrame:
    """Read the published ledger if it is current; otherwise build it from the much larger reservations table."""
    if not has_current_ledger(tables):
        return kpis.build_stay_ledger(tables.read("reservations"), months)
    ledger = tables.read(LEDGER)
    return ledger if months is None else ledger.filter(F.col("month").between(*months))


def refresh_kpi_tables(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild `unit_nights`, `monthly_kpis` and `monthly_source_mix` from all reservations."""
    reservations = warehouse.read("reservations")
    ledger = kpis.repartition_by_property(
        kpis.compact_ledger(kpis.build_stay_ledger(reservations))
    )
    with warehouse.transaction():
        _publish_ledger_and_nights(warehouse, ledger, kpis.unit_nights(reservations))
        publish_monthly_tables(warehouse, as_of)


def update_kpi_tables(
    warehouse: Warehouse, as_of: date, before: DataFrame, after: DataFrame
) -> None:
    """Incrementally update the KPI tables from the `before` and `after` versions of the changed stays.

    The changed stays are reversed and re-entered in the ledger, and only the month partitions containing their
    old or new nights are rewritten. Unaffected nights and aggregates are copied without a shuffle.
    """
    changed_entries = kpis.build_stay_ledger(before.unionByName(after))
    months = warehouse.periods_of(
        "unit_nights", changed_entries.selectExpr("month AS night")
    )
    changed_ids = before.selectExpr("id AS reservation_id")
    stored_nights = warehouse.read("unit_nights", months)
    candidate_nights, other_nights = split_by_bloom_filter(
        stored_nights,
        build_bloom_filter(changed_ids, "reservation_id"),
        "reservation_id",
    )
    unchanged_nights = other_nights.union(
        candidate_nights.join(changed_ids, "reservation_id", "left_anti")
    )
    bloom_filter = materialize(build_bloom_filter(changed_entries, *PROPERTY_MONTH_KEY))
    candidate_entries, other_entries = split_by_bloom_filter(
        warehouse.read(LEDGER), bloom_filter, *PROPERTY_MONTH_KEY
    )
    ledger = other_entries.unionByName(
        kpis.apply_ledger_changes(candidate_entries, before, after)
    )
    with warehouse.transaction():
        _publish_ledger_and_nights(
            warehouse, ledger, unchanged_nights.union(kpis.unit_nights(after)), months
        )
        _update_monthly_tables(warehouse, as_of, bloom_filter)


def _publish_ledger_and_nights(
    warehouse: Warehouse, ledger: DataFrame, nights: DataFrame, months: Periods = None
) -> None:
    # Sort by year so that readers can use Parquet statistics to skip the years they do not need.
    tables = {
        LEDGER: ledger.sortWithinPartitions(F.year("month"), *kpis.LEDGER_KEY),
        "unit_nights": nights,
    }
    with small_splits(warehouse.spark):
        warehouse.publish(tables, periods={"unit_nights": months})


def _update_monthly_tables(
    warehouse: Warehouse, as_of: date, bloom_filter: DataFrame
) -> None:
    """Re-aggregate the property months that match the Bloom filter.

    All other rows keep their sales figures and have their capacity recomputed for `as_of`.
    """
    units = warehouse.read("rental_units")
    entries, _ = split_by_bloom_filter(
        warehouse.read(LEDGER), bloom_filter, *PROPERTY_MONTH_KEY
    )
    _, unchanged_sales = split_by_bloom_filter(
        warehouse.read("monthly_kpis"), bloom_filter, *PROPERTY_MONTH_KEY
    )
    _, unchanged_mix = split_by_bloom_filter(
        warehouse.read("monthly_source_mix"), bloom_filter, *PROPERTY_MONTH_KEY
    )
    warehouse.publish(
        {
            "monthly_kpis": kpis.with_capacity_kpis(
                unchanged_sales, units, as_of
            ).union(kpis.monthly_kpis(entries, units, as_of)),
            "monthly_source_mix": unchanged_mix.union(kpis.monthly_source_mix(entries)),
        }
    )


def publish_monthly_tables(warehouse: Warehouse, as_of: date) -> None:
    """Aggregate the published ledger into the monthly tables, using the capacity calendar for `as_of`."""
    ledger = kpis.repartition_by_property(warehouse.read(LEDGER))
    units = warehouse.read("rental_units")
    warehouse.publish(
        {
            "monthly_kpis": kpis.monthly_kpis(ledger, units, as_of),
            "monthly_source_mix": kpis.monthly_source_mix(ledger),
        }
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return monthly row counts, nights and revenue per KPI table. Nights and revenue must match across tables."""

    def select_measures(
        table_name: str, date_col: str, nights_expr: str, revenue_expr: str
    ) -> DataFrame:
        df = warehouse.read(table_name).withColumn("month", month_of(date_col))
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            "month",
            f"{nights_expr} AS nights",
            f"double({revenue_expr}) AS revenue",
        )

    return (
        select_measures("unit_nights", "night", "1", "room_revenue_for_night")
        .union(
            select_measures("monthly_kpis", "month", "room_nights_sold", "room_revenue")
        )
        .union(select_measures("monthly_source_mix", "month", "nights", "revenue"))
        .groupBy("table_name", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("nights").alias("nights"),
            F.sum("revenue").alias("revenue"),
        )
    )
