"""Queries for monthly KPIs, period comparisons and trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.dates import report_month
from staylytics.functions.money import cast_unrounded_to_double
from staylytics.operators import comparisons, kpis
from staylytics.operators.kpis import MonthRange
from staylytics.plans import kpi_tables
from staylytics.plans.monthly_report import ReportOptions, build_report_pack
from staylytics.queries.defaults import AS_OF, PORTAL_URL, create_scratch_warehouse
from staylytics.sources.exports import ExportSource, scan_table


def _load_ledger(
    spark: SparkSession, data_dir: str, months: MonthRange | None = None
) -> DataFrame:
    return kpis.build_stay_ledger(scan_table(spark, data_dir, "reservations"), months)


def _load_monthly_kpis(
    spark: SparkSession, data_dir: str, as_of: date, months: MonthRange | None = None
) -> DataFrame:
    return kpis.monthly_kpis(
        _load_ledger(spark, data_dir, months),
        scan_table(spark, data_dir, "rental_units"),
        as_of,
    )


def _load_report_year_kpis(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return _load_monthly_kpis(
        spark, data_dir, as_of, comparisons.trend_months(report_month(as_of))
    )


def unit_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each live stay into one row per night, allocating revenue evenly."""
    return kpis.unit_nights(scan_table(spark, data_dir, "reservations"))


def available_room_nights(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each property's monthly capacity from its active units."""
    return kpis.available_room_nights(
        scan_table(spark, data_dir, "rental_units"), as_of
    )


def monthly_kpis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute revenue, occupancy, average daily rate (ADR) and RevPAR per property and month."""
    return cast_unrounded_to_double(_load_monthly_kpis(spark, data_dir, as_of))


def monthly_kpis_full_final_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute `monthly_kpis` with next month's capacity based on the full month instead of a single day."""
    units = scan_table(spark, data_dir, "rental_units")
    return cast_unrounded_to_double(
        kpis.monthly_kpis(
            _load_ledger(spark, data_dir), units, as_of, full_final_month=True
        )
    )


def monthly_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and nights by property, month and sales channel."""
    return cast_unrounded_to_double(
        kpis.monthly_source_mix(_load_ledger(spark, data_dir))
    )


def ranked_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by descending revenue within each property and month."""
    return kpis.rank_sources(kpis.monthly_source_mix(_load_ledger(spark, data_dir)))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five channels by revenue for each property and month."""
    return kpis.get_top_sources(kpis.monthly_source_mix(_load_ledger(spark, data_dir)))


def alos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average length of stay (ALOS) per property and check-in month."""
    return kpis.compute_alos(scan_table(spark, data_dir, "reservations"))


def portfolio_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up monthly KPIs to location, currency and portfolio level."""
    properties = scan_table(spark, data_dir, "rental_properties")
    return cast_unrounded_to_double(
        kpis.rollup_portfolio_kpis(
            _load_monthly_kpis(spark, data_dir, as_of), properties
        )
    )


def refresh_kpi_tables(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the three derived tables and return control totals computed from the published data."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    kpi_tables.refresh_kpi_tables(warehouse, as_of)
    return kpi_tables.compute_control_totals(warehouse)


def month_kpis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return KPIs per active property for last month and both comparison months, zero-filling months with no sales."""
    period_keys = comparisons.build_period_keys(
        scan_table(spark, data_dir, "rental_properties"), report_month(as_of)
    )
    return cast_unrounded_to_double(
        comparisons.lookup_monthly_kpis(
            _load_report_year_kpis(spark, data_dir, as_of), period_keys
        )
    )


def comparison_pack(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return KPIs, ALOS and profit per active property for last month and both comparison months."""
    pack = build_report_pack(
        ExportSource(spark, data_dir), ReportOptions(as_of, PORTAL_URL)
    )
    periods = pack.unpivot(
        "property_id", list(comparisons.PERIOD_MONTH_OFFSETS), "period", "figures"
    )
    fields = ("month", "kpis.*", "alos", "pnl.gross_revenue", "pnl.net_profit_owner")
    return cast_unrounded_to_double(
        periods.select(
            "property_id", "period", *(F.col(f"figures.{name}") for name in fields)
        )
    )


def kpi_deltas(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute month-over-month and year-over-year changes in last month's headline KPIs per active property."""
    properties = scan_table(spark, data_dir, "rental_properties")
    comparison = comparisons.build_kpi_comparison(
        properties, _load_report_year_kpis(spark, data_dir, as_of), report_month(as_of)
    )
    return cast_unrounded_to_double(comparisons.compute_kpi_deltas(comparison))


def revenue_trend(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return revenue, occupancy and ADR per property for the 13 months ending last month."""
    return comparisons.build_revenue_trend(
        _load_report_year_kpis(spark, data_dir, as_of), report_month(as_of)
    )


def overview_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each property's dashboard time series starting a year ago, including future months with bookings."""
    recent_kpis = _load_monthly_kpis(
        spark, data_dir, as_of, comparisons.get_overview_month_range(as_of)
    )
    return cast_unrounded_to_double(
        comparisons.build_overview_trend(recent_kpis, as_of)
    )


def latest_kpis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the dashboard headline KPIs for each property's latest booked month, which may be in the future."""
    recent_kpis = _load_monthly_kpis(
        spark, data_dir, as_of, comparisons.get_overview_month_range(as_of)
    )
    return cast_unrounded_to_double(comparisons.get_latest_kpis(recent_kpis, as_of))


def latest_kpis_to_date(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each property's latest monthly KPIs, excluding months that start after `as_of`."""
    recent_kpis = _load_monthly_kpis(
        spark, data_dir, as_of, comparisons.get_overview_month_range(as_of, until=as_of)
    )
    return cast_unrounded_to_double(
        comparisons.get_latest_kpis(recent_kpis, as_of, until=as_of)
    )


def revenue_pivot(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the month-by-property revenue matrix for the last 14 months in long format, zero-filling gaps."""
    sales = kpis.aggregate_monthly_sales(
        _load_ledger(spark, data_dir, comparisons.get_pivot_month_range(as_of))
    )
    return cast_unrounded_to_double(
        comparisons.build_revenue_matrix(
            sales, scan_table(spark, data_dir, "rental_properties"), as_of
        )
    )
