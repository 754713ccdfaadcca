"""Expense and profit and loss (P&L) queries."""

from pyspark.sql import DataFrame, SparkSession

from staylytics.operators import finance, kpis
from staylytics.sources.exports import scan_table, scan_tables


def _load_monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    reservations, expenses, properties = scan_tables(
        spark, data_dir, "reservations", "expenses", "rental_properties"
    )
    return finance.compute_monthly_pnl(
        kpis.build_stay_ledger(reservations), expenses, properties
    )


def expenses_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum manually entered expenses by property, month and category, flagging totals included in a statement."""
    return finance.aggregate_expenses_by_category(
        *scan_tables(spark, data_dir, "expenses", "rental_properties")
    )


def estimated_ota_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly online travel agency (OTA) fees per property at the standard rates."""
    return finance.estimate_ota_fees(
        kpis.monthly_source_mix(
            kpis.build_stay_ledger(scan_table(spark, data_dir, "reservations"))
        )
    )


def turnover_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cleaning and linen costs from each property's per-booking fees."""
    reservations, properties = scan_tables(
        spark, data_dir, "reservations", "rental_properties"
    )
    return finance.compute_turnover_costs(
        kpis.aggregate_monthly_sales(kpis.build_stay_ledger(reservations)), properties
    )


def owner_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner's monthly P&L, including estimated OTA fees and per-booking costs."""
    return finance.owner_pnl(_load_monthly_pnl(spark, data_dir))


def recorded_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's monthly P&L, using only recorded commissions and entered expenses."""
    return finance.select_recorded_pnl(_load_monthly_pnl(spark, data_dir))


def pnl_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner and recorded P&L statements as ordered, signed line items."""
    return finance.build_pnl_statement(_load_monthly_pnl(spark, data_dir))


def pnl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly profit between the owner report and the dashboard."""
    return finance.reconcile_pnl(_load_monthly_pnl(spark, data_dir))


def revenue_basis_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue bridge from check-in basis to stay-night basis."""
    return finance.build_revenue_basis_bridge(
        scan_table(spark, data_dir, "reservations")
    )
