"""Queries for the owner portal."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylytics.functions.money import TOTAL_TYPE, cast_unrounded_to_double
from staylytics.operators import portal, scope
from staylytics.plans import dashboards, maintenance
from staylytics.queries.defaults import AS_OF, create_scratch_warehouse
from staylytics.sources.exports import ExportSource, scan_table, scan_tables


def active_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active properties with the columns needed for syncing and reporting."""
    return scope.get_active_properties(
        scan_table(spark, data_dir, "rental_properties")
    ).select(
        "property_id",
        "external_id",
        "name",
        "location",
        "owner_name",
        "owner_email",
        "currency",
        "mgmt_fee_pct",
    )


def live_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue-generating reservations (confirmed or checked out)."""
    return scope.filter_live_reservations(
        scan_table(spark, data_dir, "reservations")
    ).selectExpr(
        "id AS reservation_id",
        "property_id",
        "unit_id",
        "source",
        "status",
        "check_in",
        "check_out",
        "nights",
        "net_amount",
    )


def user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active properties each login email can access, with an admin flag."""
    return portal.list_user_properties(
        *scan_tables(
            spark, data_dir, "rental_properties", "owner_access", "portal_users"
        )
    )


def property_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List settings for every property, flagging mismatches between manual and synced unit counts."""
    return portal.list_property_settings(
        *scan_tables(spark, data_dir, "rental_properties", "rental_units")
    )


def reservation_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """List bookings of any status per property, newest first. The default range is three months back to two ahead."""
    reservations = scan_table(spark, data_dir, "reservations")
    return portal.list_reservations(
        reservations, *portal.get_listing_date_range(as_of, first, last)
    )


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 24 reports per property with their download availability."""
    return portal.get_report_history(scan_table(spark, data_dir, "monthly_reports"))


def owner_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return dashboard metrics for each owner, restricted to the properties they can access."""
    return cast_unrounded_to_double(
        dashboards.owner_dashboard(ExportSource(spark, data_dir), as_of)
    )


def publish_owner_portal(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    month: date = date(2025, 1, 1),
    first: date = date(2024, 7, 1),
    last: date = date(2025, 6, 30),
) -> DataFrame:
    """Publish the portal tabs for the given month and date range, and return their numbered rows per property."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    dashboards.publish_owner_portal(
        warehouse, dashboards.PortalOptions(as_of, month, first, last)
    )

    def read_tab(
        tab: str,
        position_expr: str,
        date_expr: str,
        label_expr: str = "NULL",
        amount_expr: str = "NULL",
    ) -> DataFrame:
        return warehouse.read(f"{dashboards.OWNER_PAGES}/{tab}").selectExpr(
            "property_id",
            f"'{tab}' AS tab",
            f"bigint({position_expr}) AS position",
            f"{date_expr} AS line_date",
            f"string({label_expr}) AS label",
            f"CAST({amount_expr} AS {TOTAL_TYPE}) AS amount",
        )

    row_number_expr = "row_number() OVER (PARTITION BY property_id ORDER BY month)"
    return (
        read_tab("overview", row_number_expr, "month", amount_expr="shown_revenue")
        .union(
            read_tab(
                "reservations", "position", "check_in", "reservation_id", "net_amount"
            )
        )
        .union(read_tab("pnl", "line_no", "month", "label", "amount"))
        .union(read_tab("reports", "position", "month", "if(available, pdf_url, NULL)"))
    )


def append_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submitted expense entries, append the valid ones, and return each entry's outcome."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return maintenance.append_expenses(warehouse, warehouse.read("expense_entries"))
