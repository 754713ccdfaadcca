"""Owner portal: access control, list views and expense form processing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.dates import month_of, report_month, shift_months
from staylytics.functions.formatting import format_date
from staylytics.functions.money import total
from staylytics.functions.stays import stay_nights
from staylytics.functions.text import stable_id
from staylytics.operators.comparisons import COMPARED_MEASURES, get_latest_kpis
from staylytics.operators.finance import build_zero_pnl
from staylytics.operators.joins import join_skewed_to_summary, union_by_name
from staylytics.operators.kpis import PROPERTY_MONTH_KEY, count_active_units
from staylytics.operators.ordering import with_row_number
from staylytics.operators.scope import (
    get_active_properties,
    with_property_id,
    filter_by_check_in,
)
from staylytics.sources.schemas import EXPENSE_CATEGORIES


def get_accessible_properties(
    properties: DataFrame, access: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the active properties that each login email can access. Emails are matched exactly.

    An email `is_admin` for all of its properties if any of its grants is an admin grant, but even
    an admin sees only the properties granted to them.
    """
    emails = users.filter("email IS NOT NULL").selectExpr("id AS user_id", "email")
    property_details = get_active_properties(properties).selectExpr(
        "property_id", "name AS property_name", "location", "currency", "mgmt_fee_pct"
    )
    grants = (
        access.join(emails, "user_id")
        .groupBy("email", "property_id")
        .agg(F.expr("bool_or(is_admin IS TRUE) AS admin_link"))
        .join(property_details, "property_id")
    )
    admin_flags = grants.groupBy("email").agg(F.bool_or("admin_link").alias("is_admin"))
    return join_skewed_to_summary(grants, admin_flags, ["email"]).drop("admin_link")


def list_user_properties(
    properties: DataFrame, access: DataFrame, users: DataFrame
) -> DataFrame:
    """Return `get_accessible_properties` rows with their `position` in each email's property menu."""
    menus = with_row_number(
        get_accessible_properties(properties, access, users),
        ["property_name", "property_id"],
        ["email"],
    )
    return menus.withColumn("position", F.col("position").cast("int"))


def list_property_settings(properties: DataFrame, units: DataFrame) -> DataFrame:
    """List property settings by name, flagging manual unit counts that differ from the synced active unit count."""
    setting_columns = (
        "name",
        "location",
        "currency",
        "mgmt_fee_pct",
        "cleaning_fee_per_turnover",
        "linen_fee_per_turnover",
        "total_units",
        "active",
    )
    numbered = with_row_number(
        with_property_id(properties).select("property_id", *setting_columns),
        ["name", "property_id"],
    )
    settings_with_units = numbered.join(
        count_active_units(units), "property_id", "left"
    ).fillna({"active_units": 0})
    return settings_with_units.selectExpr(
        "property_id",
        "position",
        *setting_columns,
        "active_units",
        "total_units IS DISTINCT FROM active_units AS units_differ",
    )


def get_listing_date_range(
    as_of: date, start_date: date | None = None, end_date: date | None = None
) -> tuple[date, date]:
    """Return the portal's check-in date range, defaulting to three months before `as_of` through two months after."""
    return start_date or shift_months(as_of, -3), end_date or shift_months(as_of, 2)


def list_reservations(
    reservations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """List each property's bookings of any status that check in from `start_date` to `end_date`, latest first."""
    detail_columns = (
        "check_in",
        "check_out",
        "source",
        "status",
        "guest_name",
        "net_amount",
        "ota_commission",
    )
    bookings = filter_by_check_in(reservations, start_date, end_date).filter(
        "property_id IS NOT NULL"
    )
    numbered = with_row_number(
        bookings.select("id", "property_id", *detail_columns),
        [F.desc("check_in"), "id"],
        ["property_id"],
    )
    return numbered.select(
        F.col("id").alias("reservation_id"),
        "property_id",
        "position",
        *detail_columns,
        stay_nights().alias("nights"),
    )


def get_report_history(reports: DataFrame, limit: int = 24) -> DataFrame:
    """Return each property's latest reports and whether each can be downloaded."""
    recency_window = Window.partitionBy("property_id").orderBy(F.desc("month"), "id")
    history = reports.filter("property_id IS NOT NULL").select(
        *PROPERTY_MONTH_KEY,
        F.row_number().over(recency_window).alias("position"),
        format_date("month", "month").alias("month_label"),
        "pdf_url",
        "emailed_at",
        F.expr("(pdf_url != '') IS TRUE AS available"),
    )
    return history.filter(F.col("position") <= limit)


def build_owner_dashboard(
    accessible_properties: DataFrame,
    kpis: DataFrame,
    pnl: DataFrame,
    reservations: DataFrame,
    reports: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the metrics for each dashboard tab, for every row from `get_accessible_properties`.

    Metrics are computed once per property and then joined to each email that can access it.
    """
    tab_metrics = (
        get_latest_kpis(kpis, as_of).select(
            "property_id", F.struct("month", *COMPARED_MEASURES).alias("latest")
        ),
        filter_by_check_in(reservations, *get_listing_date_range(as_of))
        .groupBy("property_id")
        .agg(F.count("*").alias("listed")),
        pnl.filter(F.col("month") == report_month(as_of)).select(
            "property_id", "dashboard"
        ),
        get_report_history(reports).select("property_id", "available"),
    )
    property_metrics = (
        union_by_name(tab_metrics)
        .groupBy("property_id")
        .agg(
            *(F.max(name).alias(name) for name in ("latest", "listed", "dashboard")),
            F.count_if("available").alias("downloads"),
        )
    )
    return join_skewed_to_summary(
        accessible_properties, property_metrics, ["property_id"], "left"
    ).select(
        "email",
        "property_id",
        "is_admin",
        F.col("latest.month").alias("latest_month"),
        *(
            f"latest.{name}"
            for name in ("room_revenue", "occupancy_rate", "adr", "revpar")
        ),
        F.zeroifnull("listed").alias("listed_reservations"),
        F.coalesce("dashboard", build_zero_pnl("dashboard"))["net_profit_owner"].alias(
            "net_profit_owner"
        ),
        F.zeroifnull("downloads").alias("reports_available"),
    )


def validate_expense_entries(
    entries: DataFrame, accessible_properties: DataFrame
) -> DataFrame:
    """Add an `outcome` to each expense entry: `appended`, or the first validation rule that it fails."""
    permissions = accessible_properties.selectExpr(
        "email AS user_email", "property_id", "is_admin"
    )
    outcome = (
        F.when(F.expr("is_admin IS NOT TRUE"), "forbidden")
        .when(F.isnull("month"), "bad_month")
        .when(
            F.isnull("category") | ~F.col("category").isin(*EXPENSE_CATEGORIES),
            "bad_category",
        )
        .when(F.expr("amount IS NULL OR amount < 0"), "bad_amount")
        .otherwise("appended")
    )
    return entries.join(permissions, ["user_email", "property_id"], "left").select(
        *entries.columns, outcome.alias("outcome")
    )


def build_expense_rows(validated_entries: DataFrame) -> DataFrame:
    """Convert accepted entries to expense rows. Ids are derived from `entry_id`, so they are stable across reruns."""
    return validated_entries.filter("outcome = 'appended'").select(
        stable_id("expense", F.col("entry_id").cast("string")).alias("id"),
        "property_id",
        month_of("month").alias("month"),
        "category",
        "amount",
        "note",
        F.col("user_email").alias("created_by"),
        F.col("submitted_at").alias("created_at"),
    )


def build_expense_confirmations(
    validated_entries: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return each entry's outcome and, if it was accepted, the new total for its property, month and category."""
    key = [*PROPERTY_MONTH_KEY, "category"]
    totals = expenses.groupBy(*key).agg(total("amount").alias("total"))
    confirmations = join_skewed_to_summary(
        validated_entries.withColumn("month", month_of("month")), totals, key, "left"
    )
    return confirmations.selectExpr(
        "entry_id",
        "outcome",
        *key,
        "amount",
        "if(outcome = 'appended', total, NULL) AS category_total",
    )
