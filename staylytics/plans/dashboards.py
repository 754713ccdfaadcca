"""Build and publish the tables for the owner portal and the manager's revenue dashboard."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.dates import month_start, report_month
from staylytics.functions.money import round_half_up, cast_unrounded_to_double
from staylytics.operators import (
    channels,
    comparisons,
    finance,
    guests,
    kpis,
    portal,
    portfolio,
    pricing,
    runs,
)
from staylytics.operators.scope import (
    get_active_properties,
    with_property_id,
    filter_by_property,
)
from staylytics.plans.kpi_tables import read_ledger
from staylytics.sources.exports import TableSource
from staylytics.sources.scratch import checkpoint, materialize
from staylytics.sources.warehouse import Warehouse, read_between

OWNER_PAGES = "dashboards/owner"
MANAGER_PAGES = "dashboards/manager"
HORIZON_DAYS_RANGE = range(14, 91)
LOOKBACK_DAYS_RANGE = range(30, 366)


@dataclass(frozen=True)
class PortalOptions:
    """Owner portal filters: the statement `month` (any date within it) and the check-in date range.

    `month` defaults to the previous month. The range defaults to three months back through two months ahead.
    """

    as_of: date
    month: date | None = None
    first: date | None = None
    last: date | None = None

    @property
    def statement_month(self) -> date:
        return month_start(self.month or report_month(self.as_of))


@dataclass(frozen=True)
class DashboardOptions:
    """Manager dashboard filters: an optional property, plus the pricing horizon and channel lookback in days."""

    as_of: date
    property_id: str | None = None
    horizon: int = pricing.HORIZON_DAYS
    look_back: int = channels.LOOK_BACK_DAYS

    def __post_init__(self) -> None:
        ranges = {
            "horizon": (self.horizon, HORIZON_DAYS_RANGE),
            "look-back": (self.look_back, LOOKBACK_DAYS_RANGE),
        }
        for name, (days, allowed) in ranges.items():
            if days not in allowed:
                raise ValueError(
                    f"The {name} must be {allowed[0]} to {allowed[-1]} days, not {days}"
                )


def _read_access_tables(tables: TableSource) -> list[DataFrame]:
    return [
        tables.read(name)
        for name in ("rental_properties", "owner_access", "portal_users")
    ]


def _compute_recent_kpis(tables: TableSource, as_of: date) -> DataFrame:
    return kpis.monthly_kpis(
        read_ledger(tables, comparisons.get_overview_month_range(as_of)),
        tables.read("rental_units"),
        as_of,
    )


def owner_dashboard(tables: TableSource, as_of: date) -> DataFrame:
    """Build dashboard metrics for each portal user and each property they can access."""
    month = report_month(as_of)
    pnl = finance.compute_monthly_pnl(
        read_ledger(tables, (month, month)),
        tables.read("expenses").filter(F.col("month") == month),
        tables.read("rental_properties"),
    )
    return portal.build_owner_dashboard(
        portal.get_accessible_properties(*_read_access_tables(tables)),
        _compute_recent_kpis(tables, as_of),
        pnl,
        read_between(tables, "reservations", *portal.get_listing_date_range(as_of)),
        tables.read("monthly_reports"),
        as_of,
    )


def build_owner_pages(
    tables: TableSource, options: PortalOptions
) -> dict[str, DataFrame]:
    """Build one table per portal tab for properties accessible to at least one user. `access` maps users to properties."""
    as_of = options.as_of
    month = options.statement_month
    access = materialize(portal.list_user_properties(*_read_access_tables(tables)))
    accessible_properties = materialize(
        access.select("property_id", "mgmt_fee_pct").distinct()
    )

    def filter_accessible(df: DataFrame) -> DataFrame:
        return df.join(accessible_properties, "property_id", "left_semi")

    expenses = tables.read("expenses").filter(F.col("month") == month)
    pnl = finance.compute_monthly_pnl(
        read_ledger(tables, (month, month)), expenses, tables.read("rental_properties")
    )
    check_in_range = portal.get_listing_date_range(as_of, options.first, options.last)
    return {
        "access": access,
        "summary": owner_dashboard(tables, as_of),
        "overview": comparisons.build_overview_trend(
            filter_accessible(_compute_recent_kpis(tables, as_of)), as_of
        ),
        "reservations": portal.list_reservations(
            filter_accessible(read_between(tables, "reservations", *check_in_range)),
            *check_in_range,
        ),
        "pnl": finance.build_pnl_statement(
            finance.get_pnl_for_month(pnl, accessible_properties, month)
        ).filter("layout = 'dashboard'"),
        "reports": portal.get_report_history(
            filter_accessible(tables.read("monthly_reports"))
        ),
    }


def _build_scoped_pages(
    tables: TableSource, options: DashboardOptions
) -> dict[str, DataFrame]:
    """Build the portfolio and pricing pages, applying any property filter to the inputs for predicate pushdown."""
    as_of = options.as_of
    properties = tables.read("rental_properties")
    if options.property_id is not None:
        properties = properties.filter(F.col("id") == options.property_id)
        if get_active_properties(properties).isEmpty():
            raise ValueError(f"{options.property_id} is not an active property")
    reservations = filter_by_property(tables.read("reservations"), options.property_id)
    arrivals = filter_by_property(
        read_between(tables, "reservations", month_start(as_of)), options.property_id
    )

    property_names = with_property_id(properties).selectExpr(
        "property_id", "name AS property_name"
    )
    tiered_nights = pricing.assign_pricing_tiers(
        pricing.compute_forward_occupancy(
            reservations, properties, as_of, options.horizon
        )
    )
    recommendations = checkpoint(
        pricing.pricing_recommendations(
            tiered_nights,
            pricing.compute_baseline_rates(reservations, properties, as_of),
        )
    )
    headline = portfolio.portfolio_headline(arrivals, properties, as_of)
    return {
        "headline": headline.filter(
            F.col("scope") == (options.property_id or portfolio.PORTFOLIO_SCOPE)
        ),
        "alerts": property_names.join(
            portfolio.alert_feed(reservations, properties, as_of), "property_id"
        ),
        "property_cards": portfolio.property_cards(arrivals, properties, as_of),
        "pricing": pricing.pricing_buckets(
            recommendations,
            properties,
            "occupancy_text",
            "suggestion",
            "baseline_rate",
            "target_rate",
            "rate_text",
        ),
    }


def build_manager_pages(
    tables: TableSource, options: DashboardOptions
) -> dict[str, DataFrame]:
    """Build one table per panel of the portfolio, pricing, channel, performance and settings pages."""
    as_of = options.as_of
    scoped_pages = _build_scoped_pages(tables, options)
    reservations = tables.read("reservations")
    properties = tables.read("rental_properties")
    recent_reservations = read_between(tables, "reservations", month_start(as_of, -12))
    channel_totals = checkpoint(
        channels.aggregate_channel_totals(recent_reservations, as_of, options.look_back)
    )
    sales = kpis.aggregate_monthly_sales(
        read_ledger(tables, comparisons.get_pivot_month_range(as_of))
    )
    return scoped_pages | {
        "channel_mix": channels.channel_mix(channel_totals),
        "channel_summary": channels.summarize_channels(channel_totals),
        "repeat_guests": guests.find_repeat_ota_guests(reservations),
        "revenue_matrix": comparisons.build_revenue_matrix(sales, properties, as_of),
        "weekdays": channels.dow_profile(recent_reservations, as_of),
        "lead_times": channels.compute_lead_time_distribution(
            recent_reservations, as_of
        ),
        "source_quality": channels.compute_source_metrics(recent_reservations, as_of),
        "settings": portal.list_property_settings(
            properties, tables.read("rental_units")
        ),
        "sync_status": runs.get_sync_status(tables.read("sync_runs"), reservations),
        "commission_rates": channels.build_commission_lookup(reservations.sparkSession),
    }


def _publish_pages(
    warehouse: Warehouse, prefix: str, pages: dict[str, DataFrame]
) -> None:
    warehouse.publish(
        {f"{prefix}/{page}": cast_unrounded_to_double(df) for page, df in pages.items()}
    )


def publish_owner_portal(warehouse: Warehouse, options: PortalOptions) -> None:
    """Replace every tab of the portal, as `dashboards/owner/<tab>`, in one transaction."""
    pages = build_owner_pages(warehouse, options)
    # Round to cents from the exact decimal revenue, before it is cast to double on publish.
    pages["overview"] = pages["overview"].withColumn(
        "shown_revenue", round_half_up(F.col("room_revenue"))
    )
    _publish_pages(warehouse, OWNER_PAGES, pages)


def publish_revenue_dashboard(warehouse: Warehouse, options: DashboardOptions) -> None:
    """Overwrite all `dashboards/manager/<panel>` tables in a single transaction."""
    _publish_pages(warehouse, MANAGER_PAGES, build_manager_pages(warehouse, options))
