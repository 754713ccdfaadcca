"""Portfolio metrics for the manager dashboard: month-to-date totals, upcoming bookings, alerts and booking pace.

Except in `booking_pace`, a reservation's full revenue is attributed to its check-in
date. Currency is only a label and is ignored in aggregations.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.channels import (
    FLAT_COMMISSION,
    FRONT_DESK_SOURCES,
    LEAKAGE_SOURCES,
    is_source_in,
)
from staylytics.functions.dates import days_in_month, month_index, month_start, utc_date
from staylytics.functions.formatting import format_fixed
from staylytics.functions.money import TOTAL_TYPE, round_half_up, total
from staylytics.functions.stays import listed_units, nights_within, overlaps_range
from staylytics.operators.kpis import PROPERTY_MONTH_KEY, build_stay_ledger
from staylytics.operators.scope import (
    get_active_properties,
    filter_by_check_in,
    filter_live_reservations,
)

PORTFOLIO_SCOPE = "all"

# Alert thresholds (in percent) and message templates.
UNSOLD_RED_THRESHOLD_PCT = 60
UNSOLD_AMBER_THRESHOLD_PCT = 40
DIRECT_SHARE_AMBER_THRESHOLD_PCT = 5
UNSOLD_MESSAGE = "%d unsold nights in next 7 days (%s%% empty)"
DIRECT_SHARE_MESSAGE = "Direct bookings only %s%% of revenue — heavy OTA dependence"


def _aggregate_arrivals(
    reservations: DataFrame, as_of: date, days_ahead: int
) -> DataFrame:
    """Aggregate live check-ins per property for the month to date and the next `days_ahead` days."""
    stays = filter_by_check_in(
        filter_live_reservations(reservations),
        month_start(as_of),
        as_of + timedelta(days=days_ahead),
    )
    flags = {
        "arrived": F.col("check_in") <= as_of,
        "by_agency": is_source_in(LEAKAGE_SOURCES),
    }
    return (
        stays.withColumns(flags)
        .groupBy("property_id")
        .agg(
            F.expr("sum(net_amount) FILTER (WHERE arrived) AS revenue_mtd"),
            F.expr("count_if(arrived) AS bookings_mtd"),
            F.expr(
                "sum(net_amount) FILTER (WHERE arrived AND by_agency) AS agency_revenue_mtd"
            ),
            F.expr("sum(net_amount) FILTER (WHERE NOT arrived) AS revenue_ahead"),
            F.expr("count_if(NOT arrived) AS bookings_ahead"),
        )
    )


def _headline_agg_exprs(as_of: date, days_ahead: int) -> list[Column]:
    """Return the headline aggregate expressions over the output of `_aggregate_arrivals`."""
    revenue = total("revenue_mtd")
    run_rate_revenue = (revenue * days_in_month(F.lit(as_of))).cast(TOTAL_TYPE) / F.lit(
        as_of.day
    ).cast("decimal(10,0)")
    return [
        revenue.alias("revenue_mtd"),
        F.zeroifnull(F.sum("bookings_mtd")).alias("bookings_mtd"),
        round_half_up(run_rate_revenue).alias("pace_forecast"),
        round_half_up(total("agency_revenue_mtd") * FLAT_COMMISSION).alias(
            "ota_leakage"
        ),
        total("revenue_ahead").alias(f"booked_next_{days_ahead}"),
    ]


def _aggregate_portfolio_totals(
    reservations: DataFrame, as_of: date, days_ahead: int = 0
) -> DataFrame:
    return _aggregate_arrivals(reservations, as_of, days_ahead).agg(
        *_headline_agg_exprs(as_of, days_ahead)
    )


def mtd_summary(reservations: DataFrame, as_of: date) -> DataFrame:
    """Return one row with month-to-date revenue and bookings through `as_of`."""
    return _aggregate_portfolio_totals(reservations, as_of).select(
        "revenue_mtd", "bookings_mtd"
    )


def pace_forecast(reservations: DataFrame, as_of: date) -> DataFrame:
    """Return one row with full-month revenue extrapolated from the month-to-date daily average."""
    return _aggregate_portfolio_totals(reservations, as_of).select("pace_forecast")


def ota_leakage_mtd(reservations: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the flat-rate commission on month-to-date OTA revenue."""
    return _aggregate_portfolio_totals(reservations, as_of).select("ota_leakage")


def booked_ahead(
    reservations: DataFrame, as_of: date, days_ahead: int = 90
) -> DataFrame:
    """Return one row with the revenue from check-ins in the `days_ahead` days after `as_of`."""
    return _aggregate_portfolio_totals(reservations, as_of, days_ahead).select(
        f"booked_next_{days_ahead}"
    )


def portfolio_headline(
    reservations: DataFrame, properties: DataFrame, as_of: date, days_ahead: int = 90
) -> DataFrame:
    """Compute headline metrics for each active property and the `all` scope in a single scan.

    The `all` scope also includes reservations for inactive and unknown properties.
    """
    scopes = get_active_properties(properties).selectExpr(
        "property_id", "property_id AS own_scope"
    )
    metrics = _aggregate_arrivals(reservations, as_of, days_ahead).join(
        scopes, "property_id", "full"
    )
    scoped = metrics.withColumn(
        "scope",
        F.explode(F.array_compact(F.array("own_scope", F.lit(PORTFOLIO_SCOPE)))),
    )
    portfolio_placeholder = properties.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(PORTFOLIO_SCOPE).alias("scope")
    )
    by_scope = scoped.unionByName(
        portfolio_placeholder, allowMissingColumns=True
    ).groupBy("scope")
    return by_scope.agg(*_headline_agg_exprs(as_of, days_ahead))


def property_cards(
    reservations: DataFrame, properties: DataFrame, as_of: date, days_ahead: int = 30
) -> DataFrame:
    """Return month-to-date and upcoming revenue and bookings for each active property."""
    cards = get_active_properties(properties).join(
        _aggregate_arrivals(reservations, as_of, days_ahead), "property_id", "left"
    )
    return cards.selectExpr(
        "property_id",
        "name AS property_name",
        "total_units",
        "zeroifnull(revenue_mtd) AS revenue_mtd",
        "zeroifnull(bookings_mtd) AS bookings_mtd",
        f"zeroifnull(revenue_ahead) AS revenue_next_{days_ahead}",
        f"zeroifnull(bookings_ahead) AS bookings_next_{days_ahead}",
    )


def build_unsold_alerts(
    reservations: DataFrame,
    properties: DataFrame,
    as_of: date,
    exact_week: bool = False,
) -> DataFrame:
    """Return active properties above the vacancy threshold for the coming week, with an alert `level`.

    Capacity covers seven nights, but sold nights are counted over eight dates (`as_of` plus the next
    seven), which understates vacancy. Set `exact_week` to count seven dates.
    """
    end_date = as_of + timedelta(days=6 if exact_week else 7)
    stays = filter_live_reservations(reservations).filter(
        overlaps_range(as_of, end_date)
    )
    sold_nights = stays.groupBy("property_id").agg(
        F.sum(nights_within(as_of, end_date)).alias("nights")
    )
    weekly_sales = get_active_properties(properties).join(
        sold_nights, "property_id", "left"
    )
    vacancy = weekly_sales.withColumn("units", listed_units()).selectExpr(
        "property_id",
        "zeroifnull(nights) AS sold",
        "7L * units AS available",
        "available - sold AS unsold",
        "100 * unsold / available AS unsold_pct",
        f"if(unsold_pct > {UNSOLD_RED_THRESHOLD_PCT}, 'red', 'amber') AS level",
    )
    return vacancy.filter(
        f"available > 0 AND unsold_pct > {UNSOLD_AMBER_THRESHOLD_PCT}"
    )


def build_direct_share_alerts(
    reservations: DataFrame, properties: DataFrame, as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Return active properties with positive recent revenue and a direct booking share below the threshold."""
    stays = filter_by_check_in(
        filter_live_reservations(reservations),
        as_of - timedelta(days=lookback_days),
        as_of,
    )
    revenue_by_property = stays.groupBy("property_id").agg(
        total("net_amount").alias("revenue"),
        total(F.when(is_source_in(FRONT_DESK_SOURCES), F.col("net_amount"))).alias(
            "direct_revenue"
        ),
    )
    return (
        revenue_by_property.filter(
            f"revenue > 0 AND 100 * direct_revenue < {DIRECT_SHARE_AMBER_THRESHOLD_PCT} * revenue"
        )
        .join(get_active_properties(properties), "property_id", "left_semi")
        .selectExpr(
            "*",
            "double(100 * direct_revenue) / double(revenue) AS direct_pct",
            "'amber' AS level",
        )
    )


def alert_feed(
    reservations: DataFrame,
    properties: DataFrame,
    as_of: date,
    exact_week: bool = False,
) -> DataFrame:
    """Union the unsold-night and direct-share alerts into one feed of formatted messages."""

    def to_feed_rows(alerts: DataFrame, kind: str, message: Column) -> DataFrame:
        return alerts.select(
            "property_id", F.lit(kind).alias("kind"), "level", message.alias("message")
        )

    unsold_message = F.format_string(
        UNSOLD_MESSAGE, "unsold", format_fixed(F.col("unsold_pct"), 0)
    )
    direct_share_message = F.format_string(
        DIRECT_SHARE_MESSAGE, format_fixed(F.col("direct_pct"), 1)
    )
    return to_feed_rows(
        build_unsold_alerts(reservations, properties, as_of, exact_week),
        "unsold",
        unsold_message,
    ).union(
        to_feed_rows(
            build_direct_share_alerts(reservations, properties, as_of),
            "direct_share",
            direct_share_message,
        )
    )


def booking_pace(
    reservations: DataFrame, days_before: Sequence[int] = (0, 7, 30, 90)
) -> DataFrame:
    """Compute on-the-books nights and revenue at each cutoff before month start, with prior-year nights."""
    valid_reservations = reservations.filter(
        "property_id IS NOT NULL AND booked_at IS NOT NULL"
    )
    ledger = build_stay_ledger(valid_reservations).withColumn(
        "days_early", F.datediff("month", utc_date("booked_at"))
    )
    cutoffs = (
        F.struct(
            F.lit(days).alias("days_before"),
            F.expr(f"sum(if(days_early > {days}, room_nights, 0)) AS nights_on_books"),
            round_half_up(
                F.expr(f"zeroifnull(sum(revenue) FILTER (WHERE days_early > {days}))")
            ).alias("revenue_on_books"),
        )
        for days in days_before
    )
    monthly_pace = ledger.groupBy(*PROPERTY_MONTH_KEY).agg(
        F.array(*cutoffs).alias("cutoffs"), F.sum("room_nights").alias("total_nights")
    )
    prior_year_window = (
        Window.partitionBy("property_id")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return (
        monthly_pace.withColumn(
            "last_year", F.first("cutoffs.nights_on_books").over(prior_year_window)
        )
        .select("*", F.posexplode_outer("cutoffs").alias("place", "cutoff"))
        .selectExpr(
            *PROPERTY_MONTH_KEY,
            "cutoff.*",
            "total_nights",
            "last_year[place] AS nights_last_year",
        )
    )
