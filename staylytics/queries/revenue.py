"""Queries for revenue management: the portfolio view, alerts and pricing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylytics.functions.money import TOTAL_TYPE, cast_unrounded_to_double
from staylytics.operators import portfolio, pricing
from staylytics.operators.pricing import HORIZON_DAYS
from staylytics.operators.scope import filter_by_active_properties, filter_by_property
from staylytics.plans import dashboards
from staylytics.queries.defaults import AS_OF, create_scratch_warehouse
from staylytics.sources.exports import scan_table

_RECOMMENDATION_COLUMNS = (
    "property_id",
    "night",
    "booked",
    "occupancy_pct",
    "bucket",
    "rate_change",
    "baseline_rate",
    "target_rate",
)


def _read_stays(
    spark: SparkSession, data_dir: str, property_id: str | None = None
) -> DataFrame:
    return filter_by_property(scan_table(spark, data_dir, "reservations"), property_id)


def _read_stays_and_properties(
    spark: SparkSession, data_dir: str, property_id: str | None = None
) -> list[DataFrame]:
    properties = filter_by_property(
        scan_table(spark, data_dir, "rental_properties"), property_id, "id"
    )
    return [_read_stays(spark, data_dir, property_id), properties]


def _build_recommendations(
    tables: list[DataFrame], as_of: date, horizon: int, count_empty_as_zero: bool
) -> DataFrame:
    pricing_tiers = pricing.assign_pricing_tiers(
        pricing.compute_forward_occupancy(*tables, as_of, horizon), count_empty_as_zero
    )
    return pricing.pricing_recommendations(
        pricing_tiers, pricing.compute_baseline_rates(*tables, as_of)
    )


def publish_revenue_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
    horizon: int = 90,
    look_back: int = 365,
) -> DataFrame:
    """Publish the five manager dashboard pages and return the headline, alert, pricing and channel rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    dashboards.publish_revenue_dashboard(
        warehouse, dashboards.DashboardOptions(as_of, property_id, horizon, look_back)
    )

    def read_page(name: str) -> DataFrame:
        return warehouse.read(f"{dashboards.MANAGER_PAGES}/{name}")

    def project_section(df: DataFrame, section: str, **column_exprs: str) -> DataFrame:
        column_types = dict.fromkeys(
            ("property_id", "item", "property_name", "tag", "detail"), "string"
        ) | {"amount": TOTAL_TYPE}
        cast_exprs = (
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        return df.selectExpr(f"'{section}' AS section", *cast_exprs)

    measures = read_page("headline").unpivot("scope", None, "measure", "value")
    property_columns = {"property_id": "property_id", "property_name": "property_name"}
    return (
        project_section(measures, "headline", item="measure", amount="value")
        .union(
            project_section(
                read_page("alerts"),
                "alerts",
                item="kind",
                tag="level",
                detail="message",
                **property_columns,
            )
        )
        .union(
            project_section(
                read_page("pricing"),
                "pricing",
                item="night",
                tag="bucket",
                detail="rate_text",
                **property_columns,
            )
        )
        .union(
            project_section(
                read_page("channel_mix"), "channels", item="source", amount="revenue"
            )
        )
    )


def portfolio_headline(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
) -> DataFrame:
    """Return month-to-date revenue, run rate, OTA fees and upcoming revenue, overall and per active property."""
    headline = portfolio.portfolio_headline(
        *_read_stays_and_properties(spark, data_dir, property_id), as_of
    )
    return filter_by_property(headline, property_id, "scope")


def mtd_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
) -> DataFrame:
    """Return the portfolio's month-to-date revenue and bookings."""
    return portfolio.mtd_summary(_read_stays(spark, data_dir, property_id), as_of)


def pace_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
) -> DataFrame:
    """Forecast this month's portfolio revenue at the current run rate."""
    return portfolio.pace_forecast(_read_stays(spark, data_dir, property_id), as_of)


def ota_leakage_mtd(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
) -> DataFrame:
    """Compute the portfolio's month-to-date revenue lost to OTA fees."""
    return portfolio.ota_leakage_mtd(_read_stays(spark, data_dir, property_id), as_of)


def booked_ahead(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
) -> DataFrame:
    """Compute portfolio revenue from check-ins in the next 90 days."""
    return portfolio.booked_ahead(_read_stays(spark, data_dir, property_id), as_of)


def property_cards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return revenue and bookings per active property for the month to date and the next 30 days."""
    return portfolio.property_cards(*_read_stays_and_properties(spark, data_dir), as_of)


def alert_feed(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return alerts for active properties with many unsold nights next week or a low direct revenue share."""
    return portfolio.alert_feed(*_read_stays_and_properties(spark, data_dir), as_of)


def unsold_alerts(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the underlying metrics for the unsold-night alerts in `alert_feed`."""
    return portfolio.build_unsold_alerts(
        *_read_stays_and_properties(spark, data_dir), as_of
    )


def unsold_alerts_exact_week(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find properties with low occupancy next week, using a seven-night window for both bookings and capacity."""
    return portfolio.build_unsold_alerts(
        *_read_stays_and_properties(spark, data_dir), as_of, exact_week=True
    )


def direct_share_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the underlying metrics for the OTA dependence alerts in `alert_feed`."""
    return portfolio.build_direct_share_alerts(
        *_read_stays_and_properties(spark, data_dir), as_of
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking pace at 0, 7, 30 and 90 days before each month starts, compared with the prior year."""
    return portfolio.booking_pace(scan_table(spark, data_dir, "reservations"))


def forward_occupancy(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Count booked stays per active property for `as_of` and each of the next `horizon` nights."""
    return pricing.compute_forward_occupancy(
        *_read_stays_and_properties(spark, data_dir, property_id), as_of, horizon
    )


def baseline_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each active property's pricing baseline: its recent mean nightly rate by day of week and overall."""
    return cast_unrounded_to_double(
        pricing.compute_baseline_rates(
            *_read_stays_and_properties(spark, data_dir), as_of
        )
    )


def baseline_rates_to_date(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute `baseline_rates`, excluding stays that check in after `as_of`."""
    return cast_unrounded_to_double(
        pricing.compute_baseline_rates(
            *_read_stays_and_properties(spark, data_dir), as_of, until=as_of
        )
    )


def baseline_rate_by_dow(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the mean nightly rate per active property for each day of week with recent check-ins."""
    reservations, properties = _read_stays_and_properties(spark, data_dir)
    return cast_unrounded_to_double(
        filter_by_active_properties(
            pricing.compute_baseline_rate_by_dow(reservations, as_of), properties
        )
    )


def baseline_rate_overall(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the mean nightly rate for each active property with recent check-ins."""
    reservations, properties = _read_stays_and_properties(spark, data_dir)
    return cast_unrounded_to_double(
        filter_by_active_properties(
            pricing.compute_overall_baseline_rate(reservations, as_of), properties
        )
    )


def pricing_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Recommend a rate change and target rate for each active property and upcoming night."""
    recommendations = _build_recommendations(
        _read_stays_and_properties(spark, data_dir, property_id), as_of, horizon, False
    )
    return cast_unrounded_to_double(
        recommendations.select(*_RECOMMENDATION_COLUMNS, "suggestion", "rate_text")
    )


def pricing_recommendations_corrected(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return recommendations that treat unbooked nights as 0% occupancy, flagging differences from the default."""
    recommendations = _build_recommendations(
        _read_stays_and_properties(spark, data_dir, property_id), as_of, horizon, True
    )
    return cast_unrounded_to_double(
        recommendations.select(*_RECOMMENDATION_COLUMNS, "advice_differs")
    )


def pricing_buckets(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    property_id: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Group recommendations into raise, drop and steady buckets, ordered by date, with a count per bucket."""
    reservations, properties = _read_stays_and_properties(spark, data_dir, property_id)
    pricing_tiers = pricing.assign_pricing_tiers(
        pricing.compute_forward_occupancy(reservations, properties, as_of, horizon)
    )
    return pricing.pricing_buckets(pricing_tiers, properties)
