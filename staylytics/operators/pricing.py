"""Rate recommendations for upcoming nights, based on forward occupancy and day-of-week baseline rates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.dates import weekday
from staylytics.functions.formatting import format_date, format_fixed, rate_text
from staylytics.functions.money import cast_intermediate
from staylytics.functions.stays import (
    is_priced,
    listed_units,
    night_offsets,
    nightly_rate,
    overlaps_range,
)
from staylytics.operators.ordering import with_row_number
from staylytics.operators.scope import (
    get_active_properties,
    filter_by_check_in,
    filter_live_reservations,
)

HORIZON_DAYS = 60
BASELINE_DAYS_BACK = 90


@dataclass(frozen=True)
class PricingTier:
    """A rate adjustment rule. `condition` is a SQL predicate on `occupancy_pct` and `days_out`."""

    condition: str
    bucket: str
    rate_change: Decimal
    suggestion: str


# Tiers are evaluated in order; the first match for each night applies.
PRICING_TIERS = (
    PricingTier(
        "occupancy_pct >= 95", "raise", Decimal("0.20"), "↑ +15–25% (very full)"
    ),
    PricingTier(
        "occupancy_pct >= 85", "raise", Decimal("0.12"), "↑ +10–15% (filling fast)"
    ),
    PricingTier("occupancy_pct >= 70", "raise", Decimal("0.07"), "↑ +5–10%"),
    PricingTier(
        "occupancy_pct = 0 AND days_out <= 7",
        "drop",
        Decimal("-0.17"),
        "↓ −15–20% (empty close-in)",
    ),
    PricingTier(
        "occupancy_pct <= 15 AND days_out <= 14", "drop", Decimal("-0.12"), "↓ −10–15%"
    ),
    PricingTier(
        "occupancy_pct <= 30 AND days_out <= 14", "drop", Decimal("-0.07"), "↓ −5–10%"
    ),
    PricingTier("true", "steady", Decimal("0.00"), "Hold"),
)


def explode_upcoming_nights(
    reservations: DataFrame, as_of: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Explode live stays into one row per night from `as_of`, with `days_out` from 0 to `horizon`.

    Stays are clipped to the date range before exploding, which avoids a range join with the calendar.
    """
    end_date = as_of + timedelta(days=horizon)
    stays = filter_live_reservations(reservations).filter(
        overlaps_range(as_of, end_date)
    )
    return stays.withColumn("days_out", F.explode(night_offsets(as_of, end_date)))


def compute_forward_occupancy(
    reservations: DataFrame,
    properties: DataFrame,
    as_of: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute occupancy per active property and upcoming night, including nights with no stays.

    `booked` and `occupancy_pct` count an empty night as one booking and drive the default
    recommendations. `stays` and `true_occupancy_pct` use the actual count.
    """
    join_keys = ["property_id", "days_out"]
    stay_counts = (
        explode_upcoming_nights(reservations, as_of, horizon)
        .groupBy(*join_keys)
        .count()
    )
    calendar = get_active_properties(properties).select(
        "property_id",
        listed_units().alias("units"),
        F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("days_out"),
    )
    nights = calendar.join(stay_counts, join_keys, "left").withColumn(
        "night", F.date_add(F.lit(as_of), "days_out")
    )
    return nights.selectExpr(
        "property_id",
        "night",
        "days_out",
        "zeroifnull(count) AS stays",
        "greatest(stays, 1) AS booked",
        "units",
        "100 * booked / units AS occupancy_pct",
        "100 * stays / units AS true_occupancy_pct",
    )


def _aggregate_rate_totals(
    reservations: DataFrame, as_of: date, until: date | None, *group_cols: str
) -> DataFrame:
    start_date = as_of - timedelta(days=BASELINE_DAYS_BACK)
    stays = filter_by_check_in(
        filter_live_reservations(reservations), start_date, until
    ).filter(is_priced())
    grouped = stays.withColumn("weekday", weekday("check_in")).groupBy(
        "property_id", *group_cols
    )
    return grouped.agg(
        F.count("*").alias("stays"), F.sum(nightly_rate()).alias("rates")
    )


def _mean_rate(
    rate_sum: Column | str = "rates", stay_count: Column | str = "stays"
) -> Column:
    return cast_intermediate(F.try_divide(rate_sum, stay_count))


def compute_baseline_rate_by_dow(
    reservations: DataFrame, as_of: date, until: date | None = None
) -> DataFrame:
    """Compute the unweighted mean nightly rate of recent stays per property and check-in weekday.

    Future stays are included unless `until` limits the date range.
    """
    return (
        _aggregate_rate_totals(reservations, as_of, until, "weekday")
        .withColumn("weekday_rate", _mean_rate())
        .drop("rates")
    )


def compute_overall_baseline_rate(
    reservations: DataFrame, as_of: date, until: date | None = None
) -> DataFrame:
    """Compute each property's mean nightly rate over all baseline stays (not the mean of its weekday means)."""
    return (
        _aggregate_rate_totals(reservations, as_of, until)
        .withColumn("overall_rate", _mean_rate())
        .drop("rates")
    )


def compute_baseline_rates(
    reservations: DataFrame,
    properties: DataFrame,
    as_of: date,
    until: date | None = None,
) -> DataFrame:
    """Compute a baseline rate for every active property and day of week, falling back to the overall rate, then 0."""
    weekday_spine = get_active_properties(properties).selectExpr(
        "property_id", "explode(sequence(0, 6)) AS weekday"
    )
    totals = weekday_spine.join(
        _aggregate_rate_totals(reservations, as_of, until, "weekday"),
        ["property_id", "weekday"],
        "left",
    )
    property_window = Window.partitionBy("property_id")
    rates = totals.select(
        "property_id",
        "weekday",
        F.zeroifnull("stays").alias("stays"),
        _mean_rate().alias("weekday_rate"),
        _mean_rate(
            F.sum("rates").over(property_window), F.sum("stays").over(property_window)
        ).alias("overall_rate"),
    )
    return rates.withColumn(
        "baseline_rate", F.expr("coalesce(weekday_rate, overall_rate, 0)")
    )


def _get_matching_tier_field(tiers: Sequence[PricingTier], field_name: str) -> Column:
    """Return the given field of the first matching tier."""
    return F.coalesce(
        *(F.when(F.expr(tier.condition), getattr(tier, field_name)) for tier in tiers)
    )


def assign_pricing_tiers(
    occupancy: DataFrame,
    count_empty_as_zero: bool = False,
    tiers: Sequence[PricingTier] = PRICING_TIERS,
) -> DataFrame:
    """Assign a pricing tier to each row from `compute_forward_occupancy`.

    By default an empty night counts as one booking, so a vacant single-unit property appears full.
    Setting `count_empty_as_zero` is recommended; `advice_differs` flags rows where it changes the recommendation.
    """
    rate_change = _get_matching_tier_field(tiers, "rate_change").cast("decimal(3,2)")
    nights = occupancy.withColumn("default_change", rate_change)
    if count_empty_as_zero:
        nights = nights.withColumns(
            {"booked": F.col("stays"), "occupancy_pct": F.col("true_occupancy_pct")}
        )
    recommendation_cols = {
        "bucket": _get_matching_tier_field(tiers, "bucket"),
        "rate_change": rate_change,
        "suggestion": _get_matching_tier_field(tiers, "suggestion"),
        "advice_differs": rate_change != F.col("default_change"),
        "booked_text": F.concat_ws("/", "booked", "units"),
        "occupancy_text": F.concat(format_fixed(F.col("occupancy_pct"), 0), F.lit("%")),
    }
    return nights.withColumns(recommendation_cols).drop("default_change")


def pricing_recommendations(
    tiered_nights: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Add weekday baseline and target rates to `assign_pricing_tiers` output. The target is null without a baseline."""
    join_keys = ["property_id", "weekday"]
    return (
        tiered_nights.withColumn("weekday", weekday("night"))
        .join(baselines.select(*join_keys, "baseline_rate"), join_keys, "left")
        .withColumn(
            "target_rate", F.expr("nullif(baseline_rate, 0) * (1 + rate_change)")
        )
        .withColumn(
            "rate_text", rate_text(F.col("baseline_rate"), F.col("target_rate"))
        )
    )


def pricing_buckets(
    recommendations: DataFrame, properties: DataFrame, *extra_cols: str
) -> DataFrame:
    """Rank recommendations by date within each bucket, adding the bucket size and passing through `extra_cols`."""
    joined = recommendations.join(
        properties.selectExpr("id AS property_id", "name AS property_name"),
        "property_id",
    )
    detail_cols = (
        "property_id",
        "property_name",
        "night",
        "day_name",
        "booked_text",
        "rate_change",
        *extra_cols,
    )
    items = joined.withColumn("day_name", format_date("night", "short_day")).select(
        "bucket", *detail_cols
    )
    ranked = with_row_number(
        items,
        ["night", "property_name", "property_id"],
        within=["bucket"],
        size="bucket_size",
    )
    return ranked.select("bucket", "position", "bucket_size", *detail_cols)
