"""Portfolio-wide analysis of sales channels and booking patterns, by check-in date.

Day-based lookback windows and the lead-time distribution include future stays unless bounded by `until`.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.functions.channels import (
    COMMISSION_RATES,
    DIRECT_SOURCES,
    FLAT_COMMISSION,
    Rates,
    normalized_channel,
    commission_rate,
    is_source_in,
    source_or_direct,
)
from staylytics.functions.dates import month_of, shift_months, weekday
from staylytics.functions.formatting import format_date
from staylytics.functions.money import TOTAL_TYPE, round_half_up, total
from staylytics.functions.stays import (
    is_cancelled,
    is_priced,
    lead_days,
    nightly_rate,
    stay_nights,
)
from staylytics.operators.ordering import with_row_number
from staylytics.operators.scope import filter_by_check_in, filter_live_reservations
from staylytics.sources.scratch import checkpoint

LOOK_BACK_DAYS = 90

# Lead-time bucket labels and inclusive upper bounds; the last bucket is unbounded. Only a booking made
# after check-in is "Same day"; a lead time of 0 falls under "1-7 days".
LEAD_TIME_LABELS = ("Same day", "1-7 days", "8-30 days", "31-90 days", "90+ days")
LEAD_TIME_LIMITS = (-1, 7, 30, 90)

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _mean(value: Column) -> Column:
    """Return the mean of the non-null decimals, rounded to two places, or 0 if there are none."""
    # Spark's `avg` rounds to a few extra decimal places first, which would cause double rounding.
    return round_half_up(F.zeroifnull(F.try_divide(F.sum(value), F.count(value))))


def _percent(numerator: Column, denominator: Column) -> Column:
    return round_half_up(
        F.try_divide((numerator * 100).cast(TOTAL_TYPE), denominator), 1
    )


def with_commission_rate(df: DataFrame, rates: Rates = COMMISSION_RATES) -> DataFrame:
    """Add the standard `fee_rate` of each row's source."""
    with_channel = df.withColumn("_channel", normalized_channel())
    return with_channel.withColumn(
        "fee_rate", commission_rate(F.col("_channel"), rates)
    ).drop("_channel")


def build_commission_lookup(
    spark: SparkSession, rates: Rates = COMMISSION_RATES
) -> DataFrame:
    """Build a lookup table of each agency's standard `fee_rate`."""
    sources = spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(rates))).alias("source")
    )
    return with_commission_rate(sources, rates)


def aggregate_channel_totals(
    reservations: DataFrame,
    as_of: date,
    days_back: int = LOOK_BACK_DAYS,
    until: date | None = None,
    rates: Rates = COMMISSION_RATES,
) -> DataFrame:
    """Aggregate recent bookings, revenue and estimated fees per source. Source names are not normalized."""
    stays = filter_by_check_in(
        filter_live_reservations(reservations), as_of - timedelta(days=days_back), until
    )
    by_source = stays.groupBy(source_or_direct().alias("source")).agg(
        F.count("*").alias("bookings"), total("net_amount").alias("revenue")
    )
    return with_commission_rate(by_source, rates).withColumn(
        "fee_paid", round_half_up(F.expr("revenue * fee_rate"))
    )


def channel_mix(totals: DataFrame) -> DataFrame:
    """Rank `aggregate_channel_totals` rows by revenue and add shares. Return no rows if total revenue is 0."""
    ranked = with_row_number(checkpoint(totals), [F.desc("revenue"), "source"])
    with_grand_total = ranked.withColumn("whole", ranked.agg(total("revenue")).scalar())
    return with_grand_total.filter("whole != 0").select(
        "source",
        F.col("position").cast("int"),
        "bookings",
        "revenue",
        _percent(F.col("revenue"), F.col("whole")).alias("share_pct"),
        "fee_rate",
        "fee_paid",
    )


def summarize_channels(
    totals: DataFrame, target_share: Decimal = Decimal("0.25")
) -> DataFrame:
    """Summarize fees, the direct revenue share, and the commission saved if that share rose to `target_share`."""
    grand_totals = totals.agg(
        total("revenue").alias("total_revenue"),
        total("fee_paid").alias("total_fees"),
        total(F.when(is_source_in(DIRECT_SOURCES), F.col("revenue"))).alias(
            "direct_revenue"
        ),
    )
    revenue = F.col("total_revenue")
    direct_revenue = F.col("direct_revenue")
    savings = F.greatest(
        (revenue * target_share - direct_revenue) * FLAT_COMMISSION, F.lit(0)
    )
    return grand_totals.filter(revenue != 0).withColumns(
        {
            "direct_share_pct": _percent(direct_revenue, revenue),
            "savings_at_target": round_half_up(savings),
        }
    )


def compute_source_metrics(
    reservations: DataFrame, as_of: date, months: int = 6
) -> DataFrame:
    """Compute volume, value, stay length and cancellation rate per source for check-ins within `months` of `as_of`."""
    bookings = filter_by_check_in(
        reservations, shift_months(as_of, -months), shift_months(as_of, months)
    )
    mean_nights = F.sum(stay_nights()).cast("decimal(18,0)") / F.count("*")
    by_source = bookings.groupBy(source_or_direct().alias("source")).agg(
        F.count("*").alias("bookings"),
        _mean(F.col("net_amount")).alias("avg_value"),
        round_half_up(mean_nights, precision=12).alias("avg_nights"),
        _percent(F.count_if(is_cancelled()), F.count("*")).alias("cancel_pct"),
    )
    ranked = with_row_number(checkpoint(by_source), [F.desc("bookings"), "source"])
    return ranked.select(
        "source", F.col("position").cast("int"), *by_source.columns[1:]
    )


def compute_commission_variance(
    reservations: DataFrame, rates: Rates = COMMISSION_RATES
) -> DataFrame:
    """Compare recorded commission with the standard rate per property, check-in month and agency."""
    stays = (
        filter_live_reservations(reservations)
        .withColumn("channel", normalized_channel())
        .filter(F.col("channel").isin(*rates))
    )
    fees = stays.groupBy(
        "property_id", month_of("check_in").alias("month"), "channel"
    ).agg(
        F.count("*").alias("bookings"),
        F.expr(
            "count_if(net_amount > 0 AND zeroifnull(ota_commission) = 0) AS without_commission"
        ),
        total("ota_commission").alias("recorded_fees"),
        round_half_up(
            total("net_amount") * commission_rate(F.col("channel"), rates)
        ).alias("expected_fees"),
    )
    return fees.withColumn(
        "gap", F.expr("expected_fees - recorded_fees").cast(TOTAL_TYPE)
    )


def dow_profile(
    reservations: DataFrame, as_of: date, months_back: int = 6
) -> DataFrame:
    """Compute bookings and mean nightly rate per check-in weekday. Stays without a rate only affect the count."""
    stays = filter_by_check_in(
        filter_live_reservations(reservations), shift_months(as_of, -months_back), as_of
    )
    return stays.groupBy(weekday("check_in").alias("weekday")).agg(
        format_date(F.min("check_in"), "day").alias("day_name"),
        F.count("*").alias("bookings"),
        _mean(nightly_rate()).alias("avg_rate"),
    )


def compute_lead_time_distribution(
    reservations: DataFrame,
    as_of: date,
    months_back: int = 12,
    until: date | None = None,
    same_day_includes_zero: bool = False,
) -> DataFrame:
    """Compute the booking count and mean booking value per lead-time bucket.

    `same_day_includes_zero` puts bookings made on the check-in date in "Same day" instead of "1-7 days".
    """
    limits = (0, *LEAD_TIME_LIMITS[1:]) if same_day_includes_zero else LEAD_TIME_LIMITS
    stays = filter_by_check_in(
        filter_live_reservations(reservations), shift_months(as_of, -months_back), until
    )
    with_lead_time = stays.filter("booked_at IS NOT NULL").withColumn(
        "lead", lead_days()
    )
    bucket_index = F.expr(" + ".join(f"int(lead > {limit})" for limit in limits))
    buckets = with_lead_time.groupBy(bucket_index.alias("bucket")).agg(
        F.count("*").alias("bookings"), _mean(F.col("net_amount")).alias("avg_value")
    )
    label = F.get(F.lit(list(LEAD_TIME_LABELS)), "bucket")
    return buckets.select("bucket", label.alias("lead_time"), "bookings", "avg_value")


def approx_rate_percentiles(reservations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate nightly rate and lead-time percentiles with a relative rank error of at most `1 / accuracy`.

    Only quantile summaries are shuffled, never the raw values.
    """
    metrics = F.create_map(
        F.lit("nightly_rate"),
        F.when(is_priced(), F.col("net_amount").cast("double") / stay_nights()),
        F.lit("lead_days"),
        lead_days().cast("double"),
    )
    metric_values = filter_live_reservations(reservations).select(
        "currency",
        source_or_direct().alias("source"),
        F.year("check_in").alias("stay_year"),
        F.explode(metrics).alias("metric", "value"),
    )
    estimates = F.percentile_approx("value", list(PERCENTILES.values()), accuracy)
    return (
        metric_values.filter("value IS NOT NULL")
        .groupBy("metric", "currency", "source", "stay_year")
        .agg(F.count("*").alias("stays"), estimates.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )
