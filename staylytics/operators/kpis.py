"""Monthly KPIs on a stay-date basis: a stay's amounts are prorated evenly over its nights.

Monthly metrics do not need a row per night. They are aggregated from a *ledger* with the columns

    property_id, month, source, bookings, room_nights, revenue, ota_fees

`build_stay_ledger` produces one entry per stay and month. Entries are additive, so they can be
compacted, stored and reversed, and each form gives the same KPIs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.channels import source_or_direct
from staylytics.functions.dates import days_in_month, month_index, month_of, month_start
from staylytics.functions.money import cast_intermediate, prorate, round_half_up
from staylytics.functions.stays import has_nights, stay_nights
from staylytics.operators.scope import (
    active_units,
    with_property_id,
    filter_live_reservations,
)

PROPERTY_MONTH_KEY = ["property_id", "month"]
LEDGER_KEY = ("property_id", "month", "source")
LEDGER_MEASURES = ("bookings", "room_nights", "revenue", "ota_fees")
KPI_MEASURES = (
    "bookings",
    "room_nights_sold",
    "available_room_nights",
    "room_revenue",
    "ota_fees",
    "adr",
    "occupancy_rate",
    "revpar",
)

# Capacity is known from this many months back up to the first day of next month.
CAPACITY_MONTHS_BACK = 36

MonthRange = tuple[date, date]


def unit_nights(reservations: DataFrame) -> DataFrame:
    """Return one row per night of each live stay, with prorated revenue and commission."""
    stays = (
        filter_live_reservations(reservations)
        .filter(has_nights())
        .withColumn("nights", stay_nights())
    )
    return stays.withColumn(
        "offset", F.expr("explode(sequence(0, nights - 1))")
    ).selectExpr(
        "id AS reservation_id",
        "date_add(check_in, offset) AS night",
        "property_id",
        "unit_id",
        "source",
        "double(net_amount) / nights AS room_revenue_for_night",
        "double(ota_commission) / nights AS ota_fee_for_night",
    )


def build_stay_ledger(
    reservations: DataFrame, month_range: MonthRange | None = None
) -> DataFrame:
    """Build a ledger entry for each month in which a live stay has a night, keeping the stay's columns.

    `month_range` limits the entries to an inclusive range of months, and the scan to stays that overlap it.
    """
    stays = filter_live_reservations(reservations).filter(has_nights())
    first_night = F.col("check_in")
    last_night = F.date_sub("check_out", 1)
    if month_range is not None:
        start_date = F.lit(month_range[0])
        end_date = F.last_day(F.lit(month_range[1]))
        stays = stays.filter(
            (F.col("check_in") <= end_date) & (F.col("check_out") > start_date)
        )
        first_night = F.greatest(first_night, start_date)
        last_night = F.least(last_night, end_date)
    month_offsets = F.sequence(
        F.lit(0), month_index(last_night) - month_index(first_night)
    )
    room_nights = F.expr(
        "datediff(least(check_out, add_months(month, 1)), greatest(check_in, month))"
    )
    ledger_columns = {
        "source": source_or_direct(),
        "bookings": F.lit(1),
        "revenue": prorate(F.col("net_amount"), F.col("room_nights"), stay_nights()),
        "ota_fees": prorate(
            F.col("ota_commission"), F.col("room_nights"), stay_nights()
        ),
    }
    return (
        stays.withColumn("step", F.explode(month_offsets))
        .withColumn("month", F.add_months(month_of(first_night), "step"))
        .withColumn("room_nights", room_nights)
        .withColumns(ledger_columns)
        .drop("step")
    )


def ledger_sum_exprs() -> list[Column]:
    """Return a sum expression for each ledger measure. A sum is null if all of its inputs are null."""
    return [F.expr(f"sum({name}) AS {name}") for name in LEDGER_MEASURES]


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger to at most four entries per property, month and source.

    Entries with null amounts are grouped separately, so a month's revenue reverts to null
    rather than 0 when its last priced stay is reversed.
    """
    null_flags = {"no_revenue": F.isnull("revenue"), "no_fees": F.isnull("ota_fees")}
    totals = (
        ledger.withColumns(null_flags)
        .groupBy(*LEDGER_KEY, *null_flags)
        .agg(*ledger_sum_exprs())
    )
    return totals.filter("bookings != 0").drop(*null_flags)


def repartition_by_property(entries: DataFrame) -> DataFrame:
    """Repartition compacted entries (few per property) so that downstream aggregations need no further shuffle.

    Colocating a property's entries also compresses far better than partitioning by the full key.
    """
    return entries.repartition("property_id")


def apply_ledger_changes(
    ledger: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Reverse the `before` reservations, add the `after` reservations and return the compacted ledger."""
    reversals = build_stay_ledger(before).selectExpr(
        *LEDGER_KEY, *(f"-{name} AS {name}" for name in LEDGER_MEASURES)
    )
    additions = build_stay_ledger(after).select(reversals.columns)
    entries = (
        ledger.select(reversals.columns)
        .union(compact_ledger(reversals))
        .union(compact_ledger(additions))
    )
    return compact_ledger(repartition_by_property(entries))


def aggregate_monthly_sales(ledger: DataFrame) -> DataFrame:
    """Sum bookings, nights, revenue and recorded commission per property and month with a sold night.

    A stay counts as a booking in every month in which it has a night.
    """
    return ledger.groupBy(*PROPERTY_MONTH_KEY).agg(
        F.sum("bookings").alias("bookings"),
        F.sum("room_nights").alias("room_nights_sold"),
        cast_intermediate(F.sum("revenue")).alias("room_revenue"),
        cast_intermediate(F.sum("ota_fees")).alias("ota_fees"),
    )


def count_active_units(units: DataFrame) -> DataFrame:
    """Count active units per property, omitting properties that have none."""
    property_units = active_units(units).filter("property_id IS NOT NULL")
    return property_units.groupBy("property_id").agg(F.count("*").alias("active_units"))


def get_capacity_month_range(as_of: date) -> MonthRange:
    return month_start(as_of, -CAPACITY_MONTHS_BACK), month_start(as_of, 1)


def _capacity_days_expr(as_of: date, full_final_month: bool = False) -> Column:
    """Return the number of days in `month` that the capacity calendar covers."""
    first_month, final_month = get_capacity_month_range(as_of)
    month = F.col("month")
    month_days = days_in_month("month")
    final_days = month_days if full_final_month else 1
    return (
        F.when(month == final_month, final_days)
        .when(month.between(first_month, final_month), month_days)
        .otherwise(0)
    )


def available_room_nights(units: DataFrame, as_of: date) -> DataFrame:
    """Build each property's capacity calendar, applying its current active unit count to every month.

    The calendar ends on the first day of next month, so `available_room_nights` counts one day of
    that month. `full_month_room_nights` counts the whole month.
    """
    month_offsets = F.explode(F.sequence(F.lit(-CAPACITY_MONTHS_BACK), F.lit(1)))
    calendar = count_active_units(units).withColumn("step", month_offsets)
    return calendar.withColumn(
        "month", F.add_months(F.lit(month_start(as_of)), "step")
    ).select(
        *PROPERTY_MONTH_KEY,
        "active_units",
        (F.col("active_units") * _capacity_days_expr(as_of)).alias(
            "available_room_nights"
        ),
        (F.col("active_units") * days_in_month("month")).alias(
            "full_month_room_nights"
        ),
    )


def _kpi_ratio_exprs() -> dict[str, Column]:
    """Return expressions for ADR, occupancy and RevPAR. Each is null when its denominator is zero."""
    return {
        "adr": F.try_divide("room_revenue", "room_nights_sold"),
        "occupancy_rate": F.try_divide("room_nights_sold", "available_room_nights"),
        "revpar": F.try_divide("room_revenue", "available_room_nights"),
    }


def monthly_kpis(
    ledger: DataFrame, units: DataFrame, as_of: date, full_final_month: bool = False
) -> DataFrame:
    """Compute unrounded sales and capacity KPIs for each property and month with a sold night.

    Occupancy is not capped, since overlapping stays all count. Next month is measured against one
    day of capacity unless `full_final_month` is set; later months have zero capacity.
    """
    return with_capacity_kpis(
        aggregate_monthly_sales(ledger), units, as_of, full_final_month
    )


def with_capacity_kpis(
    sales: DataFrame, units: DataFrame, as_of: date, full_final_month: bool = False
) -> DataFrame:
    """Add capacity and ratio KPIs to `aggregate_monthly_sales` output, or to earlier KPIs with unchanged sales."""
    capacity = F.zeroifnull("active_units") * _capacity_days_expr(
        as_of, full_final_month
    )
    sales_with_units = sales.join(count_active_units(units), "property_id", "left")
    kpis = sales_with_units.withColumn("available_room_nights", capacity).withColumns(
        _kpi_ratio_exprs()
    )
    return kpis.select(*PROPERTY_MONTH_KEY, *KPI_MEASURES)


def monthly_source_mix(ledger: DataFrame) -> DataFrame:
    """Sum revenue and nights per property, month and source. Source values are not normalized."""
    return ledger.groupBy(*LEDGER_KEY).agg(
        cast_intermediate(F.sum("revenue")).alias("revenue"),
        F.sum("room_nights").alias("nights"),
    )


def rank_sources(source_mix: DataFrame) -> DataFrame:
    """Rank sources within each property and month by revenue rounded to cents, descending with nulls last."""
    rank_window = Window.partitionBy(*PROPERTY_MONTH_KEY).orderBy(
        F.desc_nulls_last("revenue"), "source"
    )
    return source_mix.withColumn("revenue", round_half_up(F.col("revenue"))).select(
        *PROPERTY_MONTH_KEY,
        F.row_number().over(rank_window).alias("position"),
        "source",
        "revenue",
        "nights",
    )


def get_top_sources(source_mix: DataFrame, limit: int = 5) -> DataFrame:
    return rank_sources(source_mix).filter(F.col("position") <= limit)


def compute_alos(reservations: DataFrame) -> DataFrame:
    """Compute the average length of live stays by check-in month, including stays of zero or fewer nights."""
    mean_nights = F.sum(stay_nights()).cast("decimal(18,0)") / F.count("*")
    by_month = filter_live_reservations(reservations).groupBy(
        "property_id", month_of("check_in").alias("month")
    )
    return by_month.agg(
        F.count("*").alias("stays"),
        round_half_up(mean_nights, precision=12).alias("alos"),
    )


def rollup_portfolio_kpis(kpis: DataFrame, properties: DataFrame) -> DataFrame:
    """Roll up monthly KPIs by location, by currency and for the whole portfolio, without currency conversion."""
    enriched_kpis = kpis.join(
        with_property_id(properties).select("property_id", "currency", "location"),
        "property_id",
    )
    grouping_sets = [
        ["month", "currency", "location"],
        ["month", "currency"],
        ["month"],
    ]
    totals = enriched_kpis.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr(
            "elt(1 + grouping(currency) + grouping(location), 'location', 'currency', 'portfolio') AS level"
        ),
        F.count("*").alias("property_count"),
        F.sum("room_nights_sold").alias("room_nights_sold"),
        F.sum("available_room_nights").alias("available_room_nights"),
        F.zeroifnull(F.sum("room_revenue")).alias("room_revenue"),
    )
    other_columns = [name for name in totals.columns if name not in ("month", "level")]
    return totals.select("month", "level", *other_columns).withColumns(
        _kpi_ratio_exprs()
    )
