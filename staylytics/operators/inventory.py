"""Unit inventory: blocked nights, double bookings and vacancy gaps between stays."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.dates import month_of
from staylytics.functions.stays import has_nights
from staylytics.operators.joins import join_skewed_to_summary
from staylytics.operators.kpis import PROPERTY_MONTH_KEY, available_room_nights
from staylytics.operators.scope import active_units, filter_live_reservations
from staylytics.sources.scratch import checkpoint

_STAYS_PER_BUCKET = 64
_OVERLAP_DETAIL_COLUMNS = ("id", "check_in", "check_out", "guest_name")


def get_blocked_nights(availability: DataFrame) -> DataFrame:
    """Return the `unit_id` and `night` of each blocked night. A night without a row is available."""
    return availability.filter("NOT is_available").select("unit_id", "night")


def get_assigned_stays(reservations: DataFrame) -> DataFrame:
    """Return live stays that have an assigned unit and at least one night."""
    return filter_live_reservations(reservations).filter(
        has_nights() & F.isnotnull("unit_id")
    )


def compute_net_occupancy(
    sales: DataFrame, units: DataFrame, availability: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly occupancy and RevPAR against full-month capacity, excluding blocked nights."""
    blocked_nights = get_blocked_nights(availability).join(
        active_units(units), "unit_id"
    )
    blocked_counts = blocked_nights.groupBy(
        "property_id", month_of("night").alias("month")
    ).agg(F.count("*").alias("blocks"))
    capacity = available_room_nights(units, as_of)
    monthly_totals = capacity.join(blocked_counts, PROPERTY_MONTH_KEY, "left").join(
        sales, PROPERTY_MONTH_KEY, "left"
    )
    return monthly_totals.selectExpr(
        *PROPERTY_MONTH_KEY,
        "full_month_room_nights AS capacity_nights",
        "zeroifnull(blocks) AS blocked_nights",
        "zeroifnull(room_nights_sold) AS room_nights_sold",
        "try_divide(zeroifnull(room_nights_sold), capacity_nights - blocked_nights) AS occupancy_rate",
        "try_divide(zeroifnull(room_revenue), capacity_nights - blocked_nights) AS revpar",
    )


def _find_overbooked_nights(reservations: DataFrame) -> DataFrame:
    """Return one row per stay (`holder`) for each overbooked unit-night with a check-in, plus the stay count."""
    nights = F.expr(
        "explode(sequence(unix_date(check_in), unix_date(check_out) - 1))"
    ).alias("day")
    stays = get_assigned_stays(reservations).select(
        "unit_id", nights, F.struct(*_OVERLAP_DETAIL_COLUMNS).alias("holder")
    )
    booked_nights = stays.selectExpr(
        "unit_id", "date_from_unix_date(day) AS night", "holder"
    )
    counts = booked_nights.groupBy("unit_id", "night").agg(
        F.count("*").alias("holders"),
        F.expr("bool_or(night = holder.check_in) AS has_arrival"),
    )
    return checkpoint(
        join_skewed_to_summary(
            booked_nights,
            counts.filter("holders > 1 AND has_arrival"),
            ["unit_id", "night"],
        )
    )


def find_double_bookings(reservations: DataFrame) -> DataFrame:
    """Return each pair of live stays that occupy the same unit on the same night.

    Two stays overlap exactly when the later check-in is a night of the other stay. Joining nights
    to check-ins finds only those pairs, so non-overlapping stays are never compared.
    The join is salted to spread hot keys across tasks: stays are bucketed and arrivals replicated to each bucket.
    """
    overbooked = _find_overbooked_nights(reservations).withColumn(
        "lots", F.ceil(F.col("holders") / _STAYS_PER_BUCKET)
    )
    salted_stays = overbooked.selectExpr(
        "unit_id", "night", "pmod(xxhash64(holder.id), lots) AS lot", "holder"
    )
    salted_arrivals = overbooked.filter("night = holder.check_in").selectExpr(
        "unit_id",
        "night",
        "explode(sequence(0L, lots - 1)) AS lot",
        "holder AS arrival",
    )
    # This join can fan out heavily, so fix the partition count to stop AQE from coalescing by input size.
    num_partitions = int(
        overbooked.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_key = ["unit_id", "night", "lot"]
    pairs = salted_stays.repartition(num_partitions, *join_key).join(
        salted_arrivals.repartition(num_partitions, *join_key), join_key
    )
    overlaps = pairs.filter("holder.check_in < night OR holder.id < arrival.id")
    return overlaps.selectExpr(
        "least(holder.id, arrival.id) AS first_id",
        "greatest(holder.id, arrival.id) AS second_id",
        "unit_id",
        "night AS overlap_start",
        "datediff(least(holder.check_out, arrival.check_out), night) AS overlap_nights",
        """(holder.check_in = arrival.check_in AND holder.check_out = arrival.check_out
            AND holder.guest_name = arrival.guest_name) IS TRUE AS likely_duplicate""",
    )


def find_vacancy_gaps(
    reservations: DataFrame, units: DataFrame, availability: DataFrame
) -> DataFrame:
    """Return each run of vacant nights between two stays of an active unit, with its unblocked night count.

    Stays and blocked nights are pre-aggregated to one row per unit and day, so each window partition
    is bounded by the number of calendar days rather than the number of stays.
    """
    stays = get_assigned_stays(reservations).selectExpr(
        "unit_id", "check_in AS day", "check_out"
    )
    blocked_nights = get_blocked_nights(availability).selectExpr(
        "unit_id", "night AS day", "date(NULL) AS check_out"
    )
    unit_days = (
        stays.union(blocked_nights)
        .groupBy("unit_id", "day")
        .agg(F.max("check_out").alias("check_out"))
    )
    prior_days_window = (
        Window.partitionBy("unit_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # After this filter, each gap's rows are its blocked days followed by the check-in that ends it.
    gap_days = unit_days.withColumn(
        "gap_start", F.max("check_out").over(prior_days_window)
    ).filter("day >= gap_start")
    gaps = gap_days.groupBy("unit_id", "gap_start").agg(
        F.expr(
            "datediff(max(day) FILTER (WHERE check_out IS NOT NULL), gap_start) AS gap_nights"
        ),
        F.expr("int(count_if(check_out IS NULL)) AS blocks"),
    )
    return (
        gaps.filter("gap_nights > 0")
        .join(active_units(units), "unit_id")
        .selectExpr(
            "unit_id",
            "gap_start",
            "property_id",
            "gap_nights",
            "gap_nights - blocks AS sellable_nights",
        )
    )
