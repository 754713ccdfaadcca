"""Forecast occupancy from on-the-books reservations and historical pickup rates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.dates import utc_date
from staylytics.operators.pricing import explode_upcoming_nights
from staylytics.operators.scope import get_active_properties
from staylytics.sources.scratch import checkpoint


def forecast_occupancy(
    reservations: DataFrame,
    properties: DataFrame,
    as_of: date,
    horizon_nights: int = 30,
    history_nights: int = 91,
) -> DataFrame:
    """Return `forecast_stays` and actuals for each active property, for `horizon_nights` starting at `as_of`.

    The forecast only uses bookings made before `as_of` or at an unknown time. For a night `d` days
    out, it adds a share of the available rooms to the stays on the books: the share the property
    sold in the last `d` days before each of its recent nights. Capacity is estimated from peak
    recent occupancy, since the manually maintained unit count is often wrong.
    """
    stays = reservations.withColumn("booked_on", utc_date("booked_at"))
    stays = stays.withColumn(
        "known", F.isnull("booked_on") | (F.col("booked_on") < as_of)
    )

    history_start = as_of - timedelta(days=history_nights)
    lead_time = F.col("days_out") - F.datediff("booked_on", F.lit(history_start))
    history = checkpoint(
        explode_upcoming_nights(
            stays.filter("known"), history_start, history_nights - 1
        )
        .groupBy(
            "property_id",
            "days_out",
            F.when(lead_time < horizon_nights, F.greatest(lead_time, F.lit(0))).alias(
                "lead"
            ),
        )
        .agg(F.count("*").alias("stays"))
    )
    capacity = (
        history.groupBy("property_id", "days_out")
        .agg(F.sum("stays").alias("stays"))
        .groupBy("property_id")
        .agg(
            F.max("stays").alias("rooms"),
            F.expr(f"max(stays) * {history_nights} - sum(stays) AS never_sold"),
        )
    )
    pickup = history.groupBy("property_id", F.col("lead").alias("days_out")).agg(
        F.sum("stays").alias("picked_up")
    )
    actuals = (
        explode_upcoming_nights(stays, as_of, horizon_nights - 1)
        .groupBy("property_id", "days_out")
        .agg(F.count_if("known").alias("on_books"), F.count("*").alias("actual_stays"))
    )

    join_keys = ["property_id", "days_out"]
    date_spine = get_active_properties(properties).selectExpr(
        "property_id", f"explode(sequence(0, {horizon_nights - 1})) AS days_out"
    )
    forecast_inputs = (
        date_spine.join(actuals, join_keys, "left")
        .join(pickup, join_keys, "left")
        .join(capacity, "property_id", "left")
        .fillna(0)
    )
    cumulative_pickup = F.sum("picked_up").over(
        Window.partitionBy("property_id").orderBy("days_out")
    )
    fill_rate = F.zeroifnull(
        F.try_divide(cumulative_pickup, cumulative_pickup + F.col("never_sold"))
    )
    return forecast_inputs.select(
        "property_id",
        F.date_add(F.lit(as_of), "days_out").alias("night"),
        "on_books",
        "actual_stays",
        (F.col("on_books") + fill_rate * F.expr("greatest(rooms - on_books, 0)")).alias(
            "forecast_stays"
        ),
    )
