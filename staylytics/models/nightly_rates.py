"""Predict a booking's nightly rate, as a finer-grained pricing baseline than the property mean."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.channels import normalized_channel
from staylytics.functions.dates import weekday
from staylytics.functions.stays import is_priced, stay_nights
from staylytics.models.effects import Factor, fit_effects
from staylytics.operators.joins import join_skewed_to_summary
from staylytics.operators.scope import with_property_id, filter_live_reservations
from staylytics.sources.scratch import checkpoint

FACTORS = (
    Factor(("property_id",), prior=0.1),
    Factor(("location", "month_of_year"), prior=2.0),
    Factor(("length_band", "weekday"), prior=4.0),
    Factor(("channel",), prior=4.0),
    Factor(("property_id", "unit_id"), prior=2.0),
)

# Prices drift, so a stay's training weight decays exponentially with this half-life.
HALF_LIFE_DAYS = 540


def _build_features(reservations: DataFrame, properties: DataFrame) -> DataFrame:
    stays = filter_live_reservations(reservations).filter(is_priced())
    return stays.join(
        with_property_id(properties).select("property_id", "location"), "property_id"
    ).select(
        "id",
        "property_id",
        "unit_id",
        "location",
        "check_in",
        normalized_channel().alias("channel"),
        F.month("check_in").alias("month_of_year"),
        weekday("check_in").alias("weekday"),
        F.least(F.ceil(F.log2(stay_nights())), F.lit(4)).alias("length_band"),
        (F.col("net_amount").cast("double") / stay_nights()).alias("actual_rate"),
    )


def predict_nightly_rates(
    reservations: DataFrame, properties: DataFrame, score_from: date
) -> DataFrame:
    """Train on priced stays before `score_from` and predict the rate of those on or after it.

    The log rate is modelled as a sum of the effects in `FACTORS`. `mean_rate` is a baseline for
    comparison: the unweighted mean of the property's training stays, falling back to the overall mean.
    """
    stays = _build_features(reservations, properties)
    training_columns = {
        "log_rate": F.ln("actual_rate"),
        "weight": F.pow(
            0.5, F.datediff(F.lit(score_from), "check_in") / HALF_LIFE_DAYS
        ),
    }
    history = checkpoint(
        stays.filter(F.col("check_in") < score_from)
        .withColumns(training_columns)
        .drop("id", "check_in")
    )
    intercept, overall_mean = history.selectExpr(
        "try_divide(sum(weight * log_rate), sum(weight))", "avg(actual_rate)"
    ).first()
    model = fit_effects(
        history,
        intercept or 0.0,
        FACTORS,
        F.expr("weight * (log_rate - score)"),
        F.col("weight"),
    )
    property_means = history.groupBy("property_id").agg(
        F.avg("actual_rate").alias("property_mean")
    )
    scored = model.score(stays.filter(F.col("check_in") >= score_from))
    return join_skewed_to_summary(
        scored, property_means, ["property_id"], "left"
    ).select(
        F.col("id").alias("reservation_id"),
        "actual_rate",
        F.coalesce("property_mean", F.lit(overall_mean)).alias("mean_rate"),
        F.exp("score").alias("predicted_rate"),
    )
