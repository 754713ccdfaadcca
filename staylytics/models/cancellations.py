"""Predict a booking's cancellation probability from its channel, lead time and property."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.channels import normalized_channel
from staylytics.functions.stays import is_cancelled, lead_days
from staylytics.models.effects import AdditiveModel, Factor, fit_effects
from staylytics.sources.scratch import checkpoint

FACTORS = (
    Factor(("channel",), prior=2.0),
    Factor(("lead_band",), prior=5.0),
    Factor(("property_id",), prior=4.0),
)

# Scores are log odds. Clipping them keeps the probability strictly between 0 and 1.
_PROBABILITY_SQL = "1 / (1 + exp(-greatest(least(score, 12), -12)))"


def _build_features(reservations: DataFrame) -> DataFrame:
    """Add the features and label. Lead-time buckets double in width (0 days, 1-2, 3-6, ...) and are null if unknown."""
    lead_band = F.when(
        F.isnotnull("booked_at"), F.floor(F.log2(F.greatest(lead_days(), F.lit(0)) + 1))
    )
    return reservations.withColumns(
        {
            "channel": normalized_channel(),
            "lead_band": lead_band,
            "cancelled": is_cancelled(),
        }
    )


def fit_cancellation_model(history: DataFrame) -> AdditiveModel:
    """Fit a logistic model on booking counts aggregated by feature combination."""
    feature_columns = [column for factor in FACTORS for column in factor.columns]
    counts = checkpoint(
        _build_features(history)
        .groupBy(feature_columns)
        .agg(F.count("*").alias("bookings"), F.count_if("cancelled").alias("lost"))
    )
    cancelled_count, retained_count = counts.selectExpr(
        "zeroifnull(sum(lost))", "zeroifnull(sum(bookings - lost))"
    ).first()
    expected_cancellations = F.col("bookings") * F.expr(_PROBABILITY_SQL)
    return fit_effects(
        counts,
        intercept=math.log((cancelled_count + 0.5) / (retained_count + 0.5)),
        factors=FACTORS,
        residual=F.col("lost") - expected_cancellations,
        weight=expected_cancellations * (1 - F.expr(_PROBABILITY_SQL)),
    )


def predict_cancellation_risk(reservations: DataFrame, score_from: date) -> DataFrame:
    """Train on check-ins before `score_from` and predict the cancellation `probability` of those on or after it."""
    model = fit_cancellation_model(reservations.filter(F.col("check_in") < score_from))
    scored = model.score(
        _build_features(reservations.filter(F.col("check_in") >= score_from))
    )
    return scored.selectExpr(
        "id AS reservation_id", "cancelled", f"{_PROBABILITY_SQL} AS probability"
    )
