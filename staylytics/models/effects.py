"""Additive models over categorical factors, fitted one factor at a time.

Each factor takes one regularized Newton step on the residuals of the previous factors. This needs one
aggregation to fit and one join to score, so it scales to high-cardinality factors such as the unit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylytics.sources.scratch import materialize

# Round effects so that scores do not depend on floating-point summation order.
_DECIMAL_PLACES = 8


@dataclass(frozen=True)
class Factor:
    """A factor with one effect per combination of `columns`. A level with total weight `prior` is shrunk by half."""

    columns: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column. Null is treated as its own level, and unseen levels contribute 0."""
        scored = df.withColumn("score", F.lit(round(self.intercept, _DECIMAL_PLACES)))
        for factor, effects in self.effects:
            joined = scored.withColumn("level", F.struct(*factor.columns)).join(
                effects, "level", "left"
            )
            scored = joined.withColumn(
                "score", F.expr("score + zeroifnull(effect)")
            ).drop("level", "effect")
        return scored


def fit_effects(
    training_data: DataFrame,
    intercept: float,
    factors: Sequence[Factor],
    residual: Column,
    weight: Column,
) -> AdditiveModel:
    """Fit `factors` in order. `residual` is the negative gradient of the loss at `score`, and `weight` its Hessian."""
    model = AdditiveModel(intercept)
    for factor in factors:
        newton_step = F.round(
            F.sum(residual) / (F.sum(weight) + factor.prior), _DECIMAL_PLACES
        )
        effects = (
            model.score(training_data)
            .groupBy(*factor.columns)
            .agg(newton_step.alias("effect"))
        )
        effect_lookup = materialize(
            effects.select(F.struct(*factor.columns).alias("level"), "effect")
        )
        model = AdditiveModel(intercept, (*model.effects, (factor, effect_lookup)))
    return model
