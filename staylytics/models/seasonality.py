"""Fit seasonal baseline rates by exact least squares.

    log(rate) = property effect + (location, month of year) effect + weekday effect

There is one unknown per property, but the system's nested structure allows a direct solution.
Property fixed effects are absorbed by centring log rates within each property. Each location's twelve
month effects are then eliminated, leaving one system in the seven weekday effects. Back-substitution
recovers the rest. No iteration is needed, and a task holds only one location's 20 x 20 matrix at a time.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylytics.functions.dates import weekday
from staylytics.functions.stays import is_priced, stay_nights
from staylytics.functions.workers import make_self_contained
from staylytics.operators.scope import filter_live_reservations
from staylytics.sources.scratch import checkpoint

# Row and column layout of a location's normal equations: months, weekdays, then the right-hand side.
# The bottom-right element stores the stay count.
_MONTHS, _WEEKDAYS = 12, 7
_LAST_INDEX = _MONTHS + _WEEKDAYS


def _solve_least_squares(
    matrix: np.ndarray, rhs: np.ndarray, stay_count: float
) -> np.ndarray:
    """Solve a singular symmetric system by pseudoinverse, scaling the rank tolerance by `stay_count`."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_nonzero = eigenvalues > 1e-12 * stay_count
    return (
        (eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero])
        @ eigenvectors[:, is_nonzero].T
        @ rhs
    )


def _eliminate_months(entries: pd.DataFrame) -> pd.DataFrame:
    """Return a location's month effects in terms of the weekday effects, along with the reduced system."""
    system = np.zeros((_LAST_INDEX + 1, _LAST_INDEX + 1))
    system[entries["i"], entries["j"]] = entries["value"]
    month_coefs = _solve_least_squares(
        system[:_MONTHS, :_MONTHS],
        system[:_MONTHS, _MONTHS:],
        system[_LAST_INDEX, _LAST_INDEX],
    )
    schur_complement = (
        system[_MONTHS:, _MONTHS:] - system[_MONTHS:, :_MONTHS] @ month_coefs
    )
    return pd.DataFrame(
        {
            "place": entries["place"].iloc[0],
            "months": [month_coefs.tolist()],
            "remainder": [schur_complement.ravel()],
        }
    )


def _aggregate_log_rates(reservations: DataFrame, properties: DataFrame) -> DataFrame:
    """Count stays and sum log rates per property, month and weekday, centring the sums on the property mean."""
    log_rate = F.ln(F.col("net_amount").cast("double") / stay_nights())
    property_locations = properties.selectExpr(
        "id AS property_id", "to_json(struct(location)) AS place"
    )
    property_window = Window.partitionBy("property_id")
    return (
        filter_live_reservations(reservations)
        .where(is_priced())
        .groupBy(
            "property_id",
            F.month("check_in").alias("month_of_year"),
            weekday("check_in").alias("weekday"),
        )
        .agg(F.count("*").alias("stays"), F.sum(log_rate).alias("log_sum"))
        .join(property_locations, "property_id")
        .withColumn(
            "property_mean",
            F.sum("log_sum").over(property_window)
            / F.sum("stays").over(property_window),
        )
        .withColumn("centred", F.expr("log_sum - stays * property_mean"))
    )


def _build_normal_equations(rate_stats: DataFrame) -> DataFrame:
    """Build each location's normal equations as `(i, j, value)` entries, with property effects absorbed."""
    indexed = rate_stats.selectExpr(
        "*", "month_of_year - 1 AS m", f"{_MONTHS} + weekday AS w", "double(stays) AS n"
    )
    cross_products = indexed.selectExpr(
        "place",
        f"""stack(7, m, m, n,  m, w, n,  w, m, n,  w, w, n,
                  m, {_LAST_INDEX}, centred,  w, {_LAST_INDEX}, centred,  {_LAST_INDEX}, {_LAST_INDEX}, n) AS (i, j, value)""",
    )
    marginal_counts = F.array(
        *(F.expr(f"sum(if({term} IN (m, w), n, 0))") for term in range(_LAST_INDEX))
    )
    property_corrections = (
        indexed.groupBy("place", "property_id")
        .agg(marginal_counts.alias("margins"), F.sum("n").alias("n"))
        .selectExpr("*", "posexplode(margins) AS (i, n_i)")
        .selectExpr("*", "posexplode(margins) AS (j, n_j)")
        .selectExpr("place", "i", "j", "-n_i * n_j / n AS value")
    )
    return (
        cross_products.union(property_corrections)
        .groupBy("place", "i", "j")
        .agg(F.sum("value").alias("value"))
    )


def _solve_weekday_effects(reduced_systems: DataFrame) -> list[float]:
    system = np.zeros((_WEEKDAYS + 1, _WEEKDAYS + 1))
    for flat_index, value in (
        reduced_systems.select(F.posexplode("remainder"))
        .groupBy("pos")
        .sum("col")
        .collect()
    ):
        system.flat[flat_index] = value
    return _solve_least_squares(
        system[:-1, :-1], system[:-1, -1], system[-1, -1]
    ).tolist()


def fit_rate_seasonality(reservations: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the `fitted_rate` for each property, month of year and weekday that has a priced stay."""
    rate_stats = checkpoint(_aggregate_log_rates(reservations, properties))
    reduced_systems = checkpoint(
        _build_normal_equations(rate_stats)
        .groupBy("place")
        .applyInPandas(
            make_self_contained(_eliminate_months),
            "place string, months array<array<double>>, remainder array<double>",
        )
    )
    weekday_effects = _solve_weekday_effects(reduced_systems)
    substitution_vector = F.lit([-effect for effect in weekday_effects] + [1.0])
    month_terms = F.zip_with(
        F.element_at("months", F.col("month_of_year")),
        substitution_vector,
        lambda a, b: a * b,
    )
    calendar_effect = F.aggregate(
        month_terms, F.get(F.lit(weekday_effects), "weekday"), lambda acc, x: acc + x
    )
    property_window = Window.partitionBy("property_id")
    mean_effect = F.sum(F.expr("stays * effect")).over(property_window) / F.sum(
        "stays"
    ).over(property_window)
    fitted_rate = F.exp(F.col("property_mean") + F.col("effect") - mean_effect)
    return (
        rate_stats.join(reduced_systems, "place")
        .withColumn("effect", calendar_effect)
        .select(
            "property_id",
            "month_of_year",
            "weekday",
            "stays",
            fitted_rate.alias("fitted_rate"),
        )
    )
