"""Tests for model holdout accuracy, agreement with reference solutions and data leakage."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylytics.models.cancellations import predict_cancellation_risk
from staylytics.models.nightly_rates import predict_nightly_rates
from staylytics.models.occupancy import forecast_occupancy
from staylytics.models.segments import FEATURE_COLUMNS
from staylytics.queries import models as queries
from staylytics.sources.exports import scan_tables
from tests.awkward import make_edge_case_tables
from tests.builders import utc_timestamp, make_property, make_reservation, write_tables
from tests.compare import collect_by_key, run_sql, run_sql_file, values


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=4)
    )


@pytest.fixture
def awkward(spark, awkward_dir):
    return scan_tables(spark, awkward_dir, "reservations", "rental_properties")


def override_from_date(start_date: date, column: str, value):
    return F.when(F.col("check_in") >= start_date, value).otherwise(F.col(column))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_seasonal_rates_match_numpy_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    locations = {
        row["id"]: row["location"]
        for row in run_sql(data_dir, "FROM rental_properties")
    }
    stays = pd.DataFrame(
        {
            "property_id": row["property_id"],
            "season": f"{locations[row['property_id']]!r} {row['check_in'].month}",
            "month": row["check_in"].month,
            "weekday": row["check_in"].isoweekday() % 7,
            "value": math.log(row["net_amount"] / row["nights"]),
        }
        for row in run_sql_file(data_dir, "live_stays")
        if (row["net_amount"] or 0) > 0
        and row["nights"] > 0
        and row["property_id"] in locations
    )
    design_matrix = pd.get_dummies(
        stays[["property_id", "season", "weekday"]].astype(str)
    ).to_numpy(float)
    stays["fitted"] = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, stays["value"], rcond=1e-9)[0]
    )
    expected_groups = stays.groupby(["property_id", "month", "weekday"])["fitted"]
    fitted = collect_by_key(
        queries.rate_seasonality(spark, data_dir),
        "property_id",
        "month_of_year",
        "weekday",
    )
    assert {
        key: row["stays"] for key, row in fitted.items()
    } == expected_groups.size().to_dict()
    assert {key: row["fitted_rate"] for key, row in fitted.items()} == pytest.approx(
        expected_groups.first().to_dict(), rel=1e-9
    )


def test_seasonality_fits_single_stay_exactly(spark, exports):
    tables = exports(
        rental_properties=[make_property()],
        reservations=[make_reservation("2025-02-02", "2025-02-05", 100)],
    )
    assert values(queries.rate_seasonality(spark, tables.location)) == [
        ("p1", 2, 0, 1, pytest.approx(100 / 3))
    ]


def test_cancellation_risk_outperforms_base_rate(spark, sample_dir):
    predictions = queries.cancellation_risk(spark, sample_dir).toPandas()
    [split_stats] = run_sql(
        sample_dir,
        """SELECT avg((status IS NOT DISTINCT FROM 'cancelled')::INT) FILTER (check_in < '2024-09-14') AS share,
                  count(*) FILTER (check_in >= '2024-09-14') AS later FROM reservations""",
    )

    def log_loss(probability) -> float:
        return -np.log(
            np.where(predictions["cancelled"], probability, 1 - probability)
        ).mean()

    assert (
        predictions["reservation_id"].nunique()
        == len(predictions)
        == split_stats["later"]
    )
    assert log_loss(predictions["probability"]) < 0.95 * log_loss(split_stats["share"])


@pytest.mark.parametrize(
    "score_from",
    [date(2025, 1, 1), date(2000, 1, 1)],
    ids=["some history", "no history"],
)
def test_cancellation_risk_is_valid_probability_without_target_leakage(
    awkward, score_from
):
    reservations, _ = awkward
    perturbed = reservations.withColumn(
        "status", override_from_date(score_from, "status", "cancelled")
    )
    scores = [
        values(
            predict_cancellation_risk(df, score_from), "reservation_id", "probability"
        )
        for df in (reservations, perturbed)
    ]
    assert scores[0] == scores[1] and all(
        0 < probability < 1 for _, probability in scores[0]
    )


def test_rate_model_outperforms_property_mean(spark, sample_dir):
    predictions = queries.nightly_rate_model(spark, sample_dir).toPandas()

    def median_relative_error(column: str) -> float:
        return (predictions[column] / predictions["actual_rate"] - 1).abs().median()

    assert median_relative_error("predicted_rate") < 0.75 * median_relative_error(
        "mean_rate"
    )


def test_rate_model_has_no_target_leakage(awkward):
    reservations, properties = awkward
    score_from = date(2025, 1, 1)
    perturbed = reservations.withColumn(
        "net_amount",
        override_from_date(score_from, "net_amount", F.col("net_amount") * 3),
    )
    rates = [
        values(predict_nightly_rates(df, properties, score_from).drop("actual_rate"))
        for df in (reservations, perturbed)
    ]
    assert rates[0] == rates[1] and all(
        0 < predicted < math.inf for _, _, predicted in rates[0]
    )


def test_new_property_baseline_falls_back_to_global_mean(spark, exports):
    training_stays = [
        make_reservation("2024-05-01", "2024-05-03", amount, property_id=key)
        for key, amount in (("a", 100), ("a", 300), ("b", 800))
    ]
    holdout_stays = [
        make_reservation("2025-01-01", "2025-01-05", 100, id=key, property_id=key)
        for key in ("a", "new", "unknown")
    ]
    tables = exports(
        rental_properties=[
            make_property("a"),
            make_property("b"),
            make_property("new"),
        ],
        reservations=training_stays + holdout_stays,
    )
    predictions = queries.nightly_rate_model(spark, tables.location)
    assert values(predictions, "reservation_id", "actual_rate", "mean_rate") == [
        ("a", 25, 100),
        ("new", 25, 200),
    ]


def test_occupancy_forecast_outperforms_on_the_books_baseline(spark, sample_dir):
    forecast = queries.occupancy_forecast(spark, sample_dir)
    assert values(forecast.drop("forecast_stays")) == sorted(
        tuple(row.values()) for row in run_sql_file(sample_dir, "books_and_outcome")
    )
    forecast_pdf = forecast.toPandas()

    def rmse(column: str) -> float:
        return math.sqrt(
            ((forecast_pdf[column] - forecast_pdf["actual_stays"]) ** 2).mean()
        )

    assert rmse("forecast_stays") < 0.8 * rmse("on_books")


def test_occupancy_forecast_ignores_bookings_made_after_cutoff(awkward):
    reservations, properties = awkward
    known_at_cutoff = reservations.where(
        F.isnull("booked_at") | (F.col("booked_at") < utc_timestamp("2025-02-01 00:00"))
    )
    forecasts = [
        values(
            forecast_occupancy(df, properties, date(2025, 2, 1)).drop("actual_stays")
        )
        for df in (reservations, known_at_cutoff)
    ]
    assert forecasts[0] == forecasts[1] and all(
        on_books <= stays < math.inf for _, _, on_books, stays in forecasts[0]
    )


def test_each_property_is_assigned_to_nearest_centroid(spark, sample_dir):
    segments = (
        queries.property_segments(spark, sample_dir)
        .toPandas()
        .set_index("property_id")
        .sort_index()
    )
    profiles = (
        pd.DataFrame(run_sql_file(sample_dir, "booking_profiles"))
        .set_index("property_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(segments[list(FEATURE_COLUMNS)], profiles)
    scaled = (profiles - profiles.mean()) / profiles.std()
    centroids = scaled.groupby(segments["segment"]).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    nearest_segment = scaled.apply(
        lambda point: ((centroids - point) ** 2).sum(axis=1).idxmin(), axis=1
    )
    assert (nearest_segment == segments["segment"]).all()


@pytest.mark.parametrize(
    ("lengths", "expected"),
    [([], []), ([2, 2], [1, 1]), ([1, 1, 1, 1, 2, 3, 9], [1, 1, 1, 1, 2, 3, 4])],
)
def test_segmentation_handles_few_distinct_profiles(spark, exports, lengths, expected):
    tables = exports(
        rental_properties=[make_property(f"p{i}") for i in range(len(lengths))],
        reservations=[
            make_reservation(
                "2025-02-01",
                date(2025, 2, 1 + length),
                property_id=f"p{i}",
                booked_at="2025-01-01 12:00:00",
            )
            for i, length in enumerate(lengths)
            for _ in range(10)
        ],
    )
    segments = values(
        queries.property_segments(spark, tables.location), "property_id", "segment"
    )
    assert [segment for _, segment in segments] == expected
