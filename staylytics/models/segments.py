"""Cluster properties into peer groups by guest booking behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.channels import DIRECT_SOURCES, is_source_in
from staylytics.functions.stays import has_nights, is_cancelled, lead_days, stay_nights
from staylytics.operators.scope import filter_by_active_properties
from staylytics.sources.scratch import checkpoint

FEATURE_COLUMNS = ("avg_nights", "avg_lead_days", "direct_share", "cancel_share")
_MAX_KMEANS_ATTEMPTS = 20


def booking_profiles(
    reservations: DataFrame, properties: DataFrame, min_bookings: int = 10
) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for each active property with at least `min_bookings` dated bookings of any status."""
    feature_exprs = (
        stay_nights(),
        lead_days(),
        is_source_in(DIRECT_SOURCES).cast("int"),
        is_cancelled().cast("int"),
    )
    profiles = (
        reservations.filter(F.isnotnull("booked_at") & has_nights())
        .groupBy("property_id")
        .agg(
            F.count("*").alias("bookings"),
            *(
                F.avg(expr).alias(name)
                for name, expr in zip(FEATURE_COLUMNS, feature_exprs)
            ),
        )
    )
    return filter_by_active_properties(
        profiles.filter(F.col("bookings") >= min_bookings).drop("bookings"), properties
    )


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add a `features` vector with each feature scaled to zero mean and unit variance, or 0 if it is constant."""
    stats_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in FEATURE_COLUMNS
    )
    scaled = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            FEATURE_COLUMNS, profiles.selectExpr(*stats_exprs).first()
        )
    )
    return profiles.withColumn("features", array_to_vector(F.array(*scaled)))


def _fit_kmeans(points: DataFrame, k: int, expected_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if fewer than `expected_clusters` clusters are non-empty."""
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        init_mode = "random" if seed else "k-means||"
        model = KMeans(
            k=k, weightCol="count", initMode=init_mode, seed=seed, maxIter=300, tol=1e-6
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"No start out of {_MAX_KMEANS_ATTEMPTS} filled {expected_clusters} segments"
    )


def segment_properties(
    reservations: DataFrame, properties: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Assign each `booking_profiles` row a `segment`, numbered from 1 by ascending length of stay."""
    profiles = _standardize_features(
        checkpoint(booking_profiles(reservations, properties))
    )
    points = checkpoint(profiles.groupBy("features").count())
    expected_clusters = points.limit(num_segments).count()
    if expected_clusters < 2:
        return profiles.select(
            "property_id", *FEATURE_COLUMNS, F.lit(1).alias("segment")
        )
    model = _fit_kmeans(points, num_segments, expected_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    return model.transform(profiles).select(
        "property_id",
        *FEATURE_COLUMNS,
        F.get(segment_ids, "prediction").alias("segment"),
    )
