"""Cluster cities with similar weather, using k-means on their long-term averages."""

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from barolake.frames import materialize
from barolake.functions.measures import (
    is_finite,
    is_valid_temperature,
    round_for_comparison,
)
from barolake.models.training import assemble_features

log = logging.getLogger(__name__)

# Maps each climate feature to the Gold column it averages.
CLIMATE_FEATURES = {
    "mean_temperature_c": "avg_temperature_c",
    "mean_humidity_pct": "avg_humidity_pct",
    "mean_precipitation_mm": "total_precipitation_mm",
    "mean_wind_speed_kmh": "avg_wind_speed_kmh",
}
# A standard deviation below this fraction of the mean is floating-point noise on a constant.
_NOISE_TOLERANCE = 1e-12


def compute_climate_features(gold_df: DataFrame) -> DataFrame:
    """Compute each city's climate features over the hours where all four metrics are valid."""
    valid_df = gold_df.filter(is_valid_temperature("avg_temperature_c"))
    for source_col in CLIMATE_FEATURES.values():
        valid_df = valid_df.filter(is_finite(source_col))
    return valid_df.groupBy("city").agg(
        *[avg(c).alias(feature) for feature, c in CLIMATE_FEATURES.items()]
    )


def cluster_cities(
    gold_df: DataFrame, centroids_path: str, k: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each city to one of at most ``k`` clusters, and write their centroids and sizes."""
    climate_df = materialize(compute_climate_features(gold_df))
    feature_stats = climate_df.agg(
        *[array(avg(name), stddev_pop(name)) for name in CLIMATE_FEATURES]
    ).first()
    z_scores = [
        _standardise(feature, *stats)
        for feature, stats in zip(CLIMATE_FEATURES, feature_stats, strict=True)
    ]
    # K-means fails if it is asked for more clusters than there are distinct points.
    num_clusters = climate_df.select(array(*z_scores)).distinct().limit(k).count()
    if num_clusters > 1:
        features_df = climate_df.withColumn("features", assemble_features(z_scores))
        kmeans = KMeans(k=num_clusters, initSteps=num_clusters, maxIter=100, seed=seed)
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        clustered_df = model.transform(features_df).drop("features")
    else:
        clustered_df = climate_df.withColumn("cluster", lit(0))
    centroids_df = clustered_df.groupBy("cluster").agg(
        *[avg(feature).alias(feature) for feature in CLIMATE_FEATURES],
        count("*").alias("cities")
    )
    centroids_df.write.parquet(centroids_path)
    log.info(
        "wrote the centres and sizes of %d clusters to %s", num_clusters, centroids_path
    )
    return clustered_df


def _standardise(feature: str, mean: float | None, stddev: float | None) -> Column:
    if stddev is None or not _NOISE_TOLERANCE * abs(mean) < stddev < math.inf:
        return lit(0.0)
    return round_for_comparison((col(feature) - mean) / stddev)
