"""Cluster buyers by purchase count, number of distinct categories and spend."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import text
from cartatlas.operators.tallies import aggregate_sales, with_spend
from cartatlas.workspace import materialize_with_metrics

_FEATURE_COLUMNS = ("sales_count", "category_count", "spend")

Centroids = Sequence[Sequence[float]]


def _with_scaled_features(buyers: DataFrame) -> DataFrame:
    """Add `point`: ln(1 + x) of each feature, standardized to mean 0 and variance 1, or 0 for a constant feature."""
    log_features = {
        name: F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS
    }
    moments = {
        name: F.array(
            F.avg(feature),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )
        for name, feature in log_features.items()
    }
    buyers, metrics = materialize_with_metrics(buyers, **moments)
    scaled = []
    for name, feature in log_features.items():
        mean, stddev = metrics[name]
        scaled.append((feature - mean) / stddev if stddev else F.lit(0.0))
    return buyers.withColumn("point", F.array(*scaled))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` from `point` to the nearest centroid and its `segment_id`."""
    candidates = []
    for segment_id, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        candidates.append(
            F.expr(f"struct({distance} AS distance, {segment_id} AS segment_id)")
        )
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Reseed empty or missing clusters at the points farthest from their nearest centroid."""
    while True:
        assignments = points.withColumn("nearest", _nearest_centroid(centroids)).select(
            "point", "nearest.*"
        )
        assigned_ids, farthest = assignments.agg(
            F.collect_set("segment_id"), F.max(F.struct("distance", "point"))
        ).first()
        if len(assigned_ids) == num_segments or farthest.distance == 0:
            return centroids
        centroids = [
            *(centroids[segment_id] for segment_id in sorted(assigned_ids)),
            farthest.point,
        ]


def segment_buyers(
    purchases: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each buyer's purchase count, distinct category count, spend and k-means `segment_id`.

    Buyers with identical features are collapsed into one weighted point for training.
    """
    valid_purchases = purchases.filter(text.is_non_empty("ip"))
    buyers = _with_scaled_features(
        with_spend(
            aggregate_sales(
                valid_purchases, "ip", category_count=F.countDistinct("category")
            )
        )
    )
    points, metrics = materialize_with_metrics(
        buyers.groupBy("point").count(), point_count=F.count("*")
    )
    centroids = [[0.0] * len(_FEATURE_COLUMNS)]
    num_segments = min(num_segments, metrics["point_count"])
    if num_segments > 1:
        # Initialization fails with fewer than k candidates, and on small inputs each step may add only one.
        k_means = KMeans(
            k=num_segments,
            initSteps=num_segments - 1,
            weightCol="count",
            maxIter=100,
            tol=0.005,
            seed=seed,
        )
        model = k_means.fit(points.withColumn("features", array_to_vector("point")))
        centroids = _reseed_empty_clusters(
            points,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_segments,
        )
    return buyers.select(
        "ip",
        *_FEATURE_COLUMNS,
        _nearest_centroid(centroids)["segment_id"].alias("segment_id"),
    )
