"""Cluster customers into compact geographic zones with weighted k-means."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit

from cartloom.operators.places import (
    count_customers_per_zip,
    filter_finite_points,
    compute_zip_centroids,
)
from cartloom.runtime.scratch import materialize

_PREFIXES_PER_TASK = 5_000
# Higher than the default, because the first initialization steps mostly pick outlier prefixes.
_INIT_STEPS = 5
_MAX_ITERATIONS = 5_000


def cluster_demand_zones(
    customers: DataFrame, geolocation: DataFrame, n_zones: int = 20, seed: int = 1
) -> DataFrame:
    """Assign each geolocated customer ZIP prefix to a ``zone`` and add the zone's centroid.

    Clustering runs on prefixes weighted by customer count, rather than on individual customers.
    Distances are Euclidean, in degrees.
    """
    centroids = compute_zip_centroids(filter_finite_points(geolocation)).drop(
        "n_points"
    )
    prefixes = materialize(
        centroids.toDF("zip_prefix", "lat", "lng").join(
            count_customers_per_zip(customers), "zip_prefix"
        )
    )
    n_prefixes = prefixes.count()
    if n_prefixes == 0:
        return prefixes.selectExpr(
            "*", "0 AS zone", "lat AS zone_lat", "lng AS zone_lng"
        )

    # Initial centres are sampled by position, so fix partitioning and order for reproducibility.
    points = (
        prefixes.repartition(ceil(n_prefixes / _PREFIXES_PER_TASK), "zip_prefix")
        .sortWithinPartitions("zip_prefix")
        .withColumn("features", array_to_vector(array("lat", "lng")))
    )
    model = KMeans(
        k=n_zones,
        seed=seed,
        weightCol="n_customers",
        predictionCol="zone",
        initSteps=_INIT_STEPS,
        maxIter=_MAX_ITERATIONS,
        tol=1e-6,
        solver="row",
    ).fit(points)
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the zones have not settled after {_MAX_ITERATIONS} iterations"
        )
    zone_lat, zone_lng = zip(
        *(centre.tolist() for centre in model.clusterCenters()), strict=True
    )
    return model.transform(points).select(
        *prefixes.columns,
        "zone",
        get(lit(list(zone_lat)), "zone").alias("zone_lat"),
        get(lit(list(zone_lng)), "zone").alias("zone_lng"),
    )
