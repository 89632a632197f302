"""Jobs that geocode ZIP prefixes, compute distances and reconcile city names."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.models.zones import cluster_demand_zones
from cartloom.operators import city_names, places
from cartloom.operators.geometric_median import compute_geometric_medians
from cartloom.operators.relational import union_all
from cartloom.schema import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, SELLERS
from cartloom.sources.exports import read_export, read_exports


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ZIP prefix's centroid as the mean of its geolocation points."""
    return places.compute_zip_centroids(read_export(spark, data_dir, GEOLOCATION))


def robust_zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each ZIP prefix's points, which is robust to outliers."""
    points = places.filter_finite_points(read_export(spark, data_dir, GEOLOCATION))
    medians = compute_geometric_medians(
        points, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    return medians.toDF("zip_prefix", "n_points", "lat", "lng", "mean_distance")


def geocode_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every customer and seller by ZIP prefix."""
    return places.geocode_parties(
        *read_exports(spark, data_dir, CUSTOMERS, SELLERS, GEOLOCATION)
    )


def shipping_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller-to-customer distance for each order line."""
    tables = read_exports(
        spark, data_dir, ITEMS, ORDERS, CUSTOMERS, SELLERS, GEOLOCATION
    )
    return places.compute_shipping_distances(*tables)


def nearby_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers within 50 km of each customer ZIP prefix to identify underserved areas."""
    return places.find_nearby_sellers(
        *read_exports(spark, data_dir, CUSTOMERS, SELLERS, GEOLOCATION)
    )


def customer_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ZIP prefixes into 20 compact zones for demand modelling."""
    return cluster_demand_zones(*read_exports(spark, data_dir, CUSTOMERS, GEOLOCATION))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings of each normalized city across customers, sellers and geolocation."""
    column_prefixes = {
        CUSTOMERS: "customer",
        SELLERS: "seller",
        GEOLOCATION: "geolocation",
    }
    all_cities = union_all(
        read_export(spark, data_dir, table)
        .select(f"{prefix}_state", f"{prefix}_city")
        .toDF("state", "city")
        for table, prefix in column_prefixes.items()
    )
    return city_names.find_spelling_variants(all_cities)


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city misspellings that normalization doesn't resolve to a canonical name."""
    return city_names.build_alias_groups(read_export(spark, data_dir, GEOLOCATION))
