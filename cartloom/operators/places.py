"""ZIP prefix geocoding and distance calculations between customers and sellers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from cartloom.functions.geo import great_circle_km, is_finite_point, to_cartesian_km
from cartloom.operators.relational import lookup_join, union_all
from cartloom.runtime.scratch import materialize
from cartloom.runtime.session import get_parallelism

_AXES = ("x", "y", "z")
_CELL_KEY = [f"cell_{axis}" for axis in _AXES]
_SALTED_CELL_KEY = [*_CELL_KEY, "share"]


def filter_finite_points(geolocation: DataFrame) -> DataFrame:
    return geolocation.filter(
        is_finite_point(col("geolocation_lat"), col("geolocation_lng"))
    )


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Average the coordinates of each ZIP prefix, so that joins on the prefix can't fan out."""
    return geolocation.groupBy(
        col("geolocation_zip_code_prefix").alias("zip_prefix")
    ).agg(
        avg("geolocation_lat").alias("lat_mean"),
        avg("geolocation_lng").alias("lng_mean"),
        count("*").alias("n_points"),
    )


def build_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Materialize the finite centroids as ``zip_prefix``, ``lat`` and ``lng`` for reuse in joins."""
    centroids = (
        compute_zip_centroids(geolocation)
        .drop("n_points")
        .toDF("zip_prefix", "lat", "lng")
    )
    return materialize(centroids.filter(is_finite_point(col("lat"), col("lng"))))


def count_customers_per_zip(customers: DataFrame) -> DataFrame:
    by_prefix = customers.groupBy(col("customer_zip_code_prefix").alias("zip_prefix"))
    return by_prefix.agg(count("*").alias("n_customers"))


def geocode_parties(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Geocode customers and sellers to their ZIP prefix centroid, or null if it has no points."""
    parties = union_all(
        df.select(
            lit(party).alias("party"),
            col(f"{party}_id").alias("party_id"),
            col(f"{party}_zip_code_prefix").alias("zip_prefix"),
        )
        for party, df in (("customer", customers), ("seller", sellers))
    )
    return lookup_join(
        parties, compute_zip_centroids(geolocation), "zip_prefix"
    ).select(
        *parties.columns,
        col("lat_mean").alias("lat"),
        col("lng_mean").alias("lng"),
        zeroifnull("n_points").alias("n_points"),
    )


def with_distance(
    df: DataFrame, locations: DataFrame, from_zip: str, to_zip: str
) -> DataFrame:
    """Add the ``distance_km`` between two prefix columns; null unless both have a location."""
    start = ("_from_lat", "_from_lng")
    end = ("_to_lat", "_to_lng")
    return (
        df.join(locations.toDF(from_zip, *start), from_zip, "left")
        .join(locations.toDF(to_zip, *end), to_zip, "left")
        .select(
            *df.columns, great_circle_km(*map(col, start + end)).alias("distance_km")
        )
    )


def compute_shipping_distances(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Return the seller-to-customer distance and freight value of each order line."""
    lines = (
        items.join(orders.join(customers, "customer_id"), "order_id", "left")
        .join(sellers, "seller_id", "left")
        .withColumnsRenamed(
            {
                "seller_zip_code_prefix": "seller_zip",
                "customer_zip_code_prefix": "customer_zip",
            }
        )
    )
    return with_distance(
        lines, build_zip_locations(geolocation), "seller_zip", "customer_zip"
    ).select(
        "order_id",
        "order_item_id",
        "seller_zip",
        "customer_zip",
        "distance_km",
        "freight_value",
    )


def find_nearby_sellers(
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    radius_km: float = 50.0,
    prefixes_per_task: int = 128,
) -> DataFrame:
    """Count sellers within ``radius_km`` of each geocoded customer prefix and find the nearest.

    Both sides are pre-aggregated to one row per prefix, so the cost scales with the number of
    prefixes rather than customers and sellers. The spatial join is limited to grid cells within a
    seller's radius, and the matches are aggregated without a further shuffle or sort.
    """
    grid_coords = [axis / radius_km for axis in to_cartesian_km(col("lat"), col("lng"))]
    locations = build_zip_locations(geolocation).withColumns(
        dict(zip(_AXES, grid_coords, strict=True))
    )
    customer_zips = materialize(
        count_customers_per_zip(customers)
        .join(locations, "zip_prefix")
        .withColumns({f"cell_{axis}": floor(axis) for axis in _AXES})
    )
    seller_zips = (
        sellers.groupBy(col("seller_zip_code_prefix").alias("zip_prefix"))
        .agg(count("*").alias("n_sellers"), F.min("seller_id").alias("seller_id"))
        .join(locations, "zip_prefix")
        .transform(_explode_neighbour_cells)
        .select(
            *_CELL_KEY, "n_sellers", "seller_id", struct("lat", "lng").alias("seller")
        )
    )
    nearby_sellers = (
        _salted_join_by_cell(customer_zips, seller_zips, prefixes_per_task)
        .withColumn(
            "km", great_circle_km(*map(col, ("lat", "lng", "seller.lat", "seller.lng")))
        )
        .filter(col("km") <= radius_km)
        .groupBy(*_SALTED_CELL_KEY, "zip_prefix")
        .agg(
            F.sum("n_sellers").alias("n_sellers"),
            F.min(struct("km", "seller_id")).alias("nearest"),
        )
    )
    return customer_zips.join(nearby_sellers, "zip_prefix", "left").select(
        "zip_prefix",
        "n_customers",
        zeroifnull("n_sellers").alias("n_sellers"),
        col("nearest.seller_id").alias("nearest_seller_id"),
        col("nearest.km").alias("nearest_km"),
    )


def _salted_join_by_cell(
    customer_zips: DataFrame, seller_zips: DataFrame, prefixes_per_task: int
) -> DataFrame:
    """Join on grid cell, salting dense cells to spread their customer prefixes across tasks.

    The inputs are small relative to the cost of the join. By default, Spark would broadcast one
    side and run the whole join in the few tasks that scan the other.
    """
    n_salts = ceil(count("*") / prefixes_per_task).alias("n_shares")
    salt_counts = materialize(customer_zips.groupBy(_CELL_KEY).agg(n_salts))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(salt_counts, _CELL_KEY).withColumn("share", salt).drop("n_shares")
        )
        return salted.repartition(get_parallelism(df.sparkSession), *_SALTED_CELL_KEY)

    hashed_salt = pmod(xxhash64("zip_prefix"), "n_shares")
    all_salts = explode(sequence(lit(0), col("n_shares") - 1))
    salted_customers = salt_and_repartition(
        customer_zips, hashed_salt
    ).sortWithinPartitions(*_SALTED_CELL_KEY, "zip_prefix")
    return salted_customers.join(
        salt_and_repartition(seller_zips, all_salts).hint("shuffle_hash"),
        _SALTED_CELL_KEY,
    )


def _explode_neighbour_cells(sites: DataFrame) -> DataFrame:
    """Explode each site into one row per grid cell within one cell width of it.

    Euclidean distance never exceeds great-circle distance, so no cell in range is missed.
    """
    for axis in _AXES:
        cell_index = floor(axis)
        sites = sites.withColumn(
            f"cell_{axis}", explode(sequence(cell_index - 1, cell_index + 1))
        )
    axis_distances = [
        greatest(col(cell) - col(axis), col(axis) - col(cell) - 1, lit(0))
        for axis, cell in zip(_AXES, _CELL_KEY, strict=True)
    ]
    return sites.filter(sum(distance**2 for distance in axis_distances) <= 1)
