"""Detect spelling variants of city names and map them to canonical names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    min_by,
    sequence,
    struct,
    substr,
)

from cartloom.functions.text import normalize_text
from cartloom.operators.components import connected_components
from cartloom.operators.relational import lookup_join
from cartloom.runtime.scratch import materialize


def find_spelling_variants(locations: DataFrame) -> DataFrame:
    """Count raw spellings per ``state`` and normalized ``city``, and find the most frequent."""
    return (
        locations.groupBy("state", "city")
        .count()
        .groupBy("state", normalize_text(col("city")).alias("city_norm"))
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_spellings"),
            min_by("city", struct(-col("count"), "city")).alias("top_spelling"),
            F.max("count").alias("top_rows"),
        )
    )


def build_alias_groups(geolocation: DataFrame) -> DataFrame:
    """Map each state's normalized city names to the most frequent name in their alias group.

    Two names are linked if they share a ZIP prefix and have an edit distance of 1. Alias groups are
    the connected components of the resulting graph.
    """
    city_counts = materialize(
        geolocation.groupBy(
            "geolocation_state", "geolocation_zip_code_prefix", "geolocation_city"
        )
        .count()
        .groupBy(
            col("geolocation_state").alias("state"),
            col("geolocation_zip_code_prefix").alias("zip_prefix"),
            normalize_text(col("geolocation_city")).alias("city_norm"),
        )
        .agg(F.sum("count").alias("n_points"))
    )
    city_counts = city_counts.filter(col("city_norm") != "").withColumn(
        "node", concat_ws("/", "city_norm", "state")
    )
    components = connected_components(
        _build_single_edit_edges(city_counts), "node", "linked_node"
    )
    names = materialize(
        city_counts.groupBy("node", "state", "city_norm")
        .agg(F.sum("n_points").alias("n_points"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = names.groupBy("component").agg(
        min_by("city_norm", struct(-col("n_points"), "city_norm")).alias(
            "canonical_city"
        ),
        count("*").alias("group_size"),
    )
    return lookup_join(names, groups, "component").select(
        "state", "city_norm", "n_points", "canonical_city", "group_size"
    )


def _build_single_edit_edges(city_counts: DataFrame) -> DataFrame:
    """Build edges connecting names at edit distance 1, without pairwise comparison.

    Each name generates blocking keys by substituting or inserting a wildcard at every position. Two
    names are one edit apart if and only if they share a key, and block size is bounded by the
    alphabet size. Each name is linked to the minimum node in its block.
    """
    name = col("city_norm")
    position = col("position")
    pattern = concat(
        left(name, position), lit("?"), substr(name, position + col("covered") + 1)
    )
    pattern_window = Window.partitionBy("state", "zip_prefix", "pattern")
    return (
        city_counts.withColumn("covered", explode(lit([0, 1])))
        .withColumn(
            "position", explode(sequence(lit(0), length(name) - col("covered")))
        )
        .withColumn("pattern", pattern)
        .select("node", F.min("node").over(pattern_window).alias("linked_node"))
        .filter(col("node") != col("linked_node"))
        .distinct()
    )
