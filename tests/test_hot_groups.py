"""Test that skew-handling operators match brute-force results."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cartloom import schema
from cartloom.operators.baskets import find_product_pairs
from cartloom.operators.components import connected_components
from cartloom.operators.geometric_median import compute_geometric_medians
from cartloom.operators.places import find_nearby_sellers
from cartloom.operators.split_window import SplitWindow
from cartloom.plans import get_reference_sql
from cartloom.plans.geography import jobs as geography
from cartloom.sources.exports import read_exports
from tests.support import (
    assert_same_rows,
    create_dataframe,
    rows_to_dicts,
    read_rows,
    run_reference_query,
    write_exports,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_split_window_computes_lag_and_running_sum_across_slices(spark):
    rng = Random(1)
    rows = [(rng.choice("aaaaaabcd"), i, rng.randint(-5, 5)) for i in range(2000)]
    window = SplitWindow(["key"], ["position"])
    sliced_df = window.slice(
        spark.createDataFrame(rows, "key string, position int, value int")
    )
    assert (
        max(
            row["count"]
            for row in sliced_df.groupBy(sliced_df.columns[-1]).count().collect()
        )
        < 500
    )

    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        _, positions, values = zip(*group, strict=True)
        expected += zip(positions, [None, *values], accumulate(values), strict=False)
    lagged_df = window.previous(sliced_df, "value", "before")
    result_df = window.running_sums(lagged_df, {"sum": col("value")})
    assert_same_rows(result_df.select("position", "before", "sum").collect(), expected)


@pytest.mark.parametrize("edges_per_batch", [1, 500_000])
def test_connected_components_finds_long_chain_star_and_pairs(spark, edges_per_batch):
    node_ids = Random(1).sample(range(10**6), 1600)
    chain = node_ids[:1000]
    star = node_ids[1000:1500]
    pair_nodes = node_ids[1500:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2], strict=True))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *pairs * 2,
    ]
    Random(2).shuffle(edges)
    nodes_by_component = defaultdict(set)
    edges_df = spark.createDataFrame([*edges, (-1, -1)], "x int, y int")
    for node, component in connected_components(
        edges_df, "x", "y", edges_per_batch
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def build_order_items(baskets):
    rows = [
        (f"o{i}", f"p{item:05}") for i, basket in enumerate(baskets) for item in basket
    ]
    return rows_to_dicts("order_id product_id", *rows)


def test_product_pairs_match_brute_force_for_multi_block_baskets(spark):
    rng = Random(1)
    baskets = [
        rng.sample(range(80), rng.choice([1, 2, 2, 3, 3, 25])) for _ in range(60)
    ]
    baskets += [baskets[0], range(70)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (f"p{a:05}", f"p{b:05}", n) for (a, b), n in pair_counts.items() if n > 1
    ]
    pairs_df = find_product_pairs(
        create_dataframe(spark, schema.ITEMS, build_order_items(baskets)), block_size=4
    )
    assert_same_rows((row[:3] for row in pairs_df.collect()), expected)


def test_large_basket_avoids_pair_explosion(spark):
    """Enumerating the large basket's 450 million pairs would far exceed this test's runtime."""
    baskets = [range(30_000), *([2 * i, 2 * i + 1] for i in range(15_000))]
    pairs_df = find_product_pairs(
        create_dataframe(spark, schema.ITEMS, build_order_items(baskets))
    )
    assert pairs_df.groupBy("n_both").count().collect() == [(2, 15_000)]


def test_nearby_sellers_match_reference_sql_in_dense_cells(spark, tmp_path):
    rng = Random(1)
    points = [(z, rng.uniform(-1, 1), rng.uniform(179, 181)) for z in range(400)]
    data_dir = write_exports(
        tmp_path,
        geolocation=rows_to_dicts(
            "geolocation_zip_code_prefix geolocation_lat geolocation_lng", *points
        ),
        customers=rows_to_dicts(
            "customer_id customer_zip_code_prefix", *((str(z), z) for z in range(300))
        ),
        sellers=[
            {"seller_id": str(i), "seller_zip_code_prefix": 200 + i // 2}
            for i in range(450)
        ],
    )
    tables = read_exports(
        spark, data_dir, schema.CUSTOMERS, schema.SELLERS, schema.GEOLOCATION
    )
    expected = run_reference_query(
        get_reference_sql(geography.nearby_sellers), data_dir
    )
    assert_same_rows(
        find_nearby_sellers(*tables, prefixes_per_task=3).collect(), expected
    )


def mean_distance(points, location):
    return np.linalg.norm(points - location, axis=-1).mean(axis=-1)


def find_min_mean_distance(points):
    """Minimize mean distance by nested golden-section search; convexity guarantees convergence."""

    def golden_section_search(objective, low, high):
        inv_phi = (5**0.5 - 1) / 2
        best_point = low + inv_phi * (high - low)
        best_value = objective(best_point)
        for _ in range(45):
            candidate = low + inv_phi * (best_point - low)
            if (value := objective(candidate)) < best_value:
                high = best_point
                best_point = candidate
                best_value = value
            else:
                low, high = high, candidate
        return best_value

    def minimize_over_y(x):
        return golden_section_search(
            lambda y: mean_distance(points, (x, y)), min_y, max_y
        )

    (min_x, min_y), (max_x, max_y) = points.min(axis=0), points.max(axis=0)
    return golden_section_search(minimize_over_y, min_x, max_x)


def assert_geometric_medians(rows, groups):
    assert sorted(row[0] for row in rows) == sorted(groups)
    for key, n_points, x, y, reported_distance in rows:
        points = np.array(groups[key], float)
        assert n_points == len(points)
        assert reported_distance == pytest.approx(
            mean_distance(points, (x, y)), abs=1e-12
        )
        assert reported_distance <= find_min_mean_distance(points) * 1.001 + 1e-6, key
        assert np.allclose(
            np.clip((x, y), points.min(axis=0), points.max(axis=0)), (x, y), 0, 1e-6
        )


def test_geometric_medians_handle_edge_cases(spark):
    rng = np.random.default_rng(1)

    def sample_cluster(n, center, stddev):
        return rng.normal(center, stddev, (n, 2)).tolist()

    angles = np.linspace(0, 5, 500)
    groups = {
        "single": [(3, 4)],
        "copies": [(3, 4)] * 9,
        "nearly tied ends": [(0, 0)] * 1000 + [(5, -5)] * 1001,
        "on a line": [(i**2, -(i**2)) for i in range(8)],
        "obtuse corner": [(0, 0), (1, 0), (-0.5, 0.8660254)],
        "triangle": [(0, 0), (1, 0), (0, 1)],
        "two towns": sample_cluster(300, (0, 0), 0.05)
        + sample_cluster(300, (10, -10), 0.05),
        "three towns": sample_cluster(300, (0, 0), 0.01)
        + sample_cluster(300, (9, 0), 0.1)
        + sample_cluster(300, (0, 9), 1e-5),
        "strays": sample_cluster(5000, (-23, -46), 0.01)
        + [(0, 0)] * 300
        + sample_cluster(50, (46, 23), 20),
        "arc": np.c_[np.cos(angles), np.sin(angles)].tolist(),
        "tiny": sample_cluster(20, (1, 1), 1e-8),
    }
    groups |= {
        f"few {i}": sample_cluster(3 + i % 4, (0, 0), (1, 10.0 ** -(i % 5)))
        for i in range(40)
    }
    rows = [
        {"key": key, "x": float(x), "y": float(y)}
        for key in groups
        for x, y in groups[key]
    ]
    medians_df = compute_geometric_medians(
        spark.createDataFrame(pa.Table.from_pylist(rows)), "key", "x", "y"
    )
    assert_geometric_medians(medians_df.collect(), groups)


def test_geometric_median_raises_when_not_converged(spark):
    vertices = [(1, 0.0, 0.0), (1, 1.0, 0.0), (1, 0.0, 1.0)]
    triangle_df = spark.createDataFrame(vertices, "key int, x double, y double")
    with pytest.raises(ArithmeticError, match="1 medians are unproven"):
        compute_geometric_medians(triangle_df, "key", "x", "y", max_passes=1)


def test_robust_zip_locations_ignore_non_finite_coordinates(spark, data_dir):
    groups = defaultdict(list)
    for prefix, *point, _, _ in map(
        dict.values, read_rows(data_dir, schema.GEOLOCATION)
    ):
        if np.isfinite(point).all():
            groups[prefix].append(point)
    assert_geometric_medians(
        geography.robust_zip_locations(spark, data_dir).collect(), groups
    )
