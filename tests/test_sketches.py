"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from cartloom import schema
from cartloom.operators.sketches import find_frequent_values
from cartloom.plans import get_reference_sql
from cartloom.plans.profiles import jobs as profiles
from cartloom.plans.sales import jobs as sales
from tests.support import read_rows, run_reference_query


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_estimate_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def test_approx_distinct_counts(spark, data_dir):
    profile = run_reference_query(get_reference_sql(profiles.profile_columns), data_dir)
    estimates = profiles.approx_distinct_profile(spark, data_dir).collect()
    for row, exact in zip(sorted(estimates), sorted(profile), strict=True):
        table, column, _, _, n_rows, n_null, _, n_distinct = exact
        assert row[:3] == (table, column, n_rows - n_null)
        assert_estimate_close(row.approx_distinct, n_distinct)


def assert_frequent_items(estimates, values):
    counts, n = Counter(map(str, values)), len(values)
    assert {row.value for row in estimates} >= {
        v for v, count in counts.items() if count >= n / 200
    }
    for row in estimates:
        assert row.n_table_rows == n
        assert counts[row.value] >= 0.004 * n
        assert abs(row.approx_rows - counts[row.value]) <= 0.001 * n


def test_approx_frequent_keys(spark, data_dir):
    estimates = profiles.approx_frequent_keys(spark, data_dir).collect()
    for table, column in [
        (schema.GEOLOCATION, "geolocation_zip_code_prefix"),
        (schema.ITEMS, "seller_id"),
        (schema.ITEMS, "product_id"),
    ]:
        values = [row[column] for row in read_rows(data_dir, table)]
        assert_frequent_items(
            [row for row in estimates if row.column_name == column], values
        )


def test_frequent_values_near_the_threshold_with_high_cardinality(spark):
    row_id = col("id")
    value = when(row_id < 2000, -1).when(row_id >= 400_000 - 1599, -2).otherwise(row_id)
    df = spark.range(400_000, numPartitions=3).select(value.alias("value"))
    estimates = find_frequent_values(df, ["value"]).collect()
    assert_frequent_items(estimates, df.toArrow()["value"].to_pylist())


def test_approx_order_quantiles(spark, data_dir):
    customers = read_rows(data_dir, schema.CUSTOMERS)
    states = {
        customer["customer_id"]: customer["customer_state"] for customer in customers
    }
    gross_by_order = Counter()
    for item in read_rows(data_dir, schema.ITEMS):
        gross_by_order[item["order_id"]] += item["price"] + item["freight_value"]
    values = defaultdict(list)
    for order in read_rows(data_dir, schema.ORDERS):
        if order["order_status"] == "delivered" and order["customer_id"] in states:
            state = states[order["customer_id"]]
            values[state, "gross_value"].append(
                float(gross_by_order[order["order_id"]])
            )
            if delivered_at := order["order_delivered_customer_date"]:
                delivery_time = (
                    delivered_at.date() - order["order_purchase_timestamp"].date()
                )
                values[state, "delivery_days"].append(delivery_time.days)

    rows = sales.approx_order_quantiles(spark, data_dir).collect()
    groups = [
        (*key, percentile) for key in sorted(values) for percentile in (50, 90, 99)
    ]
    assert sorted(row[:3] for row in rows) == groups
    for state, measure, percentile, n, estimate in rows:
        ordered = sorted(values[state, measure])
        min_rank = bisect_left(ordered, estimate) + 1
        max_rank = bisect_right(ordered, estimate)
        assert n == len(ordered) and min_rank <= max_rank
        assert (
            min_rank - 1 - n / 1000 <= n * percentile / 100 <= max_rank + 1 + n / 1000
        )


def test_approx_active_buyers(spark, data_dir):
    customers = read_rows(data_dir, schema.CUSTOMERS)
    unique_ids = {
        customer["customer_id"]: customer["customer_unique_id"]
        for customer in customers
    }
    buyers = defaultdict(list)
    for order in read_rows(data_dir, schema.ORDERS):
        is_sale = order["order_status"] not in ("canceled", "unavailable")
        if is_sale and order["customer_id"] in unique_ids:
            buyers[order["order_purchase_timestamp"].date()].append(
                unique_ids[order["customer_id"]]
            )
    n_days = (max(buyers) - min(buyers)).days + 1 if buyers else 0

    rows = sorted(sales.approx_active_buyers(spark, data_dir).collect())
    assert [row.date for row in rows] == [
        min(buyers) + timedelta(days) for days in range(n_days)
    ]
    for day, n_orders, buyers_1d, buyers_30d in rows:
        assert n_orders == len(buyers[day])
        assert_estimate_close(buyers_1d, len(set(buyers[day])))
        recent_buyers = {
            buyer for lag in range(30) for buyer in buyers[day - timedelta(lag)]
        }
        assert_estimate_close(buyers_30d, len(recent_buyers))
