"""Sales by category, product and payment type. A sale is a known order that isn't canceled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    grouping,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from cartloom.functions.orders import is_canceled, purchase_day, purchase_month
from cartloom.operators.catalog import with_category
from cartloom.runtime.scratch import materialize

_MONEY_TOTAL_TYPE = "decimal(20,2)"


def compute_order_values(items: DataFrame) -> DataFrame:
    """Compute ``gross_value`` (price plus freight) for each order that has lines."""
    gross_value = F.sum(col("price") + col("freight_value"))
    return items.groupBy("order_id").agg(gross_value.alias("gross_value"))


def get_sold_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    return items.join(orders.filter(~is_canceled()), "order_id")


def build_category_rollup(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines, orders and revenue by month and category, with subtotals and a grand total.

    An order has one month but may span several categories. Flagging one as its main category
    makes the order counts additive, so the subtotals come from the small month-by-category table
    instead of four distinct counts over all lines.
    """
    sums = [F.sum(name).alias(name) for name in ("n_items", "price", "freight_value")]
    main_category = F.min("category").over(Window.partitionBy("order_id"))
    per_month_category = (
        get_sold_lines(with_category(items, products), orders)
        .withColumn("n_items", lit(1))
        .groupBy("order_id", purchase_month().alias("month"), "category")
        .agg(*sums)
        .withColumn("is_main", col("category") == main_category)
        .groupBy("month", "category")
        .agg(*sums, count("*").alias("n_orders"), count_if("is_main").alias("n_main"))
    )
    by_month = grouping("month") == 0
    by_category = grouping("category") == 0
    level = (
        when(by_month & by_category, "month_category")
        .when(by_month, "month")
        .when(by_category, "category")
        .otherwise("total")
    )
    totals = per_month_category.cube("month", "category").agg(
        F.sum("n_items").alias("n_items"),
        when(by_category, F.sum("n_orders"))
        .otherwise(F.sum("n_main"))
        .alias("n_orders"),
        F.sum("price").cast(_MONEY_TOTAL_TYPE).alias("items_revenue"),
        F.sum("freight_value").cast(_MONEY_TOTAL_TYPE).alias("freight_revenue"),
        level.alias("level"),
    )
    return totals.select("level", *totals.drop("level").columns)


def get_top_products(
    items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return each category's top ``k`` products by revenue, with their share of its revenue."""
    per_product = (
        get_sold_lines(items, orders)
        .groupBy("product_id")
        .agg(count("*").alias("n_items"), F.sum("price").alias("revenue"))
    )
    sales = materialize(with_category(per_product, products))
    by_revenue = Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    ranked = sales.withColumn("position", row_number().over(by_revenue))
    top_k = ranked.filter(col("position") <= k)
    totals = sales.groupBy("category").agg(
        F.sum("revenue").cast("double").alias("total")
    )
    return top_k.join(totals, "category").select(
        "category",
        "position",
        "product_id",
        "n_items",
        "revenue",
        try_divide("revenue", "total").alias("revenue_share"),
    )


def compute_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute usage, share of amount paid and mean installments by purchase month and payment type."""
    month_total = F.sum("paid").over(Window.partitionBy("month")).cast("double")
    mix = (
        payments.join(orders.filter(~is_canceled()), "order_id")
        .groupBy(purchase_month().alias("month"), "payment_type")
        .agg(
            count("*").alias("n_payments"),
            count_distinct("order_id").alias("n_orders"),
            F.sum("payment_value").alias("paid"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    return mix.select(
        *mix.drop("avg_installments").columns,
        try_divide("paid", month_total).alias("paid_share"),
        "avg_installments",
    )


def compute_weekly_demand(
    items: DataFrame, orders: DataFrame, prior_weeks: int = 4
) -> DataFrame:
    """Return gap-filled weekly sales per product, from its first sale to the last sale overall.

    Most weeks have no sales. They are generated at the end from the preceding week with sales, so
    the shuffles and the window only process weeks with sales.
    """
    sales = materialize(
        get_sold_lines(items, orders)
        .groupBy("product_id", trunc(purchase_day(), "week").alias("week"))
        .agg(count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    by_week = Window.partitionBy("product_id").orderBy("week")
    week_before_next_sale = date_sub(lead("week").over(by_week), 7)
    lagged_sales = {
        f"sale_{offset}": lag(struct("week", "units"), offset).over(by_week)
        for offset in range(prior_weeks + 1)
    }
    weeks = sales.withColumns(
        {
            "until": coalesce(week_before_next_sale, sales.agg(F.max("week")).scalar()),
            **lagged_sales,
        }
    ).withColumn(
        "week_start", explode(sequence("week", "until", expr("interval 7 days")))
    )

    has_sale = col("week_start") == col("week")
    days_ago = {sale: datediff("week_start", f"{sale}.week") for sale in lagged_sales}
    prior_units = sum(
        when(days_ago[sale].between(7, 7 * prior_weeks), col(sale).units).otherwise(0)
        for sale in lagged_sales
    )
    return weeks.select(
        "product_id",
        "week_start",
        when(has_sale, col("units")).otherwise(0).alias("units"),
        when(has_sale, col("revenue")).otherwise(0).alias("revenue"),
        prior_units.alias(f"units_prior_{prior_weeks}_weeks"),
    )
