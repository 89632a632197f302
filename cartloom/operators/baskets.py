"""Market basket analysis: products that are bought together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartloom.runtime.scratch import materialize
from cartloom.runtime.session import get_parallelism


def find_product_pairs(items: DataFrame, block_size: int = 256) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their counts and lift.

    A full self-join would be quadratic in the largest basket. Instead this uses prefix filtering
    (Chaudhuri, Ganti and Kaushik, 2006): each product is excluded from candidate generation in its
    own largest basket. The smaller of two shared baskets is neither product's largest, so no result
    is lost, while a single huge basket or a product sold once generates no candidates. At most one
    shared basket per pair is missed, and a follow-up join corrects the count.
    """
    # Line numbers are 16-bit, which bounds the size of each window partition.
    order_window = Window.partitionBy("order_id")
    basket_items = materialize(
        items.select("order_id", "product_id")
        .repartition("order_id")
        .distinct()
        .withColumn("size", count("*").over(order_window))
        .withColumn(
            "is_first", col("product_id") == F.min("product_id").over(order_window)
        )
    )
    product_stats = materialize(
        basket_items.groupBy("product_id").agg(
            count("*").alias("n_baskets"),
            F.max(struct("size", "order_id")).alias("largest"),
        )
    )
    multi_item_baskets = basket_items.filter(col("size") > 1)
    eligible_items = (
        multi_item_baskets.join(
            product_stats.filter(col("n_baskets") > 1), "product_id"
        )
        .filter(col("order_id") != col("largest.order_id"))
        .select(
            "order_id",
            "size",
            struct("product_id", "n_baskets", "largest").alias("product"),
        )
    )
    candidates = (
        _generate_basket_pairs(eligible_items, block_size).groupBy("a", "b").count()
    )

    # Only the smaller of the two products' largest baskets can be missing from the count.
    other = when(col("a.largest") < col("b.largest"), col("b")).otherwise(col("a"))
    probes = candidates.withColumns(
        {
            "order_id": least("a.largest", "b.largest").order_id,
            "product_id": other.product_id,
        }
    )
    pairs = probes.join(multi_item_baskets, ["order_id", "product_id"], "left").select(
        col("a.product_id").alias("product_a"),
        col("b.product_id").alias("product_b"),
        (col("count") + isnotnull("size").cast("int")).alias("n_both"),
        col("a.n_baskets").alias("n_a"),
        col("b.n_baskets").alias("n_b"),
    )
    n_baskets = basket_items.agg(count_if("is_first").cast("double")).scalar()
    lift = col("n_both") * n_baskets / (col("n_a").cast("double") * col("n_b"))
    return pairs.filter(col("n_both") > 1).withColumn("lift", lift)


def _generate_basket_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Generate ordered ``product`` pairs ``a``, ``b`` per basket with a blocked self-join.

    Large baskets are hash-partitioned into blocks to spread the join across tasks.
    """
    n_blocks = ceil(col("size") / block_size)
    hash_block = pmod(xxhash64("product.product_id"), n_blocks)
    all_blocks = explode(sequence(lit(0), n_blocks - 1))
    n_partitions = get_parallelism(items.sparkSession)
    left, right = (
        items.select(
            "order_id", block.alias("block"), col("product").alias(name)
        ).repartition(n_partitions, "order_id", "block")
        for name, block in (("a", hash_block), ("b", all_blocks))
    )
    joined = left.join(right.hint("merge"), ["order_id", "block"])
    return joined.filter(col("a.product_id") < col("b.product_id"))
