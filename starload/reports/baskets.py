"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.itemsets import Baskets


def compute_pair_affinity(order_lines_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that occur in at least `min_baskets` baskets."""
    baskets = Baskets(order_lines_df, "order_id", "product_id", min_baskets)
    pairs_df = baskets.pairs().toDF("product_a", "product_b", "pair_baskets")
    confidence = F.col("pair_baskets") / F.col("baskets_a")
    return (
        pairs_df.join(baskets.item_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(baskets.item_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            *pairs_df.columns,
            "baskets_a",
            "baskets_b",
            confidence.alias("confidence"),
            (
                F.col("pair_baskets")
                * float(baskets.total)
                / F.col("baskets_a")
                / F.col("baskets_b")
            ).alias("lift"),
        )
    )


def find_frequent_itemsets(
    order_lines_df: DataFrame, min_baskets: int = 20
) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_baskets` baskets."""
    return (
        Baskets(order_lines_df, "order_id", "product_id", min_baskets)
        .sets()
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias(
                "product_ids"
            ),
            F.size("items").alias("set_size"),
            F.col("baskets").alias("basket_count"),
        )
    )
