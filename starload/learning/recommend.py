"""Product recommendations: cluster customers by purchase history and recommend what their cluster buys.

The clusters are a mixture of multinomials, fitted by hard EM. Unlike item-to-item or factor models, this
never cross joins products with each other or with all customers. Every step is linear in the number of
purchases, and each customer gets the model's exact top N among all products they have not bought.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import prepare_for_skew_join
from starload.operators.ordered import number_rows, top_n_per_group
from starload.sources.literal import literal_array
from starload.sources.scratch import materialize, materialize_with_metric

NUM_CLUSTERS = 32
NUM_ITERATIONS = 2
# Fraction of each product's buyer count added to every cluster, which smooths scores towards global popularity.
SMOOTHING = 0.5 / NUM_CLUSTERS
# Log-likelihoods are quantised to integer multiples of this, so that their sums do not depend on row order.
RESOLUTION = 1e-6
# Each customer's candidate ranks are generated in blocks of this size, so that no row holds a large array.
RANK_BLOCK_SIZE = 1024


def get_distinct_purchases(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct non-null (`product_id`, `customer_id`) purchase pairs."""
    purchases = order_lines.select("order_id", "product_id").join(
        orders.select("order_id", "customer_id"), "order_id"
    )
    return (
        purchases.filter(F.isnotnull("customer_id") & F.isnotnull("product_id"))
        .drop("order_id")
        .distinct()
    )


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each customer's top products by `position`. `score` is the product's share of the cluster's purchases."""
    purchases = materialize(purchases)
    customers, cluster_totals = _materialize_clusters(_initialize_clusters(purchases))
    for _ in range(NUM_ITERATIONS):
        customers, cluster_totals = _materialize_clusters(
            _reassign_clusters(_join_clusters(purchases, customers), cluster_totals)
        )

    products, num_products = materialize_with_metric(
        _count_buyers_by_cluster(_join_clusters(purchases, customers)), F.count("*")
    )
    # Spark estimates the size of the candidate ranks from the small customers file they are generated from.
    # Without the merge hints it would broadcast them, even though they outnumber the purchases.
    candidates = (
        _generate_candidate_ranks(customers, top_n, num_products)
        .join(_rank_products(products, cluster_totals).hint("merge"), "rank")
        .join(purchases.hint("merge"), ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_n_per_group(candidates, ["customer_id"], ["rank"], top_n)
    return recommendations.select("customer_id", "position", "product_id", "score")


def _build_cluster_array(template: str) -> Column:
    """Build an array with one SQL expression per cluster, substituting the cluster index for `{group}`."""
    return F.expr(
        f"array({', '.join(template.format(group=cluster) for cluster in range(NUM_CLUSTERS))})"
    )


def _initialize_clusters(purchases: DataFrame) -> DataFrame:
    """Return each customer's product count (`owned`) and initial cluster (`taste`).

    The initial cluster is the index of the least popular best seller they bought, or null if they bought none.
    Randomly initialised clusters would become more similar as the customer count grows, and need more iterations.
    """
    best_sellers = (
        purchases.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
        .take(NUM_CLUSTERS)
    )
    seed_ids = literal_array([product.product_id for product in best_sellers], "bigint")
    cluster = F.nullifzero(F.max(F.array_position(seed_ids, F.col("product_id")))) - 1
    return purchases.groupBy("customer_id").agg(
        F.count("*").alias("owned"), cluster.cast("int").alias("taste")
    )


def _materialize_clusters(customers: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize the cluster assignments and return them with an array of smoothed purchase counts per cluster."""
    smoothed_totals = _build_cluster_array(
        f"sum(if(taste = {{group}}, owned, 0)) + sum(owned) * double({SMOOTHING})"
    )
    customers, cluster_totals = materialize_with_metric(customers, smoothed_totals)
    return customers, literal_array(cluster_totals, "double")


def _join_clusters(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's `owned` and `taste` columns to each purchase.

    The customers table is many times larger in memory than on disk, so use a shuffle join even if its file is small.
    """
    return purchases.join(customers.hint("shuffle_hash"), "customer_id")


def _count_buyers_by_cluster(clustered_purchases: DataFrame) -> DataFrame:
    """Return each product's per-cluster buyer counts (`buyers`) and the smoothing `prior` to add to each count."""
    return clustered_purchases.groupBy("product_id").agg(
        _build_cluster_array("sum(if(taste = {group}, 1, 0))").alias("buyers"),
        (F.count("*") * SMOOTHING).alias("prior"),
    )


def _reassign_clusters(
    clustered_purchases: DataFrame, cluster_totals: Column
) -> DataFrame:
    """Assign each customer to the cluster that maximises the likelihood of their purchases.

    A customer's own purchases are excluded from their current cluster; otherwise assignments would never change.
    """

    def compute_log_counts(num_excluded: int) -> Column:
        def quantize_log_count(buyer_count: Column) -> Column:
            return (
                F.log(F.greatest(buyer_count - num_excluded, F.lit(0)) + F.col("prior"))
                / RESOLUTION
            ).cast("int")

        return F.transform("buyers", quantize_log_count)

    products = _count_buyers_by_cluster(clustered_purchases).withColumns(
        {"joining": compute_log_counts(0), "staying": compute_log_counts(1)}
    )
    log_count_sums = _build_cluster_array(
        "sum(if(taste = {group}, staying[{group}], joining[{group}]))"
    )
    log_likelihoods = F.zip_with(
        "support",
        cluster_totals,
        lambda log_sum, total: log_sum * RESOLUTION - F.col("owned") * F.log(total),
    )
    return (
        clustered_purchases.join(prepare_for_skew_join(products), "product_id")
        .groupBy("customer_id", "owned")
        .agg(log_count_sums.alias("support"))
        .withColumn("likelihoods", log_likelihoods)
        .withColumn(
            "taste",
            (F.array_position("likelihoods", F.array_max("likelihoods")) - 1).cast(
                "int"
            ),
        )
        .select("customer_id", "owned", "taste")
    )


def _rank_products(products: DataFrame, cluster_totals: Column) -> DataFrame:
    """Score every product for each cluster and assign a global `rank`, ordered by cluster and descending score."""
    scores = F.zip_with(
        "buyers",
        cluster_totals,
        lambda buyer_count, total: (buyer_count + F.col("prior")) / total,
    )
    scored = products.select("product_id", F.posexplode(scores).alias("taste", "score"))
    return number_rows(scored, "rank", ["taste", F.desc("score"), "product_id"]).drop(
        "taste"
    )


def _generate_candidate_ranks(
    customers: DataFrame, top_n: int, num_products: int
) -> DataFrame:
    """Generate enough top ranks from each customer's cluster to leave `top_n` after excluding purchased products."""
    rank_offset = F.col("taste").cast("bigint") * num_products
    last_rank = rank_offset + F.least(F.col("owned") + top_n, F.lit(num_products))
    block_start = F.explode(
        F.sequence(rank_offset + 1, last_rank, F.lit(RANK_BLOCK_SIZE))
    )
    blocks = customers.select(
        "customer_id", block_start.alias("first"), last_rank.alias("last")
    ).hint("rebalance")
    ranks = F.explode(
        F.sequence("first", F.least(F.col("first") + RANK_BLOCK_SIZE - 1, "last"))
    )
    return blocks.select("customer_id", ranks.alias("rank"))
