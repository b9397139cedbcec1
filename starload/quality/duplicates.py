"""Entity resolution for duplicate customer records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.graph import connected_components
from starload.operators.joins import prepare_for_skew_join
from starload.sources.scratch import materialize

# Two records match if they agree on every column of at least one rule.
MATCH_RULES = (("email",), ("full_name", "city"))


def find_duplicate_groups(customers_df: DataFrame) -> DataFrame:
    """Return each customer's `group_id` (the smallest id among transitively matched records) and `group_size`.

    Records that share a match key are linked to the one with the smallest id rather than pairwise,
    so a key shared by n records produces only n edges.
    """

    def build_match_key(columns: tuple[str, ...]) -> Column:
        parts = F.array(*(F.lower(F.trim(name)) for name in columns))
        return F.when(
            F.forall(parts, lambda part: part != ""),
            F.array_append(parts, ",".join(columns)),
        )

    match_key = F.explode(F.array_compact(F.array(*map(build_match_key, MATCH_RULES))))
    keys_df = customers_df.select(
        F.col("customer_id").alias("source"), match_key.alias("value")
    )
    key_stats_df = keys_df.groupBy("value").agg(
        F.min("source").alias("target"), F.count("*").alias("holders")
    )
    components_df = materialize(
        connected_components(
            keys_df.join(
                prepare_for_skew_join(key_stats_df.filter(F.col("holders") > 1)),
                "value",
            )
        )
    )

    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members_df = components_df.join(
        prepare_for_skew_join(groups_df), "component"
    ).withColumnRenamed("node", "customer_id")
    return customers_df.join(members_df, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
