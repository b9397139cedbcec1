"""Product category prediction from the words in product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import prepare_for_skew_join

# Added to each word's total count to down-weight words seen only once or twice.
VOTE_SMOOTHING = 2
# Votes are scaled to integers so that identical names get identical totals regardless of summation order.
VOTE_SCALE = 1_000_000


def _explode_distinct_words() -> Column:
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.explode(F.array_distinct(words)).alias("word")


def suggest_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `suggested_category_id` to `products`, training on the product names and `category_id` in `train_df`.

    Each word votes for a category with the squared fraction of its occurrences in that category, so
    discriminative words outweigh common ones. Names with no known words fall back to the largest category.
    """
    word_counts = (
        train_df.select("category_id", _explode_distinct_words())
        .groupBy("word", "category_id")
        .agg(F.count("*").alias("uses"))
    )
    word_totals = word_counts.groupBy("word").agg(F.sum("uses").alias("all_uses"))
    vote = F.ceil(
        (F.col("uses") / (F.col("all_uses") + VOTE_SMOOTHING)) ** 2 * VOTE_SCALE
    )
    votes = word_counts.join(word_totals, "word").select(
        "word", "category_id", vote.alias("vote")
    )
    predictions = (
        products.select("product_id", _explode_distinct_words())
        .join(prepare_for_skew_join(votes), "word")
        .groupBy("product_id", "category_id")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(
            F.max_by("category_id", F.struct("votes", "category_id")).alias(
                "suggested_category_id"
            )
        )
    )
    category_counts = train_df.groupBy("category_id").count()
    largest_category_id = category_counts.agg(
        F.max_by("category_id", F.struct("count", "category_id"))
    ).first()[0]
    suggested_id = F.coalesce("suggested_category_id", F.lit(largest_category_id))
    return products.join(predictions, "product_id", "left").withColumn(
        "suggested_category_id", suggested_id
    )
