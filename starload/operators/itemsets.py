"""Exact frequent itemset mining that scales to very large baskets and very common items.

Itemsets grow by one item per step, by joining occurrences of frequent itemsets in the same basket that
differ only in their last item, as in Eclat (Zaki, 2000). Baskets are never collected into a single row,
and counts below the minimum support are never materialized.

Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) prunes the join. With a minimum support of t, each
itemset defers its t - 1 largest baskets, and the next largest is its border. For each pair of itemsets,
the one with the larger border is the probe side and joins only on its non-deferred baskets. Any shared
basket it defers is also deferred by the other, so those are counted by intersecting two short arrays.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import prepare_for_skew_join, union_all
from starload.operators.ordered import top_n_per_group
from starload.sources.scratch import materialize, materialize_with_metric

# Target items per salt bucket (tile). Salting spreads a large basket across several join keys.
TILE_ITEMS = 256


class Baskets:
    """Basket data prepared for mining itemsets that occur in at least `min_baskets` baskets.

    `rows` contains (basket, item) pairs. Duplicates and pairs containing a null are ignored.
    `tile_items` controls how the work is distributed and does not affect the result.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        min_baskets: int,
        tile_items: int = TILE_ITEMS,
    ):
        self.min_baskets = min_baskets
        self._tile_items = tile_items
        renamed_df = rows.select(
            F.col(basket_col).alias("basket"), F.col(item_col).alias("item_1")
        )
        basket_items_df = renamed_df.filter(
            F.isnotnull("basket") & F.isnotnull("item_1")
        ).distinct()
        basket_sizes_df = prepare_for_skew_join(
            basket_items_df.groupBy("basket").agg(
                F.count("*").alias("width"), F.min("item_1").alias("least")
            )
        )
        self._members, self.total = materialize_with_metric(
            basket_items_df.join(basket_sizes_df, "basket"),
            F.count_if(F.col("item_1") == F.col("least")),
        )
        counts_df = self._members.groupBy(F.col("item_1").alias("item")).agg(
            F.count("*").alias("baskets")
        )
        self.item_counts = counts_df.filter(F.col("baskets") >= min_baskets)

    def pairs(self) -> DataFrame:
        """Return the frequent pairs (`item_1` < `item_2`) with their support count in `baskets`."""
        return self._step(self._members, 2).frequent().drop("unlisted")

    def sets(self) -> DataFrame:
        """Return all frequent itemsets of two or more items as ascending `items` arrays, with support in `baskets`."""
        return union_all(self._levels())

    def _levels(self) -> Iterator[DataFrame]:
        """Yield the frequent itemsets of each size until there are too few to form a larger itemset."""
        occurrences_df = self._members
        for size in count(2):
            step = self._step(occurrences_df, size)
            frequent_df, itemset_count = materialize_with_metric(
                step.frequent(), F.count("*")
            )
            yield frequent_df.select(F.array(*step.items).alias("items"), "baskets")
            if itemset_count <= size:
                return
            occurrences_df = materialize(step.occurrences(frequent_df))

    def _step(self, occurrences_df: DataFrame, size: int) -> "_Step":
        return _Step(occurrences_df, size, self.min_baskets, self._tile_items)


class _Step:
    """A mining step that builds itemsets of `size` from all occurrences (`basket`, `width`) of those of `size` - 1."""

    def __init__(
        self, occurrences_df: DataFrame, size: int, min_baskets: int, tile_items: int
    ):
        self.items = [f"item_{i}" for i in range(1, size + 1)]
        self._min_baskets = min_baskets
        self._tile_items = tile_items
        subset_cols = self.items[:-1]
        occurrences_df = occurrences_df.select(*subset_cols, "width", "basket")
        largest_baskets_df = top_n_per_group(
            occurrences_df,
            subset_cols,
            [F.desc("width"), F.desc("basket")],
            min_baskets,
        )
        is_deferred = F.col("position") < min_baskets
        basket_bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.hash("basket")
        )
        self._borders = materialize(
            largest_baskets_df.groupBy(*subset_cols)
            .agg(
                F.max(F.when(~is_deferred, _place())).alias("border"),
                F.collect_list(F.when(is_deferred, _place())).alias("deferred"),
                F.zeroifnull(F.bit_or(F.when(is_deferred, basket_bit))).alias("mask"),
            )
            .filter(F.isnotnull("border"))
        )
        self._occurrences = materialize(
            occurrences_df.join(self._borders.drop("deferred"), subset_cols)
        )

    def frequent(self) -> DataFrame:
        """Return the frequent itemsets with their support (`baskets`) and shared deferred baskets (`unlisted`)."""
        *prefix_cols, last_col, new_col = self.items
        counts_df = (
            self._listed()
            .groupBy(*self.items)
            .agg(F.count("*").alias("baskets"), F.max("hope").alias("hope"))
        )
        candidates_df = counts_df.filter(
            F.col("baskets") + F.col("hope") >= self._min_baskets
        )
        for item_col in (last_col, new_col):
            deferred_df = self._borders.select(
                *prefix_cols,
                F.col(last_col).alias(item_col),
                F.col("deferred").alias(f"of_{item_col}"),
            )
            candidates_df = candidates_df.join(deferred_df, [*prefix_cols, item_col])
        shared_deferred = F.array_intersect(f"of_{last_col}", f"of_{new_col}")
        support = F.col("baskets") + F.size(shared_deferred)
        support_df = candidates_df.select(
            *self.items, support.alias("baskets"), shared_deferred.alias("unlisted")
        )
        return support_df.filter(F.col("baskets") >= self._min_baskets)

    def occurrences(self, frequent_df: DataFrame) -> DataFrame:
        non_deferred_df = (
            self._listed().drop("hope").join(frequent_df, self.items, "left_semi")
        )
        return non_deferred_df.unionByName(
            frequent_df.select(*self.items, F.inline("unlisted"))
        )

    def _listed(self) -> DataFrame:
        """Join itemsets on non-deferred probe baskets. `hope` is a bitmask upper bound on shared deferred baskets."""
        *prefix_cols, last_col, new_col = self.items
        tile_count = F.ceil(F.col("width") / self._tile_items).cast("int")
        tile_ids = F.explode(F.sequence(F.lit(0), tile_count - 1))
        probe_df = self._occurrences.filter(_place() <= F.col("border")).withColumn(
            "tile", tile_ids
        )
        salted_df = self._occurrences.withColumn(
            "tile", F.pmod(F.hash(last_col), tile_count)
        ).drop("width")
        salted_df = salted_df.withColumnsRenamed(
            {last_col: new_col, "border": "other_border", "mask": "other_mask"}
        )
        border = F.col("border")
        other_border = F.col("other_border")
        is_probe_side = (border > other_border) | (border == other_border) & (
            F.col(last_col) < F.col(new_col)
        )
        min_unshared = F.bit_count(
            F.col("mask").bitwiseAND(F.bitwise_not("other_mask"))
        )
        joined_df = probe_df.join(salted_df, ["basket", *prefix_cols, "tile"]).filter(
            is_probe_side
        )
        sorted_pair = F.least(last_col, new_col).alias(last_col), F.greatest(
            last_col, new_col
        ).alias(new_col)
        return joined_df.select(
            *prefix_cols,
            *sorted_pair,
            "width",
            "basket",
            (self._min_baskets - 1 - min_unshared).alias("hope"),
        )


def _place() -> Column:
    """Return a sort key that orders baskets by size, breaking ties by basket ID."""
    return F.struct("width", "basket")
