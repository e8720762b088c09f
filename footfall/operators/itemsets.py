"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit: two identical baskets of forty items would make it enumerate a
trillion subsets. This module uses a level-wise Apriori search that only extends frequent itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.sources.scratch import Scratch


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int, scratch: Scratch
) -> DataFrame:
    """Return the itemsets of size 2 to `max_size` that occur in at least `min_baskets` baskets.

    `basket_items` has one row per `basket` and `item`. In the result, `baskets` is the support
    count and `items` is a sorted array of each `item` with its own `baskets` count.

    Infrequent items are filtered out before baskets are collected into arrays. The number of
    frequent items is at most the row count of `basket_items` divided by `min_baskets`.
    """
    is_frequent = F.col("baskets") >= min_baskets
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(is_frequent)
    )
    occurrences = lookup(basket_items, frequent_items, ["item"], "inner").select(
        "basket", F.array(F.struct("item", "baskets")).alias("items")
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = _generate_candidates(
            scratch.keep(_group_by_prefix(occurrences, size), "families")
        )
        # Apriori pruning: both parents are frequent, so check the other subsets one item smaller.
        for index in range(size - 2):
            subset = F.array_remove("items", F.col("items")[index])
            frequent_subsets = levels[-1].select(F.col("items").alias("subset"))
            candidates = lookup(
                candidates.withColumn("subset", subset),
                frequent_subsets,
                ["subset"],
                "semi",
            )
        # Candidates are counted on the fly, then recomputed to find the frequent ones' occurrences.
        itemsets = (
            candidates.groupBy("items")
            .agg(F.count("*").alias("baskets"))
            .where(is_frequent)
        )
        levels.append(scratch.keep(itemsets, "sets"))
        occurrences = lookup(candidates, levels[-1], ["items"], "left_semi")
    return union_by_name(*levels)


def _group_by_prefix(occurrences: DataFrame, size: int) -> DataFrame:
    """Group each basket's frequent itemsets of length `size` - 1 by all but their last item."""
    prefix = F.slice("items", 1, size - 2).alias("beginning")
    suffixes = F.sort_array(F.collect_list(F.col("items")[size - 2])).alias("endings")
    return (
        occurrences.groupBy("basket", prefix)
        .agg(suffixes)
        .where(F.array_size("endings") > 1)
    )


def _generate_candidates(prefix_groups: DataFrame) -> DataFrame:
    """Generate candidates by merging each pair of itemsets that share a prefix."""
    suffixes = F.col("endings")
    position = F.col("position")
    later_suffixes = F.slice(suffixes, position + 2, F.array_size(suffixes))
    return (
        prefix_groups.select("*", F.posexplode(suffixes).alias("position", "first"))
        .withColumn("second", F.explode(later_suffixes))
        .select(
            "basket", F.concat("beginning", F.array("first", "second")).alias("items")
        )
    )
