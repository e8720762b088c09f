"""Market basket analysis and revenue allocation by division."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import coalesce_zero
from footfall.functions.divisions import DIVISIONS, OTHERS, division_of
from footfall.operators.itemsets import find_frequent_itemsets
from footfall.plans.facts.orders import order_facts, extract_order_items
from footfall.sources.scratch import Scratch

# An itemset is frequent if it meets both the minimum basket count and the minimum support.
MIN_BASKETS = 2
MIN_SUPPORT = Fraction(1, 2000)
MAX_ITEMSET_SIZE = 4


def division_revenue(events: DataFrame) -> DataFrame:
    """Aggregate daily orders, items and revenue per division.

    An order's revenue is split evenly across its items. Orders without items fall under Others.
    """
    division = F.col("product_division")
    division_counts = F.array(*(F.count_if(division == name) for name in DIVISIONS))
    order_item_counts = (
        extract_order_items(events)
        .withColumn("product_division", division_of("item"))
        .groupBy("transaction_id")
        .agg(
            F.map_from_arrays(F.lit(list(DIVISIONS)), division_counts).alias(
                "contents"
            ),
            F.count("*").alias("size"),
        )
    )
    order_divisions = (
        order_facts(events)
        .join(order_item_counts, "transaction_id", "left")
        .select("*", F.explode_outer("contents").alias("product_division", "items"))
        .where(~F.col("items").eqNullSafe(0))
        .fillna({"product_division": OTHERS})
    )
    revenue_share = F.coalesce(F.col("items") / F.col("size"), F.lit(1.0))
    return order_divisions.groupBy("order_date", "product_division").agg(
        F.count("*").alias("orders"),
        coalesce_zero(F.sum("items")).alias("item_count"),
        F.sum(coalesce_zero("revenue") * revenue_share).alias("revenue"),
    )


def frequent_baskets(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Find frequent itemsets in orders and compute their lift over independent purchases."""
    basket_items = extract_order_items(events).withColumnRenamed(
        "transaction_id", "basket"
    )
    basket_items = scratch.keep(basket_items, "members")
    num_baskets = basket_items.select("basket").distinct().count()
    min_count = max(MIN_BASKETS, math.ceil(num_baskets * MIN_SUPPORT))
    expected_count = F.aggregate(
        "items.baskets",
        F.lit(float(num_baskets)),
        lambda acc, count: acc * (count / num_baskets),
    )
    return find_frequent_itemsets(
        basket_items, min_count, MAX_ITEMSET_SIZE, scratch
    ).select(
        F.array_join("items.item", ",").alias("item_set"),
        F.array_size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / expected_count).alias("lift"),
    )
