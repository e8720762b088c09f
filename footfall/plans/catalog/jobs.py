"""Merchandising jobs that run on the full event log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.catalog import baskets, browsing
from footfall.sources.inputs import read_events
from footfall.sources.scratch import Scratch


def top_items_by_division(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the most viewed items per month and division, with cart and order session counts."""
    return browsing.get_top_items(read_events(spark, data_dir), top_n)


def browse_item_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank over transitions between product pages."""
    return browsing.compute_item_page_rank(read_events(spark, data_dir), Scratch(spark))


def division_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per division, splitting each order evenly across its items."""
    return baskets.division_revenue(read_events(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four items in orders."""
    return baskets.frequent_baskets(read_events(spark, data_dir), Scratch(spark))
