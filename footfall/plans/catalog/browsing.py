"""Item rankings based on browsing behavior."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.divisions import division_of
from footfall.functions.events import (
    CART_ADD_EVENTS,
    ITEM_VIEW_EVENTS,
    PURCHASE_EVENTS,
    SESSION_COL,
    TIME_COL,
    named,
    shopped_items,
)
from footfall.functions.periods import month_key
from footfall.functions.text import split_list_items
from footfall.operators.grouping import top_n_per_group
from footfall.operators.pagerank import compute_page_rank
from footfall.operators.timeline import with_next_row
from footfall.sources.scratch import Scratch

_EVENTS_BY_METRIC = {
    "view_sessions": ITEM_VIEW_EVENTS,
    "add_sessions": CART_ADD_EVENTS,
    "order_sessions": PURCHASE_EVENTS,
}


def explode_item_views(events: DataFrame) -> DataFrame:
    """Explode product page views into one row per viewed `item`."""
    return events.where(named(ITEM_VIEW_EVENTS)).withColumn(
        "item", F.explode(split_list_items("item_id"))
    )


def get_top_items(events: DataFrame, top_n: int) -> DataFrame:
    """Return the most viewed items per month and division, with cart and order session counts."""
    keys = ["month_key", "product_division"]
    item_metrics = (
        events.where(
            F.isnotnull(SESSION_COL)
            & named(ITEM_VIEW_EVENTS + CART_ADD_EVENTS + PURCHASE_EVENTS)
        )
        .withColumn("item", F.explode(shopped_items()))
        .groupBy(month_key("event_date").alias("month_key"), "item", SESSION_COL)
        .agg(
            *(
                F.bool_or(named(event_names)).alias(metric)
                for metric, event_names in _EVENTS_BY_METRIC.items()
            )
        )
        .groupBy("month_key", "item")
        .agg(*(F.count_if(metric).alias(metric) for metric in _EVENTS_BY_METRIC))
        .where(F.col("view_sessions") > 0)
        .withColumn("product_division", division_of("item"))
    )
    ranked = top_n_per_group(
        item_metrics, keys, [F.desc("view_sessions"), F.asc("item")], top_n
    )
    return ranked.select(*keys, "place", "item", *_EVENTS_BY_METRIC)


def count_item_transitions(events: DataFrame) -> DataFrame:
    """Count direct transitions (`weight`) from viewing item `source` to `target` within sessions.

    Views that are not directly followed by a different item have a null target.
    """
    views = (
        explode_item_views(events.where(F.isnotnull(SESSION_COL)))
        .select(SESSION_COL, TIME_COL, "item")
        .distinct()
    )
    target = F.nullif("next.item", "item")
    return (
        with_next_row(views, [SESSION_COL], [TIME_COL, "item"])
        .groupBy(F.col("item").alias("source"), target.alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def compute_item_page_rank(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each viewed item's PageRank on the graph from `count_item_transitions`."""
    edges = scratch.keep(count_item_transitions(events), "links")
    return compute_page_rank(edges, scratch).withColumnRenamed("node", "item")
