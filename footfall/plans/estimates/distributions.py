"""Approximate quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import ITEM_VIEW_EVENTS, named
from footfall.functions.periods import MICROS_PER_SECOND, month_key
from footfall.functions.text import split_list_items
from footfall.operators.sketches import group_by_merge_branch

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the session count divided by this value.
RANK_ACCURACY = 1000

IMPRESSION_EVENTS = (*ITEM_VIEW_EVENTS, "carousel_item_view")

# With this many counters, an item's count error is below COUNT_ERROR times total impressions.
MAX_TRACKED_ITEMS = 10_000
COUNT_ERROR = 0.0005


def estimate_session_length_quantiles(sessions: DataFrame) -> DataFrame:
    """Count sessions and estimate their duration `QUANTILES` in seconds per month and platform."""
    duration_seconds = (F.col("end_micros") - F.col("start_micros")) / MICROS_PER_SECOND
    quantiles = F.percentile_approx(
        duration_seconds, list(QUANTILES.values()), RANK_ACCURACY
    )
    return sessions.groupBy(
        month_key("session_date").alias("month_key"), "platform"
    ).agg(
        F.count("*").alias("sessions"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_frequent_items(events: DataFrame, min_share: float) -> DataFrame:
    """Return items with at least `min_share` of all impressions, and possibly some just below it.

    Only sketches are shuffled, regardless of item cardinality.
    """
    if min_share <= 2 * COUNT_ERROR:
        raise ValueError(
            f"shares up to {2 * COUNT_ERROR} are lost in the sketch's error"
        )
    max_tracked = F.lit(MAX_TRACKED_ITEMS)
    # Spark fails when merging zero sketches. With a constant key, empty input yields no groups.
    impressions = events.where(named(IMPRESSION_EVENTS)).select(
        F.lit("all").alias("scope"),
        F.explode(split_list_items("item_id")).alias("item"),
    )
    merged_sketch = (
        group_by_merge_branch(impressions, "scope")
        .agg(
            F.call_function("approx_top_k_accumulate", "item", max_tracked).alias(
                "counts"
            ),
            F.count("*").alias("total"),
        )
        .groupBy("scope")
        .agg(
            F.call_function("approx_top_k_combine", "counts", max_tracked).alias(
                "counts"
            ),
            F.sum("total").alias("total_impressions"),
        )
    )
    max_candidates = F.lit(math.ceil(1 / (min_share - 2 * COUNT_ERROR)))
    top_items = F.inline(
        F.call_function("approx_top_k_estimate", "counts", max_candidates)
    )
    candidates = merged_sketch.select(
        top_items.alias("item", "impressions"), "total_impressions"
    )
    return candidates.where(
        F.col("impressions") / F.col("total_impressions") >= min_share - COUNT_ERROR
    )
