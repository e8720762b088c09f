"""Item-to-item recommendations from product views.

An item's score for a device is its affinity with the device's viewed items plus a weighted
popularity term. Affinities come from consecutive views, so training is linear in the size of the
event log, and no device is scored against the whole catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import coalesce_zero
from footfall.functions.events import DEVICE_COL
from footfall.operators.grouping import union_by_name, top_n_per_group
from footfall.operators.lookup import lookup
from footfall.operators.timeline import RunningAggregate, with_running_aggregates
from footfall.plans.catalog.browsing import count_item_transitions, explode_item_views
from footfall.plans.models.related import get_top_related_items
from footfall.sources.scratch import Scratch

# Pseudocount added to each item's transition total to shrink the affinities of rare items.
AFFINITY_SMOOTHING = 30
# Score of an item viewed by every device, before affinity is added.
POPULARITY_WEIGHT = 0.5

# Number of hash buckets used to rank equally popular items.
_RANK_BUCKETS = 16


def compute_item_affinities(transitions: DataFrame) -> DataFrame:
    """Return each `partner`'s smoothed share of an `item`'s transitions in either direction."""
    edges = transitions.where(F.isnotnull("target")).select(
        "source", "target", "weight"
    )
    pairs = (
        union_by_name(
            edges.toDF("item", "partner", "weight"),
            edges.toDF("partner", "item", "weight"),
        )
        .groupBy("item", "partner")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = pairs.groupBy("item").agg(
        (F.sum("weight") + AFFINITY_SMOOTHING).alias("total")
    )
    affinity = (F.col("weight") / F.col("total")).alias("affinity")
    return lookup(pairs, totals, ["item"]).select("item", "partner", affinity)


def rank_by_popularity(views: DataFrame) -> DataFrame:
    """Return each item's `popularity` score and 1-based `rank` by distinct viewers.

    Items are sorted within buckets of equal popularity; only the bucket sizes go to a single task.
    """
    device_count = views.select(DEVICE_COL).distinct().agg(F.count("*")).scalar()
    items = (
        views.groupBy("item")
        .agg(F.count("*").alias("viewers"))
        .withColumn(
            "lot",
            F.col("viewers") * _RANK_BUCKETS
            + F.pmod(F.hash("item"), F.lit(_RANK_BUCKETS)),
        )
    )
    aggregates = {"rank": RunningAggregate(F.sum, F.lit(1))}
    ranked = with_running_aggregates(
        items, [], ["lot", "item"], aggregates, descending=True, stretch=F.col("lot")
    )
    popularity = F.col("viewers") / device_count * POPULARITY_WEIGHT
    return ranked.select("item", "rank", popularity.alias("popularity"))


def recommend(events: DataFrame, top_n: int, scratch: Scratch) -> DataFrame:
    """Return the `top_n` highest-scoring unviewed items for each device with product views.

    Items without affinity are scored by popularity alone. Only a device's `top_n` most popular
    unviewed items can qualify that way, so pruning the rest keeps the result exact. All transitions
    contribute, but a candidate must score at least as high as the last of those popular items.
    """
    events = events.where(F.isnotnull(DEVICE_COL))
    views = scratch.keep(
        explode_item_views(events).select(DEVICE_COL, "item").distinct(), "views"
    )
    ranking = scratch.keep(rank_by_popularity(views), "ranking")
    affinities = compute_item_affinities(
        scratch.keep(count_item_transitions(events), "links")
    )

    viewed_ranks = F.sort_array(F.collect_list("rank")).alias("viewed")
    devices = lookup(views, ranking, ["item"]).groupBy(DEVICE_COL)
    devices = devices.agg(viewed_ranks, (F.count("*") + top_n).alias("depth"))
    ranks = devices.select(
        DEVICE_COL, F.explode(F.sequence(F.lit(1), "depth")).alias("rank")
    )
    popular_items = lookup(ranks, ranking, ["rank"], "inner").withColumnRenamed(
        "popularity", "score"
    )

    min_scores = ranking.selectExpr("rank AS depth", "popularity AS floor")
    devices = lookup(devices, min_scores, ["depth"]).withColumn(
        "floor", coalesce_zero("floor")
    )
    related_items = get_top_related_items(
        devices, _with_sources(affinities, ranking), top_n, scratch
    )

    # Viewed items have a null score in the union, which flags them for exclusion.
    scores = (
        union_by_name(popular_items, related_items, views)
        .groupBy(DEVICE_COL, "item")
        .agg(
            F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("viewed")
        )
        .where(~F.col("viewed"))
    )
    top_items = top_n_per_group(
        scores, [DEVICE_COL], [F.desc("score"), F.asc("item")], top_n
    )
    return top_items.select(DEVICE_COL, "place", "item", "score")


def _with_sources(affinities: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return each linked item's ranking with the ranks of its `sources` and their `affinities`."""
    links = F.collect_list(F.struct("rank", "affinity")).alias("links")
    items = lookup(affinities, ranking, ["item"]).groupBy("partner").agg(links)
    columns = (
        "partner AS item",
        "links.rank AS sources",
        "links.affinity AS affinities",
    )
    return lookup(items.selectExpr(*columns), ranking, ["item"])
