"""Merge late-arriving and corrected events into the event log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, PURCHASE_EVENTS, TIME_COL, named
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.operators.sieve import bloom_prefilter, sparse_lookup
from footfall.plans.ingest.log import align_to_log_schema, time_bucket
from footfall.sources.scratch import Scratch
from footfall.sources.table import Table

# Rows that match on these columns (null-safe) are versions of the same event.
EVENT_KEY = (TIME_COL, DEVICE_COL, "event_name", "transaction_id")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each event, breaking ties by highest delivery id."""
    by_recency = Window.partitionBy(*EVENT_KEY).orderBy(_version_order().desc())
    ranked = deliveries.withColumn("rank", F.row_number().over(by_recency))
    return ranked.where(F.col("rank") == 1).drop("rank")


def merged_log(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the log with all rows of each delivered event replaced by its latest version."""
    # Every delivered event has a latest version, so the keys alone determine which rows to drop.
    delivered_keys = deliveries.select(*EVENT_KEY).distinct()
    unchanged_rows = lookup(
        events, delivered_keys, EVENT_KEY, "left_anti", nulls_match=True
    )
    return union_by_name(unchanged_rows, get_latest_deliveries(deliveries))


def merge_deliveries(table: Table, deliveries: DataFrame) -> None:
    """Upsert deliveries into the log table, rewriting only partitions with superseded rows.

    Stored rows record their delivery and are only replaced by a later one, so deliveries can be
    merged in any batches, in any order and more than once, including after an interrupted run.
    """
    with Scratch(table.spark) as scratch:
        updates = scratch.keep(get_latest_deliveries(deliveries), "newest")
        # A correction may have a different event date but keeps its timestamp.
        bucket_expr = time_bucket(table.spark, table.path).number
        buckets = {
            str(bucket)
            for (bucket,) in updates.select(bucket_expr).distinct().collect()
        }
        candidates = table.read_partitions(
            {(day, bucket) for day, bucket in table.partitions() if bucket in buckets}
        )
        incoming_versions = updates.select(
            *EVENT_KEY, _version_order().alias("offered")
        )
        is_superseded = (_version_order() < F.col("offered")).eqNullSafe(True)
        candidates = bloom_prefilter(candidates, incoming_versions, EVENT_KEY)
        matches = lookup(
            candidates, incoming_versions, EVENT_KEY, "inner", nulls_match=True
        )
        matches = matches.select(
            *EVENT_KEY, "event_date", is_superseded.alias("superseded")
        )
        matches = scratch.keep(matches.distinct(), "matches")

        up_to_date = matches.where("NOT superseded")
        table.append(
            align_to_log_schema(
                lookup(updates, up_to_date, EVENT_KEY, "left_anti", nulls_match=True)
            )
        )
        if stale_partitions := table.partitions_of(matches.where("superseded")):
            stored_rows = table.read_partitions(stale_partitions)
            stored_rows = sparse_lookup(
                stored_rows, incoming_versions, EVENT_KEY, nulls_match=True
            )
            table.rewrite(
                stored_rows.where(~is_superseded).drop("offered"), stale_partitions
            )


def delivery_delays(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count all deliveries, those missing from the log, and purchases, grouped by days late."""
    delivered_keys = deliveries.select(*EVENT_KEY).distinct()
    logged_keys = lookup(
        events.select(*EVENT_KEY),
        delivered_keys,
        EVENT_KEY,
        "left_semi",
        nulls_match=True,
    )
    logged_keys = logged_keys.distinct().withColumn("logged", F.lit(True))
    days_late = F.datediff(F.col("delivered_at").cast("date"), F.to_date("event_date"))
    return (
        lookup(deliveries, logged_keys, EVENT_KEY, nulls_match=True)
        .groupBy(days_late.alias("days_late"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.isnull("logged")).alias("unlogged"),
            F.count_if(named(PURCHASE_EVENTS)).alias("purchases"),
        )
    )


def _version_order() -> Column:
    """Return the version sort key. Nulls sort first, so any delivery supersedes a row without one."""
    return F.struct("delivered_at", "delivery_id")
