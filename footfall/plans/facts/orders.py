"""Order facts: one row per order, deduplicated across repeated events and purchase event names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.amounts import amount_of
from footfall.functions.events import (
    DEVICE_COL,
    PURCHASE_EVENTS,
    SESSION_COL,
    TIME_COL,
    at_first_instant,
    named,
)
from footfall.functions.text import split_list_items


def order_facts(events: DataFrame) -> DataFrame:
    """Return each order's first-logged date, time, device, session and platform, and maximum amount."""
    return (
        _filter_purchases(events)
        .groupBy("transaction_id")
        .agg(
            F.min("event_date").alias("order_date"),
            F.min(TIME_COL).alias("order_micros"),
            *map(at_first_instant, (DEVICE_COL, SESSION_COL, "platform")),
            F.max(amount_of("value")).alias("revenue"),
        )
    )


def extract_order_items(events: DataFrame) -> DataFrame:
    """Return the distinct (`transaction_id`, `item`) pairs across all purchase events."""
    item = F.explode(split_list_items("line_items")).alias("item")
    return _filter_purchases(events).select("transaction_id", item).distinct()


def _filter_purchases(events: DataFrame) -> DataFrame:
    return events.where(F.isnotnull("transaction_id") & named(PURCHASE_EVENTS))
