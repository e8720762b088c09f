"""Order revenue and purchase history. Both match on the exact raw event name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.amounts import amount_of
from footfall.functions.events import DEVICE_COL, PURCHASE_EVENTS, named_exactly
from footfall.functions.shoppers import purchase_biz_type
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup

# A device's purchase history is tracked separately per platform and business type.
BUYER_KEY = ("platform", "biz_type", DEVICE_COL)


def has_order_amount() -> Column:
    """Return true for events whose `value` is an order amount."""
    return named_exactly(("ecommerce_purchase",))


def order_revenue(events: DataFrame) -> DataFrame:
    """Return each transaction's user ID and revenue, taking the maximum logged value of each."""
    return (
        events.where(has_order_amount())
        .groupBy("transaction_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max(amount_of("value")).alias("revenue"),
        )
    )


def with_revenue(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Join `revenue` on transaction and user ID; unmatched events get a null `transaction_id`.

    Few events reference an order, so scanning them separately is cheaper than joining all events.
    """
    has_order_key = F.isnotnull("transaction_id") & F.isnotnull("user_id")
    known_orders = orders.withColumn("known_order", F.col("transaction_id"))
    order_events = lookup(
        events.where(has_order_key), known_orders, ["transaction_id", "user_id"]
    )
    return (
        union_by_name(order_events, events.where(~has_order_key))
        .drop("transaction_id")
        .withColumnRenamed("known_order", "transaction_id")
    )


def is_purchase_history() -> Column:
    return named_exactly(PURCHASE_EVENTS) & F.isnotnull("line_items")


def select_purchase_history(events: DataFrame) -> DataFrame:
    """Select the date, buyer key and event time of each row that counts as purchase history."""
    biz_type = purchase_biz_type().alias("biz_type")
    return events.where(is_purchase_history()).select(
        "event_date", "platform", biz_type, DEVICE_COL, "max_event_time_pst"
    )


def purchase_history(purchases: DataFrame) -> DataFrame:
    """Count distinct event times per date and buyer in `select_purchase_history` output."""
    event_count = F.count_distinct("max_event_time_pst").alias("event_count")
    return purchases.groupBy("event_date", *BUYER_KEY).agg(event_count)


def with_purchase_days(df: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add `purchase_days`: each buyer's distinct dates in `select_purchase_history` output.

    The array is bounded at one entry per lookback day, regardless of a device's purchase volume.
    """
    purchase_days = F.collect_set(F.to_date("event_date")).alias("purchase_days")
    return lookup(df, purchases.groupBy(*BUYER_KEY).agg(purchase_days), BUYER_KEY)


def history_row_multiplier() -> Column:
    """Return the number of mart rows produced by exploding a row's `purchase_days`."""
    return F.coalesce(F.array_size("purchase_days"), F.lit(1))
