"""Device profiles and deterministic device-level sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, SESSION_COL, TIME_COL
from footfall.plans.facts.orders import order_facts

_SAMPLE_BUCKETS = 1_000_000


def device_profiles(events: DataFrame) -> DataFrame:
    """Summarize each device's lifetime activity, accounts, orders and days since its last order."""
    orders = (
        order_facts(events)
        .groupBy(DEVICE_COL)
        .agg(
            F.count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.max(F.to_date("order_date")).alias("last_order"),
        )
    )
    max_event_date = events.agg(F.max(F.to_date("event_date"))).scalar()
    return (
        aggregate_device_activity(events)
        .join(orders, DEVICE_COL, "left")
        .fillna(0, ["orders", "revenue"])
        .withColumn("days_since_order", F.datediff(max_event_date, "last_order"))
        .drop("event_rows", "last_order")
    )


def aggregate_device_activity(events: DataFrame) -> DataFrame:
    """Aggregate each device's events, active days, sessions and accounts.

    Events are pre-aggregated per session, so that the distinct counts expand far fewer rows.
    """
    session_event_counts = (
        events.where(F.isnotnull(DEVICE_COL))
        .groupBy(DEVICE_COL, "event_date", SESSION_COL)
        .agg(F.count("*").alias("event_rows"))
    )
    event_date = F.to_date("event_date")
    activity = session_event_counts.groupBy(DEVICE_COL).agg(
        F.sum("event_rows").alias("event_rows"),
        F.min(event_date).cast("string").alias("first_date"),
        F.max(event_date).cast("string").alias("last_date"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct(SESSION_COL).alias("sessions"),
    )
    accounts = (
        events.where(F.isnotnull(DEVICE_COL) & F.isnotnull("user_id"))
        .groupBy(DEVICE_COL, "user_id")
        .agg(F.max(TIME_COL).alias(TIME_COL))
        .groupBy(DEVICE_COL)
        .agg(
            F.count("*").alias("accounts"),
            F.max(F.struct(TIME_COL, "user_id"))["user_id"].alias("last_user_id"),
        )
    )
    return activity.join(accounts, DEVICE_COL, "left").fillna(0, ["accounts"])


def sample_devices(events: DataFrame, fraction: float) -> DataFrame:
    """Return all events for a deterministic `fraction` of devices.

    Sampling hashes the device ID, so a device stays in the sample as the log or `fraction` grows.
    """
    bucket = F.pmod(F.xxhash64(DEVICE_COL), F.lit(_SAMPLE_BUCKETS))
    return events.where(
        F.isnotnull(DEVICE_COL) & (bucket < round(fraction * _SAMPLE_BUCKETS))
    )
