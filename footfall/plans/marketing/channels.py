"""Extend the report's first-touch channels with unpaid sources and deduplicated revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import (
    ALL_CHANNELS,
    CHANNEL_RULES,
    DIRECT,
    OWNED_MEDIA_RULES,
    channel_of,
)
from footfall.functions.columns import coalesce_zero
from footfall.functions.events import SESSION_COL, first_by_event_time
from footfall.operators.grouping import union_by_name, aggregate_with_subtotals
from footfall.operators.lookup import lookup
from footfall.plans.facts.orders import order_facts
from footfall.plans.mart.campaigns import session_channels


def session_channels_with_utm(events: DataFrame) -> DataFrame:
    """Return each session's channel, including unpaid channels, and the `basis` used to assign it."""
    has_cid = F.isnotnull("cid")
    medium = F.col("utm_medium")
    channel = F.when(
        ~has_cid & medium.startswith("organic"), "Natural Search"
    ).otherwise(channel_of("cid", CHANNEL_RULES + OWNED_MEDIA_RULES))
    basis = F.when(has_cid, "cid").when(medium.isNotNull(), "utm").otherwise("none")
    return (
        events.where(F.isnotnull(SESSION_COL))
        .groupBy(SESSION_COL)
        .agg(
            first_by_event_time("cid").alias("cid"),
            first_by_event_time("utm_medium").alias("utm_medium"),
        )
        .select(SESSION_COL, channel.alias("channel_group3"), basis.alias("basis"))
    )


def channel_revenue(events: DataFrame) -> DataFrame:
    """Aggregate sessions, deduplicated orders and revenue by day and channel, with a daily Total."""
    sessions = (
        events.where(F.isnotnull(SESSION_COL))
        .groupBy(SESSION_COL)
        .agg(F.min(F.to_date("event_date")).cast("string").alias("event_date"))
    )
    orders = order_facts(events).select(
        SESSION_COL,
        F.col("order_date").alias("event_date"),
        "transaction_id",
        "revenue",
    )
    attributed_rows = lookup(
        union_by_name(sessions, orders), session_channels(events), [SESSION_COL]
    )
    return aggregate_with_subtotals(
        attributed_rows.fillna({"channel_group3": DIRECT}),
        ["event_date"],
        {"channel_group3": ALL_CHANNELS},
        F.count_if(F.isnull("transaction_id")).alias("sessions"),
        F.count("transaction_id").alias("orders"),
        coalesce_zero(F.sum("revenue")).alias("revenue"),
        F.avg("revenue").alias("average_order"),
    )
