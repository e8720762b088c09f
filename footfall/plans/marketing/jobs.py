"""Marketing analysis jobs that run on the full event log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.facts.orders import order_facts
from footfall.plans.facts.sessions import session_facts
from footfall.plans.marketing import (
    attribution,
    campaigns,
    channels,
    drafts,
    markov,
    notifications,
)
from footfall.plans.mart.campaigns import session_channels
from footfall.sources.inputs import read_events, read_input
from footfall.sources.scratch import Scratch
from footfall.window import DEFAULT_END, DEFAULT_START, DateLike, ExtractWindow


def _load_orders_and_touches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events = read_events(spark, data_dir)
    scratch = Scratch(spark)
    orders = scratch.keep(order_facts(events), "orders")
    return orders, scratch.keep(
        attribution.get_campaign_touches(events, orders), "touches"
    )


def session_channels_with_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's channel, distinguishing natural search, owned social and vanity links."""
    return channels.session_channels_with_utm(read_events(spark, data_dir))


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sessions, orders and revenue per channel, counting each order once."""
    return channels.channel_revenue(read_events(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, devices, funnel steps, orders and revenue per first-touch campaign."""
    return campaigns.campaign_performance(read_events(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its device's last campaign within a 30-day lookback."""
    return attribution.attribute_last_touch(*_load_orders_and_touches(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly channel credit, splitting each order evenly over the prior 30 days' touches."""
    return attribution.attribute_linear(*_load_orders_and_touches(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect on the probability of a first order."""
    sessions = session_facts(read_events(spark, data_dir))
    return markov.compute_removal_effects(markov.count_transitions(sessions))


def channel_rule_draft_impact(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Report how `channel_rule_drafts` would reclassify the sessions in the extract window."""
    sessions = session_channels(
        ExtractWindow.of(start, end).rows_of(read_events(spark, data_dir))
    )
    return drafts.compute_draft_impact(
        sessions, read_input(spark, data_dir, "channel_rule_drafts")
    )


def notification_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of push notifications followed by an app start within an hour."""
    return notifications.notification_response(read_events(spark, data_dir))
