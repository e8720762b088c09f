"""Approximate distinct counts. Daily sketches merge into longer periods without rereading events."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import CAMPAIGN_CHANNELS, channel_of
from footfall.functions.events import (
    DEVICE_COL,
    PURCHASE_EVENTS,
    SESSION_COL,
    build_funnel_flags,
    is_engaged,
    is_traffic,
    named,
)
from footfall.functions.periods import month_key, explode_periods
from footfall.operators.sketches import (
    PRECISION_BITS,
    group_by_merge_branch,
    build_hll_sketches,
    sketch_key,
)
from footfall.plans.audience.actives import select_activity_events

_ROLLUP_STEPS = ("shopper_visit", "pdp_visit", "add_to_cart_visit", "order_visit")


def build_daily_device_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL sketch (at most 16 kB) of active `devices` per `day` and platform."""
    return build_hll_sketches(
        select_activity_events(events),
        ["day", "platform"],
        {"devices": F.col(DEVICE_COL)},
    )


def active_devices(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active devices per platform and day, week or month from the daily sketches alone."""
    return (
        daily_sketches.select("platform", "devices", explode_periods("day"))
        .groupBy("grain", "period_start", "platform")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("active_devices"))
    )


def funnel_rollup(events: DataFrame) -> DataFrame:
    """Estimate visitors, sessions per funnel step and orders by platform and day, month or ALL."""
    funnel_flags = build_funnel_flags()
    metric_exprs = {
        "visitors": F.when(is_engaged(), F.col(DEVICE_COL)),
        **{
            step: F.when(funnel_flags[step], F.col(SESSION_COL))
            for step in _ROLLUP_STEPS
        },
        "orders": F.when(named(PURCHASE_EVENTS), F.col("transaction_id")),
    }
    periods = F.array("event_date", month_key("event_date"), F.lit("ALL"))
    return (
        build_hll_sketches(
            events.where(is_traffic()), ["event_date", "platform"], metric_exprs
        )
        .withColumn("period_key", F.explode(periods))
        .groupBy("period_key", "platform")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_exprs
            )
        )
    )


def estimate_channel_overlap(events: DataFrame) -> DataFrame:
    """Estimate each channel's device reach and the overlap for every pair of channels.

    Theta sketches support intersection. There is one per configured channel, so all fit in one row.
    """
    touchpoints = events.where(F.isnotnull(DEVICE_COL) & F.isnotnull("cid"))
    channel_sketches = (
        group_by_merge_branch(
            touchpoints.withColumn("channel", channel_of("cid")), "channel"
        )
        .agg(
            F.theta_sketch_agg(sketch_key(DEVICE_COL), PRECISION_BITS).alias("audience")
        )
        .groupBy("channel")
        .agg(F.theta_union_agg("audience", PRECISION_BITS).alias("audience"))
    )
    sketch_by_channel = F.map_from_entries(
        F.collect_list(F.struct("channel", "audience"))
    )
    pairs = F.lit([list(pair) for pair in combinations(CAMPAIGN_CHANNELS, 2)])

    channel_a = F.col("pair")[0]
    channel_b = F.col("pair")[1]
    sketch_a, sketch_b = (
        F.try_element_at("audiences", channel) for channel in (channel_a, channel_b)
    )
    size_a, size_b, overlap = map(
        F.theta_sketch_estimate,
        (sketch_a, sketch_b, F.theta_intersection(sketch_a, sketch_b)),
    )
    return (
        channel_sketches.agg(sketch_by_channel.alias("audiences"))
        .withColumn("pair", F.explode(pairs))
        .where(sketch_a.isNotNull() & sketch_b.isNotNull())
        .select(
            channel_a.alias("channel_a"),
            channel_b.alias("channel_b"),
            size_a.alias("devices_a"),
            size_b.alias("devices_b"),
            F.least(overlap, size_a, size_b).alias("shared_devices"),
        )
    )
