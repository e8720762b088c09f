"""Attribute orders to earlier campaign touches on the same device, across sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import CAMPAIGN_CHANNELS, DIRECT, channel_of
from footfall.functions.columns import coalesce_zero, sum_of
from footfall.functions.events import DEVICE_COL, TIME_COL
from footfall.functions.periods import MICROS_PER_DAY, month_key
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.operators.timeline import (
    RunningAggregate,
    as_of_join,
    with_running_aggregates,
)

# Maximum time between a campaign touch and an order attributed to it.
ATTRIBUTION_WINDOW = 30 * MICROS_PER_DAY


def get_campaign_touches(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return distinct campaign touches (device, `touch_micros`, `cid`) for devices with an order."""
    touches = events.where(F.isnotnull(DEVICE_COL) & F.isnotnull("cid")).select(
        DEVICE_COL, F.col(TIME_COL).alias("touch_micros"), "cid"
    )
    return lookup(
        touches.distinct(),
        orders.select(DEVICE_COL).distinct(),
        [DEVICE_COL],
        "left_semi",
    )


def attribute_last_touch(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Attribute each order to its latest touch in the attribution window, or to Direct if none."""
    deduplicated_touches = touches.groupBy(DEVICE_COL, "touch_micros").agg(
        F.min("cid").alias("cid")
    )
    attributed_orders = as_of_join(
        orders.select("transaction_id", DEVICE_COL, "order_micros", "revenue"),
        deduplicated_touches,
        [DEVICE_COL],
        probe_time="order_micros",
        mark_time="touch_micros",
        direction="backward",
        within=ATTRIBUTION_WINDOW,
    )
    channel = channel_of("cid").alias("channel_group3")
    return attributed_orders.select(
        "transaction_id", "cid", channel, "touch_micros", "revenue"
    )


def attribute_linear(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Sum order and revenue credit by month and channel, weighting in-window touches equally."""
    count_cols = {
        channel: f"touches_{n}" for n, channel in enumerate(CAMPAIGN_CHANNELS)
    }
    total_touches = F.col("touches")
    shares = {
        channel: F.try_divide(count_col, total_touches)
        for channel, count_col in count_cols.items()
    }
    shares[DIRECT] = F.when(total_touches == 0, 1.0)
    share_by_channel = F.map_from_arrays(F.lit(list(shares)), F.array(*shares.values()))
    return (
        _with_touch_counts(orders, touches, count_cols)
        .withColumn("touches", sum_of(map(F.col, count_cols.values())))
        .select(
            "order_date",
            "revenue",
            F.explode(share_by_channel).alias("channel_group3", "share"),
        )
        .where(F.col("share") > 0)
        .groupBy(month_key("order_date").alias("month_key"), "channel_group3")
        .agg(
            F.count("*").alias("touched_orders"),
            F.sum("share").alias("order_credit"),
            F.sum(F.col("share") * coalesce_zero("revenue")).alias("revenue_credit"),
        )
    )


def _with_touch_counts(
    orders: DataFrame, touches: DataFrame, count_cols: dict[str, str]
) -> DataFrame:
    """Add one column per channel counting each order's touches in the attribution window.

    To avoid joining orders to touches, each touch emits +1 when it occurs and -1 when it expires.
    An order's counts are the running sums per device and channel at the time of the order.
    """
    touch_time = F.col("touch_micros")
    delta_pair = F.array(
        F.struct(touch_time.alias("time"), F.lit(1).alias("change")),
        F.struct(
            (touch_time + ATTRIBUTION_WINDOW + 1).alias("time"),
            F.lit(-1).alias("change"),
        ),
    )
    deltas = touches.select(
        DEVICE_COL, channel_of("cid").alias("channel"), F.inline(delta_pair)
    )
    order_events = orders.select(
        DEVICE_COL, F.col("order_micros").alias("time"), "order_date", "revenue"
    )
    timeline = union_by_name(deltas, order_events).withColumn(
        "is_order", F.isnull("change")
    )
    running_totals = {
        count_col: RunningAggregate(
            F.sum, F.when(F.col("channel") == channel, F.col("change")).otherwise(0)
        )
        for channel, count_col in count_cols.items()
    }
    return with_running_aggregates(
        timeline, [DEVICE_COL], ["time", "is_order"], running_totals
    ).where("is_order")
