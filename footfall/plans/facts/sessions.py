"""Session facts: one row per session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import channel_of
from footfall.functions.events import (
    CART_ADD_EVENTS,
    DEVICE_COL,
    ITEM_VIEW_EVENTS,
    PURCHASE_EVENTS,
    SESSION_COL,
    TIME_COL,
    first_by_event_time,
    is_engaged,
    named,
)
from footfall.functions.shoppers import BIZ_TYPES, event_biz_type, leading_biz_type


def session_facts(events: DataFrame) -> DataFrame:
    """Return each session's date, device, channel, business type, time range and funnel flags.

    If a session's events have conflicting dates, devices or platforms, the minimum value is used.
    """
    funnel_flags = {
        "engaged": is_engaged(),
        "viewed": named(ITEM_VIEW_EVENTS),
        "added": named(CART_ADD_EVENTS),
        "ordered": named(PURCHASE_EVENTS),
    }
    # min() on strings forces a sort aggregate, so derive these first to avoid sorting long strings.
    derived_cols = {"biz_types": BIZ_TYPES.only(event_biz_type()), **funnel_flags}
    return (
        events.where(F.isnotnull(SESSION_COL))
        .withColumns(derived_cols)
        .groupBy(SESSION_COL)
        .agg(
            F.min("event_date").alias("session_date"),
            F.min(DEVICE_COL).alias(DEVICE_COL),
            F.min("platform").alias("platform"),
            channel_of(first_by_event_time("cid")).alias("channel_group3"),
            leading_biz_type(F.bit_or("biz_types")).alias("biz_type"),
            F.min(TIME_COL).alias("start_micros"),
            F.max(TIME_COL).alias("end_micros"),
            *(F.bool_or(flag).eqNullSafe(True).alias(flag) for flag in funnel_flags),
        )
    )
