"""Ordered funnel analysis and a funnel cube over four dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns, any_of
from footfall.functions.events import (
    CART_ADD_EVENTS,
    CART_VIEW_EVENTS,
    CHECKOUT_EVENTS,
    DEVICE_COL,
    PURCHASE_EVENTS,
    SESSION_COL,
    TIME_COL,
    is_engaged,
    is_product_page,
    named,
)
from footfall.functions.label_sets import LabelSet
from footfall.functions.periods import month_key
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.sources.scratch import Scratch

CUBE_DIMENSIONS = ("month_key", "platform", "biz_type", "channel_group3")
_CUBE_FLAGS = ("engaged", "viewed", "added", "ordered")


def funnel_steps() -> list[Column]:
    """Return the step conditions: visit, product page, cart addition, cart page, checkout, purchase."""
    later_steps = map(
        named, (CART_ADD_EVENTS, CART_VIEW_EVENTS, CHECKOUT_EVENTS, PURCHASE_EVENTS)
    )
    return [is_engaged(), is_product_page(), *later_steps]


def ordered_funnel(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Count daily sessions that reach each of the `funnel_steps` in order, with conversion rates.

    Each step joins its own events to the sessions still in the funnel. This avoids collecting or
    sorting a session's events, and both sides of the join shrink with each step.
    """
    events = events.where(F.isnotnull(SESSION_COL))
    first_step, *later_steps = funnel_steps()
    conditions = {
        f"step_{number}": condition
        for number, condition in enumerate(later_steps, start=2)
    }
    step_events = (
        events.where(any_of(later_steps))
        .withColumns(conditions)
        .select(SESSION_COL, TIME_COL, *conditions)
    )
    step_events = scratch.keep(step_events.distinct(), "moves")

    sessions = events.groupBy(SESSION_COL).agg(
        F.min(F.to_date("event_date")).cast("string").alias("session_date"),
        F.min(F.when(first_step, F.col(TIME_COL))).alias("reached"),
    )
    stages = [scratch.keep(sessions.dropna(subset="reached"), "step_1")]
    for step in conditions:
        next_stage = (
            lookup(step_events.where(step), stages[-1], [SESSION_COL], "inner")
            .where(F.col(TIME_COL) >= F.col("reached"))
            .groupBy(SESSION_COL, "session_date")
            .agg(F.min(TIME_COL).alias("reached"))
        )
        stages.append(scratch.keep(next_stage, step))

    numbered_stages = (
        stage.withColumn("step", F.lit(n)) for n, stage in enumerate(stages)
    )
    step_counts = F.array(*(F.count_if(F.col("step") == n) for n in range(len(stages))))
    previous_count = F.lag("sessions").over(
        Window.partitionBy("session_date").orderBy("step")
    )
    return (
        union_by_name(*numbered_stages)
        .groupBy("session_date")
        .agg(step_counts.alias("counts"))
        .select("session_date", F.posexplode("counts").alias("step", "sessions"))
        .withColumns(
            {
                "step": F.col("step") + 1,
                "step_rate": F.try_divide("sessions", previous_count),
            }
        )
    )


def funnel_cube(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, devices and conversion for every subset of `CUBE_DIMENSIONS`.

    `pooled` is a grouping id with one bit per rolled-up dimension, which distinguishes a subtotal
    from a null platform. `DataFrame.cube` would shuffle sixteen copies of every row to count
    devices. Instead, sessions are pre-aggregated by device and dimensions, then exploded into
    grouping sets within each device's partition.
    """
    per_device = (
        sessions.withColumn("month_key", month_key("session_date"))
        .groupBy(*CUBE_DIMENSIONS, DEVICE_COL)
        .agg(
            F.count("*").alias("sessions"),
            *(F.count_if(flag).alias(flag) for flag in _CUBE_FLAGS),
        )
        .repartition(DEVICE_COL)
    )
    rolled_up = LabelSet(*reversed(CUBE_DIMENSIONS))
    grouping_ids = F.sequence(F.lit(0), F.lit(rolled_up.bits(*CUBE_DIMENSIONS)))
    grouping_cols = {
        name: F.when(~rolled_up.has("pooled", name), F.col(name))
        for name in CUBE_DIMENSIONS
    }
    return (
        per_device.withColumn("pooled", F.explode(grouping_ids))
        .groupBy("pooled", *alias_columns(grouping_cols))
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count_distinct(DEVICE_COL).alias("devices"),
            *(F.sum(flag).alias(flag) for flag in _CUBE_FLAGS),
        )
        .withColumn("conversion", F.col("ordered") / F.col("sessions"))
    )
