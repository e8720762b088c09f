"""Exact counts of active devices over calendar and trailing periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import ACTIVITY_EVENTS, DEVICE_COL, named
from footfall.functions.periods import explode_periods
from footfall.operators.grouping import build_date_spine

TRAILING_DAYS = (1, 7, 30)


def select_activity_events(events: DataFrame) -> DataFrame:
    """Select the `day`, platform and device of every event that counts as device activity."""
    activity_events = events.where(F.isnotnull(DEVICE_COL) & named(ACTIVITY_EVENTS))
    return activity_events.select(
        F.to_date("event_date").alias("day"), "platform", DEVICE_COL
    )


def count_active_devices_by_period(events: DataFrame) -> DataFrame:
    """Compute active devices and stickiness (share of days active) per platform and day, week or month."""
    group_cols = ["grain", "period_start", "platform"]
    grain = F.col("grain")
    days_in_period = (
        F.when(grain == "day", 1)
        .when(grain == "week", 7)
        .otherwise(F.dayofmonth(F.last_day("period_start")))
    )
    return (
        select_activity_events(events)
        .distinct()
        .repartition("platform", DEVICE_COL)
        .select("platform", DEVICE_COL, explode_periods("day"))
        .groupBy(*group_cols)
        .agg(
            F.count_distinct(DEVICE_COL).alias("active_devices"),
            F.count("*").alias("device_days"),
        )
        .withColumn(
            "stickiness",
            F.col("device_days") / (F.col("active_devices") * days_in_period),
        )
    )


def count_rolling_active_devices(events: DataFrame) -> DataFrame:
    """Count the devices active in each `TRAILING_DAYS` window ending on every calendar day.

    A device is counted by its most recent active day, which only changes when it is active again.
    Devices are therefore pre-aggregated by active day and gap to the next one, and only those
    counts are exploded over the following days.
    """
    max_window_days = max(TRAILING_DAYS)
    next_active_day = F.lead("day").over(Window.partitionBy(DEVICE_COL).orderBy("day"))
    gap_counts = (
        select_activity_events(events)
        .select("day", DEVICE_COL)
        .distinct()
        .select(
            "day",
            F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days)).alias(
                "pause"
            ),
        )
        .groupBy("day", "pause")
        .agg(F.count("*").alias("devices"))
    )
    days_since_active = F.col("age")
    count_exprs = (
        F.sum(F.when(days_since_active < days, F.col("devices"))).alias(
            f"active_{days}d"
        )
        for days in TRAILING_DAYS
    )
    daily_counts = (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1))
        )
        .groupBy(F.date_add("day", days_since_active).alias("activity_date"))
        .agg(*count_exprs)
    )
    return (
        build_date_spine(events, "activity_date")
        .join(daily_counts, "activity_date", "left")
        .fillna(0)
    )
