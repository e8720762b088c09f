"""Sessionize events by inactivity timeout, as a cross-check on app-assigned session ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, SESSION_COL, TIME_COL, is_traffic
from footfall.functions.periods import MICROS_PER_MINUTE, time_bucket_start
from footfall.operators.lookup import lookup

# A gap between events longer than this ends a visit.
INACTIVITY_TIMEOUT = 30 * MICROS_PER_MINUTE


def select_device_activity(events: DataFrame) -> DataFrame:
    """Select the device, timestamp and session of each event, excluding notifications."""
    return events.where(F.isnotnull(DEVICE_COL) & is_traffic()).select(
        DEVICE_COL, TIME_COL, SESSION_COL
    )


def inactivity_visits(activity: DataFrame) -> DataFrame:
    """Return one row per visit with its start, end, and distinct timestamp and session counts.

    Expects the output of `select_device_activity`. Events in a slot no longer than the timeout
    always belong to the same visit, so they are pre-aggregated per slot and only the slots (at most
    48 per device per day) are sorted.
    """
    activity = activity.withColumn(
        "slot", time_bucket_start(TIME_COL, INACTIVITY_TIMEOUT)
    )
    slots = activity.groupBy(DEVICE_COL, "slot").agg(
        F.min(TIME_COL).alias("first"),
        F.max(TIME_COL).alias("last"),
        F.count_distinct(TIME_COL).alias("instants"),
    )
    by_device = Window.partitionBy(DEVICE_COL).orderBy("slot")
    is_same_visit = F.col("first") - F.lag("last").over(by_device) <= INACTIVITY_TIMEOUT
    slots = slots.withColumn(
        "opens", F.when(is_same_visit, None).otherwise(F.col("first"))
    )
    slots = slots.withColumn("start_micros", F.max("opens").over(by_device))
    by_visit = Window.partitionBy(DEVICE_COL, "start_micros")
    visits = slots.withColumns(
        {
            "end_micros": F.max("last").over(by_visit),
            "instants": F.sum("instants").over(by_visit),
        }
    )
    sessions = activity.select(DEVICE_COL, "slot", SESSION_COL).distinct()
    return (
        lookup(sessions, visits, [DEVICE_COL, "slot"], "inner")
        .groupBy(DEVICE_COL, "start_micros", "end_micros", "instants")
        .agg(F.count_distinct(SESSION_COL).alias("logged_sessions"))
    )
