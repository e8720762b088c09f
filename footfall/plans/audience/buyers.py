"""Repeat-purchase cohort analysis of first-time buyers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, PURCHASE_EVENTS, named
from footfall.functions.periods import month_key


def select_purchase_dates(events: DataFrame) -> DataFrame:
    """Select the device and `event_date` of every purchase."""
    return events.where(F.isnotnull(DEVICE_COL) & named(PURCHASE_EVENTS)).select(
        DEVICE_COL, "event_date"
    )


def build_repeat_buyer_cohorts(events: DataFrame) -> DataFrame:
    """Compute buyers, repeat buyers (on a later day) and days to repurchase by first-purchase month."""
    purchase_date = F.to_date("event_date")
    device_window = Window.partitionBy(DEVICE_COL).orderBy("event_date")
    first_purchases = (
        select_purchase_dates(events)
        .distinct()
        .select(
            month_key("event_date").alias("cohort_month"),
            F.lag(purchase_date).over(device_window).alias("previous"),
            F.datediff(F.lead(purchase_date).over(device_window), purchase_date).alias(
                "gap"
            ),
        )
        .where(F.isnull("previous"))
    )
    gap_days = F.col("gap")
    # The exact median keeps one counter per distinct gap, so the date range bounds its state.
    return first_purchases.groupBy("cohort_month").agg(
        F.count("*").alias("buyers"),
        F.count(gap_days).alias("repeat_buyers"),
        F.count_if(gap_days <= 30).alias("within_30"),
        F.count_if(gap_days <= 365).alias("within_365"),
        F.median(gap_days).alias("median_gap"),
    )
