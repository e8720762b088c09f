"""Install, uninstall and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import (
    ACTIVITY_EVENTS,
    DEVICE_COL,
    INSTALL_EVENTS,
    UNINSTALL_EVENTS,
    TIME_COL,
    named,
)
from footfall.functions.periods import week_start


def installs_and_removals(events: DataFrame) -> DataFrame:
    """Count installing devices, uninstalling devices and the installed base per day and platform."""
    keys = ["event_date", "platform"]
    device_days = (
        events.where(F.isnotnull(DEVICE_COL) & named(INSTALL_EVENTS + UNINSTALL_EVENTS))
        .groupBy(*keys, DEVICE_COL)
        .agg(
            F.max(F.when(named(INSTALL_EVENTS), F.col(TIME_COL))).alias("installed"),
            F.max(F.when(named(UNINSTALL_EVENTS), F.col(TIME_COL))).alias("removed"),
        )
    )
    installed_at = F.col("installed")
    uninstalled_at = F.col("removed")
    is_installed = F.when(
        uninstalled_at.isNull() | (installed_at > uninstalled_at), 1
    ).otherwise(0)
    device_window = Window.partitionBy("platform", DEVICE_COL).orderBy("event_date")
    platform_window = Window.partitionBy("platform").orderBy("event_date")
    return (
        device_days.withColumn(
            "change", is_installed - F.lag(is_installed, default=0).over(device_window)
        )
        .groupBy(*keys)
        .agg(
            F.count(installed_at).alias("app_install"),
            F.count(uninstalled_at).alias("app_uninstall"),
            F.sum("change").alias("change"),
        )
        .withColumn("installed_base", F.sum("change").over(platform_window))
        .drop("change")
    )


def install_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly install cohort that is active in each week since install."""
    device_days = (
        events.where(F.isnotnull(DEVICE_COL) & named(INSTALL_EVENTS + ACTIVITY_EVENTS))
        .groupBy(DEVICE_COL, F.to_date("event_date").alias("day"))
        .agg(
            F.bool_or(named(INSTALL_EVENTS)).alias("installs"),
            F.bool_or(named(ACTIVITY_EVENTS)).alias("used"),
        )
    )
    install_day = F.min(F.when(F.col("installs"), F.col("day"))).over(
        Window.partitionBy(DEVICE_COL)
    )
    days_since_install = F.datediff("day", "install_day")
    weekly_counts = (
        device_days.withColumn("install_day", install_day)
        .where(days_since_install >= 0)
        .groupBy(
            week_start("install_day").alias("cohort_week"),
            F.floor(days_since_install / 7).cast("int").alias("week_number"),
        )
        .agg(
            F.count_if(days_since_install == 0).alias("cohort_size"),
            F.count_distinct(F.when(F.col("used"), F.col(DEVICE_COL))).alias(
                "retained"
            ),
        )
    )
    cohort_size = F.sum("cohort_size").over(Window.partitionBy("cohort_week"))
    return (
        weekly_counts.withColumn("cohort_size", cohort_size)
        .where(F.col("retained") > 0)
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )
