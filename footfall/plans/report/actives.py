"""Daily, weekly and monthly active device counts, limited to dates in the extract window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import ACTIVITY_EVENTS, DEVICE_COL, SESSION_COL, named
from footfall.functions.periods import month_key, week_key
from footfall.functions.shoppers import B2C
from footfall.operators.lookup import lookup
from footfall.plans.mart.events import classified_events
from footfall.plans.mart.sessions import get_biz_type_overrides
from footfall.plans.report.cells import SEGMENT_KEY
from footfall.plans.report.summary import Summary

PERIOD_KEY = ("biz_type", "platform", "period")
PERIOD_MEASURES = {
    "event_date_wau": "adobe_app_weekly_active_user",
    "event_date_mau": "adobe_app_monthly_active_user",
}


def period_keys(date_col: str = "event_date") -> dict[str, Column]:
    return {"event_date_wau": week_key(date_col), "event_date_mau": month_key(date_col)}


def active_users(events: DataFrame) -> DataFrame:
    """Count daily, weekly and monthly active devices per segment directly from a window's events.

    Items, orders and duplicates do not affect these counts, so no mart is needed.
    """
    classified = classified_events(events)
    active_device = F.when(named(ACTIVITY_EVENTS), F.col(DEVICE_COL)).alias(DEVICE_COL)
    visits = classified.select(
        "event_date", "platform", SESSION_COL, active_device
    ).distinct()
    visits = lookup(visits, get_biz_type_overrides(classified), [SESSION_COL])
    visits = visits.withColumn("biz_type", F.coalesce("session_biz_type", F.lit(B2C)))
    return count_active_devices(visits)


def count_actives_from_summary(summary: Summary) -> DataFrame:
    """Compute the same counts as `active_users` from a mart summary."""
    active_device = F.when(F.col("active") != 0, F.col(DEVICE_COL))
    return count_active_devices(summary.visits.withColumn(DEVICE_COL, active_device))


def count_active_devices(visits: DataFrame) -> DataFrame:
    """Count active devices per segment. Inactive rows in `visits` must have a null device ID.

    Weekly and monthly counts are only published for non-null platforms.
    """
    periods = period_keys()
    audience_keys = ["biz_type", "platform"]
    daily_keys = [*SEGMENT_KEY, *periods]
    counts = (
        visits.withColumns(periods)
        .groupingSets(
            [daily_keys, *([*audience_keys, period] for period in periods)], *daily_keys
        )
        .agg(F.count_distinct(DEVICE_COL).alias("adobe_app_active_user"))
        .repartition(*audience_keys)
    )
    # A period's rollup row has the largest count of all rows with that period key.
    period_counts = {
        measure: F.max("adobe_app_active_user").over(
            Window.partitionBy(*audience_keys, period)
        )
        for period, measure in PERIOD_MEASURES.items()
    }
    published = {
        name: F.when(F.isnotnull("platform"), count)
        for name, count in period_counts.items()
    }
    return counts.withColumns(published).where(F.isnotnull("event_date"))
