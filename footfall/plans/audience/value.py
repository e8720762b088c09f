"""Lifetime value (LTV) of install cohorts over their first year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import DIRECT
from footfall.functions.columns import coalesce_zero
from footfall.functions.events import (
    DEVICE_COL,
    INSTALL_EVENTS,
    SESSION_COL,
    TIME_COL,
    named,
)
from footfall.functions.periods import month_key
from footfall.operators.lookup import lookup
from footfall.plans.facts.orders import order_facts
from footfall.plans.mart.campaigns import session_channels

HORIZON_DAYS = (7, 30, 90, 365)


def install_cohort_value(events: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and revenue per horizon, by month and channel of the first install.

    Each horizon starts on the install day. A device is included only if the event log covers the
    full horizon.
    """
    first_install = F.min(
        F.struct("event_date", TIME_COL, F.isnull(SESSION_COL), SESSION_COL)
    )
    installs = events.where(F.isnotnull(DEVICE_COL) & named(INSTALL_EVENTS)).groupBy(
        DEVICE_COL
    )
    installs = installs.agg(
        first_install["event_date"].alias("installed"),
        first_install[SESSION_COL].alias(SESSION_COL),
    )
    installs = lookup(installs, session_channels(events), [SESSION_COL])
    daily_orders = order_facts(events).groupBy(DEVICE_COL, "order_date")
    daily_orders = daily_orders.agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )

    horizon = F.col("horizon_days")
    max_event_date = events.agg(F.max("event_date")).scalar()
    within_horizon = F.datediff("order_date", "installed").between(0, horizon - 1)
    cohort_cols = ("cohort_month", "channel_group3", "horizon_days")
    metric_cols = ("orders", "revenue")
    return (
        installs.join(daily_orders, DEVICE_COL, "left")
        .fillna({"channel_group3": DIRECT})
        .withColumn("cohort_month", month_key("installed"))
        .withColumn("horizon_days", F.explode(F.lit(list(HORIZON_DAYS))))
        .where(F.datediff(max_event_date, "installed") >= horizon - 1)
        .groupBy(*cohort_cols, DEVICE_COL)
        .agg(
            *(
                F.sum(F.when(within_horizon, F.col(name))).alias(name)
                for name in metric_cols
            )
        )
        .groupBy(*cohort_cols)
        .agg(
            F.count("*").alias("devices"),
            F.count("orders").alias("buyers"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in metric_cols),
        )
        .withColumn("revenue_per_device", F.col("revenue") / F.col("devices"))
    )
