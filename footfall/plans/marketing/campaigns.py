"""Performance metrics per campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import channel_of
from footfall.functions.columns import coalesce_zero
from footfall.functions.events import DEVICE_COL, SESSION_COL
from footfall.plans.facts.orders import order_facts
from footfall.plans.facts.sessions import session_facts
from footfall.plans.mart.campaigns import session_channels


def campaign_performance(events: DataFrame) -> DataFrame:
    """Aggregate sessions, funnel counts, orders and revenue by first-touch campaign id."""
    orders = (
        order_facts(events)
        .groupBy(SESSION_COL)
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    # All three join inputs have one row per session and are already partitioned by the join key.
    sessions = (
        session_facts(events)
        .join(session_channels(events).select(SESSION_COL, "cid"), SESSION_COL)
        .join(orders, SESSION_COL, "left")
    )
    return sessions.groupBy("cid").agg(
        channel_of("cid").alias("channel_group3"),
        F.count("*").alias("sessions"),
        F.count_distinct(DEVICE_COL).alias("devices"),
        *(
            F.count_if(flag).alias(flag)
            for flag in ("engaged", "viewed", "added", "ordered")
        ),
        coalesce_zero(F.sum("orders")).alias("orders"),
        coalesce_zero(F.sum("revenue")).alias("revenue"),
    )
