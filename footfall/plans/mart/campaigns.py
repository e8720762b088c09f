"""First-touch attribution of sessions to marketing channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import channel_of
from footfall.functions.events import SESSION_COL, first_by_event_time


def campaign_channels(events: DataFrame) -> DataFrame:
    """Return each campaign ID with its channel and row count."""
    return (
        events.where(F.isnotnull("cid"))
        .groupBy("cid")
        .agg(F.count("*").alias("event_rows"))
        .select("cid", channel_of("cid").alias("channel_group3"), "event_rows")
    )


def session_channels(events: DataFrame) -> DataFrame:
    """Return the earliest campaign ID and its channel for each session that has a campaign."""
    return (
        events.where(F.isnotnull(SESSION_COL) & F.isnotnull("cid"))
        .groupBy(SESSION_COL)
        .agg(first_by_event_time("cid").alias("cid"))
        .withColumn("channel_group3", channel_of("cid"))
    )
