"""Identity resolution: group devices connected by shared accounts into households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL
from footfall.functions.text import is_filled
from footfall.operators.components import connected_components
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.sources.scratch import Scratch


def resolve_identity_groups(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each device with its group's ID (minimum device ID), device count and account count.

    Each account is represented by its minimum device ID (`holder`). Linking the other devices to
    it needs one edge per device instead of one per pair, and unshared accounts need no edges.
    """
    device_accounts = (
        events.where(F.isnotnull(DEVICE_COL)).select(DEVICE_COL, "user_id").distinct()
    )
    device_accounts = scratch.keep(device_accounts, "sightings")
    logins = device_accounts.where(is_filled("user_id"))
    representatives = logins.groupBy("user_id").agg(F.min(DEVICE_COL).alias("holder"))
    logins = scratch.keep(
        lookup(logins, representatives, ["user_id"]).drop("user_id"), "logins"
    )

    is_representative = F.col(DEVICE_COL) == F.col("holder")
    edges = logins.where(~is_representative).select(
        F.col(DEVICE_COL).alias("a"), F.col("holder").alias("b")
    )
    components = connected_components(edges, scratch).withColumnRenamed(
        "node", DEVICE_COL
    )
    devices = (
        union_by_name(logins, device_accounts.select(DEVICE_COL))
        .groupBy(DEVICE_COL)
        .agg(F.count_if(is_representative).alias("accounts"))
        .join(components, DEVICE_COL, "left")
        .withColumn("component", F.coalesce("component", DEVICE_COL))
    )
    devices = scratch.keep(devices, "devices")
    groups = devices.groupBy("component").agg(
        F.min(DEVICE_COL).alias("group_id"),
        F.count("*").alias("group_devices"),
        F.sum("accounts").alias("group_accounts"),
    )
    return lookup(devices, groups, ["component"]).drop("accounts", "component")
