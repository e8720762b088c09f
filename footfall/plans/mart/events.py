"""Row-level normalization and deduplication of the raw event log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.divisions import DIVISIONS, OTHERS, division_of
from footfall.functions.events import (
    DEVICE_COL,
    SESSION_COL,
    SESSION_START_EVENTS,
    TIME_COL,
    is_traffic,
    named_exactly,
)
from footfall.functions.periods import time_bucket_start
from footfall.functions.shoppers import BIZ_TYPES, event_biz_type, shows_login
from footfall.operators.lookup import lookup
from footfall.operators.timeline import TIME_BUCKET_MICROS
from footfall.plans.mart.items import event_items, has_items
from footfall.plans.mart.orders import with_revenue

# Rows that match on this key share their items, regardless of their other columns.
INSTANT_KEY = (TIME_COL, DEVICE_COL, "event_name")

_DETAIL_COLUMNS = (
    "event_date",
    SESSION_COL,
    "platform",
    "webview_event_name",
    "app_open_user_engagement",
    "min_event_timestamp_micros",
    "max_session_start_time",
    "max_session_end_time",
    "transaction_id",
)

# Deduplication key: rows that match on these columns are the same event.
EVENT_KEY = (*INSTANT_KEY, *_DETAIL_COLUMNS, "revenue")


def classified_events(events: DataFrame) -> DataFrame:
    """Drop notifications and add each row's own login status and business type."""
    derived_cols = {
        "login_status": F.when(shows_login(), "LOGIN"),
        "biz_type": event_biz_type(),
    }
    return events.where(is_traffic()).withColumns(derived_cols)


def started_session_events(events: DataFrame) -> DataFrame:
    """Return the non-notification events of sessions that have a start event."""
    return filter_started_sessions(events.where(is_traffic()), events)


def filter_started_sessions(df: DataFrame, events: DataFrame) -> DataFrame:
    """Keep rows whose session has a start event in `events`, matched by exact event name."""
    started_sessions = (
        events.where(named_exactly(SESSION_START_EVENTS)).select(SESSION_COL).distinct()
    )
    return lookup(df, started_sessions, [SESSION_COL], "left_semi")


def normalize_events(events: DataFrame) -> DataFrame:
    """Drop unnamed events, lowercase event names and replace long text columns with derived ones.

    Adds `traffic`, `logged_in`, `biz_type` and, for product events with a device ID, `items`.
    """
    traffic = is_traffic()
    derived_cols = {
        "traffic": traffic,
        "logged_in": traffic & shows_login(),
        "biz_type": F.when(traffic, event_biz_type()),
        "items": F.when(F.isnotnull(DEVICE_COL) & has_items(), event_items()),
    }
    lowercase_names = {
        name: F.lower(name) for name in ("event_name", "webview_event_name")
    }
    return (
        events.where(F.isnotnull("event_name"))
        .withColumns(derived_cols | lowercase_names)
        .select(*INSTANT_KEY, *_DETAIL_COLUMNS, "user_id", *derived_cols)
    )


def deduplicate_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate non-notification events on `EVENT_KEY` and add revenue from `orders`.

    `orders` is the output of `order_revenue`. `logged_in` and the `biz_types` bitmask are
    aggregated over an event's duplicates, and the `divisions` bitmask covers all items with the
    same `INSTANT_KEY`. Duplicates are merged before any shuffle. The result is partitioned by
    device and time bucket (`stretch`), so it can be aggregated without another shuffle.
    """
    df = with_revenue(normalize_events(events), orders)
    per_item = df.select("*", F.posexplode_outer("items").alias("position", "item"))
    division_mask = F.when(F.isnotnull("position"), DIVISIONS.only(division_of("item")))
    shared_divisions = F.bit_or("divisions").over(
        Window.partitionBy(*INSTANT_KEY, "stretch")
    )
    return (
        merge_duplicates(per_item, division_mask)
        .repartition(DEVICE_COL, "stretch")
        .withColumn(
            "divisions", F.coalesce(shared_divisions, F.lit(DIVISIONS.bits(OTHERS)))
        )
        .where("traffic")
        .drop("traffic")
    )


def repartition_by_device_bucket(df: DataFrame) -> DataFrame:
    """Repartition by device and time bucket (`stretch`), co-locating rows per `INSTANT_KEY`.

    Consecutive events from a device share most of their values, so they compress much better when
    co-located, both in files and in later shuffles by device or session.
    """
    return df.withColumn(
        "stretch", time_bucket_start(TIME_COL, TIME_BUCKET_MICROS)
    ).repartition(DEVICE_COL, "stretch")


def merge_duplicates(df: DataFrame, division_mask: Column) -> DataFrame:
    """Aggregate to one row per `EVENT_KEY`, combining the flags and bitmasks of duplicates.

    Expects `normalize_events` output with revenue added. Input partitioned with
    `repartition_by_device_bucket` is merged without another shuffle.
    """
    partition_cols = (DEVICE_COL, "stretch") if "stretch" in df.columns else ()
    merged = df.groupBy(*dict.fromkeys(partition_cols + EVENT_KEY)).agg(
        F.bool_or("traffic").alias("traffic"),
        F.bool_or("logged_in").alias("logged_in"),
        F.bit_or(BIZ_TYPES.only("biz_type")).alias("biz_types"),
        F.bit_or(division_mask).alias("divisions"),
    )
    return merged.withColumn("stretch", time_bucket_start(TIME_COL, TIME_BUCKET_MICROS))
