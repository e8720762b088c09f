"""Views of the mart's intermediate stages, for tracing individual events and sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.channels import DIRECT
from footfall.functions.columns import sum_of
from footfall.functions.divisions import DIVISIONS, OTHERS, division_of
from footfall.functions.events import (
    CART_ADD_EVENTS,
    DEVICE_COL,
    SESSION_COL,
    TIME_COL,
    named,
)
from footfall.functions.shoppers import login_status
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.plans.mart.events import (
    INSTANT_KEY,
    repartition_by_device_bucket,
    normalize_events,
)
from footfall.plans.mart.orders import with_revenue
from footfall.plans.mart.rows import MART_SESSION, Mart, select_published_columns

STAGE_COLUMNS = (
    "country_cd",
    TIME_COL,
    "min_event_timestamp_micros",
    "platform",
    "event_name",
    "webview_event_name",
    "event_date",
    DEVICE_COL,
    MART_SESSION,
    "app_open_user_engagement",
    "channel_group3",
    "product_division",
    "revenue",
    "transaction_id",
    "max_session_start_time",
    "max_session_end_time",
    "login_status",
    "biz_type",
)


def enriched_events(
    events: DataFrame, items: DataFrame, channels: DataFrame, orders: DataFrame
) -> DataFrame:
    """Explode non-notification events by item and add channel, division and order revenue."""
    items = items.select(
        TIME_COL,
        DEVICE_COL,
        F.lower("event_name").alias("event_name"),
        F.coalesce(division_of("item"), F.lit(OTHERS)).alias("product_division"),
    ).dropna()
    df = with_revenue(normalize_events(events).where("traffic"), orders)
    window_spec = Window.partitionBy(
        *dict.fromkeys((DEVICE_COL, "stretch", *INSTANT_KEY))
    )
    df = (
        repartition_by_device_bucket(union_by_name(df, items))
        .withColumn("divisions", F.collect_list("product_division").over(window_spec))
        .where("traffic")
        .withColumn("product_division", F.explode_outer("divisions"))
    )
    df = lookup(df, channels, [SESSION_COL])
    df = df.fillna({"channel_group3": DIRECT, "product_division": OTHERS})
    df = df.withColumn("login_status", F.when(F.col("logged_in"), "LOGIN"))
    return select_published_columns(df, STAGE_COLUMNS)


def consolidated_events(mart: Mart) -> DataFrame:
    return select_published_columns(mart.consolidated(), STAGE_COLUMNS)


def cart_add_index(consolidated: DataFrame) -> DataFrame:
    """Return each session's first add-to-cart time per day, business type, division and channel."""
    return (
        consolidated.where(named(CART_ADD_EVENTS))
        .groupBy(
            "event_date", MART_SESSION, "biz_type", "product_division", "channel_group3"
        )
        .agg(F.min(TIME_COL).alias("atc_time"))
    )


def build_session_overview(mart: Mart) -> DataFrame:
    """Return session-days with published names, cart division count and first add-to-cart time."""
    cart_cols = [f"cart_{division}" for division in DIVISIONS]
    return mart.sessions.select(
        F.col(SESSION_COL).alias(MART_SESSION),
        "event_date",
        "channel_group3",
        F.col("session_biz_type").alias("biz_type"),
        login_status("session_logged_in").alias("login_status"),
        F.col("session_started").eqNullSafe(True).alias("started"),
        F.col("day_first_opened").alias("first_opened"),
        sum_of(F.isnotnull(col_name).cast("int") for col_name in cart_cols).alias(
            "cart_divisions"
        ),
        F.least(*cart_cols).alias("atc_time"),
    )
