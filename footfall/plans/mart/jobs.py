"""Jobs that build the mart and its stages from a data directory for the dates `start` to `end`."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.events import DEVICE_COL, SESSION_COL, TIME_COL
from footfall.plans.mart import campaigns, events, items, orders, stages
from footfall.plans.mart.rows import Mart
from footfall.sources.inputs import read_daily_files, read_events
from footfall.sources.scratch import Scratch, new_scratch_path
from footfall.sources.table import Table
from footfall.window import DEFAULT_END, DEFAULT_START, DateLike, ExtractWindow

# Matches the daily exports and the undated file of previously merged days.
DAILY_FILE_PATTERN = "{app_events_%Y%m%d,app_events}.parquet"


def _read_window_events(
    spark: SparkSession, data_dir: str, start: DateLike, end: DateLike
) -> DataFrame:
    return ExtractWindow.of(start, end).rows_of(read_events(spark, data_dir))


def _build_mart(
    spark: SparkSession, data_dir: str, start: DateLike, end: DateLike
) -> Mart:
    return Mart.of(
        read_events(spark, data_dir), ExtractWindow.of(start, end), Scratch(spark)
    )


def item_events(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return one row per product event and item."""
    return items.item_events(_read_window_events(spark, data_dir, start, end))


def item_divisions(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return the product division of each distinct item code."""
    return items.item_divisions(_read_window_events(spark, data_dir, start, end))


def appliance_items(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return the item codes that match the appliance rule, with their assigned division."""
    return items.appliance_items(_read_window_events(spark, data_dir, start, end))


def campaign_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketing channel of each campaign ID in the event log."""
    return campaigns.campaign_channels(read_events(spark, data_dir))


def session_channels(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return each session's first-touch campaign and channel."""
    return campaigns.session_channels(_read_window_events(spark, data_dir, start, end))


def order_revenue(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return the user ID and revenue of each transaction."""
    return orders.order_revenue(_read_window_events(spark, data_dir, start, end))


def classified_events(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return events with their row-level login status and business type."""
    return events.classified_events(
        _read_window_events(spark, data_dir, start, end)
    ).select(
        "event_date",
        TIME_COL,
        DEVICE_COL,
        SESSION_COL,
        "event_name",
        "login_status",
        "biz_type",
    )


def started_session_events(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    pattern: str = DAILY_FILE_PATTERN,
) -> DataFrame:
    """Return events of sessions with a start event, read from daily files matching `pattern`."""
    raw_events = read_daily_files(
        spark, f"{data_dir}/{pattern}", ExtractWindow.of(start, end)
    )
    return events.started_session_events(raw_events).select(
        "event_date", TIME_COL, DEVICE_COL, SESSION_COL, "platform", "event_name"
    )


def enriched_events(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return item-level events with channel, division and order revenue, before deduplication."""
    raw_events = _read_window_events(spark, data_dir, start, end)
    channels = campaigns.session_channels(raw_events)
    revenue = orders.order_revenue(raw_events)
    return stages.enriched_events(
        raw_events, items.item_events(raw_events), channels, revenue
    )


def consolidated_events(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return deduplicated events with device login status and session business type."""
    return stages.consolidated_events(_build_mart(spark, data_dir, start, end))


def cart_add_index(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return the first add-to-cart time per session, day and division."""
    return stages.cart_add_index(consolidated_events(spark, data_dir, start, end))


def session_days(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return the session-day attributes that events inherit: channel, business type, login, cart."""
    return stages.build_session_overview(_build_mart(spark, data_dir, start, end))


def purchase_history(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return each device's purchase dates within the window's two-year lookback."""
    lookback_events = ExtractWindow.of(start, end).lookback.rows_of(
        read_events(spark, data_dir)
    )
    return orders.purchase_history(orders.select_purchase_history(lookback_events))


def mart_rows(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
) -> DataFrame:
    """Return consolidated events exploded by cart division and device purchase date."""
    return _build_mart(spark, data_dir, start, end).rows()


def daily_mart(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    output: str | None = None,
    started_only: bool = False,
) -> DataFrame:
    """Write the mart to `output`, overwriting the window's date partitions, and read them back.

    `started_only` excludes sessions without a start event.
    """
    window = ExtractWindow.of(start, end)
    table = Table(spark, output or new_scratch_path(spark, "daily-mart"), "event_date")
    with Scratch(spark) as scratch:
        mart = Mart.of(read_events(spark, data_dir), window, scratch, started_only)
        table.replace(mart.daily(), window.days, balanced=True)
    return table.read(window.days)
