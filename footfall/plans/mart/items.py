"""Item extraction from product events."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import first_match, reused
from footfall.functions.divisions import division_of, fits_division
from footfall.functions.events import (
    DEVICE_COL,
    ITEM_LIST_COLS,
    TIME_COL,
    is_home_page,
    named,
)
from footfall.functions.text import list_elements, list_length

# Maps each item list column to the events that populate it. Native screens always count as product
# events; webview pages count only when they report the home page.
NATIVE_ITEM_SOURCES = {
    "line_items": ("ecommerce_purchase",),
    "item_id": (
        "add_to_cart",
        "carousel_item_click",
        "carousel_item_view",
        "pdp_detail_view",
        "view_item",
    ),
    "line_item_id": ("add_to_cart_click", "buy_now"),
}
WEB_ITEM_SOURCES = {
    "sku": ("webview_event",),
    "product_family": ("web_analytics_event",),
}


@reused
def has_items() -> Column:
    """Return true for product events with at least one non-null item list column."""
    is_native = named(tuple(chain(*NATIVE_ITEM_SOURCES.values())))
    return F.coalesce(*ITEM_LIST_COLS).isNotNull() & (is_native | is_home_page())


@reused
def event_items() -> Column:
    """Return the items in a product event's source column, or its URL if no column is mapped.

    If another item list on the row is longer, the event had unidentified items, which are
    represented by a single null placeholder.
    """
    item_sources = NATIVE_ITEM_SOURCES | WEB_ITEM_SOURCES
    source_list = first_match(
        (named(names), F.col(column)) for column, names in item_sources.items()
    )
    has_missing_items = list_length(source_list) < F.greatest(
        *map(list_length, ITEM_LIST_COLS)
    )
    placeholder = F.array_repeat(
        F.lit(None).cast("string"), has_missing_items.cast("int")
    )
    items = F.concat(list_elements(source_list), placeholder)
    return F.when(named(tuple(chain(*item_sources.values()))), items).otherwise(
        F.array("url")
    )


def item_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct timestamp, raw event name, device and item."""
    return _extract_item_rows(events).distinct()


def item_divisions(events: DataFrame) -> DataFrame:
    """Return each distinct item in the product events with its division."""
    items = _extract_item_rows(events).select("item").distinct()
    return items.withColumn("product_division", division_of("item"))


def appliance_items(events: DataFrame) -> DataFrame:
    """Return items matching the appliance rule; a division other than HA means it was overridden."""
    return item_divisions(events).where(fits_division("item", "HA"))


def _extract_item_rows(events: DataFrame) -> DataFrame:
    item = F.explode(event_items()).alias("item")
    return events.where(has_items()).select(TIME_COL, "event_name", DEVICE_COL, item)
