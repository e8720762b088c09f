"""Pre-aggregation of deduplicated events to the few rows per session that the report needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns, any_of
from footfall.functions.divisions import DIVISIONS
from footfall.functions.events import (
    ACTIVITY_EVENTS,
    CART_ADD_EVENTS,
    CART_VIEW_EVENTS,
    DEVICE_COL,
    FIRST_OPEN_EVENTS,
    INSTALL_EVENTS,
    PURCHASE_EVENTS,
    UNINSTALL_EVENTS,
    SESSION_COL,
    SESSION_START_EVENTS,
    TIME_COL,
    build_funnel_flags,
    named,
)
from footfall.functions.label_sets import LabelSet

# These screens show the whole cart and carry no item, so they count under the cart's divisions.
CART_SCREENS = ("viewing_cart", "viewing_checkout")

# An event is attributed either to its own items' divisions or to those of its session's cart.
CART = "cart"
DIVISIONS_WITH_CART = LabelSet(*DIVISIONS, CART)


def event_flags() -> dict[str, Column]:
    """Return flags for the event types that the report counts sessions or devices by."""
    return build_funnel_flags() | {
        "app_install": named(INSTALL_EVENTS),
        "app_uninstall": named(UNINSTALL_EVENTS),
        "active": named(ACTIVITY_EVENTS),
    }


def is_first_open() -> Column:
    return any_of(map(F.col("event_name").contains, FIRST_OPEN_EVENTS))


def elapsed_micros() -> Column:
    """Return microseconds since session start, as a double to avoid overflow on bad timestamps."""
    return F.col(TIME_COL).cast("double") - F.col("min_event_timestamp_micros")


def aggregate_visits(events: DataFrame) -> DataFrame:
    """Aggregate `deduplicate_events` output into visits by session, device, day and time bucket.

    Events are also grouped by platform, order and business types, and purchases by
    `purchase_micros` and `purchase_name`. Each of the `event_flags` becomes a bitmask of the
    `DIVISIONS_WITH_CART` labels it occurred under. `events_<label>` counts a label's events, once
    per item division, and `added_<division>` is the first add-to-cart time.
    """
    event_time = F.col(TIME_COL)
    is_cart_screen = named(CART_SCREENS)
    is_cart_add = named(CART_ADD_EVENTS)
    division_mask = F.when(is_cart_screen, DIVISIONS_WITH_CART.bits(CART)).otherwise(
        F.col("divisions")
    )
    aggs = {
        name: F.bit_or(F.when(flag, division_mask))
        for name, flag in event_flags().items()
    }
    for division in DIVISIONS:
        in_division = DIVISIONS_WITH_CART.has(division_mask, division)
        aggs[f"events_{division}"] = F.count_if(in_division)
        aggs[f"added_{division}"] = F.min(F.when(is_cart_add & in_division, event_time))
    aggs |= {
        f"events_{CART}": F.sum(
            F.when(is_cart_screen, F.bit_count("divisions")).otherwise(0)
        ),
        "last_cart_view": F.max(F.when(named(CART_VIEW_EVENTS), event_time)),
        "elapsed_micros": F.max(elapsed_micros()),
        "logged_in": F.bool_or("logged_in"),
        "started": F.bool_or(named(SESSION_START_EVENTS) & (elapsed_micros() == 0)),
        "first_opened": F.bool_or(is_first_open()),
    }
    purchase_keys = {
        "purchase_micros": F.when(named(PURCHASE_EVENTS), event_time),
        "purchase_name": F.when(named(PURCHASE_EVENTS), F.col("event_name")),
    }
    group_keys = [
        "event_date",
        SESSION_COL,
        DEVICE_COL,
        "platform",
        "biz_types",
        "transaction_id",
        "revenue",
    ]
    return events.groupBy("stretch", *group_keys, *alias_columns(purchase_keys)).agg(
        *alias_columns(aggs)
    )
