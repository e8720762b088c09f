"""Key columns of the event log and expressions for classifying events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import reused
from footfall.functions.text import split_list_items

TIME_COL = "max_event_timestamp_micros"
DEVICE_COL = "app_instance_id"
SESSION_COL = "max_session_id"
PLATFORMS = ("iOS", "Android")
ITEM_LIST_COLS = ("line_items", "item_id", "line_item_id", "sku", "product_family")

# Raw event names logged by the app, grouped by action.
SESSION_START_EVENTS = ("session_start", "app_open")
FIRST_OPEN_EVENTS = ("first_open", "app_open_first_time")
INSTALL_EVENTS = (*FIRST_OPEN_EVENTS, "install_referrer_new", "install_referrer")
UNINSTALL_EVENTS = ("app_remove",)
ACTIVITY_EVENTS = ("user_engagement",)
LOGIN_EVENTS = ("login",)
ITEM_VIEW_EVENTS = ("view_item", "pdp_detail_view")
CART_ADD_EVENTS = ("add_to_cart", "add_to_cart_click")
CART_VIEW_EVENTS = ("viewing_cart",)
CHECKOUT_EVENTS = (
    "viewing_checkout",
    "checkout_progress",
    "cart_shipping_info",
    "pay_now",
    "begin_checkout",
    "add_shipping_info",
    "checkout_started_order_details",
)
PURCHASE_EVENTS = ("purchase", "ecommerce_purchase")
PUSH_RECEIPT_EVENTS = ("notification_receive", "fcm_notification_receive")
NOTIFICATION_EVENTS = (*PUSH_RECEIPT_EVENTS, "notification_dismiss")
HOME_PAGE_VIEW = "pageview_home"


@reused
def named(names: tuple[str, ...]) -> Column:
    """Check whether the lowercased event name is in `names`; casing varies by app version."""
    return F.lower("event_name").isin(*names)


@reused
def named_exactly(names: tuple[str, ...]) -> Column:
    return F.col("event_name").isin(*names)


@reused
def is_traffic() -> Column:
    """Match events with a non-null name, except notifications, which fire without a user visit."""
    return ~named_exactly(NOTIFICATION_EVENTS)


def is_engaged() -> Column:
    return F.col("app_open_user_engagement") == "1"


def is_home_page() -> Column:
    return F.lower("webview_event_name") == HOME_PAGE_VIEW


def is_product_page() -> Column:
    return named(ITEM_VIEW_EVENTS) | is_home_page()


def build_funnel_flags() -> dict[str, Column]:
    """Build event-level funnel flags. A session counts towards a metric if any event matches."""
    return {
        "shopper_visit": is_engaged(),
        "bounce": F.col("app_open_user_engagement") == "0",
        "pdp_visit": is_product_page(),
        "add_to_cart_visit": named(CART_ADD_EVENTS),
        "checkout_page_visit": named(CHECKOUT_EVENTS),
        "order_visit": named(PURCHASE_EVENTS),
    }


def shopped_items() -> Column:
    """Return the array of item codes for a view, add-to-cart or purchase event."""
    return split_list_items(
        F.when(named(PURCHASE_EVENTS), F.col("line_items"))
        .when(named(("add_to_cart_click",)), F.col("line_item_id"))
        .otherwise(F.col("item_id"))
    )


def first_by_event_time(column: str) -> Column:
    """Aggregate to the first non-null value ordered by `max_event_time_est`, null times last.

    Ties go to the smallest value, so the result is deterministic across task retries.
    """
    event_time = F.col("max_event_time_est")
    sort_key = F.struct(event_time.isNull().alias("untimed"), event_time, column)
    return F.min(F.when(F.isnotnull(column), sort_key))[column]


def at_first_instant(column: str) -> Column:
    """Aggregate to the smallest non-null value at the earliest timestamp, aliased as `column`."""
    return F.min(F.struct(TIME_COL, F.isnull(column), column))[column].alias(column)
