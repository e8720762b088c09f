"""Cart abandonment and cart-to-purchase conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import (
    CART_ADD_EVENTS,
    DEVICE_COL,
    PURCHASE_EVENTS,
    SESSION_COL,
    TIME_COL,
    named,
    shopped_items,
)
from footfall.functions.periods import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    time_bucket_start,
)
from footfall.operators.timeline import as_of_join

# How long an item can stay in the cart before it counts as abandoned.
GRACE_PERIOD = 7 * MICROS_PER_DAY

# How soon a purchase must follow a cart addition to count as its outcome.
CHECKOUT_WINDOW = 30 * MICROS_PER_MINUTE


def find_abandoned_carts(events: DataFrame) -> DataFrame:
    """Return cart items not purchased within the grace period, per device and day added.

    `still_open` marks items whose grace period has not expired. Time is split into buckets the
    length of the grace period, so an addition's grace period covers the rest of its bucket and the
    start of the next. Checking the last purchase in its bucket and the first in the next is enough,
    which avoids joining additions to individual purchases.
    """
    item_events = events.where(F.isnotnull(DEVICE_COL)).withColumn(
        "item", F.explode(shopped_items())
    )
    added_time = F.col("added_micros")
    event_time = F.col(TIME_COL)
    additions = (
        item_events.where(named(CART_ADD_EVENTS))
        .groupBy(DEVICE_COL, "event_date", "item")
        .agg(F.min(event_time).alias("added_micros"))
    )
    bucket_start = time_bucket_start(event_time, GRACE_PERIOD)
    purchases = (
        item_events.where(named(PURCHASE_EVENTS))
        .withColumn(
            "period", F.explode(F.array(bucket_start, bucket_start - GRACE_PERIOD))
        )
        .groupBy(DEVICE_COL, "item", "period")
        .agg(
            F.max(F.when(F.col("period") == bucket_start, event_time)).alias(
                "last_within"
            ),
            F.min(F.when(F.col("period") != bucket_start, event_time)).alias(
                "first_after"
            ),
        )
    )
    is_purchased = (F.col("last_within") >= added_time) | (
        F.col("first_after") <= added_time + GRACE_PERIOD
    )
    max_event_time = events.agg(F.max(event_time)).scalar()
    return (
        additions.withColumn("period", time_bucket_start(added_time, GRACE_PERIOD))
        .join(purchases, [DEVICE_COL, "item", "period"], "left")
        .where(~is_purchased.eqNullSafe(True))
        .select(
            *additions.columns,
            (added_time + GRACE_PERIOD > max_event_time).alias("still_open")
        )
    )


def select_cart_events(events: DataFrame) -> DataFrame:
    """Select the session, timestamp and `is_purchase` flag of each cart addition and purchase."""
    return events.where(
        F.isnotnull(SESSION_COL) & named(CART_ADD_EVENTS + PURCHASE_EVENTS)
    ).select(SESSION_COL, TIME_COL, named(PURCHASE_EVENTS).alias("is_purchase"))


def cart_outcomes(cart_events: DataFrame) -> DataFrame:
    """Match each distinct cart addition to its session's next purchase within `CHECKOUT_WINDOW`.

    Expects the output of `select_cart_events`.
    """
    cart_events = cart_events.distinct()
    is_purchase = F.col("is_purchase")
    return as_of_join(
        cart_events.where(~is_purchase).select(
            SESSION_COL, F.col(TIME_COL).alias("added_micros")
        ),
        cart_events.where(is_purchase).select(
            SESSION_COL, F.col(TIME_COL).alias("purchase_micros")
        ),
        [SESSION_COL],
        probe_time="added_micros",
        mark_time="purchase_micros",
        direction="forward",
        within=CHECKOUT_WINDOW,
    )
