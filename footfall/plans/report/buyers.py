"""Classify buyers as new or existing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import first_match, coalesce_zero, reused
from footfall.functions.divisions import DIVISIONS
from footfall.functions.events import DEVICE_COL
from footfall.functions.periods import lookback_start
from footfall.plans.mart.orders import history_row_multiplier
from footfall.plans.report.cells import SEGMENT_KEY

_PURCHASE_INSTANT_KEY = (
    DEVICE_COL,
    "purchase_micros",
    "purchase_name",
    "event_date",
    "platform",
)


@reused
def purchase_details() -> Column:
    """Build the struct used by `get_purchases_with_counts`; null for non-purchase visit rows."""
    event_count_cols = (f"events_{division}" for division in DIVISIONS)
    details = F.struct(
        "purchase_micros",
        "purchase_name",
        "purchase_days",
        "listed_as",
        *event_count_cols,
    )
    return F.when(F.isnotnull("purchase_micros"), details)


def get_purchases_with_counts(visits: DataFrame) -> DataFrame:
    """Return purchases per division, each with its device's `purchase_count` at that timestamp."""
    division = F.col("product_division")
    event_count = first_match(
        (division == name, F.col(f"events_{name}")) for name in DIVISIONS
    )
    purchase_window = Window.partitionBy(
        *_PURCHASE_INSTANT_KEY, "own_biz_type", "product_division"
    )
    return (
        visits.where(F.isnotnull("purchase.purchase_micros"))
        .select(*SEGMENT_KEY, DEVICE_COL, "purchase.*")
        .withColumn("own_biz_type", F.explode("listed_as"))
        .withColumn("product_division", F.explode(F.lit(list(DIVISIONS))))
        .where(event_count > 0)
        .withColumn("purchase_count", F.sum(event_count).over(purchase_window))
    )


def classify_buyers(purchases: DataFrame) -> DataFrame:
    """Set `new_buyer` and `existing_buyer` to the purchase's division where each applies.

    A buyer is existing if there are multiple purchases at one timestamp or a purchase date in the
    previous two years. A single purchase counts as new if the device has no history or any date
    outside that lookback. Each date in `purchase_days` is evaluated independently, so a device can
    count as both.
    """
    event_date = F.to_date("event_date")
    recent_days = F.filter(
        "purchase_days",
        lambda day: (day >= lookback_start(event_date)) & (day < event_date),
    )
    recent_day_count = coalesce_zero(F.array_size(recent_days))
    is_single_purchase = F.col("purchase_count") == 1
    division = DIVISIONS.only("product_division")
    return purchases.select(
        *SEGMENT_KEY,
        DEVICE_COL,
        F.when(
            is_single_purchase & (recent_day_count < history_row_multiplier()), division
        ).alias("new_buyer"),
        F.when(~is_single_purchase | (recent_day_count > 0), division).alias(
            "existing_buyer"
        ),
    )
