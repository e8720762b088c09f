"""Report measures, computed from a mart's `Summary`.

With multiple COUNT(DISTINCT ...) aggregates under grouping sets, Spark expands every row once per
aggregate and grouping set before the shuffle. To avoid that, the data is pre-aggregated to one row
per session or device, with a division bitmask per measure, and those rows are counted. The counts
are exact, no rows are duplicated before the shuffle, and partitioning by id spreads high-traffic
days across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import ALL_CHANNELS
from footfall.functions.columns import alias_columns, reused, sum_of
from footfall.functions.divisions import ALL_DIVISIONS, DIVISIONS
from footfall.functions.events import DEVICE_COL, SESSION_COL
from footfall.functions.label_sets import labels_overlap
from footfall.operators.grouping import (
    full_outer_join,
    union_by_name,
    aggregate_with_subtotals,
)
from footfall.plans.mart.rows import TIME_SPENT_UNIT
from footfall.plans.report.cells import CELL_KEY, DIVISION_CELL_KEY, SEGMENT_KEY
from footfall.plans.report.summary import Summary

FUNNEL_MEASURES = (
    "shopper_visit",
    "bounce",
    "pdp_visit",
    "add_to_cart_visit",
    "cart_page_visit",
    "checkout_page_visit",
    "order_visit",
)
VISITOR_MEASURES = (
    "app_install",
    "app_uninstall",
    "adobe_app_total_unique_visitor",
    "adobe_app_login_unique_visitor",
    "adobe_app_new_active_user",
    "adobe_app_ordered_unique_visitor",
    "adobe_app_login_ordered_visitor",
)
BUYER_MEASURES = ("adobe_app_new_ordered_visitor", "adobe_app_exist_ordered_visitor")

_CHANNEL_TOTAL = {"channel_group3": ALL_CHANNELS}


def compute_session_measures(summary: Summary) -> DataFrame:
    """Compute sessions per funnel step and mean `time_spent` for each cell and subtotal.

    The mean is over the mart rows of sessions with a valid start and a non-null platform;
    `timed_sessions` counts those sessions. Whole microseconds are summed and divided once, so
    floating-point error cannot shift an exact .5 before half-even rounding.
    """
    is_timed = F.col("session_started") & F.isnotnull("platform")
    sessions = summary.visits.groupBy(*SEGMENT_KEY, "channel_group3", SESSION_COL).agg(
        *(F.bit_or(name).alias(name) for name in ("divisions", *FUNNEL_MEASURES)),
        *(F.sum(f"rows_{name}").alias(f"rows_{name}") for name in DIVISIONS),
        F.bool_or(is_timed).alias("timed"),
        F.max(F.when(is_timed, F.col("elapsed_micros"))).alias("micros"),
    )
    weight = F.when(F.isnotnull("micros"), _mart_row_count())
    aggregations = {
        step: _count_in_divisions(step, SESSION_COL) for step in FUNNEL_MEASURES
    } | {
        "timed_sessions": F.count_if("timed"),
        "micros": F.sum(weight * F.col("micros")),
        "weight": F.sum(weight.cast("double")),
    }
    per_channel = (
        _explode_divisions(sessions)
        .groupBy(*CELL_KEY)
        .agg(*alias_columns(aggregations))
    )
    # Each session has one channel, so these measures are additive across channels.
    totals = (F.sum(name).alias(name) for name in aggregations)
    mean = F.col("micros") / (F.col("weight") * TIME_SPENT_UNIT)
    return aggregate_with_subtotals(
        per_channel, DIVISION_CELL_KEY, _CHANNEL_TOTAL, *totals
    ).select(
        *CELL_KEY,
        *FUNNEL_MEASURES,
        "timed_sessions",
        F.rint(mean).cast("bigint").alias("time_spent"),
    )


def compute_order_measures(summary: Summary) -> DataFrame:
    """Compute distinct `orders` and total `revenue` for each cell and subtotal with an order.

    Revenue is summed over mart rows, so an order contributes once for each of its rows; see
    `compute_revenue_overcount`.
    """
    placed_order_id = F.when(
        labels_overlap("order_visit", "covered"), F.col("transaction_id")
    )
    order_rows = _explode_divisions(
        summary.visits.where(F.isnotnull("transaction_id"))
    ).select(
        *CELL_KEY,
        placed_order_id.alias("placed"),
        (F.col("revenue") * _mart_row_count()).alias("revenue"),
    )
    return aggregate_with_subtotals(
        order_rows,
        DIVISION_CELL_KEY,
        _CHANNEL_TOTAL,
        F.count_distinct("placed").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def compute_device_measures(summary: Summary, *, with_buyers: bool = True) -> DataFrame:
    """Compute `VISITOR_MEASURES` and optionally `BUYER_MEASURES` per segment and division (or ALL)."""
    logged_in = F.col("session_logged_in")
    engaged = F.col("shopper_visit")
    ordered = F.col("order_visit")
    active = F.col("active")
    df = summary.visits
    division_masks = {
        "app_install": F.col("app_install"),
        "app_uninstall": F.col("app_uninstall"),
        "adobe_app_total_unique_visitor": engaged,
        "adobe_app_login_unique_visitor": F.when(logged_in, engaged),
        "adobe_app_new_active_user": F.when(F.col("day_first_opened"), active),
        "adobe_app_ordered_unique_visitor": ordered,
        "adobe_app_login_ordered_visitor": F.when(logged_in, ordered),
    }
    if with_buyers:
        df = union_by_name(df, summary.buyers)
        division_masks |= dict(
            zip(BUYER_MEASURES, (F.col("new_buyer"), F.col("existing_buyer")))
        )
    devices = df.groupBy(*SEGMENT_KEY, DEVICE_COL).agg(
        F.bit_or("divisions").alias("divisions"),
        *(F.bit_or(mask).alias(name) for name, mask in division_masks.items()),
    )
    counts = (
        _count_in_divisions(name, DEVICE_COL).alias(name) for name in division_masks
    )
    return _explode_divisions(devices).groupBy(*DIVISION_CELL_KEY).agg(*counts)


def funnel_counts(summary: Summary) -> DataFrame:
    """Return sessions per funnel step, orders and revenue for every cell and subtotal."""
    cells = full_outer_join(
        CELL_KEY, compute_session_measures(summary), compute_order_measures(summary)
    )
    return cells.select(*CELL_KEY, *FUNNEL_MEASURES, "orders", "revenue").fillna(0)


def time_spent(summary: Summary) -> DataFrame:
    """Return the mean duration of started sessions per segment and division (or ALL) that has any."""
    return (
        compute_session_measures(summary)
        .where(
            (F.col("channel_group3") == ALL_CHANNELS) & (F.col("timed_sessions") > 0)
        )
        .select(*DIVISION_CELL_KEY, "time_spent")
    )


def visitor_counts(summary: Summary) -> DataFrame:
    """Count devices that installed, uninstalled, visited, logged in or purchased."""
    return compute_device_measures(summary, with_buyers=False).select(
        *DIVISION_CELL_KEY, *VISITOR_MEASURES
    )


def count_buyers(summary: Summary) -> DataFrame:
    """Count purchasing devices with and without a purchase in the previous two years."""
    return compute_device_measures(summary).select(*DIVISION_CELL_KEY, *BUYER_MEASURES)


def compute_revenue_overcount(summary: Summary) -> DataFrame:
    """Compare reported revenue with deduplicated order revenue, per day and business type."""
    group_keys = ["event_date", "biz_type"]
    mart_row_count = sum_of(F.col(f"rows_{name}") for name in DIVISIONS)
    return (
        summary.visits.where(F.isnotnull("revenue"))
        .groupBy(*group_keys, "transaction_id", "revenue")
        .agg(F.sum(mart_row_count).alias("repeats"))
        .groupBy(*group_keys)
        .agg(
            F.sum("repeats").alias("revenue_rows"),
            F.sum(F.col("revenue") * F.col("repeats")).alias("reported_revenue"),
            F.count("*").alias("transactions"),
            F.sum("revenue").alias("single_revenue"),
        )
        .withColumn("inflation", F.try_divide("reported_revenue", "single_revenue"))
    )


def _explode_divisions(df: DataFrame) -> DataFrame:
    """Explode each row into its `divisions` plus ALL, with the matching bitmask in `covered`."""
    division_masks = {name: DIVISIONS.bits(name) for name in DIVISIONS}
    division_masks[ALL_DIVISIONS] = DIVISIONS.bits(*DIVISIONS)
    mask_map = F.map_from_arrays(
        F.lit(list(division_masks)), F.lit(list(division_masks.values()))
    )
    exploded = df.select("*", F.explode(mask_map).alias("product_division", "covered"))
    return exploded.where(labels_overlap("divisions", "covered"))


@reused
def _count_in_divisions(divisions: str, counted: str) -> Column:
    return F.count(F.when(labels_overlap(divisions, "covered"), F.col(counted)))


@reused
def _mart_row_count() -> Column:
    return sum_of(
        F.when(DIVISIONS.has("covered", name), F.col(f"rows_{name}")).otherwise(0)
        for name in DIVISIONS
    )
