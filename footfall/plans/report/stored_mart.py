"""Build the report summary from a stored mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.divisions import DIVISIONS
from footfall.functions.events import (
    CART_VIEW_EVENTS,
    PURCHASE_EVENTS,
    SESSION_COL,
    SESSION_START_EVENTS,
    TIME_COL,
    named,
)
from footfall.operators.lookup import lookup
from footfall.plans.mart.rows import MART_SESSION, TIME_SPENT_UNIT
from footfall.plans.mart.visits import event_flags
from footfall.plans.report import buyers
from footfall.plans.report.summary import VISIT_KEY, Summary, divisions_with_rows
from footfall.sources.scratch import Scratch


def summarize_mart(daily_mart: DataFrame, scratch: Scratch) -> Summary:
    """Summarize `Mart.daily` rows. The resulting measures match those from the raw log."""
    mart_rows = daily_mart.withColumnRenamed(MART_SESSION, SESSION_COL)
    division = F.col("product_division")
    is_cart_page_visit = named(CART_VIEW_EVENTS) & (
        F.col(TIME_COL) >= F.col("atc_time_t2")
    )
    flags = event_flags() | {"cart_page_visit": is_cart_page_visit}
    aggregations = {
        name: F.bit_or(F.when(flag, DIVISIONS.only(division)))
        for name, flag in flags.items()
    }
    aggregations |= {f"rows_{name}": F.count_if(division == name) for name in DIVISIONS}
    aggregations |= {
        "elapsed_micros": F.rint(F.max("timespenttotal") * TIME_SPENT_UNIT),
        "session_logged_in": F.bool_or(F.col("login_status") == "LOGIN"),
        "day_first_opened": F.bool_or(F.isnotnull("first_open_visit")),
    }
    start_events = mart_rows.where(
        named(SESSION_START_EVENTS) & (F.col("timespenttotal") == 0)
    )
    started_sessions = start_events.select(
        SESSION_COL, F.lit(True).alias("session_started")
    ).distinct()
    visits = lookup(
        mart_rows.groupBy(*VISIT_KEY).agg(*alias_columns(aggregations)),
        started_sessions,
        [SESSION_COL],
    )
    visits = scratch.keep(
        visits.withColumn("divisions", divisions_with_rows()), "summary"
    )

    purchase_days = F.when(
        F.isnotnull("event_date_t3"), F.array(F.to_date("event_date_t3"))
    )
    purchases = mart_rows.where(named(PURCHASE_EVENTS)).withColumn(
        "purchase_days", purchase_days
    )
    return Summary(visits, buyers.classify_buyers(purchases))
