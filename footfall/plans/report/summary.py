"""The pre-aggregated form of the mart from which all measures are computed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns, coalesce_zero, reused
from footfall.functions.divisions import DIVISIONS
from footfall.functions.events import DEVICE_COL, SESSION_COL
from footfall.operators.lookup import lookup
from footfall.plans.mart.campaigns import session_channels
from footfall.plans.mart.events import deduplicate_events, filter_started_sessions
from footfall.plans.mart.orders import (
    history_row_multiplier,
    order_revenue,
    select_purchase_history,
    with_purchase_days,
)
from footfall.plans.mart.sessions import (
    SESSION_DAY_KEY,
    cart_divisions,
    consolidated_biz_types,
    session_days,
)
from footfall.plans.mart.visits import (
    CART,
    DIVISIONS_WITH_CART,
    aggregate_visits,
    event_flags,
)
from footfall.plans.report import buyers
from footfall.plans.report.cells import SEGMENT_KEY
from footfall.sources.scratch import Scratch
from footfall.window import ExtractWindow

VISIT_KEY = (
    *SEGMENT_KEY,
    "channel_group3",
    SESSION_COL,
    DEVICE_COL,
    "transaction_id",
    "revenue",
)


class Summary(NamedTuple):
    """Pre-aggregated mart data used to compute the measures.

    `visits` has a few rows per `VISIT_KEY`. Each event type is a column holding a bitmask of the
    `DIVISIONS` in which it occurred, `divisions` is the bitmask of divisions with any mart rows,
    and `rows_<division>` counts those rows.

    `buyers` holds, per segment and device, bitmasks of the divisions in which the device is a
    `new_buyer` and an `existing_buyer`.
    """

    visits: DataFrame
    buyers: DataFrame

    @classmethod
    def of(cls, enriched_visits: DataFrame) -> "Summary":
        """Build a summary from the output of `enrich_visits`."""
        return cls(
            enriched_visits.drop("purchase"),
            buyers.classify_buyers(buyers.get_purchases_with_counts(enriched_visits)),
        )


def summarize_log(
    log: DataFrame,
    window: ExtractWindow,
    scratch: Scratch,
    purchases: DataFrame | None = None,
    started_only: bool = False,
) -> Summary:
    """Summarize a window of the raw log, materializing the result for reuse across measures."""
    visits = build_window_visits(log, window, scratch, purchases, started_only)
    return Summary.of(scratch.keep(visits, "summary"))


def build_window_visits(
    log: DataFrame,
    window: ExtractWindow,
    scratch: Scratch,
    purchases: DataFrame | None = None,
    started_only: bool = False,
) -> DataFrame:
    """Build enriched visits for a window of the raw log without building the full mart.

    Pass stored `select_purchase_history` output as `purchases` to avoid scanning two years of the
    log. With `started_only`, sessions with no logged start event contribute only items, prices and
    purchase history.
    """
    events = window.rows_of(log)
    visits = aggregate_visits(deduplicate_events(events, order_revenue(events)))
    if started_only:
        visits = filter_started_sessions(visits, events)
    visits = scratch.keep(visits.drop("stretch"), "visits")
    history = window.lookback.rows_of(
        select_purchase_history(log) if purchases is None else purchases
    )
    return enrich_visits(visits, session_channels(events), history)


def enrich_visits(
    aggregated_visits: DataFrame,
    channels: DataFrame,
    history: DataFrame,
    logins: DataFrame | None = None,
) -> DataFrame:
    """Enrich aggregated visits with session-level and device-level attributes."""
    sessions = session_days(aggregated_visits, channels, logins)
    joined = lookup(aggregated_visits, sessions, SESSION_DAY_KEY, nulls_match=True)
    joined = with_purchase_days(
        joined.withColumn("biz_type", F.col("session_biz_type")), history
    )
    joined = joined.withColumns(
        {"carts": cart_divisions(), "listed_as": consolidated_biz_types()}
    )

    last_cart_view = F.col("last_cart_view")
    division_masks = {flag: _resolve_divisions(flag) for flag in event_flags()}
    division_masks["cart_page_visit"] = DIVISIONS.where(
        lambda name: last_cart_view >= F.col(f"cart_{name}")
    )
    visits = joined.select(
        *VISIT_KEY,
        *alias_columns(division_masks),
        *(
            _division_row_count(division).alias(f"rows_{division}")
            for division in DIVISIONS
        ),
        "elapsed_micros",
        "session_logged_in",
        "session_started",
        "day_first_opened",
        buyers.purchase_details().alias("purchase"),
    )
    return visits.withColumn("divisions", divisions_with_rows())


@reused
def divisions_with_rows() -> Column:
    return DIVISIONS.where(lambda name: F.col(f"rows_{name}") > 0)


@reused
def _resolve_divisions(places: str) -> Column:
    """Replace the `CART` bit of a `DIVISIONS_WITH_CART` bitmask with the cart's divisions."""
    cart_mask = F.when(DIVISIONS_WITH_CART.has(places, CART), F.col("carts")).otherwise(
        0
    )
    return (
        coalesce_zero(places)
        .bitwiseAND(DIVISIONS.bits(*DIVISIONS))
        .bitwiseOR(cart_mask)
    )


@reused
def _division_row_count(division: str) -> Column:
    """Return the number of mart rows the visit would produce for a division."""
    direct_count = F.col(f"events_{division}") * F.bit_count("carts")
    cart_count = F.when(
        DIVISIONS.has("carts", division), F.col(f"events_{CART}")
    ).otherwise(0)
    return (
        (direct_count + cart_count)
        * F.array_size("listed_as")
        * history_row_multiplier()
    )
