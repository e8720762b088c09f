"""The event-level mart.

Each event fans out to one row per item division, per division in its session's cart that day and
per purchase date of its device. The report's revenue and time spent are defined at this grain.
Rows are exploded only here, after the last shuffle; the report itself uses row multipliers
instead (see `footfall.plans.report.summary`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns, first_match
from footfall.functions.divisions import DIVISIONS
from footfall.functions.events import (
    DEVICE_COL,
    PURCHASE_EVENTS,
    SESSION_COL,
    TIME_COL,
    named,
    named_exactly,
)
from footfall.functions.periods import MICROS_PER_SECOND, month_key, week_key
from footfall.functions.shoppers import B2C, EPP, SMB, login_status
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.operators.sieve import sparse_lookup
from footfall.plans.mart.campaigns import session_channels
from footfall.plans.mart.events import (
    INSTANT_KEY,
    deduplicate_events,
    filter_started_sessions,
)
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
    with_device_login,
)
from footfall.plans.mart.visits import (
    CART_SCREENS,
    aggregate_visits,
    elapsed_micros,
    is_first_open,
)
from footfall.sources.scratch import Scratch
from footfall.sources.table import repartition_by_day
from footfall.window import ExtractWindow

COUNTRY = "COUNTRY_A"
MART_SESSION = "unique_session_id"

# Published time spent is in units of ten seconds.
TIME_SPENT_UNIT = 10 * MICROS_PER_SECOND

ROW_COLUMNS = (
    "event_date",
    "event_date_form",
    TIME_COL,
    "country_cd",
    "biz_type",
    "platform",
    "channel_group3",
    "product_division",
    "event_name",
    "webview_event_name",
    DEVICE_COL,
    MART_SESSION,
    "app_open_user_engagement",
    "transaction_id",
    "login_status",
    "revenue",
    "purchase_count",
    "event_date_t3",
    "atc_time_t2",
    "timespenttotal",
)
DAILY_COLUMNS = (*ROW_COLUMNS, "event_date_mau", "event_date_wau", "first_open_visit")


def select_published_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` using the names in the mart's published schema."""
    df = df.withColumnRenamed(SESSION_COL, MART_SESSION).withColumn(
        "country_cd", F.lit(COUNTRY)
    )
    return df.select(*columns)


def consolidate(events: DataFrame) -> DataFrame:
    """Explode deduplicated events by business type and division. Requires `session_biz_type`."""
    per_biz_type = events.withColumn("biz_type", F.explode(consolidated_biz_types()))
    return per_biz_type.withColumn(
        "product_division", F.explode(DIVISIONS.members("divisions"))
    )


class Mart:
    """Builds a window's mart from `deduplicate_events`, `session_channels` and lookback purchases.

    The report runs the same steps up to `sessions`. Stages with multiple consumers are
    materialized in `scratch`.
    """

    def __init__(
        self,
        events: DataFrame,
        channels: DataFrame,
        purchases: DataFrame,
        scratch: Scratch,
    ):
        self.events = scratch.keep(events, "events")
        self.sessions = scratch.keep(
            session_days(aggregate_visits(self.events), channels), "sessions"
        )
        self._purchases = purchases

    @classmethod
    def of(
        cls,
        event_log: DataFrame,
        window: ExtractWindow,
        scratch: Scratch,
        started_only: bool = False,
    ) -> "Mart":
        """Build the mart for a window of the raw log, optionally only for sessions with a start event."""
        raw_events = window.rows_of(event_log)
        events = deduplicate_events(raw_events, order_revenue(raw_events))
        if started_only:
            events = filter_started_sessions(events, raw_events)
        purchases = window.lookback.rows_of(select_purchase_history(event_log))
        return cls(events, session_channels(raw_events), purchases, scratch)

    def consolidated(self) -> DataFrame:
        """Return deduplicated events per division, with device login and session business type."""
        # Only events that inherit a login from another event on their device need a shuffle.
        has_login = (F.col("logged_in") & F.isnotnull(DEVICE_COL)).eqNullSafe(True)
        logged_in_events = self.events.where(has_login).withColumn(
            "device_logged_in", F.lit(True)
        )
        other_events = with_device_login(
            self.events.where(~has_login), self.events, sparse_lookup
        )
        df = _consolidate_with_sessions(
            union_by_name(logged_in_events, other_events), self.sessions
        )
        return df.withColumn("login_status", login_status("device_logged_in"))

    def rows(self) -> DataFrame:
        """Return the fully exploded mart."""
        return select_published_columns(
            _expand_rows(self._folded(self.sessions)), ROW_COLUMNS
        )

    def daily(self) -> DataFrame:
        """Return `rows` with month and week keys and the first-open row count per session-day.

        The result is balanced by day, so it can be written without shuffling the exploded rows.
        """
        first_opens = _with_cart_divisions(
            _consolidate_with_sessions(
                self.events.where(is_first_open()), self.sessions
            )
        )
        first_open_counts = (
            with_purchase_days(first_opens, self._purchases)
            .groupBy(*SESSION_DAY_KEY)
            .agg(F.sum(history_row_multiplier()).cast("int").alias("first_open_visit"))
        )
        df = self._folded(
            lookup(self.sessions, first_open_counts, SESSION_DAY_KEY, nulls_match=True)
        )
        df = _with_period_keys(repartition_by_day(df, "event_date"))
        return select_published_columns(_expand_rows(df), DAILY_COLUMNS)

    def _folded(self, sessions: DataFrame) -> DataFrame:
        """Return the mart rows before the `purchase_days` array is exploded."""
        df = _with_cart_divisions(
            _with_purchase_count(_consolidate_with_sessions(self.events, sessions))
        )
        return with_purchase_days(df, self._purchases)


def build_rows_from_stages(
    consolidated: DataFrame, carts: DataFrame, history: DataFrame
) -> DataFrame:
    """Build `Mart.rows` from stored `consolidated_events`, `cart_add_index` and `purchase_history`."""
    events = consolidated.withColumnRenamed(MART_SESSION, SESSION_COL)
    logins = (
        events.where(F.col("login_status") == "LOGIN").select(SESSION_COL).distinct()
    )
    logins = logins.withColumn("session_logged_in", F.lit(True))
    has_override = F.isnotnull(SESSION_COL) & F.col("biz_type").isin(SMB, EPP)
    df = lookup(_with_purchase_count(events), logins, [SESSION_COL])
    df = df.withColumn(
        "session_biz_type", F.when(has_override, F.col("biz_type")).otherwise(B2C)
    )

    division = F.col("product_division")
    cart_add_time = F.col("atc_time")
    first_add_times = {
        f"cart_{name}": F.min(F.when(division == name, cart_add_time))
        for name in DIVISIONS
    }
    join_keys = [*SESSION_DAY_KEY, "session_biz_type"]
    carts = carts.withColumnsRenamed(
        {MART_SESSION: SESSION_COL, "biz_type": "session_biz_type"}
    )
    df = _with_cart_divisions(
        lookup(
            df,
            carts.groupBy(*join_keys).agg(*alias_columns(first_add_times)),
            join_keys,
        )
    )
    return select_published_columns(
        _expand_rows(with_purchase_days(df, history)), ROW_COLUMNS
    )


def build_daily_from_rows(mart_rows: DataFrame) -> DataFrame:
    """Build `Mart.daily` from stored `Mart.rows`."""
    df = mart_rows.withColumnRenamed(MART_SESSION, SESSION_COL)
    first_opens = df.where(is_first_open()).groupBy(*SESSION_DAY_KEY)
    first_opens = first_opens.agg(F.count("*").cast("int").alias("first_open_visit"))
    df = sparse_lookup(df, first_opens, SESSION_DAY_KEY, nulls_match=True)
    return select_published_columns(_with_period_keys(df), DAILY_COLUMNS)


def _with_period_keys(df: DataFrame) -> DataFrame:
    period_keys = {
        "event_date_mau": month_key("event_date"),
        "event_date_wau": week_key("event_date"),
    }
    return df.withColumns(period_keys)


def _expand_rows(df: DataFrame) -> DataFrame:
    derived_cols = {
        "event_date_form": F.to_date("event_date").cast("timestamp_ntz"),
        "login_status": login_status("session_logged_in"),
        "timespenttotal": elapsed_micros() / TIME_SPENT_UNIT,
    }
    exploded = df.withColumns(derived_cols).withColumn(
        "purchase_day", F.explode_outer("purchase_days")
    )
    return exploded.withColumn("event_date_t3", F.col("purchase_day").cast("string"))


def _consolidate_with_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    return consolidate(lookup(events, sessions, SESSION_DAY_KEY, nulls_match=True))


def _with_purchase_count(df: DataFrame) -> DataFrame:
    """Add the purchase count per device and timestamp to purchase rows; others skip the shuffle."""
    window_spec = Window.partitionBy(
        *INSTANT_KEY, "event_date", "biz_type", "platform", "product_division"
    )
    is_purchase = named_exactly(PURCHASE_EVENTS)
    purchases = df.where(is_purchase).withColumn(
        "purchase_count", F.count("*").over(window_spec)
    )
    return union_by_name(purchases, df.where(~is_purchase))


def _with_cart_divisions(df: DataFrame) -> DataFrame:
    """Explode consolidated rows by cart division and apply the session's business type."""
    cart_division = F.col("cart")
    derived_cols = {
        "biz_type": F.col("session_biz_type"),
        "product_division": F.when(named(CART_SCREENS), cart_division).otherwise(
            F.col("product_division")
        ),
        "atc_time_t2": first_match(
            (cart_division == name, F.col(f"cart_{name}")) for name in DIVISIONS
        ),
    }
    exploded = df.withColumn("cart", F.explode(DIVISIONS.members(cart_divisions())))
    return exploded.withColumns(derived_cols)
