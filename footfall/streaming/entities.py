"""The current state of each session, order and buyer, updated as events arrive.

A streaming aggregation holds the state and emits the entities updated in each batch. These are
upserted into a table partitioned by date and bucket, rewriting only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.amounts import amount_of
from footfall.functions.channels import channel_of
from footfall.functions.columns import coalesce_zero
from footfall.functions.events import (
    DEVICE_COL,
    SESSION_COL,
    TIME_COL,
    first_by_event_time,
)
from footfall.functions.periods import lookback_start
from footfall.functions.shoppers import (
    BIZ_TYPES,
    event_biz_type,
    leading_biz_type,
    login_status,
    shows_login,
)
from footfall.operators.grouping import union_by_name
from footfall.plans.audience.buyers import select_purchase_dates
from footfall.plans.mart.orders import has_order_amount
from footfall.sources.schemas import dataframe_ddl
from footfall.sources.table import Bucket, Table
from footfall.streaming.feed import MicroBatch, EventStream

_ORDER_TOTALS = ("orders", "unpriced_orders", "revenue")


def session_state(stream: EventStream) -> DataFrame:
    """Maintain and return each session's first campaign, business type, login and last event time."""
    sessions_df = (
        stream.events.where(F.isnotnull(SESSION_COL))
        .withColumns(
            {"biz_types": BIZ_TYPES.only(event_biz_type()), "logged_in": shows_login()}
        )
        .groupBy(SESSION_COL)
        .agg(
            first_by_event_time("cid").alias("cid"),
            channel_of(first_by_event_time("cid")).alias("channel_group3"),
            leading_biz_type(F.bit_or("biz_types")).alias("biz_type"),
            login_status(F.bool_or("logged_in")).alias("login_status"),
            F.max(TIME_COL).alias("last_micros"),
            F.min("event_date").alias("first_date"),
            F.collect_set("event_date").alias("dates"),
        )
    )
    table = stream.table(
        "sessions", "first_date", dataframe_ddl(sessions_df), SESSION_COL
    )

    def upsert_sessions(batch: MicroBatch) -> None:
        updates_df = batch.kept()
        table.upsert(
            updates_df,
            [SESSION_COL],
            batch.number,
            _read_stored_versions(table, updates_df, SESSION_COL),
        )

    stream.run(sessions_df, upsert_sessions)
    return table.read().drop("first_date", "dates")


def daily_revenue(stream: EventStream) -> DataFrame:
    """Maintain and return daily orders and revenue, using each order's first date and max amount.

    When an order changes, its stored version is subtracted from the totals and the new one is added.
    """
    orders_df = (
        stream.events.where(F.isnotnull("transaction_id") & has_order_amount())
        .groupBy("transaction_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.collect_set("event_date").alias("dates"),
            F.max(amount_of("value")).alias("amount"),
        )
    )
    order_table = stream.table(
        "orders", "first_date", dataframe_ddl(orders_df), "transaction_id"
    )
    daily_schema = dataframe_ddl(_order_deltas(orders_df, 1))
    daily_table = stream.table(
        "days", None, daily_schema, Bucket.by_month("order_date")
    )

    def upsert_totals_and_orders(batch: MicroBatch) -> None:
        updates_df = batch.kept()
        previous_df = _read_stored_versions(order_table, updates_df, "transaction_id")
        combined_df = deltas_df = union_by_name(
            _order_deltas(updates_df, 1), _order_deltas(previous_df, -1)
        )
        if daily_table.exists():
            combined_df = union_by_name(
                deltas_df, daily_table.matching(deltas_df, ["order_date"])
            )
        totals_df = combined_df.groupBy("order_date").agg(
            *(F.sum(name).alias(name) for name in _ORDER_TOTALS)
        )
        # Commit the totals first, so a retry after a failure in between no longer needs the old orders.
        daily_table.upsert(
            totals_df.where(F.col("orders") > 0),
            ["order_date"],
            batch.number,
            deltas_df,
        )
        order_table.upsert(updates_df, ["transaction_id"], batch.number, previous_df)

    stream.run(orders_df, upsert_totals_and_orders)
    return daily_table.read()


def buyer_status(stream: EventStream) -> DataFrame:
    """Maintain and return the buyer status, new or existing, per device and purchase date.

    An existing buyer has a prior purchase within two years. A device's state is its set of purchase
    dates, so it is bounded by the number of calendar days. A purchase can only change labels on or
    after its own date, so earlier labels are not emitted again.
    """
    batch_ts = F.current_timestamp()
    event_date = F.to_date("event_date")
    # The max of this struct gives the earliest purchase date in the latest batch.
    arrival = F.struct(batch_ts.alias("batch"), -F.unix_date(event_date), "event_date")
    devices_df = (
        select_purchase_dates(stream.events)
        .withColumn("arrival", arrival)
        .groupBy(DEVICE_COL)
        .agg(
            F.sort_array(F.collect_set("event_date")).alias("days"),
            F.max("arrival").alias("arrival"),
        )
    )
    latest_arrival = F.col("arrival")
    is_unchanged = (latest_arrival["batch"] == batch_ts) & (
        F.col("event_date") < latest_arrival["event_date"]
    )
    previous_date = F.get("days", F.col("position") - 1)
    status = F.when(
        F.to_date(previous_date) >= lookback_start(event_date), "existing"
    ).otherwise("new")
    labels_df = (
        devices_df.select("*", F.posexplode("days").alias("position", "event_date"))
        .where(~is_unchanged)
        .select(
            DEVICE_COL,
            "event_date",
            previous_date.alias("previous_date"),
            status.alias("buyer_status"),
        )
    )
    table = stream.table("labels", "event_date", dataframe_ddl(labels_df), DEVICE_COL)
    stream.run(
        labels_df,
        lambda batch: table.upsert(
            batch.kept(), [DEVICE_COL, "event_date"], batch.number
        ),
    )
    return table.read()


def _read_stored_versions(table: Table, updates_df: DataFrame, key: str) -> DataFrame:
    """Read the existing rows for the keys in `updates_df`.

    A late event can move a key's `first_date` earlier, so its row may be in the partition for any
    of its `dates`.
    """
    if not table.exists():
        return table.read([])
    return table.matching(
        updates_df.select(key, F.explode("dates").alias("first_date")), [key]
    )


def _order_deltas(orders_df: DataFrame, sign: int) -> DataFrame:
    """Return each order's contribution to its daily totals. A negative `sign` retracts it."""
    metrics = (F.lit(1), F.isnull("amount").cast("int"), coalesce_zero("amount"))
    return orders_df.select(
        F.col("first_date").alias("order_date"),
        *(
            (metric.cast("bigint") * sign).alias(name)
            for name, metric in zip(_ORDER_TOTALS, metrics)
        ),
    )
