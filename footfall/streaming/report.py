"""Incrementally maintain the full traffic report.

Each stage of the batch report is materialized as a table, and a micro-batch recomputes only the
affected keys in each:

    events -> visits (device and time bucket) -> enriched visits (session) -> report (day)

Four narrow, append-only tables identify the affected keys: events that reference an order,
sessions per device, days and campaigns per session, and the purchase history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import (
    DEVICE_COL,
    PURCHASE_EVENTS,
    SESSION_COL,
    TIME_COL,
    named_exactly,
)
from footfall.functions.periods import time_bucket_start, utc_day
from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.operators.timeline import TIME_BUCKET_MICROS
from footfall.plans.mart.campaigns import session_channels
from footfall.plans.mart.events import deduplicate_events
from footfall.plans.mart.orders import (
    order_revenue,
    has_order_amount,
    select_purchase_history,
)
from footfall.plans.mart.visits import aggregate_visits
from footfall.plans.report import actives, layout
from footfall.plans.report.cells import SEGMENT_KEY
from footfall.plans.report.summary import Summary, enrich_visits
from footfall.session import COMPACT_FILES, configured
from footfall.sources.schemas import (
    EVENT_COLUMNS,
    to_ddl,
    dataframe_ddl,
    empty_dataframe,
)
from footfall.streaming.feed import MicroBatch, EventStream
from footfall.window import ExtractWindow

_DEVICE_BUCKET_KEY = (DEVICE_COL, "stretch")
_VISIT_KEY = (*_DEVICE_BUCKET_KEY, SESSION_COL)
_ORDER_EVENT_COLUMNS = (
    "transaction_id",
    "event_name",
    "user_id",
    "value",
    *_DEVICE_BUCKET_KEY,
)


class LiveReport:
    """Maintains the `report` table and its intermediate tables for an extract window."""

    def __init__(self, stream: EventStream, window: ExtractWindow):
        self._feed, self._window = stream, window
        # Build each stage on an empty DataFrame to derive its table schema.
        events = _with_time_partition(
            empty_dataframe(stream.events.sparkSession, to_ddl(EVENT_COLUMNS))
        )
        visits = _build_visits(events, events)
        history = select_purchase_history(events)
        enriched = enrich_visits(visits, session_channels(events), history)
        active = _active(enriched)

        self._events = stream.table("events", "day", dataframe_ddl(events), DEVICE_COL)
        self._mentions = stream.table(
            "mentions",
            None,
            dataframe_ddl(events[_ORDER_EVENT_COLUMNS]),
            "transaction_id",
        )
        self._devices = stream.table(
            "devices",
            None,
            dataframe_ddl(_extract_batch_sessions(visits, 0)),
            DEVICE_COL,
        )
        self._touches = stream.table(
            "touches", None, dataframe_ddl(_touches(events)), SESSION_COL
        )
        self._history = stream.table(
            "history", None, dataframe_ddl(history), DEVICE_COL
        )
        self._visits = stream.table(
            "visits", "event_date", dataframe_ddl(visits), SESSION_COL
        )
        self._settled = stream.table(
            "settled", "event_date", dataframe_ddl(enriched), SESSION_COL
        )
        self._active = stream.table(
            "active", "event_date", dataframe_ddl(active), DEVICE_COL
        )
        self._periods = stream.table(
            "periods", None, dataframe_ddl(self._period_shares(active)), DEVICE_COL
        )
        self.report = stream.table(
            "report", layout.REPORT_DAY, to_ddl(layout.REPORT_COLUMNS)
        )

    def run(self) -> None:
        is_lookback_purchase = self._window.lookback.holds_event() & named_exactly(
            PURCHASE_EVENTS
        )
        events = self._feed.events.where(
            self._window.holds_event() | is_lookback_purchase
        )
        with configured(events.sparkSession, COMPACT_FILES):
            self._feed.run(events, self._revise)

    def _revise(self, batch: MicroBatch) -> None:
        """Apply a micro-batch. A replay affects the same keys, even after a partial write."""
        incoming = _with_time_partition(batch.kept())
        events = self._window.rows_of(incoming)
        purchases = self._window.lookback.rows_of(select_purchase_history(incoming))
        order_events = events.where(F.isnotnull("transaction_id")).select(
            *_ORDER_EVENT_COLUMNS
        )
        self._mentions.append(order_events.distinct(), batch.number)
        self._touches.append(_touches(events), batch.number)
        self._history.append(purchases.distinct(), batch.number)

        visits = self._redone_visits(events, batch)
        # The window spans few partition directories, so each task writes its own subset of them.
        self._events.append(events, batch.number, balanced=True)
        self._devices.append(
            _extract_batch_sessions(visits, batch.number), batch.number
        )

        related_sessions = self._other_sessions(purchases, visits, batch)
        sessions = union_by_name(
            events.select(SESSION_COL), visits.select(SESSION_COL), related_sessions
        )
        touchpoints = batch.scratch.keep(
            self._touches.matching(sessions, [SESSION_COL]), "touches"
        )
        enriched = self._resettled(visits, touchpoints, batch)
        self._visits.upsert(visits, _VISIT_KEY, batch.number)
        self._settled.upsert(enriched, [SESSION_COL], batch.number)
        self._revise_periods(_active(enriched), batch)
        self._revise_report(self._settled.days_of(enriched), batch)

    def _redone_visits(self, events: DataFrame, batch: MicroBatch) -> DataFrame:
        """Recompute visits for each device and time bucket with a new event or a repriced order.

        Only stored events are looked up. A replayed batch reads back its own events, which are
        then deduplicated.
        """
        repriced = self._mentions.matching(
            events.where(has_order_amount()), ["transaction_id"]
        )
        buckets = (
            events[_DEVICE_BUCKET_KEY]
            .union(repriced[_DEVICE_BUCKET_KEY])
            .withColumn("day", utc_day("stretch"))
        )
        stored = batch.scratch.keep(
            self._events.matching(buckets, _DEVICE_BUCKET_KEY), "stretches"
        )
        bucket_events = events.unionByName(stored)
        order_events = bucket_events.where(F.isnotnull("transaction_id"))
        visits = _build_visits(
            bucket_events, self._mentions.matching(order_events, ["transaction_id"])
        )
        return batch.scratch.keep(visits, "visits")

    def _other_sessions(
        self, purchases: DataFrame, visits: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        """Return all sessions of devices with a purchase or a first login in this batch."""
        logins = self._devices.matching(visits.where("logged_in"), [DEVICE_COL]).where(
            "logged_in"
        )
        first_logins = logins.groupBy(DEVICE_COL).agg(F.min("batch").alias("batch"))
        devices = purchases[[DEVICE_COL]].union(
            first_logins.where(F.col("batch") == batch.number)[[DEVICE_COL]]
        )
        return self._devices.matching(devices.dropna(), [DEVICE_COL]).select(
            SESSION_COL
        )

    def _resettled(
        self, updated_visits: DataFrame, touchpoints: DataFrame, batch: MicroBatch
    ) -> DataFrame:
        stored = self._visits.matching(touchpoints, [SESSION_COL])
        updated_keys = updated_visits[_VISIT_KEY].distinct()
        stored = lookup(stored, updated_keys, _VISIT_KEY, "left_anti", nulls_match=True)
        visits = updated_visits.unionByName(batch.scratch.keep(stored, "sessions"))
        history = self._history.matching(visits, [DEVICE_COL])
        logins = self._devices.matching(visits, [DEVICE_COL])
        enriched = enrich_visits(visits, session_channels(touchpoints), history, logins)
        return batch.scratch.keep(enriched, "settled")

    def _revise_periods(self, active: DataFrame, batch: MicroBatch) -> None:
        self._active.upsert(active, [DEVICE_COL, SESSION_COL], batch.number)
        buckets = self._periods.partitions_of(active)
        partitions = {
            partition
            for partition in self._active.partitions()
            if partition[1:] in buckets
        }
        partial_counts = self._period_shares(self._active.read_partitions(partitions))
        self._periods.rewrite(partial_counts, buckets, batch.number)

    def _period_shares(self, active: DataFrame) -> DataFrame:
        """Count weekly and monthly active devices per bucket.

        Each row carries one of its devices as the bucketing key. Counts are additive across buckets.
        """
        rows = active.withColumn(
            "period", F.explode(F.array(*actives.period_keys().values()))
        )
        groups = rows.groupBy(
            self._feed.bucket(DEVICE_COL).number.alias("bucket"), *actives.PERIOD_KEY
        )
        counts = groups.agg(
            F.count_distinct(DEVICE_COL).alias("devices"),
            F.min(DEVICE_COL).alias(DEVICE_COL),
        )
        return counts.drop("bucket")

    def _revise_report(self, days: list[str], batch: MicroBatch) -> None:
        """Recompute the given days, and rewrite others only if a weekly or monthly count changed."""
        totals = (
            self._periods.read()
            .groupBy(*actives.PERIOD_KEY)
            .agg(F.sum("devices").alias("devices"))
        )
        stored = self.report.read().where(layout.is_grand_total())
        changed_days = self.report.days_of(
            layout.with_period_counts(stored, totals).subtract(stored)
        )
        recomputed = layout.build_full_report(Summary.of(self._settled.read(days)))
        rows = layout.with_period_counts(
            recomputed.union(self.report.read({*changed_days} - {*days})), totals
        )
        self.report.rewrite(
            rows, {(day,) for day in [*days, *changed_days]}, batch.number
        )


def _with_time_partition(events: DataFrame) -> DataFrame:
    """Add time bucket and day columns derived from the event time.

    Duplicates and rows that share items have the same event time, so they stay colocated.
    """
    return events.withColumns(
        {
            "stretch": time_bucket_start(TIME_COL, TIME_BUCKET_MICROS),
            "day": utc_day(TIME_COL),
        }
    )


def _build_visits(events: DataFrame, order_events: DataFrame) -> DataFrame:
    return aggregate_visits(deduplicate_events(events, order_revenue(order_events)))


def _touches(events: DataFrame) -> DataFrame:
    touch_time = F.when(F.isnotnull("cid"), F.col("max_event_time_est")).alias(
        "max_event_time_est"
    )
    return events.select(SESSION_COL, "event_date", "cid", touch_time).distinct()


def _extract_batch_sessions(visits: DataFrame, batch_id: int) -> DataFrame:
    sessions = visits.groupBy(DEVICE_COL, SESSION_COL).agg(
        F.bool_or("logged_in").alias("logged_in")
    )
    return sessions.withColumn("batch", F.lit(batch_id).cast("bigint"))


def _active(enriched: DataFrame) -> DataFrame:
    active = enriched.where((F.col("active") != 0) & F.isnotnull(DEVICE_COL))
    return active.select(*SEGMENT_KEY, DEVICE_COL, SESSION_COL).distinct()
