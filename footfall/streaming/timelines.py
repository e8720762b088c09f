"""Streaming jobs that correlate events by proximity in event time.

Spark's stream-stream joins and session windows require a watermark and drop late data. These jobs
instead store each event's key and time, partitioned by day and bucket, and recompute the time
ranges affected by each micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, SESSION_COL, TIME_COL
from footfall.functions.periods import utc_day
from footfall.operators.lookup import lookup
from footfall.plans.journeys import carts, inactivity
from footfall.sources.schemas import dataframe_ddl
from footfall.sources.table import Table
from footfall.streaming.feed import MicroBatch, EventStream


def cart_to_purchase(stream: EventStream) -> DataFrame:
    """Store and return each cart addition with its session's next purchase in the checkout window."""
    cart_events = carts.select_cart_events(stream.events).withColumn(
        "day", utc_day(TIME_COL)
    )
    event_table = stream.table(
        "moments", "day", dataframe_ddl(cart_events), SESSION_COL
    )
    schema = (
        f"{SESSION_COL} string, added_micros bigint, purchase_micros bigint, day date"
    )
    match_table = stream.table("matches", "day", schema, SESSION_COL)

    def process_batch(batch: MicroBatch) -> None:
        events = batch.scratch.keep(batch.rows.distinct(), "moments")
        event_table.append(events, batch.number)
        if match_table.exists():
            # Read purchases further ahead than additions to cover each addition's checkout window.
            ranges = _get_time_ranges(events, SESSION_COL, carts.CHECKOUT_WINDOW)
            has_full_window = F.col(TIME_COL) <= F.col("until") - carts.CHECKOUT_WINDOW
            overlapping = _read_overlapping_rows(
                event_table, ranges, SESSION_COL, TIME_COL, TIME_COL
            )
            events = overlapping.where(F.col("is_purchase") | has_full_window).select(
                *events.columns
            )
        matches = carts.cart_outcomes(events).withColumn("day", utc_day("added_micros"))
        matches = batch.scratch.keep(matches, "matches")
        match_table.upsert(matches, [SESSION_COL, "added_micros"], batch.number)

    stream.run(cart_events, process_batch)
    return match_table.read().drop("day")


def inactivity_visits(stream: EventStream) -> DataFrame:
    """Store and return each device's visits. A late event can extend a visit or merge two.

    A visit is stored in every day partition it spans, so it can be looked up by an event's day.
    """
    activity = inactivity.select_device_activity(stream.events).withColumn(
        "day", utc_day(TIME_COL)
    )
    bounds = ("start_micros", "end_micros")

    def sessionize(events: DataFrame) -> DataFrame:
        return inactivity.inactivity_visits(events).withColumn(
            "day", _explode_days(*bounds)
        )

    event_table = stream.table("moments", "day", dataframe_ddl(activity), DEVICE_COL)
    visit_table = stream.table(
        "visit_days", "day", dataframe_ddl(sessionize(activity)), DEVICE_COL
    )

    def process_batch(batch: MicroBatch) -> None:
        events, stale_visits = batch.kept(), None
        event_table.append(events, batch.number)
        if visit_table.exists():
            ranges = _get_time_ranges(events, DEVICE_COL, inactivity.INACTIVITY_TIMEOUT)
            affected = _read_overlapping_rows(
                visit_table, ranges, DEVICE_COL, *bounds
            ).select(DEVICE_COL, *bounds)
            affected = batch.scratch.keep(affected.distinct(), "reopened")
            events = _read_overlapping_rows(
                event_table, ranges.union(affected), DEVICE_COL, TIME_COL, TIME_COL
            )
            stale_visits = affected.withColumn("day", _explode_days(*bounds))
        visits = batch.scratch.keep(sessionize(events), "visits")
        visit_table.upsert(
            visits, [DEVICE_COL, "start_micros"], batch.number, stale_visits
        )

    stream.run(activity, process_batch)
    return visit_table.read().where(F.col("day") == utc_day("start_micros")).drop("day")


def _get_time_ranges(events: DataFrame, key: str, margin: int) -> DataFrame:
    """Return the event time range (`since`, `until`) per key and day, padded by `margin`."""
    since = F.min(TIME_COL) - margin
    until = F.max(TIME_COL) + margin
    return (
        events.groupBy(key, "day")
        .agg(since.alias("since"), until.alias("until"))
        .drop("day")
    )


def _read_overlapping_rows(
    table: Table, ranges: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Join stored rows to overlapping time ranges on `key`, reading only the relevant partitions."""
    ranges = ranges.withColumn("day", _explode_days("since", "until"))
    joined = lookup(
        table.read_partitions(table.partitions_of(ranges)),
        ranges,
        [key, "day"],
        "inner",
    )
    return joined.where(
        (F.col(end) >= F.col("since")) & (F.col(start) <= F.col("until"))
    )


def _explode_days(start: str, end: str) -> Column:
    return F.explode(F.sequence(utc_day(start), utc_day(end)))
