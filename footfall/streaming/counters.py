"""Exact running counts of distinct sessions and devices.

Streaming state tracks the IDs already counted in each group, and a batch adds only new ones. The
cost of a batch therefore scales with its own size rather than the stream's history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.events import (
    ACTIVITY_EVENTS,
    DEVICE_COL,
    SESSION_COL,
    TIME_COL,
    build_funnel_flags,
    is_traffic,
    named,
)
from footfall.functions.periods import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    time_bucket_start,
    utc_day,
)
from footfall.sources.schemas import to_ddl
from footfall.sources.table import Bucket
from footfall.streaming.feed import MicroBatch, EventStream

WINDOW_STEP = 15 * MICROS_PER_MINUTE


def daily_funnel(stream: EventStream) -> DataFrame:
    """Maintain and return session counts for each funnel step, per day and platform."""
    keys = ["event_date", "platform"]
    flags = {
        step: flag & F.isnotnull(SESSION_COL)
        for step, flag in build_funnel_flags().items()
    }
    sessions_df = flag_first_occurrences(
        stream.events.where(is_traffic()), [*keys, SESSION_COL], flags
    )
    return _maintain_counts(stream, sessions_df, keys, list(flags), F.col("event_date"))


def hourly_active_devices(stream: EventStream) -> DataFrame:
    """Maintain and return active device counts per platform and one-hour sliding event-time window.

    Windows that start in the same clock hour share one state row per device.
    """
    time, hour = F.col(TIME_COL), F.col("hour")
    hours = F.array(
        time_bucket_start(time, MICROS_PER_HOUR),
        time_bucket_start(time - MICROS_PER_HOUR + WINDOW_STEP, MICROS_PER_HOUR),
    )
    activity_df = stream.events.where(F.isnotnull(DEVICE_COL) & named(ACTIVITY_EVENTS))
    activity_df = activity_df.withColumn("hour", F.explode(F.array_distinct(hours)))

    window_starts = {
        f"window_{n}": hour + n * WINDOW_STEP
        for n in range(MICROS_PER_HOUR // WINDOW_STEP)
    }
    flags = {
        name: time.between(start, start + MICROS_PER_HOUR - 1)
        for name, start in window_starts.items()
    }
    flags_by_start = F.map_from_arrays(
        F.array(*window_starts.values()), F.array(*flags)
    )
    devices_df = (
        flag_first_occurrences(activity_df, ["hour", "platform", DEVICE_COL], flags)
        .select(
            "platform",
            F.explode(flags_by_start).alias("window_start_micros", "active_devices"),
        )
        .where("active_devices")
    )
    keys = ["window_start_micros", "platform"]
    return _maintain_counts(
        stream, devices_df, keys, ["active_devices"], utc_day("window_start_micros")
    )


def flag_first_occurrences(
    events_df: DataFrame, keys: Sequence[str], flags: Mapping[str, Column]
) -> DataFrame:
    """Return each micro-batch's keys, with each flag true only the first time it is set for a key.

    `dropDuplicates` would shuffle every row of a hot key to one task; partial aggregation combines
    them first. Batches are identified by their timestamp, which Spark preserves on replay.
    """
    batch_ts = F.current_timestamp()
    flag_timestamps = {name: F.when(flag, batch_ts) for name, flag in flags.items()}
    first_seen_flags = {
        name: (F.min(name) == batch_ts) & (F.max(name) == batch_ts) for name in flags
    }
    return (
        events_df.withColumns(flag_timestamps)
        .groupBy(*keys)
        .agg(*alias_columns(first_seen_flags))
    )


def _maintain_counts(
    stream: EventStream,
    flagged_df: DataFrame,
    keys: Sequence[str],
    flags: Sequence[str],
    date_col: Column,
) -> DataFrame:
    """Maintain and return running counts per key and flag from `flag_first_occurrences` output."""
    schema = dict(flagged_df.select(*keys).dtypes) | dict.fromkeys(flags, "bigint")
    table = stream.table("counts", None, to_ddl(schema), Bucket.by_month(date_col))

    def update_counts(batch: MicroBatch) -> None:
        deltas_df = batch.rows.groupBy(*keys).agg(
            *(F.count_if(name).alias(name) for name in flags)
        )
        # State only advances if the batch is consumed, even when the table has already committed it.
        counts_df = batch.scratch.keep(deltas_df, "new")
        if table.exists():
            counts_df = counts_df.unionByName(table.matching(counts_df, keys))
        totals_df = counts_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in flags)
        )
        table.upsert(totals_df, keys, batch.number)

    stream.run(flagged_df, update_counts)
    return table.read()
