"""Archive event log rows that are no longer needed for reporting."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, SESSION_COL
from footfall.operators.grouping import union_by_name
from footfall.plans.ingest.log import LOG_SCHEMA, time_bucket
from footfall.plans.mart.orders import is_purchase_history
from footfall.sources.table import Table
from footfall.window import ExtractWindow


def get_archive_table(live: Table, path: str) -> Table:
    """Return the archive table, which has the log table's layout plus a `move` batch id."""
    bucket = time_bucket(live.spark, live.path)
    return Table(live.spark, path, "event_date", f"{LOG_SCHEMA}, move bigint", bucket)


def archive_old_rows(live: Table, archive: Table, oldest_day: date) -> None:
    """Archive rows dated before `oldest_day`, except purchases in its two-year lookback.

    Batches are numbered, and each table records the last one it committed. The archive is written
    first. A batch interrupted between the two writes is recomputed and overwrites its own archived
    rows, since the log or `oldest_day` may have changed in the meantime.
    """
    is_retained = _is_within_retention(oldest_day)
    old_rows = live.read().where(F.col("event_date") < str(oldest_day))
    source_partitions = live.partitions_of(old_rows.where(~is_retained))
    batch_id = (live.progress() or 0) + 1
    is_retry = archive.has_reached(batch_id)
    in_batch = F.col("move").eqNullSafe(batch_id)
    retry_partitions = (
        archive.partitions_of(archive.read().where(in_batch)) if is_retry else set()
    )
    if affected_partitions := source_partitions | retry_partitions:
        live_rows = live.read_partitions(source_partitions)
        expired_rows = live_rows.where(~is_retained).withColumn(
            "move", F.lit(batch_id).cast("bigint")
        )
        archived_rows = archive.read_partitions(affected_partitions).where(~in_batch)
        archive.rewrite(
            union_by_name(expired_rows, archived_rows),
            affected_partitions,
            None if is_retry else batch_id,
        )
        live.rewrite(live_rows.where(is_retained), source_partitions, batch_id)


def compute_tier_sizes(**tiers: DataFrame) -> DataFrame:
    """Count rows, devices and sessions per `tier` and day."""
    all_events = union_by_name(
        *(events.withColumn("tier", F.lit(tier)) for tier, events in tiers.items())
    )
    return all_events.groupBy("tier", "event_date").agg(
        F.count("*").alias("event_rows"),
        F.count_distinct(DEVICE_COL).alias("devices"),
        F.count_distinct(SESSION_COL).alias("sessions"),
    )


def _is_within_retention(oldest_day: date) -> Column:
    report_window = ExtractWindow(oldest_day, date.max)
    is_lookback_purchase = report_window.lookback.holds_event() & is_purchase_history()
    return report_window.holds_event() | is_lookback_purchase.eqNullSafe(True)
