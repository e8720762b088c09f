"""Ingestion and validation jobs that run on a data directory.

Jobs that persist data write to `output`, or to a new path in the shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.events import DEVICE_COL, SESSION_COL, TIME_COL
from footfall.plans.ingest import archive, history, late, repair, validation
from footfall.plans.ingest.landing import LandingZone
from footfall.plans.ingest.log import get_or_create_log_table
from footfall.plans.mart.orders import purchase_history
from footfall.sources.inputs import (
    check_event_files,
    input_path,
    read_events,
    read_input,
)
from footfall.sources.schemas import EVENT_COLUMNS
from footfall.sources.scratch import Scratch, new_scratch_path
from footfall.sources.table import Table, get_incremental_window
from footfall.window import DEFAULT_START, DateLike, as_date


def raw_log_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load `landed_lines` into an event table, quarantine invalid lines and return line statuses."""
    landing = LandingZone(spark, output or new_scratch_path(spark, "landing"))
    landing.load(read_input(spark, data_dir, "landed_lines"))
    return landing.outcomes()


def raw_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log's schema, then count duplicate and invalid rows per day."""
    check_event_files(spark, data_dir)
    return validation.count_daily_defects(read_events(spark, data_dir))


def late_rows_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge `late_app_events` into a stored copy of the log and return that copy."""
    path = output or new_scratch_path(spark, "merged-log")
    table = get_or_create_log_table(spark, path, read_events(spark, data_dir))
    late.merge_deliveries(table, read_input(spark, data_dir, "late_app_events"))
    return table.read().select(*EVENT_COLUMNS, "delivery_id")


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by days of delay, to show how far back reports need restating."""
    deliveries = read_input(spark, data_dir, "late_app_events")
    return late.delivery_delays(read_events(spark, data_dir), deliveries)


def purchase_history_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: DateLike = date.min,
) -> DataFrame:
    """Upsert logged and late-arriving purchases into the history table and return its purchase days.

    Once the table exists, pass `since` to read only the most recent days of the log.
    """
    table = history.get_history_table(
        spark, output or new_scratch_path(spark, "purchase-history")
    )
    events = get_incremental_window(since, table).rows_of(read_events(spark, data_dir))
    history.upsert_purchases(table, events)
    history.upsert_purchases(table, read_input(spark, data_dir, "late_app_events"))
    return purchase_history(table.read())


def session_id_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill in missing session ids, write the log as a data directory and return each row's session."""
    path = input_path(output or new_scratch_path(spark, "repaired-log"), "app_events")
    table = Table(spark, path, "event_date")
    with Scratch(spark) as scratch:
        table.replace(repair.repair_sessions(read_events(spark, data_dir), scratch))
    columns = (
        "event_date",
        TIME_COL,
        DEVICE_COL,
        "event_name",
        SESSION_COL,
        "basis",
        "gap_micros",
    )
    return table.read().select(*columns)


def log_archival(
    spark: SparkSession,
    data_dir: str,
    oldest: DateLike = DEFAULT_START,
    output: str | None = None,
) -> DataFrame:
    """Archive log rows not needed by reports from `oldest` onward and return the size of each tier.

    `output` is a data directory, such as the one used by `nightly_refresh`, and gets an `archive`
    table. Loads and merges do not check that table, so lines and deliveries must not be replayed
    once they are archived.
    """
    output = output or new_scratch_path(spark, "archival")
    live_table = get_or_create_log_table(
        spark, input_path(output, "app_events"), read_events(spark, data_dir)
    )
    archive_table = archive.get_archive_table(live_table, input_path(output, "archive"))
    archive.archive_old_rows(live_table, archive_table, as_date(oldest))
    return archive.compute_tier_sizes(
        live=live_table.read(), archive=archive_table.read()
    )
