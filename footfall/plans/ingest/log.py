"""The event log table that exports are loaded into and deliveries are merged into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import TIME_COL
from footfall.functions.periods import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    time_bucket_start,
)
from footfall.operators.grouping import union_by_name
from footfall.sources.files import HadoopFileSystem
from footfall.sources.schemas import (
    DELIVERY_COLUMNS,
    EVENT_COLUMNS,
    to_ddl,
    empty_dataframe,
)
from footfall.sources.table import Bucket, Table

LINE_COLUMNS = {"file_name": "string", "line_id": "bigint"}

# Lineage columns record the export line or delivery that each row came from, if any.
LOG_SCHEMA = to_ddl(EVENT_COLUMNS | LINE_COLUMNS | DELIVERY_COLUMNS)

# Most corrections fall within this many weeks of the end of the log.
RECENT_WEEKS = 4

_WEEK = 7 * 24 * MICROS_PER_HOUR
_HISTORY_END = "_history_end"


def time_bucket(spark: SparkSession, path: str) -> Bucket:
    """Return the time bucket for each row, identified by its start in epoch seconds.

    Buckets span six hours, so a correction rewrites little data. The history initially loaded at
    `path` uses weekly buckets, so most of its many days need only one directory.
    """
    fs = HadoopFileSystem(spark, path)
    marker_path = f"{path}/{_HISTORY_END}"
    start = time_bucket_start(TIME_COL, 6 * MICROS_PER_HOUR)
    if history_end := fs.exists(marker_path) and fs.read_text(marker_path):
        start = F.when(
            F.col(TIME_COL) < int(history_end), time_bucket_start(TIME_COL, _WEEK)
        ).otherwise(start)
    return Bucket("from_second", F.floor(start / MICROS_PER_SECOND))


def log_table(spark: SparkSession, path: str) -> Table:
    """Return the event table, partitioned by reporting day and time bucket for pruning by timestamp."""
    return Table(spark, path, "event_date", LOG_SCHEMA, time_bucket(spark, str(path)))


def align_to_log_schema(df: DataFrame) -> DataFrame:
    """Add any missing log table columns as nulls."""
    return union_by_name(empty_dataframe(df.sparkSession, LOG_SCHEMA), df)


def get_or_create_log_table(spark: SparkSession, path: str, events: DataFrame) -> Table:
    """Return the log table at `path`, creating it from `events` if it does not exist."""
    if not log_table(spark, path).exists():
        HadoopFileSystem(spark, str(path)).write_text(
            f"{path}/{_HISTORY_END}", _history_end(events)
        )
        log_table(spark, path).replace(align_to_log_schema(events))
    return log_table(spark, path)


def _history_end(events: DataFrame) -> str:
    """Return the start of the log's `RECENT_WEEKS` in epoch microseconds; empty if it has no dates."""
    last_day = events.agg(F.unix_date(F.max("event_date").try_cast("date"))).first()[0]
    return "" if last_day is None else str((last_day // 7 - RECENT_WEEKS) * _WEEK)
