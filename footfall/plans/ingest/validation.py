"""Daily data quality checks for rows that a report run would drop or misinterpret."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.amounts import amount_of
from footfall.functions.events import (
    DEVICE_COL,
    PLATFORMS,
    PURCHASE_EVENTS,
    SESSION_COL,
    TIME_COL,
    named,
)
from footfall.functions.text import is_filled
from footfall.operators.grouping import full_outer_join
from footfall.operators.sieve import repeated_rows
from footfall.sources.schemas import EVENT_COLUMNS


def count_daily_defects(events: DataFrame) -> DataFrame:
    """Count total rows, duplicate rows and failures of each data quality check per day."""
    is_purchase = named(PURCHASE_EVENTS)
    defects = {
        "no_name": ~is_filled("event_name"),
        "no_device": ~is_filled(DEVICE_COL),
        "no_session": ~is_filled(SESSION_COL),
        "odd_platform": F.isnull("platform") | ~F.col("platform").isin(*PLATFORMS),
        "start_after_event": F.col("min_event_timestamp_micros") > F.col(TIME_COL),
        "no_transaction": F.isnull("transaction_id") & is_purchase,
        "bad_amount": F.isnotnull("value") & is_purchase & amount_of("value").isNull(),
    }
    defect_counts = (
        F.count_if(condition).alias(name) for name, condition in defects.items()
    )
    daily_counts = events.groupBy("event_date").agg(
        F.count("*").alias("total_rows"), *defect_counts
    )
    daily_counts = full_outer_join(
        ["event_date"], daily_counts, _count_duplicate_rows(events)
    ).fillna(0)
    return daily_counts.select("event_date", "total_rows", "repeated_rows", *defects)


def _count_duplicate_rows(events: DataFrame) -> DataFrame:
    duplicates = repeated_rows(events.select(*EVENT_COLUMNS), _row_hash())
    return duplicates.groupBy("event_date").agg(F.sum("repeats").alias("repeated_rows"))


def _row_hash() -> Column:
    return F.xxhash64(*EVENT_COLUMNS)
