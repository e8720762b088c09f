"""Approximate metric jobs that run on the full event log in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.estimates import distributions, reach
from footfall.plans.facts.sessions import session_facts
from footfall.sources.inputs import read_events
from footfall.sources.schemas import dataframe_ddl
from footfall.sources.scratch import new_scratch_path
from footfall.sources.table import Table, get_incremental_window
from footfall.window import DateLike


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: DateLike = date.min,
) -> DataFrame:
    """Write device sketches per day and platform to `output` and estimate active devices from them.

    Days before `since` keep their stored sketches and are not reprocessed.
    """
    events = read_events(spark, data_dir)
    schema = dataframe_ddl(reach.build_daily_device_sketches(events))
    table = Table(
        spark, output or new_scratch_path(spark, "device-sketches"), "day", schema
    )
    date_window = get_incremental_window(since, table)
    stale_partitions = [
        day for (day,) in table.partitions() if day >= str(date_window.start)
    ]
    table.replace(
        reach.build_daily_device_sketches(date_window.rows_of(events)), stale_partitions
    )
    return reach.active_devices(table.read())


def approx_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the funnel's distinct counts by day, by month and overall in a single pass."""
    return reach.funnel_rollup(read_events(spark, data_dir))


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the device overlap between each pair of marketing channels."""
    return reach.estimate_channel_overlap(read_events(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail session lengths per month and platform."""
    return distributions.estimate_session_length_quantiles(
        session_facts(read_events(spark, data_dir))
    )


def approx_frequent_items(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent items in product views and carousel impressions."""
    return distributions.estimate_frequent_items(
        read_events(spark, data_dir), min_share
    )
