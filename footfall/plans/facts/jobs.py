"""Jobs that build the fact tables from a data directory.

Jobs that persist a table write to `output`, or to a new path in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.events import DEVICE_COL
from footfall.plans.facts import devices, orders, sessions
from footfall.sources.inputs import input_path, read_events
from footfall.sources.scratch import new_scratch_path
from footfall.sources.table import Table


def session_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per session with channel, business type and funnel flags, partitioned by date."""
    table = Table(
        spark, output or new_scratch_path(spark, "session-facts"), "session_date"
    )
    table.replace(sessions.session_facts(read_events(spark, data_dir)))
    return table.read()


def order_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated orders, partitioned by order date."""
    table = Table(spark, output or new_scratch_path(spark, "order-facts"), "order_date")
    table.replace(orders.order_facts(read_events(spark, data_dir)))
    return table.read()


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's lifetime activity, accounts, orders and revenue."""
    return devices.device_profiles(read_events(spark, data_dir))


def device_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write all events for a deterministic sample of devices and return a summary of each device.

    `output` becomes a standalone data directory for testing rule changes cheaply.
    """
    path = input_path(output or new_scratch_path(spark, "device-sample"), "app_events")
    table = Table(spark, path, "event_date")
    table.replace(devices.sample_devices(read_events(spark, data_dir), fraction))
    activity = devices.aggregate_device_activity(table.read())
    return activity.select(
        DEVICE_COL, "event_rows", "sessions", "first_date", "last_date"
    )
