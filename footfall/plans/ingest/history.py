"""The purchase history table, used for a report run's two-year lookback."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.mart.orders import select_purchase_history
from footfall.sources.schemas import (
    EVENT_COLUMNS,
    to_ddl,
    dataframe_ddl,
    empty_dataframe,
)
from footfall.sources.table import Table


def get_history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of distinct `select_purchase_history` rows, partitioned by day.

    It stores each purchase's timestamp rather than a daily count, because counts cannot
    distinguish a redelivered purchase from a new one.
    """
    schema = dataframe_ddl(
        select_purchase_history(empty_dataframe(spark, to_ddl(EVENT_COLUMNS)))
    )
    return Table(spark, path, "event_date", schema)


def read_purchase_history(spark: SparkSession, path: str) -> DataFrame:
    table = get_history_table(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"no purchase history has been stored at {path}")
    return table.read()


def upsert_purchases(table: Table, events: DataFrame) -> None:
    """Insert the purchases in `events`, skipping any that are already in the table."""
    purchases = select_purchase_history(events).distinct()
    table.insert_missing(purchases, purchases.columns)
