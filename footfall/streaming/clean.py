"""A deduplicated event table with notifications removed and event names lowercased."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, SESSION_COL, TIME_COL, is_traffic
from footfall.sources.schemas import EVENT_COLUMNS, to_ddl
from footfall.streaming.feed import MicroBatch, EventStream

CLEAN_COLUMNS = (
    "event_date",
    TIME_COL,
    DEVICE_COL,
    SESSION_COL,
    "platform",
    "event_name",
    "transaction_id",
)


def clean_events(stream: EventStream) -> DataFrame:
    """Append the events that are not yet stored, and return the table.

    Duplicates share a date and timestamp, so each event only needs to be deduplicated against one
    existing partition. Using streaming state instead would store a second copy of the whole log.
    """
    schema = to_ddl({name: EVENT_COLUMNS[name] for name in CLEAN_COLUMNS})
    table = stream.table("events", "event_date", schema, TIME_COL)

    def append_new_events(batch: MicroBatch) -> None:
        table.insert_missing(batch.rows.distinct(), CLEAN_COLUMNS, batch.number)

    events_df = stream.events.where(is_traffic()).withColumn(
        "event_name", F.lower("event_name")
    )
    stream.run(events_df.select(*CLEAN_COLUMNS), append_new_events)
    return table.read()
