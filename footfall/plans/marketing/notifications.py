"""Push notification response metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import (
    DEVICE_COL,
    PUSH_RECEIPT_EVENTS,
    SESSION_START_EVENTS,
    TIME_COL,
    named,
)
from footfall.functions.periods import MICROS_PER_HOUR, MICROS_PER_SECOND
from footfall.operators.timeline import as_of_join


def notification_response(
    events: DataFrame, max_delay_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Compute daily notification receipts, responses, response rate and mean delay.

    A response is an app start on the same device within `max_delay_micros` after the receipt.
    """
    events = events.where(F.isnotnull(DEVICE_COL))
    receipts = (
        events.where(named(PUSH_RECEIPT_EVENTS))
        .groupBy(DEVICE_COL, TIME_COL)
        .agg(F.min(F.to_date("event_date")).cast("string").alias("event_date"))
    )
    session_starts = events.where(named(SESSION_START_EVENTS)).select(
        DEVICE_COL, F.col(TIME_COL).alias("start_micros")
    )
    joined = as_of_join(
        receipts,
        session_starts.distinct(),
        [DEVICE_COL],
        probe_time=TIME_COL,
        mark_time="start_micros",
        direction="forward",
        within=max_delay_micros,
        allow_exact=False,
    )
    delay = F.col("start_micros") - F.col(TIME_COL)
    return joined.groupBy("event_date").agg(
        F.count("*").alias("receipts"),
        F.count(delay).alias("answered"),
        (F.count(delay) / F.count("*")).alias("answer_rate"),
        (F.avg(delay) / MICROS_PER_SECOND).alias("mean_delay_seconds"),
    )
