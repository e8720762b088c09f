"""Detect devices whose event volume and peak rates suggest bot or automated test traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, SESSION_COL, TIME_COL
from footfall.functions.periods import MICROS_PER_MINUTE
from footfall.operators.timeline import compute_peak_rate
from footfall.sources.scratch import Scratch

SUSPECT_EVENTS_PER_MINUTE = 30
SUSPECT_SESSIONS_PER_DAY = 20


def flag_suspect_devices(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each device's distinct event count, per-minute and daily peaks, and `suspect` flag."""
    events = events.where(F.isnotnull(DEVICE_COL))
    peak_rates = compute_peak_rate(
        events.select(DEVICE_COL, TIME_COL, "event_name").distinct(),
        [DEVICE_COL],
        TIME_COL,
        MICROS_PER_MINUTE,
    )
    peak_rates = scratch.keep(peak_rates, "bursts")
    daily_peaks = (
        events.groupBy(DEVICE_COL, "event_date")
        .agg(F.count_distinct(SESSION_COL).alias("sessions"))
        .groupBy(DEVICE_COL)
        .agg(F.max("sessions").alias("peak_daily_sessions"))
    )
    is_suspect = (F.col("peak") >= SUSPECT_EVENTS_PER_MINUTE) | (
        F.col("peak_daily_sessions") >= SUSPECT_SESSIONS_PER_DAY
    )
    return peak_rates.join(daily_peaks, DEVICE_COL).select(
        DEVICE_COL,
        F.col("total").alias("event_count"),
        (F.col("total") / peak_rates.agg(F.sum("total")).scalar()).alias("event_share"),
        F.col("peak").alias("peak_minute"),
        "peak_daily_sessions",
        is_suspect.alias("suspect"),
    )
