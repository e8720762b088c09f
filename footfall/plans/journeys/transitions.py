"""Transitions between consecutive events within a session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import SESSION_COL, TIME_COL, is_traffic
from footfall.functions.periods import MICROS_PER_SECOND
from footfall.operators.timeline import with_next_row


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, distinct sessions, share and mean duration of each event transition.

    A null `to_event` marks the end of the session.
    """
    session_events = (
        events.where(F.isnotnull(SESSION_COL) & is_traffic())
        .select(SESSION_COL, TIME_COL, F.lower("event_name").alias("name"))
        .distinct()
    )
    transitions = (
        with_next_row(session_events, [SESSION_COL], [TIME_COL, "name"])
        .groupBy(
            F.col("name").alias("from_event"), F.col("next.name").alias("to_event")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(SESSION_COL).alias("sessions"),
            (
                F.avg(F.col("next")[TIME_COL] - F.col(TIME_COL)) / MICROS_PER_SECOND
            ).alias("mean_seconds"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_event"))
    share = (F.col("transitions") / total_outgoing).alias("share")
    return transitions.select(
        "from_event", "to_event", "transitions", "sessions", share, "mean_seconds"
    )
