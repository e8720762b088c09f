"""Markov chain attribution based on each channel's removal effect.

A device's journey is the sequence of its session channels up to the first session with an order.
Spark counts the transitions across all journeys. The resulting chain has one state per channel,
a small fixed number, and is solved exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL, SESSION_COL
from footfall.operators.timeline import RunningAggregate, with_running_aggregates

START_STATE = "Start"

_RESULT_SCHEMA = pa.schema(
    {
        "channel_group3": pa.string(),
        "base_conversion": pa.float64(),
        "conversion_without": pa.float64(),
        "removal_effect": pa.float64(),
        "credit_share": pa.float64(),
    }
)


def count_transitions(sessions: DataFrame) -> DataFrame:
    """Count the transitions (`steps`) and `orders` for each (`source`, `channel`) pair."""
    order_cols = ["start_micros", SESSION_COL]
    running_aggs = {
        "previous": RunningAggregate(F.max, F.struct(*order_cols, "channel_group3")),
        "converted": RunningAggregate(F.max, F.col("ordered")),
    }
    journeys = sessions.select(
        DEVICE_COL, *order_cols, "channel_group3", "ordered"
    ).dropna(subset=DEVICE_COL)
    source = F.coalesce("previous.channel_group3", F.lit(START_STATE))
    return (
        with_running_aggregates(
            journeys, [DEVICE_COL], order_cols, running_aggs, include_current=False
        )
        .where(~F.col("converted").eqNullSafe(True))
        .groupBy(source.alias("source"), F.col("channel_group3").alias("channel"))
        .agg(F.count("*").alias("steps"), F.count_if("ordered").alias("orders"))
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and credit share from `count_transitions` output."""
    counts = transitions.collect()
    states = [START_STATE, *sorted({row.channel for row in counts})]
    transition_counts = np.zeros((len(states), len(states)))
    order_counts = np.zeros(len(states))
    for row in counts:
        transition_counts[
            states.index(row.source), states.index(row.channel)
        ] += row.steps
        order_counts[states.index(row.channel)] += row.orders

    rows = []
    if counts:
        baseline = _conversion_probability(transition_counts, order_counts)
        conversion_without = {
            state: _conversion_probability(transition_counts, order_counts, i)
            for i, state in enumerate(states)
            if i
        }
        total_loss = sum(
            baseline - conversion for conversion in conversion_without.values()
        )
        for channel, conversion in conversion_without.items():
            loss = baseline - conversion
            effects = (
                (loss / baseline, loss / total_loss)
                if order_counts.any()
                else (None, None)
            )
            rows.append(
                dict(
                    zip(_RESULT_SCHEMA.names, (channel, baseline, conversion, *effects))
                )
            )
    return transitions.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


def _conversion_probability(
    transition_counts: np.ndarray,
    order_counts: np.ndarray,
    removed_index: int | None = None,
) -> float:
    """Return the conversion probability from the start state.

    Transitions into the state at `removed_index` are treated as drop-offs.
    """
    visit_counts = transition_counts.sum(axis=0)
    visit_counts[0] = transition_counts[0].sum()
    transition_matrix = transition_counts / visit_counts[:, None]
    if removed_index is not None:
        transition_matrix[:, removed_index] = 0
    probabilities = np.linalg.solve(
        np.eye(len(visit_counts)) - transition_matrix, order_counts / visit_counts
    )
    return max(float(probabilities[0]), 0.0)
