"""Predict, at session start, the probability that a session results in an order."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.channels import channel_of
from footfall.functions.columns import coalesce_zero
from footfall.functions.events import (
    CART_ADD_EVENTS,
    DEVICE_COL,
    PURCHASE_EVENTS,
    SESSION_COL,
    SESSION_START_EVENTS,
    TIME_COL,
    at_first_instant,
    named,
)
from footfall.functions.periods import MICROS_PER_HOUR
from footfall.operators.grouping import union_by_name
from footfall.operators.timeline import RunningAggregate, with_running_aggregates
from footfall.plans.models.training import with_smoothing_examples
from footfall.sources.scratch import Scratch

FEATURES = (
    "channel",
    "platform",
    "currentmode",
    "has_account",
    "earlier_visits",
    "earlier_additions",
    "earlier_purchases",
    "hours_away",
    "added_last_visit",
    "cart_is_open",
)

# Sample weights decay with age because order rates drift as tagging and the shop change.
HALF_LIFE_DAYS = 30

_HISTORY_EVENTS = {
    "visits": SESSION_START_EVENTS,
    "additions": CART_ADD_EVENTS,
    "purchases": PURCHASE_EVENTS,
}


def build_session_features(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each session's date, `ordered` label and categorical `FEATURES`.

    Features use only the rows at the session's first timestamp and the device's prior history.
    """
    sessions = (
        events.where(F.isnotnull(SESSION_COL))
        .groupBy(SESSION_COL)
        .agg(
            F.min("event_date").alias("session_date"),
            F.min(TIME_COL).alias(TIME_COL),
            F.bool_or(named(PURCHASE_EVENTS)).eqNullSafe(True).alias("ordered"),
            *map(
                at_first_instant,
                (DEVICE_COL, "cid", "platform", "currentmode", "user_id"),
            ),
        )
    )
    last_cart_add = F.col("last_additions")
    features = {
        "channel": channel_of("cid"),
        "has_account": F.isnotnull("user_id"),
        **{
            f"earlier_{kind}": _log_bucket(coalesce_zero(f"earlier_{kind}"))
            for kind in _HISTORY_EVENTS
        },
        "hours_away": _log_bucket(
            (F.col(TIME_COL) - F.col("last_visits")) / MICROS_PER_HOUR
        ),
        "added_last_visit": last_cart_add >= F.col("last_visits"),
        "cart_is_open": last_cart_add > coalesce_zero("last_purchases"),
    }
    session_features = _with_device_history(sessions, events, scratch).withColumns(
        features
    )
    return session_features.select(SESSION_COL, "session_date", "ordered", *FEATURES)


def train(features: DataFrame, cutoff: date, scratch: Scratch) -> PipelineModel:
    """Fit a logistic regression on the sessions before `cutoff`.

    Sessions with the same features and label are aggregated into one weighted example, so the
    optimizer iterates over a small table regardless of the event log's size.
    """
    age_days = F.datediff(F.lit(cutoff), F.to_date("session_date"))
    examples = (
        features.where(age_days > 0)
        .groupBy(*FEATURES, F.col("ordered").cast("bigint").alias("label"))
        .agg(F.sum(F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("weight"))
    )
    stages = [
        FeatureHasher(numFeatures=4096, inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.003, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        scratch.keep(with_smoothing_examples(examples, 2), "examples")
    )


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each session's predicted order probability and actual outcome."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select(
        SESSION_COL, "ordered", probability.alias("score")
    )


def _with_device_history(
    sessions: DataFrame, events: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add the prior count (`earlier_*`) and latest time (`last_*`) per `_HISTORY_EVENTS` kind."""
    history = events.where(
        F.isnotnull(DEVICE_COL) & named(sum(_HISTORY_EVENTS.values(), ()))
    ).select(
        DEVICE_COL,
        TIME_COL,
        *(named(names).alias(kind) for kind, names in _HISTORY_EVENTS.items()),
    )
    aggregates = {}
    for kind in _HISTORY_EVENTS:
        aggregates[f"earlier_{kind}"] = RunningAggregate(F.sum, F.col(kind).cast("int"))
        aggregates[f"last_{kind}"] = RunningAggregate(
            F.max, F.when(F.col(kind), F.col(TIME_COL))
        )
    # A session sorts before events with the same timestamp, so they cannot leak into its history.
    timeline = union_by_name(sessions, history.distinct()).withColumn(
        "is_event", F.isnull(SESSION_COL)
    )
    timeline = scratch.keep(timeline, "timeline")
    return with_running_aggregates(
        timeline, [DEVICE_COL], [TIME_COL, "is_event"], aggregates
    ).where(~F.col("is_event"))


def _log_bucket(value: Column) -> Column:
    """Bucket a value on a log2 scale: 0, 1-2, 3-6, 7-14 and so on."""
    return F.floor(F.log2(value + 1)).cast("string")
