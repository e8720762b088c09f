"""Jobs that train and apply models on a data directory. Training uses only days before `cutoff`."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.facts.sessions import session_facts
from footfall.plans.models import (
    forecast,
    item_classifier,
    propensity,
    recommendations,
    segments,
)
from footfall.sources.inputs import read_events, read_input
from footfall.sources.scratch import Scratch, new_scratch_path
from footfall.window import DateLike, as_date

DEFAULT_CUTOFF = date(2024, 10, 25)
DEFAULT_FORECAST_CUTOFF = date(2024, 10, 28)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train a purchase propensity model, save it to `output` and score sessions from `cutoff` on.

    `output` must be a new path, so an existing model is never overwritten.
    """
    scratch = Scratch(spark)
    model_path = output or new_scratch_path(spark, "propensity-model")
    features = propensity.build_session_features(read_events(spark, data_dir), scratch)
    features = scratch.keep(features, "features")
    propensity.train(features, as_date(cutoff), scratch).save(model_path)
    holdout = features.where(F.col("session_date") >= str(as_date(cutoff)))
    return propensity.score(holdout, PipelineModel.load(model_path))


def device_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster devices into segments by their visits, views, cart additions and orders."""
    device_counts = segments.count_device_sessions(
        session_facts(read_events(spark, data_dir))
    )
    return segments.segment(device_counts, num_segments, Scratch(spark))


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: DateLike = DEFAULT_CUTOFF,
    top_n: int = 10,
) -> DataFrame:
    """Recommend the `top_n` unviewed items for each device with product views."""
    training_events = read_events(spark, data_dir).where(
        F.col("event_date") < str(as_date(cutoff))
    )
    return recommendations.recommend(training_events, top_n, Scratch(spark))


def division_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `item_labels` and predict a division for item codes that match no rule."""
    labels = read_input(spark, data_dir, "item_labels")
    items = item_classifier.select_items_to_classify(
        read_events(spark, data_dir), labels
    )
    return item_classifier.predict(items, item_classifier.train(labels))


def visit_forecast(
    spark: SparkSession, data_dir: str, cutoff: DateLike = DEFAULT_FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily visits per platform for the week starting at `cutoff`."""
    return forecast.visit_forecast(read_events(spark, data_dir), as_date(cutoff))
