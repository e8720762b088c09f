"""Jobs that run data quality checks on a data directory's full event log."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.quality import anomalies, reconciliation, robots, tagging
from footfall.sources.inputs import read_events, read_input
from footfall.sources.scratch import Scratch


def tagging_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tagging coverage by event type, month and platform."""
    return tagging.tagging_coverage(read_events(spark, data_dir))


def unclassified_values(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Return the most frequent campaign IDs and item codes that match no rule."""
    return tagging.unclassified_values(read_events(spark, data_dir), top_n)


def event_parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event type's parameters and their values."""
    return tagging.profile_parameters(read_events(spark, data_dir))


def suspect_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's event volume and peak rates, and flag likely bots."""
    return robots.flag_suspect_devices(read_events(spark, data_dir), Scratch(spark))


def dashboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily visits in the event log with `dashboard_visits`."""
    dashboard = read_input(spark, data_dir, "dashboard_visits")
    return reconciliation.reconcile(read_events(spark, data_dir), dashboard)


def daily_visit_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when visits double or halve relative to the same weekday in previous weeks."""
    return anomalies.detect_visit_anomalies(read_events(spark, data_dir))
