"""User journey jobs that run on the full event log of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.facts.sessions import session_facts
from footfall.plans.journeys import carts, funnels, inactivity, transitions
from footfall.sources.inputs import read_events
from footfall.sources.scratch import Scratch


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions that reach each of the six funnel steps in order, with conversion rates."""
    return funnels.ordered_funnel(read_events(spark, data_dir), Scratch(spark))


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sessions, devices and conversion by month, platform, business type and channel."""
    return funnels.funnel_cube(session_facts(read_events(spark, data_dir)))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive events within sessions, including session exits."""
    return transitions.event_transitions(read_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that a device added to its cart and did not purchase within seven days."""
    return carts.find_abandoned_carts(read_events(spark, data_dir))


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart addition to its session's next purchase within thirty minutes, if any."""
    return carts.cart_outcomes(carts.select_cart_events(read_events(spark, data_dir)))


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events into visits, splitting on gaps of over thirty minutes."""
    return inactivity.inactivity_visits(
        inactivity.select_device_activity(read_events(spark, data_dir))
    )
