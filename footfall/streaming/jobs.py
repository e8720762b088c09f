"""Entry points for streaming jobs over the `app_events` files in a data directory.

Each job stores its checkpoint and tables in `output`, or in a new path under the shared checkpoint
directory, and returns its result table when the stream ends. Rerunning with the same `output`
resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.inputs import input_path
from footfall.sources.scratch import new_scratch_path
from footfall.streaming import clean, counters, entities, timelines
from footfall.streaming.feed import EventStream, Pace
from footfall.streaming.report import LiveReport
from footfall.window import DEFAULT_END, DEFAULT_START, DateLike, ExtractWindow


def _feed(
    spark: SparkSession, data_dir: str, output: str | None, pace: Pace
) -> EventStream:
    source_path = input_path(data_dir, "app_events")
    return EventStream(
        spark, source_path, output or new_scratch_path(spark, "stream"), pace
    )


def stream_traffic_report(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the traffic report for a date window."""
    live_report = LiveReport(
        _feed(spark, data_dir, output, pace), ExtractWindow.of(start, end)
    )
    live_report.run()
    return live_report.report.read()


def stream_clean_events(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain a deduplicated event table with notifications removed and event names lowercased."""
    return clean.clean_events(_feed(spark, data_dir, output, pace))


def stream_daily_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the daily visit funnel per platform."""
    return counters.daily_funnel(_feed(spark, data_dir, output, pace))


def stream_hourly_active_devices(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count active devices in one-hour windows that slide every 15 minutes."""
    return counters.hourly_active_devices(_feed(spark, data_dir, output, pace))


def stream_session_state(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each session's channel, business type and login status."""
    return entities.session_state(_feed(spark, data_dir, output, pace))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain daily orders and revenue, counting each order once."""
    return entities.daily_revenue(_feed(spark, data_dir, output, pace))


def stream_buyer_status(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Label each device as a new or existing buyer, once per purchase date."""
    return entities.buyer_status(_feed(spark, data_dir, output, pace))


def stream_cart_to_purchase(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Match each add-to-cart event to its session's next purchase within 30 minutes."""
    return timelines.cart_to_purchase(_feed(spark, data_dir, output, pace))


def stream_inactivity_visits(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Sessionize each device's events, starting a new visit after over 30 minutes of inactivity."""
    return timelines.inactivity_visits(_feed(spark, data_dir, output, pace))
