"""Detect spikes and drops in daily visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import sum_of
from footfall.functions.events import PLATFORMS, SESSION_COL, is_engaged
from footfall.operators.grouping import build_date_spine, full_outer_join

# Below this baseline, random noise alone can double or halve daily visits.
MIN_BASELINE = 10
SPIKE_RATIO = 2.0
DROP_RATIO = 0.5


def count_daily_visits(events: DataFrame) -> DataFrame:
    """Count engaged sessions (`shopper_visit`) per date and standard platform; omit empty days."""
    return (
        events.where(is_engaged() & F.col("platform").isin(*PLATFORMS))
        .groupBy(F.to_date("event_date").alias("visit_date"), "platform")
        .agg(F.count_distinct(SESSION_COL).alias("shopper_visit"))
    )


def fill_missing_days(visits: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Zero-fill the `count_daily_visits` output for every platform and date in `date_spine`."""
    grid = date_spine.withColumn("platform", F.explode(F.lit(list(PLATFORMS))))
    return full_outer_join(["visit_date", "platform"], grid, visits).fillna(0)


def detect_visit_anomalies(events: DataFrame) -> DataFrame:
    """Compare daily visits with the median for the same weekday over the previous four weeks."""
    daily_visits = fill_missing_days(
        count_daily_visits(events), build_date_spine(events, "visit_date")
    )
    platform_window = Window.partitionBy("platform").orderBy("visit_date")
    lagged_visits = [
        F.lag("shopper_visit", 7 * weeks).over(platform_window)
        for weeks in (1, 2, 3, 4)
    ]
    median = (
        sum_of(lagged_visits) - F.least(*lagged_visits) - F.greatest(*lagged_visits)
    ) / 2
    baseline = F.col("baseline")
    ratio = F.col("ratio")
    status = (
        F.when(baseline.isNull() | (baseline < MIN_BASELINE), "unknown")
        .when(ratio >= SPIKE_RATIO, "spike")
        .when(ratio <= DROP_RATIO, "drop")
        .otherwise("normal")
    )
    return (
        daily_visits.withColumn("baseline", median)
        .withColumn("ratio", F.try_divide("shopper_visit", baseline))
        .withColumn("verdict", status)
    )
