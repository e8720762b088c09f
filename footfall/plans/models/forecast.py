"""Forecast next week's daily visits per platform.

The forecast is the current level times a day-of-week seasonal factor. Both are weighted means in
log space over the full history, with exponential decay and low weights for outliers such as sales
or outages.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.plans.quality.anomalies import count_daily_visits, fill_missing_days

HORIZON_DAYS = 7

# The level changes quickly, while weekly seasonality changes slowly.
LEVEL_HALF_LIFE_DAYS = 5
LIFT_HALF_LIFE_DAYS = 56

# Log-space deviation from the centred 7-day median at which a day's weight is halved.
_OUTLIER_THRESHOLD = 0.35
# A 90% normal interval is +/-1.64 standard deviations; the extra width covers estimation error.
_INTERVAL_WIDTH = 2.2


def visit_forecast(events: DataFrame, start_date: date) -> DataFrame:
    """Return actuals, forecasts and 90% prediction intervals for the week from `start_date`."""
    end_date = start_date + timedelta(days=HORIZON_DAYS - 1)
    visits = count_daily_visits(events.where(F.col("event_date") <= str(end_date)))
    history_start = F.least(F.min("visit_date"), F.lit(start_date - timedelta(weeks=1)))
    dates = visits.agg(F.sequence(history_start, F.lit(end_date)).alias("days"))
    visits = fill_missing_days(
        visits, dates.select(F.explode("days").alias("visit_date"))
    )

    # Each platform has one row per day, so window partition size is bounded by the date range.
    platform_window = Window.partitionBy("platform")
    weekday_window = Window.partitionBy("platform", F.dayofweek("visit_date"))
    rolling_window = platform_window.orderBy("visit_date").rowsBetween(-3, 3)
    is_past = F.col("visit_date") < start_date
    log_visits, baseline, lift, level = map(F.col, ("seen", "usual", "lift", "level"))

    def weighted_mean(value: Column, half_life: int, window: WindowSpec) -> Column:
        # Weight larger counts more heavily because they are less noisy in log space.
        base_weight = F.exp(baseline) / (
            1 + ((log_visits - baseline) / _OUTLIER_THRESHOLD) ** 6
        )
        weight = base_weight * F.pow(
            0.5, F.datediff(F.lit(start_date), "visit_date") / half_life
        )
        return F.sum(weight * value).over(window) / F.sum(weight).over(window)

    expected = level + lift
    margin = F.sqrt("variance") * _INTERVAL_WIDTH
    bounds = {"forecast": expected, "low": expected - margin, "high": expected + margin}
    return (
        visits.withColumn("seen", F.when(is_past, F.log1p("shopper_visit")))
        .withColumn("usual", F.percentile(log_visits, 0.5).over(rolling_window))
        .withColumn(
            "lift",
            weighted_mean(log_visits - baseline, LIFT_HALF_LIFE_DAYS, weekday_window),
        )
        .withColumn(
            "level",
            weighted_mean(log_visits - lift, LEVEL_HALF_LIFE_DAYS, platform_window),
        )
        .withColumn(
            "variance",
            weighted_mean(
                (log_visits - expected) ** 2, LEVEL_HALF_LIFE_DAYS, platform_window
            ),
        )
        .where(~is_past)
        .select(
            "visit_date",
            "platform",
            F.col("shopper_visit").alias("actual"),
            *(
                F.greatest(F.expm1(bound), F.lit(0.0)).alias(name)
                for name, bound in bounds.items()
            ),
        )
    )
