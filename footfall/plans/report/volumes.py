"""Input data volumes for planned report runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import PURCHASE_EVENTS, SESSION_COL, named_exactly
from footfall.functions.periods import lookback_start
from footfall.operators.grouping import full_outer_join
from footfall.operators.lookup import lookup


def compute_window_volumes(events: DataFrame, extract_params: DataFrame) -> DataFrame:
    """Count the rows and sessions in each run's window and the purchase rows in its lookback."""
    lookback_bounds = {
        "lookback_start": lookback_start("extract_startdate"),
        "lookback_end": F.date_sub("extract_enddate", 1),
    }
    runs = extract_params.withColumns(lookback_bounds)
    session_day_counts = events.groupBy("event_date", SESSION_COL).count()
    daily_purchase_counts = (
        events.where(named_exactly(PURCHASE_EVENTS)).groupBy("event_date").count()
    )
    row_count = F.sum("count")
    window_volumes = (
        _join_runs_by_day(
            session_day_counts, runs, "extract_startdate", "extract_enddate"
        )
        .groupBy("run_id")
        .agg(
            row_count.alias("window_rows"),
            F.count_distinct(SESSION_COL).alias("window_sessions"),
        )
    )
    lookback_volumes = (
        _join_runs_by_day(daily_purchase_counts, runs, *lookback_bounds)
        .groupBy("run_id")
        .agg(row_count.alias("lookback_purchases"))
    )
    return full_outer_join(
        ["run_id"],
        runs.select("run_id", *lookback_bounds),
        window_volumes,
        lookback_volumes,
    ).fillna(0)


def _join_runs_by_day(
    daily_counts: DataFrame, runs: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to the runs whose date range contains it, using an equi-join on the day."""
    day = F.explode(F.sequence(start_col, end_col)).alias("day")
    run_days = runs.where(F.col(start_col) <= F.col(end_col)).select("run_id", day)
    return lookup(
        daily_counts.withColumn("day", F.to_date("event_date")),
        run_days,
        ["day"],
        "inner",
    )
