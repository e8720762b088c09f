"""Audit the report by materializing each pipeline stage to show where its metrics change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import coalesce_zero
from footfall.functions.divisions import DIVISIONS
from footfall.functions.events import DEVICE_COL, SESSION_COL
from footfall.operators.grouping import full_outer_join, union_by_name
from footfall.operators.sieve import repeated_rows
from footfall.plans.mart import stages
from footfall.plans.mart.campaigns import session_channels
from footfall.plans.mart.events import repartition_by_device_bucket, merge_duplicates
from footfall.plans.mart.items import item_events
from footfall.plans.mart.orders import (
    order_revenue,
    purchase_history,
    select_purchase_history,
)
from footfall.plans.mart.rows import (
    MART_SESSION,
    Mart,
    build_daily_from_rows,
    build_rows_from_stages,
)
from footfall.plans.report.layout import REPORT_DAY, build_full_report, is_grand_total
from footfall.plans.report.stored_mart import summarize_mart
from footfall.session import COMPACT_FILES, configured
from footfall.sources.scratch import Scratch
from footfall.window import ExtractWindow

_ID_COLUMNS = {
    "sessions": SESSION_COL,
    "devices": DEVICE_COL,
    "transactions": "transaction_id",
}


def materialize_stages(
    event_log: DataFrame, window: ExtractWindow, output_dir: str
) -> dict[str, DataFrame]:
    """Write each stage to a new subdirectory named after it and read it back for later stages."""
    spark, stage_dfs = event_log.sparkSession, {}

    def materialize(name: str, df: DataFrame) -> DataFrame:
        with configured(spark, COMPACT_FILES):
            df.write.parquet(f"{output_dir}/{name}")
        stage_dfs[name] = spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        return stage_dfs[name]

    raw = materialize("raw_window", window.rows_of(event_log))
    items = materialize("item_events", item_events(raw))
    channels = materialize("session_channels", session_channels(raw))
    orders = materialize("order_revenue", order_revenue(raw))
    purchases = select_purchase_history(window.lookback.rows_of(event_log))
    history = materialize("purchase_history", purchase_history(purchases))
    enriched = materialize(
        "enriched_events", stages.enriched_events(raw, items, channels, orders)
    )

    flags = {"traffic": F.lit(True), "logged_in": F.isnotnull("login_status")}
    flagged = enriched.withColumnRenamed(MART_SESSION, SESSION_COL).withColumns(flags)
    events = merge_duplicates(
        repartition_by_device_bucket(flagged), DIVISIONS.only("product_division")
    )
    with Scratch(spark) as scratch, configured(spark, COMPACT_FILES):
        mart = Mart(events, channels, history, scratch)
        consolidated = materialize(
            "consolidated_events", stages.consolidated_events(mart)
        )
        carts = materialize("cart_add_index", stages.cart_add_index(consolidated))
        mart_rows = materialize(
            "mart_rows", build_rows_from_stages(consolidated, carts, history)
        )
        daily_mart = materialize("daily_mart", build_daily_from_rows(mart_rows))
        materialize(
            "traffic_report", build_full_report(summarize_mart(daily_mart, scratch))
        )
    return stage_dfs


def compute_stage_metrics(stage_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stage's row count, distinct row and ID counts, and revenue.

    A metric is null if the stage lacks its source column.
    """
    metrics = full_outer_join(
        ["stage"], *(_metrics_for_stage(name, df) for name, df in stage_dfs.items())
    )
    distinct_count = (F.col("stage_rows") - F.col("repeats")).alias("distinct_rows")
    metrics = metrics.select(
        "stage", "stage_rows", distinct_count, *_ID_COLUMNS, "revenue"
    )
    return metrics.orderBy(F.array_position(F.lit(list(stage_dfs)), F.col("stage")))


def _metrics_for_stage(stage: str, df: DataFrame) -> DataFrame:
    df = df.withColumnRenamed(MART_SESSION, SESSION_COL)
    revenue_filter = is_grand_total() if REPORT_DAY in df.columns else F.lit(True)
    measures = {
        name: (column, F.count_distinct(column)) for name, column in _ID_COLUMNS.items()
    }
    measures["revenue"] = (
        "revenue",
        coalesce_zero(F.sum(F.when(revenue_filter, F.col("revenue")))),
    )
    totals = df.agg(
        F.count("*").alias("stage_rows"),
        *(
            (measure if column in df.columns else F.lit(None))
            .cast("bigint")
            .alias(name)
            for name, (column, measure) in measures.items()
        ),
    )
    duplicate_count = repeated_rows(df).agg(
        coalesce_zero(F.sum("repeats")).alias("repeats")
    )
    return union_by_name(totals, duplicate_count).withColumn("stage", F.lit(stage))
