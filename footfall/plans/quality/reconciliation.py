"""Reconcile visits between the event log and the web dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import coalesce_zero
from footfall.functions.events import SESSION_COL
from footfall.operators.grouping import union_by_name


def reconcile(events: DataFrame, dashboard_visits: DataFrame) -> DataFrame:
    """Count daily visits by `status`: matched, date_differs, log_only, dashboard_only, untagged."""
    log_rows = events.select(SESSION_COL, F.to_date("event_date").alias("log_date"))
    dashboard_rows = dashboard_visits.select(
        F.col("session_id").alias(SESSION_COL),
        "visit_date",
        "order_total",
        F.lit(1).alias("rows"),
    )
    sessions = (
        union_by_name(log_rows, dashboard_rows)
        .where(F.isnotnull(SESSION_COL))
        .groupBy(SESSION_COL)
        .agg(
            F.min("log_date").alias("log_date"),
            F.min("visit_date").alias("visit_date"),
            F.sum("order_total").alias("order_total"),
            F.count("rows").alias("rows"),
        )
    )
    status = (
        F.when(F.isnull(SESSION_COL), "untagged")
        .when(F.isnull("visit_date"), "log_only")
        .when(F.isnull("log_date"), "dashboard_only")
        .when(F.col("log_date") == F.col("visit_date"), "matched")
        .otherwise("date_differs")
    )
    return (
        union_by_name(sessions, dashboard_rows.where(F.isnull(SESSION_COL)))
        .groupBy(
            F.coalesce("log_date", "visit_date").alias("report_date"),
            status.alias("status"),
        )
        .agg(
            F.count("*").alias("visits"),
            F.sum("rows").alias("dashboard_rows"),
            coalesce_zero(F.sum("order_total"))
            .cast("decimal(24, 2)")
            .alias("dashboard_total"),
        )
    )
