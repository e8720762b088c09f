"""Snapshots of the report directory as a dashboard would read it after each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.plans.report.layout import REPORT_DAY, is_grand_total
from footfall.plans.report.publish import BackfillRun, backfill
from footfall.sources.table import Bucket, Table

_TOTAL_MEASURES = ("shopper_visit", "orders", "revenue")


def backfill_with_snapshots(
    log: DataFrame, runs: Sequence[BackfillRun], report: Table, path: str
) -> DataFrame:
    """Backfill the runs, snapshot daily totals to `path` after each, and return the snapshots.

    A day is `added` if it was absent from the previous snapshot, `replaced` if this run overwrote
    it, and `kept` otherwise.
    """
    spark = report.spark
    report_schema = report.read([]).schema
    metrics_ddl = ", ".join(
        f"{name} bigint" for name in ("source_run_id", "report_rows", *_TOTAL_MEASURES)
    )
    schema = (
        f"{REPORT_DAY} string, {metrics_ddl}, run_id bigint, previous_run_id bigint"
    )
    snapshots = Table(spark, path, None, schema, Bucket("run", F.col("run_id")))
    previous_run_ids = dict(
        zip((run.run_id for run in runs), (None, *(run.run_id for run in runs)))
    )

    def write_snapshot(run: BackfillRun) -> None:
        by_day = (
            spark.read.schema(report_schema).parquet(report.path).groupBy(REPORT_DAY)
        )
        snapshot = by_day.agg(
            F.max("run_id").alias("source_run_id"),
            F.count("*").alias("report_rows"),
            *(
                F.sum(F.when(is_grand_total(), F.col(name))).alias(name)
                for name in _TOTAL_MEASURES
            ),
            F.lit(run.run_id).cast("bigint").alias("run_id"),
            F.lit(previous_run_ids[run.run_id]).cast("bigint").alias("previous_run_id"),
        )
        snapshots.replace(snapshot, [], run.run_id)

    # An earlier attempt may have been interrupted between publishing a run and snapshotting it.
    for run in [run for run in runs if report.has_reached(run.run_id)][-1:]:
        write_snapshot(run)
    backfill(log, runs, report, after_each=write_snapshot)

    last_seen_run_id = F.lag("run_id").over(
        Window.partitionBy(REPORT_DAY).orderBy("run_id")
    )
    state = F.when(F.col("source_run_id") == F.col("run_id"), "replaced").otherwise(
        "kept"
    )
    state = F.when(last_seen_run_id == F.col("previous_run_id"), state).otherwise(
        "added"
    )
    columns = (
        "run_id",
        REPORT_DAY,
        "source_run_id",
        state.alias("day_state"),
        "report_rows",
    )
    return snapshots.read().select(*columns, *_TOTAL_MEASURES)
