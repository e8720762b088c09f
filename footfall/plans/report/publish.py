"""Jobs that write the report to its table: single runs, backfills and restatements."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.grouping import full_outer_join
from footfall.plans.mart.orders import select_purchase_history
from footfall.plans.report.layout import (
    REPORT_COLUMNS,
    REPORT_DAY,
    REPORT_KEY,
    build_full_report,
)
from footfall.plans.report.summary import summarize_log
from footfall.sources.schemas import to_ddl
from footfall.sources.scratch import Scratch
from footfall.sources.table import Table
from footfall.window import DateLike, ExtractWindow

logger = logging.getLogger(__name__)

# Backfill runs are collected to the driver; exceeding this limit indicates a bad input table.
MAX_RUNS = 100_000


class BackfillRun(NamedTuple):
    run_id: int
    window: ExtractWindow


def report_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, REPORT_DAY, to_ddl(REPORT_COLUMNS))


def backfill_table(spark: SparkSession, path: str) -> Table:
    """Return a report table with a `run_id` column identifying the run that wrote each row."""
    return Table(spark, path, REPORT_DAY, to_ddl(REPORT_COLUMNS | {"run_id": "bigint"}))


def publish(log: DataFrame, window: ExtractWindow, table: Table) -> None:
    """Overwrite the window's partitions in the report table, leaving the others unchanged."""
    with Scratch(table.spark) as scratch:
        store(
            build_full_report(summarize_log(log, window, scratch)), window.days, table
        )


def store(
    report: DataFrame, days: Iterable[DateLike], table: Table, run_id: int | None = None
) -> None:
    """Write one file per day, since a day has a few hundred report rows regardless of traffic."""
    table.replace(report.repartition(REPORT_DAY), days, run_id, balanced=True)


def plan_runs(extract_params: DataFrame) -> list[BackfillRun]:
    """Return the requested runs, ordered by run id."""
    rows = extract_params.orderBy("run_id").take(MAX_RUNS + 1)
    if len(rows) > MAX_RUNS:
        raise ValueError(f"more than {MAX_RUNS} report runs are listed")
    return [
        BackfillRun(r.run_id, ExtractWindow(r.extract_startdate, r.extract_enddate))
        for r in rows
    ]


def backfill(
    log: DataFrame,
    runs: Iterable[BackfillRun],
    table: Table,
    max_workers: int = 4,
    after_each: Callable[[BackfillRun], None] = lambda run: None,
) -> list[int]:
    """Publish pending runs in run id order and return their ids.

    A run's id is committed after all its rows are written, so a restart redoes only the interrupted
    run. A short window cannot saturate a cluster, so up to `max_workers` runs are computed
    concurrently.
    """
    pending = sorted(run for run in runs if not table.has_reached(run.run_id))
    if not pending:
        return []
    windows = [run.window for run in pending]
    overall_window = ExtractWindow(
        min(w.start for w in windows), max(w.end for w in windows)
    )
    with Scratch(table.spark) as shared_scratch, ThreadPoolExecutor(
        max_workers
    ) as pool:
        # The lookback windows overlap, so scan the log for purchases once for all runs.
        purchases = shared_scratch.keep(
            overall_window.lookback.rows_of(select_purchase_history(log)), "purchases"
        )

        @inheritable_thread_target(table.spark)
        def build_run_report(run: BackfillRun) -> DataFrame:
            if run.window.rows_of(log).isEmpty():
                return table.read([])
            with Scratch(table.spark) as scratch:
                report = build_full_report(
                    summarize_log(log, run.window, scratch, purchases)
                )
                run_id = F.lit(run.run_id).cast("bigint")
                return shared_scratch.keep(
                    report.withColumn("run_id", run_id), "report"
                )

        for run, run_report in zip(pending, pool.map(build_run_report, pending)):
            store(run_report, run.window.days, table, run.run_id)
            logger.info(
                "published run %d: %s to %s",
                run.run_id,
                run.window.start,
                run.window.end,
            )
            after_each(run)
    return [run.run_id for run in pending]


def diff_reports(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return every row of either report with its `row_state`: added, removed, changed or same."""
    row = F.struct(*REPORT_COLUMNS)
    before = F.col("before")
    after = F.col("after")
    state = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before == after, "same")
        .otherwise("changed")
    )
    joined = full_outer_join(
        REPORT_KEY,
        published.select(*REPORT_KEY, row.alias("before")),
        restated.select(*REPORT_KEY, row.alias("after")),
    )
    diff = joined.select(
        F.coalesce(after, before).alias("shown"), state.alias("row_state")
    )
    return diff.select("shown.*", "row_state")


def restate(log: DataFrame, window: ExtractWindow, table: Table) -> DataFrame:
    """Restate a published window from a corrected log and return the row-level diff.

    The whole window is recomputed, since one late event can affect other days through logins,
    purchase history and weekly or monthly active users. Only changed partitions are overwritten.
    """
    published = Scratch(table.spark).keep(table.read(window.days), "published")
    with Scratch(table.spark) as scratch:
        restated = scratch.keep(
            build_full_report(summarize_log(log, window, scratch)), "report"
        )
        differences = diff_reports(published, restated).where(
            F.col("row_state") != "same"
        )
        changed_days = table.days_of(differences)
        logger.info("restating %d days of the report", len(changed_days))
        if changed_days:
            store(
                restated.where(F.col(REPORT_DAY).isin(changed_days)),
                changed_days,
                table,
            )
    return diff_reports(published, table.read(window.days))
