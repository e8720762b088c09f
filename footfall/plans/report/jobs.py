"""Jobs that compute the report and its measures from a data directory, from `start` to `end`.

Publishing jobs write to the table at `output`, or to a new table in the shared scratch directory.
If `mart` points to the `daily_mart` output for the same days, it is read instead of the raw log.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.ingest.history import read_purchase_history
from footfall.plans.ingest.landing import LandingZone
from footfall.plans.ingest.late import merge_deliveries, merged_log
from footfall.plans.ingest.log import get_or_create_log_table
from footfall.plans.mart.jobs import daily_mart
from footfall.plans.report import (
    actives,
    audit,
    layout,
    measures,
    publication,
    publish,
    volumes,
)
from footfall.plans.report.stored_mart import summarize_mart
from footfall.plans.report.summary import Summary, summarize_log, build_window_visits
from footfall.sources.inputs import read_events, read_input
from footfall.sources.scratch import Scratch, new_scratch_path
from footfall.sources.table import Table
from footfall.window import (
    DEFAULT_DAY,
    DEFAULT_END,
    DEFAULT_START,
    DateLike,
    ExtractWindow,
)

DEFAULT_LAST_EXPORT = date(2024, 11, 6)


def _build_summary(
    spark: SparkSession,
    data_dir: str,
    start: DateLike,
    end: DateLike,
    mart: str | None,
    keep: bool = True,
) -> Summary:
    """Build the window's summary from a stored mart or the raw log.

    For the raw log, `keep=False` skips materializing the summary, so Spark can prune the columns
    that a single consumer does not need.
    """
    window = ExtractWindow.of(start, end)
    scratch = Scratch(spark)
    if mart:
        return summarize_mart(_read_stored_mart(spark, mart, window), scratch)
    visits = build_window_visits(read_events(spark, data_dir), window, scratch)
    return Summary.of(scratch.keep(visits, "summary") if keep else visits)


def _read_stored_mart(
    spark: SparkSession, path: str, window: ExtractWindow
) -> DataFrame:
    return window.rows_of(Table(spark, path, "event_date").read())


def traffic_report(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    output: str | None = None,
    history: str | None = None,
    mart: str | None = None,
    started_only: bool = False,
) -> DataFrame:
    """Publish the daily traffic report for a window and return its rows in presentation order.

    If `history` points to the output of `purchase_history_upsert`, the log is scanned only for the
    window itself, not for the two-year lookback. `started_only` excludes sessions with no logged
    start event. Neither option can be combined with a stored `mart`, where both are already fixed.
    """
    if mart and (history or started_only):
        raise ValueError(
            "history and started_only cannot change a mart that is already stored"
        )
    window = ExtractWindow.of(start, end)
    table = publish.report_table(
        spark, output or new_scratch_path(spark, "traffic-report")
    )
    with Scratch(spark) as scratch:
        if mart:
            summary = summarize_mart(_read_stored_mart(spark, mart, window), scratch)
        else:
            log = read_events(spark, data_dir)
            purchases = read_purchase_history(spark, history) if history else None
            summary = summarize_log(log, window, scratch, purchases, started_only)
        publish.store(layout.build_full_report(summary), window.days, table)
    return layout.sort_report(table.read(window.days))


def report_daily_run(
    spark: SparkSession,
    data_dir: str,
    day: DateLike = DEFAULT_DAY,
    output: str | None = None,
    history: str | None = None,
    mart: str | None = None,
    started_only: bool = False,
) -> DataFrame:
    """Publish one day of the report, leaving other partitions unchanged."""
    return traffic_report(
        spark, data_dir, day, day, output, history, mart, started_only
    )


def report_started_sessions(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Publish the report, restricted to sessions with a logged start event."""
    return traffic_report(spark, data_dir, start, end, output, started_only=True)


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_LAST_EXPORT,
    output: str | None = None,
) -> DataFrame:
    """Ingest landed lines into the log table, merge late-arriving events and publish the report.

    The log, quarantine and `report` tables are written under `output`. Every step is idempotent.
    """
    output = output or new_scratch_path(spark, "nightly")
    landing = LandingZone(spark, output)
    log_table = get_or_create_log_table(
        spark, landing.events.path, read_events(spark, data_dir)
    )
    landing.load(read_input(spark, data_dir, "landed_lines"))
    merge_deliveries(log_table, read_input(spark, data_dir, "late_app_events"))
    return traffic_report(spark, output, start, end, f"{output}/report")


def dashboard_publication(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the `report` subdirectory and return per-run snapshots, read as plain Parquet."""
    output = output or new_scratch_path(spark, "publication")
    table = publish.backfill_table(spark, f"{output}/report")
    runs = publish.plan_runs(read_input(spark, data_dir, "extract_params"))
    log = read_events(spark, data_dir)
    return publication.backfill_with_snapshots(log, runs, table, f"{output}/views")


def report_stage_audit(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Write each report stage to a new directory and return its row, id and revenue metrics."""
    log = read_events(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "stages")
    return audit.compute_stage_metrics(
        audit.materialize_stages(log, ExtractWindow.of(start, end), output_dir)
    )


def report_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every window listed in `extract_params`, resuming after the last completed run."""
    table = publish.backfill_table(
        spark, output or new_scratch_path(spark, "report-backfill")
    )
    runs = publish.plan_runs(read_input(spark, data_dir, "extract_params"))
    publish.backfill(read_events(spark, data_dir), runs, table)
    return table.read()


def report_restatement(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    output: str | None = None,
) -> DataFrame:
    """Restate the report with late-arriving events, marking rows added, removed, changed or same.

    If nothing has been published yet, a baseline report without those events is published first.
    """
    window = ExtractWindow.of(start, end)
    log = read_events(spark, data_dir)
    table = publish.report_table(
        spark, output or new_scratch_path(spark, "traffic-report")
    )
    if not table.exists():
        publish.publish(log, window, table)
    corrected_log = merged_log(log, read_input(spark, data_dir, "late_app_events"))
    return publish.restate(corrected_log, window, table)


def report_from_mart(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Build the traffic report from the `daily_mart` at `mart`, or from a new one if omitted."""
    if mart is None:
        mart_rows = daily_mart(spark, data_dir, start, end)
    else:
        mart_rows = _read_stored_mart(spark, mart, ExtractWindow.of(start, end))
    return layout.sort_report(
        layout.build_full_report(summarize_mart(mart_rows, Scratch(spark)))
    )


def report_total(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Return the all-channel total rows, with installs, active users, buyers and time spent."""
    return layout.total_rows(_build_summary(spark, data_dir, start, end, mart))


def report_channel(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Return the report rows for each marketing channel."""
    return layout.build_channel_rows(_build_summary(spark, data_dir, start, end, mart))


def funnel_counts(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Return sessions per funnel step, orders and revenue, with division and channel subtotals."""
    return measures.funnel_counts(_build_summary(spark, data_dir, start, end, mart))


def visitor_counts(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Count devices per day that installed, uninstalled, visited, logged in or purchased."""
    return measures.visitor_counts(
        _build_summary(spark, data_dir, start, end, mart, keep=False)
    )


def new_vs_existing_buyers(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Count purchasing devices per day with and without a purchase in the previous two years."""
    return measures.count_buyers(_build_summary(spark, data_dir, start, end, mart))


def active_users(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Count daily, weekly and monthly active devices."""
    if mart:
        return actives.count_actives_from_summary(
            _build_summary(spark, data_dir, start, end, mart)
        )
    return actives.active_users(
        ExtractWindow.of(start, end).rows_of(read_events(spark, data_dir))
    )


def time_spent(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Return the mean session duration per day and division, in units of ten seconds."""
    return measures.time_spent(
        _build_summary(spark, data_dir, start, end, mart, keep=False)
    )


def revenue_overcount_audit(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    mart: str | None = None,
) -> DataFrame:
    """Measure how much reported revenue exceeds the revenue of deduplicated orders."""
    return measures.compute_revenue_overcount(
        _build_summary(spark, data_dir, start, end, mart, keep=False)
    )


def extract_window_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input data volume of each run listed in `extract_params`."""
    runs = read_input(spark, data_dir, "extract_params")
    return volumes.compute_window_volumes(read_events(spark, data_dir), runs)
