"""Streaming results must match the reference queries regardless of file arrival order or restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footfall.cli import discover_jobs
from footfall.plans.ingest.jobs import late_rows_merge, raw_log_load
from footfall.sources.table import Table
from footfall.streaming import jobs
from footfall.streaming.feed import Pace
from tests.support import (
    add_file,
    assert_same_rows,
    query_reference,
    make_delivery,
    make_event,
    purchase,
    query,
    unreadable,
    values,
    write_rows,
    write_tables,
)

STREAMING_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__ == jobs.__name__
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1, buckets=2)


@pytest.fixture(scope="module")
def stopping_outputs():
    """Yield a set of output paths. Streams writing to them fail right after each new table commit."""
    outputs, original_record = set(), Table._record

    def record_and_fail(table, progress):
        is_new = not table.has_reached(progress)
        original_record(table, progress)
        if is_new and str(Path(table.path).parent) in outputs:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_record", record_and_fail)
        yield outputs


@pytest.fixture(scope="module")
def corrected_logs(spark, tmp_path_factory):
    """Return the data directories of a merged event log and a plain copy of its expected rows.

    The merged log contains an order corrected from 900 to 90 and uncommitted files.
    """
    start = make_event("session_start")
    original = purchase("t", "900", 5, session="other", platform="?")
    corrected = purchase("t", "90", 5)
    base_dir = tmp_path_factory.mktemp("corrected")
    other_events = [
        start,
        make_event("add_to_cart", 1, session="s2"),
        make_event("user_engagement", session="s2"),
    ]
    raw_dir = write_tables(
        base_dir / "raw",
        app_events=[*other_events, original],
        late_app_events=[make_delivery(1, corrected)],
    )
    log_path = base_dir / "merged" / "app_events.parquet"
    late_rows_merge(spark, raw_dir, str(log_path))
    for staging_dir in ("_temporary/0", ".spark-staging-1/event_date=2024-10-02"):
        write_rows(
            log_path / staging_dir / "part-0.parquet",
            "app_events",
            [purchase("u", "5", device="x")],
        )
    return str(log_path.parent), write_tables(
        base_dir / "plain", app_events=[*other_events, corrected]
    )


@pytest.fixture
def arrive(spark, data_of, tmp_path):
    """Return a function that adds a file of events, resumes a stream and returns its result."""
    data_dir = data_of()

    def append_and_resume(job, *events):
        add_file(data_dir, "app_events", events)
        return job(spark, data_dir, output=str(tmp_path))

    return append_and_resume


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_late_data_duplicates_and_restarts(
    spark, messy_data, tmp_path, stopping_outputs, side_by_side, name
):
    def check(name):
        events = query(messy_data, "SELECT * FROM app_events")
        output = str(tmp_path / name)
        data_dir = write_tables(tmp_path / f"{name} data", app_events=events[::2])
        add_file(data_dir, "app_events", events[100:])

        def resume():
            return STREAMING_JOBS[name](
                spark, data_dir, output=output, pace=ONE_FILE_PER_BATCH
            )

        assert_same_rows(resume(), query_reference(data_dir, name))

        add_file(data_dir, "app_events", events[:120])
        stopping_outputs.add(output)
        table_count = len(list(Path(output).glob("*/_progress")))
        failure_count = 0
        while True:
            try:
                result_df = resume()
                break
            except StreamingQueryException as exc:
                failure_count += 1
                assert (
                    "stopped by the test" in str(exc) and failure_count <= table_count
                )
        assert failure_count == table_count
        assert_same_rows(result_df, query_reference(messy_data, name))

    side_by_side(check)


@pytest.mark.parametrize("name", [*STREAMING_JOBS, "started_session_events"])
def test_superseded_and_uncommitted_files_are_not_read(
    spark, corrected_logs, side_by_side, name
):
    merged_dir, expected_dir = corrected_logs
    side_by_side(
        lambda name: assert_same_rows(
            discover_jobs()[name](spark, merged_dir),
            query_reference(expected_dir, name),
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_clean_events",
        "stream_session_state",
        "stream_cart_to_purchase",
        "stream_inactivity_visits",
    ],
)
def test_late_and_new_rows_rewrite_only_affected_partitions(
    spark, tmp_path, side_by_side, name
):
    def make_cart_add(day, key, offset_seconds=0):
        return make_event(
            "add_to_cart",
            key + offset_seconds,
            day=f"2024-10-0{day}",
            device=f"d{key}",
            session=f"{day}-{key}",
        )

    def check(name):
        events = [make_cart_add(day, key) for day in (1, 3, 5) for key in range(12)]
        data_dir = write_tables(tmp_path / f"{name} data", app_events=events)
        output = tmp_path / name
        STREAMING_JOBS[name](spark, data_dir, output=str(output))
        initial_files = set(output.rglob("part-*.parquet"))
        add_file(
            data_dir, "app_events", [make_cart_add(1, 0, 60), make_cart_add(5, 0, 60)]
        )
        with unreadable(file for file in initial_files if "2024-10-03" in str(file)):
            STREAMING_JOBS[name](spark, data_dir, output=str(output))
        assert len({file.parent for file in initial_files if not file.exists()}) <= 2
        assert_same_rows(
            STREAMING_JOBS[name](spark, data_dir, output=str(output)),
            query_reference(data_dir, name),
        )

    side_by_side(check)


def test_file_with_an_old_modification_time_is_still_read(spark, data_of, tmp_path):
    data_dir = data_of(make_event("search"))
    jobs.stream_clean_events(spark, data_dir, str(tmp_path))
    add_file(data_dir, "app_events", [make_event("login")])
    os.utime(max(Path(data_dir, "app_events.parquet").iterdir()), (86_400, 86_400))
    assert jobs.stream_clean_events(spark, data_dir, str(tmp_path)).count() == 2


def test_processing_time_trigger_reads_new_files_until_stopped(spark, data_of):
    data_dir = data_of(make_event("pay_now"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_daily_funnel, spark, data_dir, pace=Pace(every="1 second")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            stream.processAllAvailable()
            (new_file,) = Path(
                data_of(make_event("pay_now", session="s2")), "app_events.parquet"
            ).iterdir()
            new_file.rename(Path(data_dir, "app_events.parquet", "next.parquet"))
            stream.processAllAvailable()
        finally:
            stream.stop()
    assert values(future.result(), "checkout_page_visit") == [2]


def test_stream_reads_incrementally_loaded_log(spark, data_of, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output = str(tmp_path / "stream")
    for line_id, day in enumerate(["2024-11-04", "2024-11-05"]):
        event_json = json.dumps(make_event("search", day=day), default=str)
        lines = [{"line_id": line_id, "file_name": day, "line_text": event_json}]
        raw_log_load(spark, data_of(landed_lines=lines), landing_dir)
        clean_df = jobs.stream_clean_events(spark, landing_dir, output)
    assert values(clean_df, "event_date") == ["2024-11-04", "2024-11-05"]


def test_late_event_merges_two_visits_across_midnight(arrive):
    midnight = 43_200
    job = jobs.stream_inactivity_visits
    initial_events = [
        make_event("search", midnight - 1800),
        make_event("search", midnight + 1800, session="b"),
    ]
    assert values(arrive(job, *initial_events), "instants") == [1, 1]
    merged_df = arrive(job, make_event("search", midnight, session=None))
    assert values(merged_df, "instants", "logged_sessions") == [(3, 2)]


def test_late_purchase_matches_cart_add_from_previous_day(arrive):
    midnight = 43_200
    job = jobs.stream_cart_to_purchase
    assert values(
        arrive(job, make_event("add_to_cart", midnight - 10)), "purchase_micros"
    ) == [None]
    ((added_micros, purchase_micros),) = values(
        arrive(job, purchase("t", "1", midnight + 1790)),
        "added_micros",
        "purchase_micros",
    )
    assert purchase_micros - added_micros == 1800 * 10**6


def test_moving_order_to_earlier_date_removes_empty_date(arrive):
    columns = ("order_date", "unpriced_orders", "revenue")
    job = jobs.stream_daily_revenue
    assert values(arrive(job, purchase("t", "n/a")), *columns) == [("2024-10-02", 1, 0)]
    earlier_purchase = purchase("t", "70", day="2024-09-01")
    assert values(arrive(job, earlier_purchase), *columns) == [("2024-09-01", 0, 70)]


def test_late_purchase_reclassifies_new_buyer_as_existing(arrive):
    job = jobs.stream_buyer_status
    assert values(
        arrive(job, purchase("t", "1", day="2024-02-29")), "buyer_status"
    ) == ["new"]
    updated_df = arrive(job, purchase("t", "1", day="2022-02-28"))
    assert values(updated_df, "event_date", "buyer_status") == [
        ("2022-02-28", "new"),
        ("2024-02-29", "existing"),
    ]


def test_late_price_and_purchase_history_update_other_report_dates(arrive, data_of):
    order = purchase("t", "10")
    late_events = [
        purchase("t", "25", day="2024-10-31"),
        purchase("old", "1", day="2023-01-01"),
    ]
    arrive(jobs.stream_traffic_report, order)
    report_df = arrive(jobs.stream_traffic_report, *late_events)
    assert_same_rows(
        report_df, query_reference(data_of(order, *late_events), "traffic_report")
    )

    # The updated price is counted once per purchase date: the historical purchase's and this order's.
    first_day_df = report_df.where("event_date_local = '2024-10-02'")
    assert values(
        first_day_df.where("adobe_app_exist_ordered_visitor > 0"), "revenue"
    ) == [2 * 25]


def test_single_event_update_avoids_full_log_scan(spark, data_of, tmp_path, rows_read):
    def make_visit_events(day, device):
        ids = {
            "day": f"2024-10-{day:02}",
            "device": f"d{device}",
            "session": f"{day}-{device}",
        }
        return [
            make_event("user_engagement", offset, app_open_user_engagement="1", **ids)
            for offset in range(10)
        ]

    events = [
        row
        for day in range(1, 21)
        for n in range(150)
        for row in make_visit_events(day, 100 * day + n)
    ]
    data_dir = data_of(*events)
    jobs.stream_traffic_report(spark, data_dir, output=str(tmp_path))
    # This event marks the device's previous-day session as logged in and moves its own session
    # to a different weekly aggregate.
    late_event = make_event(
        "login", 99, day="2024-10-08", device="d800", session="8-800", currentmode="b2b"
    )
    add_file(data_dir, "app_events", [late_event])
    with rows_read() as stages:
        report_df = jobs.stream_traffic_report(spark, data_dir, output=str(tmp_path))
    assert (
        0
        < sum(scanned for tasks in stages.values() for scanned, _ in tasks)
        < len(events) / 4
    )
    assert_same_rows(report_df, query_reference(data_dir, "traffic_report"))


def test_new_events_are_shuffled_only_for_visit_aggregation(
    spark, data_of, rows_shuffled
):
    events = [make_event("search", i / 100) for i in range(5000)]
    data_dir = data_of(*events)
    shuffle_counts = rows_shuffled(lambda: jobs.stream_traffic_report(spark, data_dir))
    assert sum(shuffle_counts) < 2.5 * len(events)
