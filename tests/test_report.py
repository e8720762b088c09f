"""Test report metrics and publishing."""

import json
from collections import defaultdict
from datetime import date

import pytest

from footfall.definitions import defined_results, build_definition_sql
from footfall.plans.ingest.jobs import purchase_history_upsert
from footfall.plans.mart.jobs import daily_mart
from footfall.plans.report import jobs, publish
from footfall.plans.report.layout import REPORT_COLUMNS, REPORT_KEY
from footfall.sources.inputs import read_events, read_input
from tests.support import (
    assert_same_rows,
    query_reference,
    make_delivery,
    make_event,
    purchase,
    query,
    records,
    values,
    write_tables,
)


def get_report_key(row):
    return tuple(row[name] for name in REPORT_KEY)


def read_as_dashboard(spark, path, *extra_columns):
    """Read the published report directly from Parquet, as a dashboard would."""
    df = spark.read.parquet(str(path))
    return df.select(
        *(df[name].cast(dtype) for name, dtype in REPORT_COLUMNS.items()),
        *extra_columns,
    )


def test_funnel_metrics_from_install_to_order(spark, data_of):
    data_dir = data_of(
        make_event("session_start", 0, cid="sem-1", app_open_user_engagement="1"),
        make_event("first_open", 1),
        make_event("user_engagement", 2, acct_type="brand_account"),
        make_event("view_item", 10, item_id="tv-1"),
        make_event("viewing_cart", 15),
        make_event("add_to_cart", 20, item_id="tv-1"),
        make_event("viewing_cart", 20),
        make_event("add_to_cart", 30, item_id="mob-1"),
        purchase("t1", "1,000", 90),
    )
    report = {
        get_report_key(row)[3:]: row
        for row in records(jobs.report_daily_run(spark, data_dir))
    }

    grand_total = report["ALL", "Total"]
    metrics_not_equal_to_one = {
        name: n for name, n in grand_total.items() if isinstance(n, int) and n != 1
    }
    assert metrics_not_equal_to_one == {
        "bounce": 0,
        "checkout_page_visit": 0,
        "revenue": 2000,
        "adobe_app_exist_ordered_visitor": 0,
        "time_spent": 9,
    }
    assert report["VD", "Paid Search"]["cart_page_visit"] == 1
    assert report["IM", "Paid Search"]["cart_page_visit"] == 0
    assert report["Others", "Total"]["app_install"] == 0
    assert report["ALL", "Paid Search"]["adobe_app_active_user"] == 0


def test_revenue_is_counted_per_cart_screen_mode_and_original_division(spark, data_of):
    page_fields = {
        "webview_event_name": "pageview_home",
        "sku": "",
        "transaction_id": "t",
        "user_id": "7",
    }
    data_dir = data_of(
        purchase("t", "10", day="2024-10-31", session="s2"),
        make_event("add_to_cart", 1, item_id="ref-1"),
        make_event("viewing_cart", 2, url="tv-page", **page_fields),
        make_event("viewing_cart", 2, url="mob-page", currentmode=None, **page_fields),
    )
    totals_df = jobs.report_total(spark, data_dir).where(
        "event_date_local = '2024-10-02'"
    )
    assert values(totals_df, "product_division", "revenue") == [("ALL", 40), ("HA", 40)]


def test_existing_buyer_lookback_is_exactly_two_years(spark, data_of):
    prior_purchase_dates = {
        "just inside": ["2022-02-28"],
        "just outside": ["2022-02-27"],
        "both": ["2022-02-27", "2024-02-28"],
        "none": [],
    }
    events = [
        purchase(f"{case} {day}", "1", day=day, device=case, session=day, platform=case)
        for case, days in prior_purchase_dates.items()
        for day in [*days, "2024-02-29"]
    ]
    buyers_df = jobs.new_vs_existing_buyers(
        spark, data_of(*events), "2024-02-01", "2024-02-29"
    )
    leap_day_df = buyers_df.where(
        "event_date = '2024-02-29' AND product_division = 'ALL'"
    )
    assert values(leap_day_df, "platform", *buyers_df.columns[-2:]) == [
        ("both", 1, 1),
        ("just inside", 0, 1),
        ("just outside", 1, 0),
        ("none", 1, 0),
    ]


def test_time_spent_rounds_half_to_even_and_skips_unstarted_sessions(spark, data_of):
    events = [
        make_event(name, offset, session=str(duration), platform=f"{duration:02}")
        for duration in (5, 15, 25)
        for name, offset in (("app_open", 0), ("search", duration))
    ]
    late_start = make_event("app_open", 1, session="late", platform="late")
    time_spent_df = jobs.time_spent(spark, data_of(*events, late_start)).where(
        "product_division = 'ALL'"
    )
    assert values(time_spent_df, "platform", "time_spent") == [
        ("05", 0),
        ("15", 2),
        ("25", 2),
    ]


def test_report_across_year_boundary_is_sorted_by_report_key(spark, sample_data):
    rows = records(jobs.traffic_report(spark, sample_data, "2022-12-01", "2024-01-31"))
    assert_same_rows(
        rows, query_reference(sample_data, "traffic_report", "2022-12-01", "2024-01-31")
    )
    assert rows == sorted(
        rows, key=lambda row: [(part is None, part) for part in get_report_key(row)]
    )


def test_report_ignores_duplicates_and_row_order_and_subtotals_reconcile(
    spark, messy_data, data_of
):
    events = records(read_events(spark, messy_data))
    rows = records(jobs.traffic_report(spark, data_of(*reversed(events), *events[::3])))
    assert_same_rows(rows, query_reference(messy_data, "traffic_report"))

    report = {get_report_key(row): row for row in rows}
    for column, subtotal_label in (
        ("product_division", "ALL"),
        ("channel_group3", "Total"),
    ):
        rows_by_subtotal_key = defaultdict(list)
        for row in rows:
            if row[column] != subtotal_label:
                rows_by_subtotal_key[
                    get_report_key(row | {column: subtotal_label})
                ].append(row)
        for key, detail_rows in rows_by_subtotal_key.items():
            visits = values(detail_rows, "pdp_visit")
            assert max(visits) <= report[key]["pdp_visit"] <= sum(visits)
            assert report[key]["revenue"] == sum(values(detail_rows, "revenue"))


def test_rerun_overwrites_only_partitions_in_its_window(spark, data_of, tmp_path):
    initial_dir = data_of(
        *(make_event("search", day=f"2024-10-0{n}") for n in (1, 2, 3))
    )
    jobs.traffic_report(spark, initial_dir, output=str(tmp_path))
    rerun_dir = data_of(make_event("search", platform="Android"))
    jobs.traffic_report(spark, rerun_dir, "2024-10-02", "2024-10-03", str(tmp_path))

    stored_rows = values(
        read_as_dashboard(spark, tmp_path), "event_date_local", "platform"
    )
    assert stored_rows == [("2024-10-01", "iOS")] * 4 + [("2024-10-02", "Android")] * 4


def test_daily_run_reads_lookback_from_stored_purchase_history(
    spark, messy_data, tmp_path
):
    events = records(read_events(spark, messy_data))
    history_path = str(tmp_path / "history")
    purchase_history_upsert(
        spark, write_tables(tmp_path / "all", app_events=events), history_path
    )
    daily_events = [row for row in events if row["event_date"] == "2024-10-02"]

    report_df = jobs.report_daily_run(
        spark,
        write_tables(tmp_path / "today", app_events=daily_events),
        history=history_path,
    )
    assert_same_rows(
        report_df,
        query_reference(messy_data, "traffic_report", "2024-10-02", "2024-10-02"),
    )


def test_reports_match_reference_after_mart_rebuild(spark, messy_data, tmp_path):
    for _ in range(2):
        daily_mart(spark, messy_data, output=str(tmp_path))
    for job in (
        jobs.report_from_mart,
        jobs.traffic_report,
        jobs.active_users,
        jobs.time_spent,
    ):
        assert_same_rows(
            job(spark, "not read", mart=str(tmp_path)),
            query_reference(messy_data, job.__name__),
        )


def expected_backfill_rows(data_dir, runs):
    rows = []
    for run_id, window in runs:
        rows = [
            row for row in rows if row["event_date_local"] not in map(str, window.days)
        ]
        report = query_reference(data_dir, "traffic_report", window.start, window.end)
        rows += [row | {"run_id": run_id} for row in report]
    return rows


def test_backfill_resumes_after_failure(spark, messy_data, tmp_path, monkeypatch):
    runs = publish.plan_runs(read_input(spark, messy_data, "extract_params"))
    events_df = read_events(spark, messy_data)
    table = publish.backfill_table(spark, tmp_path)
    original_summarize_log = publish.summarize_log

    def fail_on_second_run(events_df, window, *args):
        if window == runs[1].window:
            raise RuntimeError("stopped")
        return original_summarize_log(events_df, window, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(publish, "summarize_log", fail_on_second_run)
        publish.backfill(events_df, runs, table)
    assert_same_rows(table.read(), expected_backfill_rows(messy_data, runs[:1]))

    assert publish.backfill(events_df, runs, table) == [3, 4, 7]
    assert publish.backfill(events_df, runs, table) == []
    backfilled_df = jobs.report_backfill(spark, messy_data, str(tmp_path))
    assert_same_rows(backfilled_df, expected_backfill_rows(messy_data, runs))
    assert_same_rows(read_as_dashboard(spark, tmp_path, "run_id"), backfilled_df)


def test_restatement_reports_each_change_once(spark, messy_data, tmp_path):
    corrected_dir = write_tables(
        tmp_path / "data", app_events=query_reference(messy_data, "late_rows_merge")
    )
    before = {
        get_report_key(row): row
        for row in query_reference(messy_data, "traffic_report")
    }
    after = {
        get_report_key(row): row
        for row in query_reference(corrected_dir, "traffic_report")
    }

    def get_row_state(key):
        if key in before and key in after:
            return "same" if before[key] == after[key] else "changed"
        return "added" if key in after else "removed"

    output = str(tmp_path / "report")
    expected = [
        row | {"row_state": get_row_state(key)} for key, row in (before | after).items()
    ]
    assert set(values(expected, "row_state")) == {"added", "removed", "changed", "same"}
    assert_same_rows(
        jobs.report_restatement(spark, messy_data, output=output), expected
    )
    assert_same_rows(read_as_dashboard(spark, output), list(after.values()))

    unchanged_rows = [row | {"row_state": "same"} for row in after.values()]
    assert_same_rows(
        jobs.report_restatement(spark, messy_data, output=output), unchanged_rows
    )


def test_late_event_restates_other_days_in_same_month(spark, data_of):
    late_event = make_event(
        "user_engagement", day="2024-10-20", device="d2", session="s2"
    )
    data_dir = data_of(
        make_event("user_engagement"), late_app_events=[make_delivery(1, late_event)]
    )
    (changed_row,) = (
        jobs.report_restatement(spark, data_dir)
        .where("row_state = 'changed'")
        .collect()
    )
    assert (
        changed_row.event_date_local,
        changed_row.adobe_app_monthly_active_user,
    ) == ("2024-10-02", 2)


def test_unstarted_sessions_still_contribute_items_prices_and_history(spark, data_of):
    data_dir = data_of(
        make_event("app_open", app_open_user_engagement="1"),
        purchase("t", "1", 5),
        purchase("t", "70", 5, session="unstarted", line_items="mob-1"),
        make_event(
            "App_Open",
            session="unstarted",
            acct_type="brand_account",
            app_open_user_engagement="1",
        ),
        purchase("old", "1", day="2024-10-01", session=None),
    )
    totals_df = jobs.report_started_sessions(spark, data_dir).where(
        "channel_group3 = 'Total'"
    )
    (row,) = totals_df.where("product_division = 'ALL'").collect()
    assert (row.shopper_visit, row.adobe_app_login_unique_visitor) == (1, 0)
    # Filtered-out rows still contribute the order's price, a second division and a second purchase date.
    assert (row.revenue, row.adobe_app_exist_ordered_visitor) == (70 * 2 * 2, 1)


def test_started_only_mart_matches_started_sessions_report(
    spark, sample_data, tmp_path
):
    enriched_events_sql = defined_results()["enriched_events"].read_text()
    started_filter_sql = """-- uses: started_session_events
        AND max_session_id IN (SELECT max_session_id FROM started_session_events)"""
    expected = query(
        sample_data,
        build_definition_sql(
            "traffic_report", enriched_events=enriched_events_sql + started_filter_sql
        ),
    )
    daily_mart(spark, sample_data, output=str(tmp_path), started_only=True)
    assert_same_rows(
        jobs.report_from_mart(spark, "not read", mart=str(tmp_path)), expected
    )
    assert_same_rows(jobs.report_started_sessions(spark, sample_data), expected)


def test_nightly_refresh_applies_late_correction_idempotently(spark, data_of, tmp_path):
    original_event, corrected_event = (
        purchase("t", value, day="2024-11-05") for value in ("900", "90")
    )
    # The second line is a synthetic malformed record.
    raw_lines = [json.dumps(original_event, default=str), "{cut off"]
    landed_lines = [
        {"line_id": n, "file_name": "a", "line_text": text}
        for n, text in enumerate(raw_lines)
    ]
    data_dir = data_of(
        make_event("search"),
        landed_lines=landed_lines,
        late_app_events=[make_delivery(1, corrected_event)],
    )
    for _ in range(2):
        report_df = jobs.nightly_refresh(spark, data_dir, output=str(tmp_path))
        assert set(values(report_df, "event_date_local", "revenue")) == {
            ("2024-10-02", 0),
            ("2024-11-05", 90),
        }
        assert values(read_events(spark, str(tmp_path)), "value") == [None, "90"]
        assert (
            values(spark.read.parquet(f"{tmp_path}/quarantine.parquet"), "line_text")
            == raw_lines[1:]
        )


def test_publication_records_snapshot_per_run_despite_failure(
    spark, data_of, tmp_path, monkeypatch
):
    runs = [
        {
            "run_id": run_id,
            "extract_startdate": date(2024, 10, start_day),
            "extract_enddate": date(2024, 10, end_day),
        }
        for run_id, start_day, end_day in ((1, 9, 9), (2, 1, 2), (5, 2, 3), (6, 3, 1))
    ]
    orders = [
        purchase(str(n), str(n), day=f"2024-10-0{n}", device=str(n)) for n in (1, 2, 3)
    ]
    data_dir = data_of(*orders, extract_params=runs)
    original_store = publish.store

    def store_then_fail(report_df, days, table, run_id):
        original_store(report_df, days, table, run_id)
        if run_id == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(publish, "store", store_then_fail)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.dashboard_publication(spark, data_dir, str(tmp_path))
    snapshots_df = jobs.dashboard_publication(spark, data_dir, str(tmp_path))
    assert values(
        snapshots_df, "run_id", "revenue", "source_run_id", "day_state", "report_rows"
    ) == [
        *((2, day, 2, "added", 4) for day in (1, 2)),
        *((5, 1, 2, "kept", 4), (5, 2, 5, "replaced", 4), (5, 3, 5, "added", 4)),
        *(
            (6, day, source_run_id, "kept", 4)
            for day, source_run_id in ((1, 2), (2, 5), (3, 5))
        ),
    ]
