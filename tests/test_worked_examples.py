"""Small test cases with hand-calculated results, covering ties, nulls and boundary conditions."""

from datetime import date
from decimal import Decimal

import pytest

from footfall.cli import discover_jobs
from tests.support import make_delivery, make_event, purchase, values

JOBS = discover_jobs()
NOON = make_event("search")["max_event_timestamp_micros"]
SECOND = 10**6
ENGAGED = {"app_open_user_engagement": "1"}
TODAY, TOMORROW = "2024-10-02", "2024-10-03"

JOURNEY_EVENTS = (
    make_event("session_start", 0, cid="sem-1", **ENGAGED),
    make_event("First_Open", 1),
    make_event("user_engagement", 2),
    make_event("add_to_cart", 20, item_id="tv-1"),
    make_event("ADD_TO_CART", 30, item_id="mob-1,tv-2"),
    make_event("buy_now", 5, line_item_id="ref-1"),
    purchase("t1", "100", 90),
    purchase("t1", "100", 90),
    make_event("login", day=TOMORROW, session="s2"),
    make_event("app_remove", device=None, session=None),
)


@pytest.fixture
def result(spark, data_of):
    """Return a function that runs a job on events and collects all or selected columns as sorted tuples."""

    def run_job(job, *events, columns="", where="true", **tables):
        df = JOBS[job](spark, data_of(*events, **tables)).where(where)
        return values(df, *columns.split() or df.columns)

    return run_job


def test_channel_rows_count_an_order_once_per_cart_division(result):
    columns = "product_division add_to_cart_visit orders revenue"
    expected = [
        ("ALL", 1, 1, 200),
        ("HA", 0, 0, 0),
        ("IM", 1, 0, 0),
        ("Others", 0, 0, 0),
    ]
    for job in ("report_channel", "funnel_counts"):
        actual = result(
            job,
            *JOURNEY_EVENTS,
            columns=columns,
            where="channel_group3 = 'Paid Search'",
        )
        assert actual == [*expected, ("VD", 1, 1, 200)]
    assert result("revenue_overcount_audit", *JOURNEY_EVENTS) == [
        (TODAY, "B2C", 2, 200, 1, 100, 2.0)
    ]


def test_visitor_counts_apply_login_retroactively_and_exclude_null_devices(result):
    actual = result("visitor_counts", *JOURNEY_EVENTS, where="product_division = 'ALL'")
    assert [row[4:] for row in actual] == [(1, 0, 1, 1, 1, 1, 1), (0,) * 7]


def test_weekly_active_users_include_later_days_and_require_a_platform(result):
    same_week = make_event("user_engagement", day="2024-10-06", device="d2")
    next_week = make_event("user_engagement", day="2024-10-07", device="d3")
    events = (
        make_event("search"),
        same_week,
        next_week,
        make_event("user_engagement", platform=None),
    )
    actual = result("active_users", *events, where=f"event_date = '{TODAY}'")
    assert [row[2:] for row in actual] == [
        (None, "2024-W40", "2024-10", 1, None, None),
        ("iOS", "2024-W40", "2024-10", 0, 1, 2),
    ]


def test_computes_first_cart_adds_and_daily_session_attributes(result):
    assert result("cart_add_index", *JOURNEY_EVENTS) == [
        (TODAY, "s1", "B2C", "IM", "Paid Search", NOON + 30 * SECOND),
        (TODAY, "s1", "B2C", "VD", "Paid Search", NOON + 20 * SECOND),
    ]
    assert result("session_days", *JOURNEY_EVENTS) == [
        (None, TODAY, "Direct", "B2C", "LOGOUT", False, False, 0, None),
        ("s1", TODAY, "Paid Search", "B2C", "LOGIN", True, True, 2, NOON + 20 * SECOND),
        ("s2", TOMORROW, "Direct", "B2C", "LOGIN", False, False, 0, None),
    ]


def test_stage_audit_shows_dropped_rows_and_fan_out(result):
    assert {
        stage: metrics
        for stage, *metrics in result("report_stage_audit", *JOURNEY_EVENTS)
    } == {
        "raw_window": [10, 9, 2, 1, 1, None],
        "item_events": [5, 5, None, 1, None, None],
        "session_channels": [1, 1, 1, None, None, None],
        "order_revenue": [1, 1, None, None, 1, 100],
        "purchase_history": [1, 1, None, 1, None, None],
        "enriched_events": [11, 10, 2, 1, 1, 200],
        "consolidated_events": [10, 10, 2, 1, 1, 100],
        "cart_add_index": [2, 2, 1, None, None, None],
        "mart_rows": [18, 18, 2, 1, 1, 200],
        "daily_mart": [18, 18, 2, 1, 1, 200],
        "traffic_report": [16, 16, None, None, None, 200],
    }


def test_reversed_window_still_has_a_lookback(result):
    runs = [
        {
            "run_id": 1,
            "extract_startdate": date(2024, 2, 29),
            "extract_enddate": date(2024, 10, 2),
        },
        {
            "run_id": 2,
            "extract_startdate": date(2024, 10, 9),
            "extract_enddate": date(2024, 10, 3),
        },
    ]
    assert result("extract_window_volumes", *JOURNEY_EVENTS, extract_params=runs) == [
        (1, date(2022, 2, 28), date(2024, 10, 1), 9, 1, 0),
        (2, date(2022, 10, 9), date(2024, 10, 2), 0, 0, 2),
    ]


def test_earlier_classification_rules_take_precedence(result):
    view = make_event(
        "view_item", item_id="dis-1,dis-covergsm,watch-iot,TV", cid="assembly-ppc"
    )
    appliances = [("dis-1", "VD"), ("dis-covergsm", "HA")]
    assert result("appliance_items", view) == appliances
    assert result("item_divisions", view) == [
        ("TV", "Others"),
        *appliances,
        ("watch-iot", "Others"),
    ]
    campaign_events = (
        view,
        view,
        make_event(None, cid="pla-ppc"),
        make_event("search", cid=""),
    )
    assert result("campaign_channels", *campaign_events) == [
        ("", "Other External Campaign", 1),
        ("assembly-ppc", "Paid Search", 2),
        ("pla-ppc", "PLA", 1),
    ]
    assert result(
        "unclassified_values", *campaign_events, columns="kind place raw_value sessions"
    ) == [
        ("campaign", 1, "", 1),
        ("item", 1, "TV", 1),
        ("item", 2, "watch-iot", 1),
    ]


def test_notification_filter_is_case_sensitive(result):
    events = [
        make_event("notification_dismiss"),
        make_event(None),
        make_event("Notification_Dismiss", store_id=""),
    ]
    events.append(make_event("LOGIN", currentmode="B2B"))
    assert result(
        "classified_events", *events, columns="event_name login_status biz_type"
    ) == [
        ("LOGIN", "LOGIN", "unknown"),
        ("Notification_Dismiss", None, "EPP"),
    ]


def test_delivery_delays_distinguish_corrections_from_missing_events(result):
    logged = make_event("search", day="2024-11-04", device=None)
    missing = purchase("t", "1", day="2024-11-02")
    late_events = [
        make_delivery(1, logged),
        make_delivery(2, logged),
        make_delivery(3, missing),
    ]
    assert result("delivery_delays", logged, logged, late_app_events=late_events) == [
        (1, 2, 0, 0),
        (3, 1, 1, 1),
    ]


def test_sessions_break_campaign_ties_by_smallest_id(result):
    events = [
        make_event("search", 5, cid="sem"),
        make_event("view_item", 5, cid="afl", platform=None),
    ]
    events.append(make_event("login", 0, day=TOMORROW, currentmode="b2b"))
    last_event_micros = NOON + 86_400 * SECOND
    assert result("session_facts", *events, make_event("search", session=None)) == [
        (
            "s1",
            TODAY,
            "d1",
            "iOS",
            "Affiliate",
            "SMB",
            NOON + 5 * SECOND,
            last_event_micros,
            False,
            True,
            False,
            False,
        )
    ]
    assert result("stream_session_state", *events) == [
        ("s1", "afl", "Affiliate", "SMB", "LOGIN", last_event_micros)
    ]


def test_orders_are_deduplicated_using_max_amount(result):
    events = [
        purchase("t1", "1,000.5", 9, cid="sem"),
        purchase("t1", "7", day=TOMORROW, user_id="10"),
    ]
    events.append(purchase("t2", "n/a", session=None, user_id="9", day=TOMORROW))
    assert result(
        "order_facts",
        *events,
        columns="transaction_id order_date max_session_id revenue",
    ) == [
        ("t1", TODAY, "s1", 1001),
        ("t2", TOMORROW, None, None),
    ]
    assert result("device_profiles", *events) == [
        ("d1", TODAY, TOMORROW, 2, 1, 3, "9", 2, 1001, 0)
    ]
    assert result("channel_revenue", *events, where="channel_group3 != 'Total'") == [
        (TODAY, "Paid Search", 1, 1, 1001, 1001.0),
        (TOMORROW, "Direct", 0, 1, 0, None),
    ]
    other_session_view = make_event("view_item", session="s2", cid="sem", **ENGAGED)
    actual = result(
        "campaign_performance",
        *events,
        other_session_view,
        make_event("search", 10, cid="afl"),
    )
    assert actual == [("sem", "Paid Search", 2, 1, 1, 1, 0, 1, 1, 1001)]


def test_channel_falls_back_to_utm_without_campaign_id(result):
    events = [
        make_event("search", utm_medium="organic"),
        make_event("search", 1, cid="van-1"),
    ]
    events += [
        make_event("search", session="s2", utm_medium="organic_web"),
        make_event("search", session="s3"),
    ]
    assert result("session_channels_with_utm", *events) == [
        ("s1", "Vanity", "cid"),
        ("s2", "Natural Search", "utm"),
        ("s3", "Direct", "none"),
    ]


def test_draft_rules_match_literally_and_sort_null_priorities_last(result):
    columns = ("rule_id", "priority", "match_kind", "token", "unless_token", "channel")
    rules = [
        (1, None, "contains", "sem", None, "Last"),
        (3, 1, "prefix", "sem", "", "Tied"),
        (2, 1, "suffix", "-a", "x", "First"),
        (4, 0, "contains", "s.m", None, "Wildcard"),
        (5, 0, "contains", "", None, "Empty"),
    ]
    cids = ["sem-a", "sem-a", "sem-x-a", "a-sem", "afl"]
    events = [
        make_event("search", session=str(i), cid=cid) for i, cid in enumerate(cids)
    ]
    drafts = [dict(zip(columns, rule)) for rule in rules]
    assert result("channel_rule_draft_impact", *events, channel_rule_drafts=drafts) == [
        ("Affiliate", "Unmatched", 1, 1),
        ("Paid Search", "First", 2, 1),
        ("Paid Search", "Last", 1, 1),
        ("Paid Search", "Tied", 1, 1),
    ]


def test_notification_response_must_be_after_receipt_and_within_one_hour(result):
    notifications = [
        make_event("notification_receive", offset) for offset in (-1, 0, 0, 3000, 3600)
    ]
    assert result(
        "notification_response", *notifications, make_event("app_open", 3600)
    ) == [(TODAY, 4, 2, 0.5, 2100.0)]


def test_calendar_weeks_span_year_boundary_and_rolling_windows_expire(result):
    events = [
        make_event("user_engagement", day=day) for day in ("2022-12-31", "2023-01-01")
    ]
    weekly_rows = result("calendar_active_users", *events, where="grain = 'week'")
    assert weekly_rows == [("week", date(2022, 12, 26), "iOS", 1, 2, 2 / 7)]
    rolling_counts = [
        row[1:]
        for row in result(
            "rolling_active_users", *events, make_event(None, day="2023-01-31")
        )
    ]
    assert rolling_counts == [(1, 1, 1)] * 2 + [(0, 1, 1)] * 6 + [(0, 0, 1)] * 23 + [
        (0, 0, 0)
    ]


def test_uninstall_takes_precedence_on_tie_and_reinstall_counts_once(result):
    events = [
        make_event("first_open"),
        make_event("app_remove"),
        make_event("first_open", device="d2"),
    ]
    events += [
        make_event("install_referrer", day=TOMORROW, device=device)
        for device in ("d1", "d2", None)
    ]
    assert result("installs_and_removals", *events) == [
        (TODAY, "iOS", 2, 1, 1),
        (TOMORROW, "iOS", 2, 0, 2),
    ]


def test_retention_weeks_are_relative_to_install_date(result):
    events = [
        make_event("first_open"),
        make_event("first_open", device="d2"),
        make_event("first_open", day="2024-10-20"),
    ]
    events += [
        make_event("user_engagement", day=f"2024-10-{day}")
        for day in ("01", "08", "16")
    ]
    cohort_week = date(2024, 9, 30)
    assert result("install_retention", *events) == [
        (cohort_week, 0, 2, 1, 0.5),
        (cohort_week, 2, 2, 1, 0.5),
    ]


def test_cohort_value_includes_only_purchases_within_completed_horizons(result):
    events = [
        make_event("first_open", cid="sem"),
        make_event("first_open", device="d2", session=None),
    ]
    events += [
        purchase(day, "10", day=f"2024-10-{day}") for day in ("01", "08", "09", "31")
    ]
    assert result("install_cohort_value", *events) == [
        ("2024-10", "Direct", 7, 1, 0, 0, 0, 0.0),
        ("2024-10", "Direct", 30, 1, 0, 0, 0, 0.0),
        ("2024-10", "Paid Search", 7, 1, 1, 1, 10, 10.0),
        ("2024-10", "Paid Search", 30, 1, 1, 3, 30, 30.0),
    ]


def test_late_event_splits_account_history_interval(result):
    events = [
        make_event("search", offset, user_id=user)
        for offset, user in ((0, "7"), (1, ""), (2, "7"), (9, "7"))
    ]
    late_events = [
        make_delivery(1, make_event(None, 5, user_id="10")),
        make_delivery(2, make_event(None, 5, user_id="9")),
    ]
    t0, t2, t5, t9 = (NOON + offset * SECOND for offset in (0, 2, 5, 9))
    assert result("device_account_history", *events, late_app_events=late_events) == [
        ("d1", 1, "7", t0, t2, t5),
        ("d1", 2, "9", t5, t5, t9),
        ("d1", 3, "7", t9, t9, None),
    ]


def test_missing_session_id_is_inferred_from_nearest_event_preferring_earlier(result):
    logged = [
        make_event("a", 0, session="z"),
        make_event("b", 20, session="y"),
        make_event("c", 20, session="x"),
    ]
    repairable = [
        make_event("d", 10, session=""),
        make_event(None, 19, session=None),
        make_event("e", 1820, session=None),
    ]
    unrepairable = [
        make_event("f", 1821, session=""),
        make_event("notification_dismiss", session=None),
    ]
    columns = "event_name max_session_id basis gap_micros"
    actual = result(
        "session_id_repair",
        *logged,
        *repairable,
        *unrepairable,
        columns=columns,
        where="basis != 'logged'",
    )
    assert actual == [
        (None, "x", "inferred", -SECOND),
        ("d", "z", "inferred", 10 * SECOND),
        ("e", "x", "inferred", 1800 * SECOND),
        ("f", None, "none", None),
        ("notification_dismiss", None, "none", None),
    ]


def test_ordered_funnel_allows_ties_but_excludes_out_of_order_steps(result):
    events = [
        make_event("view_item", 5, **ENGAGED),
        make_event("add_to_cart", 5),
        make_event("viewing_cart", 4),
    ]
    events += [
        make_event("pay_now", 9),
        make_event("search", 1, session="s2", **ENGAGED),
        make_event("view_item", session="s2"),
    ]
    expected_steps = [
        (1, 2, None),
        (2, 1, 0.5),
        (3, 1, 1.0),
        (4, 0, 0.0),
        (5, 0, None),
        (6, 0, None),
    ]
    assert result("ordered_funnel", *events) == [
        (TODAY, *step) for step in expected_steps
    ]


def test_cube_distinguishes_null_platform_from_subtotal(result):
    events = (purchase("t", "1", platform=None), make_event("search", session="s2"))
    columns = "pooled platform sessions devices conversion"
    actual = result("funnel_cube", *events, columns=columns, where="pooled IN (11, 15)")
    assert actual == [
        (11, None, 1, 1, 1.0),
        (11, "iOS", 1, 1, 0.0),
        (15, None, 2, 1, 0.5),
    ]


def test_transitions_break_ties_by_name_and_deduplicate_events(result):
    events = [
        make_event("b"),
        make_event("A"),
        make_event("a"),
        make_event("notification_dismiss", 1),
        make_event("b", 3),
    ]
    assert result("event_transitions", *events) == [
        ("a", "b", 1, 1, 1.0, 0.0),
        ("b", None, 1, 1, 0.5, None),
        ("b", "b", 1, 1, 0.5, 3.0),
    ]


def test_thirty_minute_threshold_is_inclusive(result):
    events = [
        make_event("add_to_cart", -1e-6),
        make_event("add_to_cart"),
        purchase("t", "1", 1800),
    ]
    assert result("cart_outcomes", *events) == [
        ("s1", NOON - 1, None),
        ("s1", NOON, NOON + 1800 * SECOND),
    ]
    visits = result(
        "inactivity_visits", *events, make_event("search", 3601, session=None)
    )
    assert [visit[3:] for visit in visits] == [(3, 1), (1, 0)]


def test_sliding_windows_include_start_and_exclude_end(result):
    events = [
        make_event("user_engagement"),
        make_event("user_engagement", 899),
        make_event("user_engagement", device=None),
    ]
    expected = [
        (NOON - quarter_hours * 900 * SECOND, "iOS", 1)
        for quarter_hours in (3, 2, 1, 0)
    ]
    assert result("stream_hourly_active_devices", *events) == expected


def test_top_items_break_ties_by_code_and_exclude_unviewed_items(result):
    events = [
        make_event("view_item", item_id="tv-b,,tv-a,tv-a"),
        purchase("t", "1", line_items="tv-b,tv-c"),
    ]
    actual = result("top_items_by_division", *events)
    assert actual == [
        ("2024-10", "VD", 1, "tv-a", 1, 0, 0),
        ("2024-10", "VD", 2, "tv-b", 1, 0, 1),
    ]


def test_allocates_order_revenue_to_items_and_finds_frequent_baskets(result):
    events = [
        purchase("t1", "90", line_items="tv-1,tv-1,mob-1"),
        purchase("t1", "9", line_items="tv-2"),
    ]
    events += [
        purchase("t2", "5", line_items=","),
        purchase("t3", None, line_items="mob-1,tv-1"),
    ]
    events.append(purchase("t4", "1", line_items="tv-3"))
    allocations = [("IM", 2, 2, 30.0), ("Others", 1, 0, 5.0), ("VD", 3, 4, 61.0)]
    assert result("division_revenue", *events) == [
        (TODAY, *allocation) for allocation in allocations
    ]
    assert result("frequent_baskets", *events) == [
        ("mob-1,tv-1", 2, 2, pytest.approx(1.5))
    ]


def test_tagging_coverage_counts_whitespace_but_not_empty_strings(result):
    events = (
        make_event("Search", cid=" ", sku=""),
        make_event("search", cid="", device=None),
    )
    assert result("tagging_coverage", *events) == [
        ("2024-10", "iOS", "search", 2, 2, 0.5, 1, 0, 0.5, 1, 0)
    ]


def test_parameter_profile_prefers_strings_to_numbers_and_skips_truncated_entries(
    result,
):
    raw_params = "[{k, {1, 2.5, null}}, {k, {1, null, a,\nb}}, {K, {null, null, null}}, {k, {1, null"
    actual = result(
        "event_parameter_profile", make_event("Search", max_event_params=raw_params)
    )
    assert actual == [("search", "K", 1, 0, None), ("search", "k", 2, 2, "1")]


def test_dashboard_reconciliation_reports_each_discrepancy_type(result):
    day = date(2024, 10, 2)
    next_day = date(2024, 10, 3)
    session_dates = [
        ("s1", day),
        ("s1", next_day),
        ("s2", next_day),
        ("s4", next_day),
        (None, day),
        (None, day),
    ]
    visits = [
        {
            "visit_id": i,
            "session_id": session,
            "visit_date": visit_date,
            "order_total": Decimal(i),
        }
        for i, (session, visit_date) in enumerate(session_dates)
    ]
    events = [
        make_event("search", session=session) for session in ("s1", "s2", "s3", None)
    ]
    assert result("dashboard_reconciliation", *events, dashboard_visits=visits) == [
        (day, "date_differs", 1, 1, 2),
        (day, "log_only", 1, 0, 0),
        (day, "matched", 1, 2, 1),
        (day, "untagged", 2, 2, 9),
        (next_day, "dashboard_only", 1, 1, 3),
    ]
