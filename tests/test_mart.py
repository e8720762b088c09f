"""Test the mart stages on small event logs with hand-computed expected results."""

from footfall.plans.mart import jobs
from tests.support import make_event, purchase, values, write_rows


def test_item_list_is_selected_by_event_type_and_padded_to_longest(spark, data_of):
    home_page = {"webview_event_name": "Pageview_Home", "url": "a,b"}
    data = data_of(
        make_event("View_Item", 1, item_id="x,,x"),
        make_event("buy_now", 2, line_item_id="y", sku="1,2"),
        make_event("add_to_cart", 3, sku=""),
        make_event("search", 4, sku="1,2", **home_page),
        make_event("search", 5, **home_page),
        make_event("webview_event", 6, sku="z"),
    )
    assert values(jobs.item_events(spark, data), "event_name", "item") == [
        ("View_Item", ""),
        ("View_Item", "x"),
        ("add_to_cart", None),
        ("buy_now", None),
        ("buy_now", "y"),
        ("search", "a,b"),
    ]


def test_first_touch_breaks_ties_by_cid_and_sorts_null_timestamps_last(spark, data_of):
    data = data_of(
        make_event("search", 0, cid="afl", max_event_time_est=None),
        make_event("notification_receive", 5, cid="eml"),
        make_event(None, 5, cid="dis"),
        make_event("search", 0, day="2024-09-30", cid="sem"),
    )
    assert values(jobs.session_channels(spark, data), "channel_group3") == ["Display"]


def test_revenue_joins_to_events_of_max_user_id_per_order(spark, data_of):
    data = data_of(
        purchase("t", "10", 1, user_id="9"),
        purchase("t", "20", 2, user_id="10"),
        purchase("t", "30", 3, user_id="9", event_name="purchase"),
        make_event("search", 4, transaction_id="t", user_id="9"),
    )
    assert values(jobs.order_revenue(spark, data), "user_id", "revenue") == [("9", 20)]
    enriched_rows = values(
        jobs.enriched_events(spark, data), "transaction_id", "revenue"
    )
    assert enriched_rows == [(None, None), ("t", 20), ("t", 20), ("t", 20)]


def test_rows_with_same_timestamp_share_items_unless_device_is_null(spark, data_of):
    data = data_of(
        make_event("view_item", session="a", item_id="tv-1,tv-2"),
        make_event("VIEW_ITEM", session="b", item_id="mob-1"),
        make_event("view_item", session="c", item_id="mob-1", device=None),
    )
    rows = values(
        jobs.consolidated_events(spark, data), "unique_session_id", "product_division"
    )
    assert rows == [("a", "IM"), ("a", "VD"), ("b", "IM"), ("b", "VD"), ("c", "Others")]


def test_notification_propagates_items_but_not_login_or_business_type(spark, data_of):
    page = {"webview_event_name": "pageview_home", "url": "tv-page", "sku": "1"}
    data = data_of(
        make_event(
            "notification_receive", acct_type="brand_account", currentmode="b2b", **page
        ),
        make_event("Notification_Receive"),
    )
    columns = ("product_division", "login_status", "biz_type")
    for job in (jobs.consolidated_events, jobs.mart_rows):
        assert values(job(spark, data), *columns) == [("VD", "LOGOUT", "B2C")]


def test_login_status_propagates_by_device_then_by_session(spark, data_of):
    data = data_of(
        make_event("login", day="2024-10-20", device="a", session="1"),
        make_event("search", device="a", session="2"),
        make_event("search", device="b", session="2"),
        make_event("search", device="b", session="3"),
        make_event("search", device="a", session=None, currentmode="b2b"),
    )
    columns = ("unique_session_id", "app_instance_id", "login_status", "biz_type")
    assert values(jobs.mart_rows(spark, data), *columns) == [
        (None, "a", "LOGOUT", "B2C"),
        ("1", "a", "LOGIN", "B2C"),
        ("2", "a", "LOGIN", "B2C"),
        ("2", "b", "LOGIN", "B2C"),
        ("3", "b", "LOGOUT", "B2C"),
    ]


def test_rows_fan_out_per_cart_division_and_purchase_date(spark, data_of):
    data = data_of(
        make_event("first_open", 0),
        make_event("add_to_cart", 10, item_id="tv-1,mob-1"),
        make_event("add_to_cart", 11, item_id="ref-1", currentmode=None),
        make_event("viewing_cart", 25),
        purchase("t1", "5", day="2023-01-01"),
        purchase("t2", "5", day="2023-06-01"),
    )
    cart_views_df = jobs.daily_mart(spark, data).where("event_name = 'viewing_cart'")
    columns = (
        "product_division",
        "event_date_t3",
        "first_open_visit",
        "timespenttotal",
    )
    assert values(cart_views_df, *columns) == [
        ("IM", "2023-01-01", 4, 2.5),
        ("IM", "2023-06-01", 4, 2.5),
        ("VD", "2023-01-01", 4, 2.5),
        ("VD", "2023-06-01", 4, 2.5),
    ]


def test_started_session_events_reads_only_daily_files_in_window(spark, tmp_path):
    files = {
        "app_events_20241001": [make_event("app_open", day="2024-10-01")] * 2,
        "app_events_20241002": [
            make_event("search"),
            make_event("App_Open", session="s2"),
        ],
        "backup_20241002": [make_event("login")],
    }
    for name, rows in files.items():
        write_rows(tmp_path / f"{name}.parquet", "app_events", rows)
    (tmp_path / "app_events_20241101.parquet").write_text(
        "outside the window, so never opened"
    )

    event_names = values(
        jobs.started_session_events(spark, str(tmp_path)), "event_name"
    )
    assert event_names == ["app_open", "app_open", "search"]
    assert jobs.started_session_events(
        spark, str(tmp_path), "2020-01-01", "2020-01-02"
    ).isEmpty()
