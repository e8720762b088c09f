"""Generate random tables of synthetic test data.

Values are drawn from low-cardinality lists so that rows often share a timestamp, session or order,
and often fall exactly on or just beside a rule's threshold.
"""

import json
from datetime import date
from decimal import Decimal
from random import Random

from tests.support import make_delivery, make_event

DAYS = (
    *("2022-09-30", "2022-10-01", "2022-10-02", "2024-09-01", "2024-09-30"),
    *(
        "2024-10-01",
        "2024-10-01",
        "2024-10-01",
        "2024-10-02",
        "2024-10-02",
        "2024-10-08",
    ),
    *("2024-10-30", "2024-10-31", "2024-11-01"),
)
SECONDS = (
    0,
    0,
    0.000001,
    1,
    59.999999,
    60,
    899,
    900,
    1800,
    1800.000001,
    3600,
    3600.000002,
    43200,
)
NAMES = (
    *(
        "session_start",
        "session_start",
        "App_Open",
        "first_open",
        "x_first_open",
        "app_remove",
    ),
    *(
        "install_referrer",
        "login",
        "user_engagement",
        "User_Engagement",
        "view_item",
        "view_item",
    ),
    *(
        "PDP_detail_view",
        "carousel_item_view",
        "add_to_cart",
        "ADD_TO_CART",
        "add_to_cart_click",
    ),
    *(
        "buy_now",
        "viewing_cart",
        "viewing_cart",
        "viewing_checkout",
        "pay_now",
        "purchase",
    ),
    *("ecommerce_purchase", "ecommerce_purchase", "Ecommerce_Purchase", " purchase"),
    *(
        "webview_event",
        "web_analytics_event",
        "notification_receive",
        "Notification_Receive",
    ),
    *("notification_dismiss", "ÉCRAN", "", None),
)
ITEMS = (
    "mob-1",
    "phn-2",
    "tv-3",
    "dis-4",
    "dis-covergsm",
    "ref-5",
    "gift",
    " tv-6",
    "가방",
    "",
)
CAMPAIGNS = (
    "sem-1",
    "pla-ecomm-2",
    "eml-3",
    "afl-4",
    "smf-5",
    "van-6",
    "50%_off",
    "",
    "😀-7",
)
AMOUNTS = ("1,234.50", "99", " 12.5 ", "-3.5", "1e3", "n/a", "", "9999999999999999")
PARAMETERS = (
    "[{app_build, {null, null, 7.1}}, {quantity, {2, null, null}}, {quantity, {2, null, null}}]",
    "[{note, {null, 1.5, a, b\nc}}, {note, {null, null, null}}, {empty, {, , }}, {cut, {null, nu",
    "store_name\n",
    "",
)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    events = generate_messy_events(rng, 1500)
    late_events = [
        *generate_messy_events(rng, 100),
        *(_near_duplicate(rng, row) for row in events[:150:3] * 2),
    ]
    return {
        "app_events": events,
        "late_app_events": [
            make_delivery(n, row, rng.randrange(2)) for n, row in enumerate(late_events)
        ],
        "landed_lines": [
            _make_landed_line(rng, n, row) for n, row in enumerate(events[:200])
        ],
        "dashboard_visits": [
            _make_visit(rng, n, row) for n, row in enumerate(events[::15])
        ],
        "extract_params": [
            _make_run(3, "2024-10-02", "2024-10-08"),
            _make_run(1, "2024-09-30", "2024-10-31"),
            _make_run(4, "2024-10-31", "2024-10-30"),
            _make_run(7, "2024-02-29", "2024-03-01"),
        ],
        "channel_rule_drafts": [
            _make_draft_rule(rng, rule_id) for rule_id in range(40)
        ],
        "item_labels": [
            {
                "item": item,
                "division": rng.choice(("IM", "im", None)),
                "held_out": n % 3 == 0,
            }
            for n, item in enumerate(ITEMS)
        ],
    }


def generate_messy_events(rng: Random, count: int) -> list[dict]:
    events = []
    while len(events) < count:
        if events and rng.random() < 0.3:
            events.append(_near_duplicate(rng, rng.choice(events)))
        else:
            events.append(_random_event(rng))
    return events


def _random_event(rng: Random) -> dict:
    def choice_or_none(probability, *choices):
        return rng.choice(choices) if rng.random() < probability else None

    def items_or_none(probability):
        return choice_or_none(
            probability, ",".join(rng.choices(ITEMS, k=rng.randint(1, 4)))
        )

    event_name = rng.choice(NAMES)
    day = rng.choice(DAYS)
    device_index = rng.randrange(9)
    device = {0: None, 1: ""}.get(device_index, f"d{device_index}")
    session = (
        f"{device}-{day}" if rng.random() < 0.85 else rng.choice((None, "", "reused"))
    )
    order_probability = 0.9 if "purchase" in str(event_name).lower() else 0.05
    row = make_event(
        event_name,
        rng.choice(SECONDS),
        day=day,
        device=device,
        session=session,
        webview_event_name=choice_or_none(
            0.2, "pageview_home", "Pageview_Home", "scroll"
        ),
        user_id=choice_or_none(0.7, "9", "9", "10", "", str(device_index)),
        platform=choice_or_none(0.95, "iOS", "iOS", "iOS", "iOS", "Android", "ios"),
        app_open_user_engagement=choice_or_none(0.4, "1", "1", "0", " 1"),
        cid=choice_or_none(0.1, *CAMPAIGNS) or choice_or_none(0.005, "x-epp", ""),
        utm_medium=choice_or_none(0.1, "organic", "Organic", "cpc", ""),
        utm_campaign=choice_or_none(0.005, "stepping"),
        store_id=choice_or_none(0.01, "", "st-1"),
        currentmode=choice_or_none(0.015, "b2b")
        or choice_or_none(0.7, "b2c", "b2c", "B2C"),
        acct_type=choice_or_none(0.002, "brand_account"),
        max_event_params=choice_or_none(0.5, *PARAMETERS),
        transaction_id=choice_or_none(
            order_probability, "", *(f"t{n}" for n in range(60))
        ),
        value=choice_or_none(order_probability, *AMOUNTS),
        line_items=items_or_none(order_probability),
        item_id=items_or_none(0.6),
        line_item_id=items_or_none(0.3),
        sku=items_or_none(0.1),
        product_family=items_or_none(0.1),
        url=choice_or_none(0.5, "https://shop.example/a,b", "tv-page", "mob-page"),
    )
    if event_name == "login" and device_index % 3:
        row["event_name"] = "search"
    for column in (
        "min_event_timestamp_micros",
        "max_event_time_est",
        "max_event_time_pst",
    ):
        row[column] = choice_or_none(0.9, row[column])
    return row


def _near_duplicate(rng: Random, row: dict) -> dict:
    """Copy a row, keeping its event timestamp and randomizing up to eight other columns."""
    replacements = _random_event(rng)
    del replacements["max_event_timestamp_micros"]
    return row | dict(rng.sample(list(replacements.items()), rng.randrange(9)))


def _make_landed_line(rng: Random, line_id: int, row: dict) -> dict:
    text = json.dumps(row, default=str, ensure_ascii=line_id % 2 == 0)
    malformed_lines = (
        text[:-1],
        None,
        text.replace("-10-", "-13-"),
        text.replace('s": 1', 's": -1'),
    )
    text = rng.choice(malformed_lines) if rng.random() < 0.2 else text
    return {
        "line_id": line_id,
        "file_name": f"export_{line_id // 50}.jsonl",
        "line_text": text,
    }


def _make_visit(rng: Random, visit_id: int, row: dict) -> dict:
    return {
        "visit_id": visit_id,
        "visit_date": date.fromisoformat(rng.choice((row["event_date"], "2024-10-02"))),
        "session_id": rng.choice(
            (row["max_session_id"],) * 4 + (None, f"other-{visit_id}")
        ),
        "order_total": rng.choice((None, Decimal("19.99"), Decimal("-5.00"))),
    }


def _make_run(run_id: int, start: str, end: str) -> dict:
    start_date = date.fromisoformat(start)
    end_date = date.fromisoformat(end)
    return {
        "run_id": run_id,
        "extract_startdate": start_date,
        "extract_enddate": end_date,
    }


def _make_draft_rule(rng: Random, rule_id: int) -> dict:
    return {
        "rule_id": rule_id,
        "priority": rng.choice((1, 2, 2, None)),
        "match_kind": rng.choice(("prefix", "contains", "suffix", "regex", None)),
        "token": rng.choice(("sem", "ecomm", "-3", "%", "_", ".", "😀", "", None)),
        "unless_token": rng.choice((None, "", "pla")),
        "channel": rng.choice(("Search", "Shopping", "Mail", None)),
    }
