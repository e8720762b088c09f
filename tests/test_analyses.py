"""Test analyses with no SQL definition against brute force, and time limits to the microsecond."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from footfall.plans.audience import jobs as audience
from footfall.plans.catalog import jobs as catalog
from footfall.plans.facts import jobs as facts
from footfall.plans.journeys import jobs as journeys
from footfall.plans.marketing import jobs as marketing
from footfall.plans.quality import jobs as quality
from footfall.sources.inputs import read_events
from tests.support import (
    assert_same_rows,
    query_reference,
    make_event,
    purchase,
    query,
    records,
    values,
)

MICROSECOND, DAY = 1e-6, 86_400


@pytest.fixture(params=["messy_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_identity_groups_match_connected_components(spark, data):
    neighbours = defaultdict(set)
    for row in query(
        data, "SELECT * FROM app_events WHERE app_instance_id IS NOT NULL"
    ):
        device = ("device", row["app_instance_id"])
        account = ("account", row["user_id"])
        neighbours[device].add(device)
        if row["user_id"]:
            neighbours[device].add(account)
            neighbours[account].add(device)

    expected, unvisited = [], set(neighbours)
    while unvisited:
        group = [unvisited.pop()]
        for node in group:
            group += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        devices = [node_id for node_type, node_id in group if node_type == "device"]
        sizes = {
            "group_devices": len(devices),
            "group_accounts": len(group) - len(devices),
        }
        expected += [
            {"app_instance_id": d, "group_id": min(devices)} | sizes for d in devices
        ]
    assert_same_rows(audience.identity_groups(spark, data), expected)


def test_removal_effects_match_simulated_markov_chain(spark, data):
    paths = defaultdict(lambda: ["Start"])
    sessions = query_reference(data, "session_facts")
    for row in sorted(
        sessions, key=lambda row: (row["start_micros"], row["max_session_id"])
    ):
        if (
            row["app_instance_id"] is not None
            and paths[row["app_instance_id"]][-1] != "Order"
        ):
            paths[row["app_instance_id"]] += [row["channel_group3"], "Order"][
                : 1 + row["ordered"]
            ]
    transitions = Counter(
        pair for path in paths.values() for pair in pairwise([*path, "End"])
    )
    visits = Counter(state for path in paths.values() for state in path)

    def simulate_conversion(removed_channel=None):
        state_probs, conversion_prob = {"Start": 1.0}, 0.0
        while sum(state_probs.values()) > 1e-13:
            prev_probs = state_probs
            state_probs = defaultdict(float)
            for (source, target), count in transitions.items():
                if target != removed_channel:
                    state_probs[target] += (
                        prev_probs.get(source, 0) * count / visits[source]
                    )
            conversion_prob += state_probs["Order"]
        return conversion_prob

    baseline = simulate_conversion()
    losses = {
        channel: baseline - simulate_conversion(channel)
        for channel in visits.keys() - {"Start", "Order"}
    }
    expected = [
        {
            "channel_group3": channel,
            "base_conversion": visits["Order"] / len(paths),
            "conversion_without": baseline - loss,
            "removal_effect": loss / baseline,
            "credit_share": loss / sum(losses.values()),
        }
        for channel, loss in losses.items()
    ]
    assert_same_rows(marketing.markov_channel_attribution(spark, data), expected)


def test_removal_effects_are_null_without_orders(spark, data_of):
    effects_df = marketing.markov_channel_attribution(
        spark, data_of(make_event("search"))
    )
    assert values(effects_df, *effects_df.columns) == [("Direct", 0.0, 0.0, None, None)]


def test_item_ranks_are_a_pagerank_fixed_point(spark, data):
    views = {
        (row["max_session_id"], row["micros"], row["item"])
        for row in query_reference(data, "shopped_items")
        if row["action"] == "view" and row["max_session_id"] is not None
    }
    edges = [
        (a[2], b[2])
        for a, b in pairwise(sorted(views))
        if a[0] == b[0] and a[2] != b[2]
    ]
    items = {view[2] for view in views}
    out_weights = Counter(source for source, _ in edges)

    ranks = records(catalog.browse_item_rank(spark, data))
    scores = {row["item"]: row["score"] for row in ranks}
    next_scores = dict.fromkeys(
        items, (1 - 0.85 * sum(map(scores.get, out_weights))) / len(items)
    )
    for source, target in edges:
        next_scores[target] += 0.85 * scores[source] / out_weights[source]
    assert_same_rows(
        ranks,
        [
            {"item": i, "out_weight": out_weights[i], "score": next_scores[i]}
            for i in items
        ],
    )


def test_device_sample_keeps_all_device_events_and_is_monotonic_in_fraction(
    spark, sample_data, tmp_path
):
    sample_df = facts.device_sample(spark, sample_data, str(tmp_path))
    sampled_ids = set(values(sample_df, "app_instance_id"))
    devices = query(
        sample_data,
        """SELECT
            app_instance_id, count(*) AS event_rows, count(DISTINCT max_session_id) AS sessions,
            min(event_date) AS first_date, max(event_date) AS last_date
        FROM app_events WHERE app_instance_id IS NOT NULL GROUP BY ALL""",
    )
    assert abs(len(sampled_ids) - 0.1 * len(devices)) <= 1.2 * len(devices) ** 0.5 + 1
    assert_same_rows(
        sample_df, [row for row in devices if row["app_instance_id"] in sampled_ids]
    )

    events = query(sample_data, "SELECT * FROM app_events")
    sampled_events = [row for row in events if row["app_instance_id"] in sampled_ids]
    assert_same_rows(read_events(spark, str(tmp_path)), sampled_events)
    assert (
        set(values(facts.device_sample(spark, str(tmp_path)), "app_instance_id"))
        == sampled_ids
    )
    larger_sample_df = facts.device_sample(spark, sample_data, fraction=0.2)
    assert set(values(larger_sample_df, "app_instance_id")) > sampled_ids


def test_attribution_lookback_is_exactly_thirty_days(spark, data_of):
    data = data_of(
        make_event("app_open", -30 * DAY - MICROSECOND, cid="afl"),
        make_event("app_open", -30 * DAY, cid="eml"),
        purchase("t1", "90", -1),
        make_event("app_open", 0, cid="sem-2"),
        purchase("t2", "90", 0, cid="sem-1"),
        purchase("t3", "90", 30 * DAY),
        purchase("t4", None, 30 * DAY + MICROSECOND),
    )
    last_touches = values(
        marketing.last_touch_attribution(spark, data), "transaction_id", "cid"
    )
    assert last_touches == [
        ("t1", "eml"),
        ("t2", "sem-1"),
        ("t3", "sem-1"),
        ("t4", None),
    ]
    linear_credits = values(
        marketing.linear_attribution(spark, data), "channel_group3", "revenue_credit"
    )
    expected = {
        "Affiliate": 45,
        "Direct": 0,
        "Email - CRM": 45 + 30,
        "Paid Search": 60 + 90,
    }
    assert dict(linear_credits) == pytest.approx(expected)


def test_cart_is_abandoned_unless_purchased_within_seven_days(spark, data_of):
    delays = {
        "before": -1,
        "at once": 0,
        "just in time": 7 * DAY,
        "late": 7 * DAY + MICROSECOND,
    }
    data = data_of(
        make_event("add_to_cart", 0, item_id=",".join(delays)),
        make_event("add_to_cart_click", 1, line_item_id="fresh"),
        *(
            purchase(item, "1", delay, line_items=item)
            for item, delay in delays.items()
        ),
    )
    abandoned = values(journeys.abandoned_carts(spark, data), "item", "still_open")
    assert abandoned == [("before", False), ("fresh", True), ("late", False)]


def test_repeat_buyer_windows_include_upper_bound(spark, data_of):
    repeat_dates = (
        "2023-01-01",
        "2023-01-31",
        "2023-02-01",
        "2024-01-01",
        "2024-01-02",
    )
    events = [
        purchase(None, "1", day=day, device=repeat_date)
        for repeat_date in repeat_dates
        for day in ("2023-01-01", repeat_date)
    ]
    cohorts_df = audience.repeat_buyer_cohorts(spark, data_of(*events))
    assert values(cohorts_df, *cohorts_df.columns) == [
        ("2023-01", 5, 4, 1, 3, (31 + 365) / 2)
    ]


def test_burst_must_span_less_than_sixty_seconds(spark, data_of):
    data = data_of(
        *(
            make_event("search", offset, device=device)
            for device in ("robot", "eager")
            for offset in range(29)
        ),
        make_event("search", 60 - MICROSECOND, device="robot"),
        make_event("search", 60, device="eager"),
    )
    actual = values(quality.suspect_devices(spark, data), "app_instance_id", "suspect")
    assert actual == [("eager", False), ("robot", True)]


def test_anomalies_match_reference_for_all_verdicts(spark, large_data):
    expected = query_reference(large_data, "daily_visit_anomalies")
    assert set(values(expected, "verdict")) == {"spike", "drop", "normal", "unknown"}
    assert_same_rows(quality.daily_visit_anomalies(spark, large_data), expected)
