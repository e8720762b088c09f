"""Test approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from footfall.plans.estimates import distributions, jobs, reach
from tests.support import query_reference, make_event, query, records, values


@pytest.fixture(params=["messy_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, abs=max(2, 0.05 * count) if count else 0)


def test_active_devices(spark, data):
    def index_by_period(rows):
        return {
            (r["grain"], r["period_start"], r["platform"]): r["active_devices"]
            for r in rows
        }

    exact = index_by_period(query_reference(data, "calendar_active_users"))
    estimates = index_by_period(records(jobs.approx_active_users(spark, data)))
    assert estimates == {period: about(count) for period, count in exact.items()}


def test_monthly_counts_merge_sketches_from_previous_runs(spark, data_of, tmp_path):
    def make_activity_data(day, *devices):
        return data_of(
            *(
                make_event("user_engagement", day=day, device=device)
                for device in devices
            )
        )

    jobs.approx_active_users(
        spark, make_activity_data("2024-10-01", "a", ""), str(tmp_path)
    )
    incremental_data = make_activity_data("2024-10-20", "a", "b")
    result_df = jobs.approx_active_users(
        spark, incremental_data, str(tmp_path), since="2024-10-20"
    )
    assert values(result_df.where("grain = 'month'"), "active_devices") == [3]


def test_funnel_rollup(spark, data):
    exact = [list(row.values()) for row in query_reference(data, "funnel_rollup")]
    estimates = {
        row[:2]: list(row[2:])
        for row in jobs.approx_funnel_rollup(spark, data).collect()
    }
    assert estimates == {tuple(row[:2]): list(map(about, row[2:])) for row in exact}


def test_channel_overlap(spark, data):
    channels = {
        row["cid"]: row["channel_group3"]
        for row in query_reference(data, "campaign_channels")
    }
    audiences = defaultdict(set)
    for row in query(data, "SELECT DISTINCT cid, app_instance_id FROM app_events"):
        if None not in row.values():
            audiences[channels[row["cid"]]].add(row["app_instance_id"])

    estimates = jobs.approx_channel_overlap(spark, data).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(audiences), 2)
    )
    for row in estimates:
        a = audiences[row.channel_a]
        b = audiences[row.channel_b]
        assert (row.devices_a, row.devices_b) == (about(len(a)), about(len(b)))
        assert row.shared_devices == pytest.approx(
            len(a & b), abs=max(2, 0.05 * len(a | b))
        )


def test_channel_overlap_when_cardinality_far_exceeds_sketch_size(spark):
    def make_audience(cid, start, end):
        device_col = F.col("id").cast("string").alias("app_instance_id")
        return spark.range(start, end).select(device_col, F.lit(cid).alias("cid"))

    events_df = make_audience("afl", 0, 300_000).union(
        make_audience("sem", 200_000, 600_000)
    )
    (row,) = reach.estimate_channel_overlap(events_df).collect()
    assert row[2:] == (
        about(300_000),
        about(400_000),
        pytest.approx(100_000, abs=30_000),
    )


def test_session_length_quantiles(spark, data):
    lengths = defaultdict(list)
    for row in query_reference(data, "session_facts"):
        seconds = (row["end_micros"] - row["start_micros"]) / 1e6
        lengths[row["session_date"][:7], row["platform"]].append(seconds)

    estimates = jobs.approx_session_length_quantiles(spark, data).collect()
    assert {row[:2]: row.sessions for row in estimates} == {
        k: len(v) for k, v in lengths.items()
    }
    for row in estimates:
        sorted_lengths = sorted(lengths[row[:2]])
        tolerance = 0.01 * row.sessions + 1
        for name, quantile in distributions.QUANTILES.items():
            min_rank = bisect_left(sorted_lengths, row[name]) + 1
            max_rank = bisect_right(sorted_lengths, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.sessions <= max_rank + tolerance
            )


def assert_frequent_items(estimates_df, exact_counts):
    total = exact_counts.total()
    rows = {row.item: row for row in estimates_df.collect()}
    assert {
        item for item in exact_counts if exact_counts[item] >= 0.005 * total
    } <= rows.keys()
    for item, row in rows.items():
        assert exact_counts[item] >= 0.004 * total
        assert row.impressions == pytest.approx(exact_counts[item], abs=0.001 * total)
        assert row.total_impressions == total


def test_frequent_items(spark, data):
    impressions = query(
        data,
        """SELECT item_id FROM app_events WHERE item_id IS NOT NULL
        AND lower(event_name) IN ('view_item', 'pdp_detail_view', 'carousel_item_view')""",
    )
    counts = Counter(
        item for row in impressions for item in row["item_id"].split(",") if item
    )
    assert_frequent_items(jobs.approx_frequent_items(spark, data), counts)


def test_frequent_items_with_more_distinct_items_than_counters(spark):
    id_col = F.col("id")
    item_col = F.when(id_col % 200 == 0, "frequent").when(id_col % 300 == 1, "almost")
    events_df = spark.range(600_000).select(
        F.lit("view_item").alias("event_name"),
        item_col.otherwise(id_col.cast("string")).alias("item_id"),
    )
    counts = Counter(
        dict.fromkeys(range(595_000), 1) | {"frequent": 3000, "almost": 2000}
    )
    assert_frequent_items(
        distributions.estimate_frequent_items(events_df, 0.005), counts
    )
