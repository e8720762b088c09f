"""Test the stored event log's partition layout and the shuffle cost of updating it."""

from footfall.plans.ingest import jobs, late
from footfall.plans.ingest.log import (
    align_to_log_schema,
    log_table,
    get_or_create_log_table,
)
from footfall.sources.inputs import read_events, read_input
from tests.support import make_delivery, make_event, values

OLD, NEW = "2023-03-06", "2024-10-02"
EVENTS = [
    make_event("search", 3600 * hour, day=day)
    for day in (OLD, NEW)
    for hour in (-9, -3, 3, 9)
]


def test_historical_day_has_one_partition_per_tier(spark, data_of, tmp_path):
    tier_sizes_df = jobs.log_archival(spark, data_of(*EVENTS), output=str(tmp_path))
    assert values(tier_sizes_df, "tier", "event_rows") == [("archive", 4), ("live", 4)]
    assert len(list(tmp_path.glob(f"*/event_date={OLD}/from_second=*"))) == 2
    assert len(list(tmp_path.glob(f"*/event_date={NEW}/from_second=*"))) == 4


def test_corrections_apply_to_historical_days_at_either_partition_granularity(
    spark, data_of, tmp_path
):
    date_corrections = [
        make_delivery(n, EVENTS[n] | {"event_date": "2024-01-01"}) for n in (1, 6)
    ]
    data_dir = data_of(*EVENTS, late_app_events=date_corrections)
    events_df = read_events(spark, data_dir)
    log_table(spark, f"{tmp_path}/short").replace(align_to_log_schema(events_df))
    for granularity in ("long", "short"):
        table = get_or_create_log_table(spark, f"{tmp_path}/{granularity}", events_df)
        late.merge_deliveries(table, read_input(spark, data_dir, "late_app_events"))
        assert (
            values(table.read(), "event_date")
            == [OLD] * 3 + ["2024-01-01"] * 2 + [NEW] * 3
        )


def test_merge_shuffles_unmatched_rows_at_most_once(
    spark, data_of, tmp_path, rows_shuffled
):
    events = [make_event("search", offset) for offset in range(5000)]
    data_dir = data_of(
        *events, late_app_events=[make_delivery(1, events[0] | {"cid": "new"})]
    )
    table = get_or_create_log_table(
        spark, str(tmp_path / "log"), read_events(spark, data_dir)
    )
    deliveries_df = read_input(spark, data_dir, "late_app_events")
    assert sum(
        rows_shuffled(lambda: late.merge_deliveries(table, deliveries_df))
    ) < 1.1 * len(events)
    assert values(table.read(), "cid") == [None] * 4999 + ["new"]
