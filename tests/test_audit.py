"""Test that the audit report is computed from the materialized stages."""

from footfall.plans.report.audit import materialize_stages, compute_stage_metrics
from footfall.sources.inputs import read_events
from footfall.window import DEFAULT_END, DEFAULT_START, ExtractWindow
from tests.support import assert_same_rows, query_reference, records

STAGE_DEPENDENCIES = {
    "enriched_events": {
        "raw_window",
        "item_events",
        "session_channels",
        "order_revenue",
    },
    "cart_add_index": {"consolidated_events"},
    "mart_rows": {"consolidated_events", "cart_add_index", "purchase_history"},
    "daily_mart": {"mart_rows"},
}


def test_stages_match_reference_and_read_materialized_inputs(
    spark, messy_data, tmp_path, monkeypatch
):
    events_df = read_events(spark, messy_data)
    sources = []
    original_write = type(events_df).write.fget

    def spy_write(df):
        sources.append({file.split("/")[-2] for file in df.inputFiles()})
        return original_write(df)

    monkeypatch.setattr(type(events_df), "write", property(spy_write))
    stages = materialize_stages(
        events_df, ExtractWindow.of(DEFAULT_START, DEFAULT_END), str(tmp_path)
    )
    assert [
        stage
        for stage, upstream in STAGE_DEPENDENCIES.items()
        if upstream not in sources
    ] == []
    for stage in stages.keys() - {"raw_window"}:
        assert_same_rows(records(stages[stage]), query_reference(messy_data, stage))


def test_stage_metrics_do_not_shuffle_full_rows(spark, task_metrics):
    df = spark.range(20_010).selectExpr(
        "sha2(string(id % 20000), 512) AS url", "2L AS revenue"
    )
    with task_metrics(
        lambda task: task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
    ) as shuffle_bytes:
        actual = compute_stage_metrics({"wide": df}).collect()
    assert actual == [("wide", 20_010, 20_000, None, None, None, 40_020)]
    assert sum(map(sum, shuffle_bytes.values())) < 20_000 * 128 / 4
