"""Test the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from footfall import ExtractWindow
from footfall.operators.grouping import top_n_per_group
from footfall.operators.lookup import lookup
from footfall.operators.pagerank import compute_transition_weights, step
from footfall.operators.timeline import (
    TIME_BUCKET_MICROS,
    RunningAggregate,
    with_running_aggregates,
)
from footfall.plans.mart import jobs as mart
from footfall.plans.mart.events import deduplicate_events
from footfall.plans.mart.orders import order_revenue
from footfall.plans.mart.visits import aggregate_visits
from footfall.plans.report.jobs import traffic_report
from footfall.session import configured
from footfall.sources.inputs import read_events
from footfall.sources.scratch import Scratch
from footfall.sources.table import Table
from tests.support import assert_same_rows, query_reference

ROWS = 300_000

# Simulate a large input with a few megabytes: disable broadcast joins and force partition splits.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).otherwise(row_id % 5000)
    return spark.range(ROWS, numPartitions=20).select(key.alias("key"), row_id)


def assert_no_skew(df):
    """Assert that the row count matches `hot_rows` and each output partition holds under 10%."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert partition_sizes.total() == ROWS
    assert max(partition_sizes.values()) < ROWS / 10


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, sample_data, plan_of):
    plan = plan_of(mart.session_channels(spark, sample_data))
    assert re.search(
        r"PushedFilters: .*\(event_date,2024-10-01\).*\(event_date,2024-10-31\)", plan
    )
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 4


def test_date_partitions_outside_window_are_pruned(
    spark, messy_data, tmp_path, plan_of
):
    table = Table(spark, tmp_path / "app_events.parquet", "event_date")
    table.append(read_events(spark, messy_data))
    plan = plan_of(mart.purchase_history(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*>= 2022-10-01.*<= 2024-10-30", plan)


def test_visit_aggregation_uses_two_shuffles_without_text_columns(
    spark, sample_data, scratch, plan_of
):
    events_df = ExtractWindow.of("2024-10-01", "2024-10-31").rows_of(
        read_events(spark, sample_data)
    )
    plan = plan_of(
        aggregate_visits(
            deduplicate_events(
                events_df, scratch.keep(order_revenue(events_df), "orders")
            )
        )
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert len(exchange_inputs) == 2
    assert not any(re.search("params|item|url", columns) for columns in exchange_inputs)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_splits_a_hot_key(as_if_large, hot_rows, how):
    lookup_df = hot_rows.groupBy("key").agg(F.max("id").alias("last"))
    assert_no_skew(lookup(hot_rows, lookup_df, ["key"], how))


def test_running_total_splits_a_hot_key(as_if_large, hot_rows):
    timestamped_df = hot_rows.withColumn(
        "time", F.col("id") * (TIME_BUCKET_MICROS // 1000)
    )
    assert_no_skew(
        with_running_aggregates(
            timestamped_df,
            ["key"],
            ["time"],
            {"seen": RunningAggregate(F.sum, F.lit(1))},
        )
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, as_if_large, hot_rows, tmp_path
):
    table = Table(spark, tmp_path, "day")
    day = F.date_from_unix_date((F.col("key") % 30).cast("int"))
    table.append(hot_rows.withColumn("day", day))
    assert len(table.read(["1969-12-31"]).inputFiles()) > 5


def test_top_n_applies_partial_limit_before_shuffle(hot_rows, plan_of):
    plan = plan_of(top_n_per_group(hot_rows, ["key"], [F.desc("id")], 10))
    assert "row_number(), 10, Partial" in plan


def test_report_matches_reference_without_broadcast_joins(
    spark, as_if_large, messy_data
):
    assert_same_rows(
        traffic_report(spark, messy_data), query_reference(messy_data, "traffic_report")
    )


def test_page_rank_step_avoids_skew_from_teleports_dangling_nodes_and_hub(
    spark, as_if_large, scratch, rows_read
):
    node, num_nodes = F.col("id"), 100_000
    target = F.when(node % 2 == 1, 0)
    to_hub_df, from_hub_df = (
        spark.range(num_nodes).select(*endpoints)
        for endpoints in ((node, target), (node * 0, node))
    )
    links_df = (
        to_hub_df.union(from_hub_df)
        .toDF("source", "target")
        .withColumn("weight", F.lit(1))
    )
    nodes_df = links_df.groupBy("source").agg(F.count("target").alias("out_weight"))
    transitions_df = scratch.keep(
        compute_transition_weights(links_df, nodes_df, 0.85).repartition(40), "moves"
    )
    scores_df = scratch.keep(nodes_df.withColumn("score", F.lit(1.0)), "scores")
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    ), rows_read() as stages:
        step(scores_df, transitions_df, 0.15).write.format("noop").mode(
            "overwrite"
        ).save()
    assert len(stages) > 2
    for tasks in stages.values():
        shuffle_row_counts = [row_count for _, row_count in tasks]
        assert max(shuffle_row_counts) <= min(
            3 * median(shuffle_row_counts), num_nodes / 5
        )


@pytest.mark.parametrize("job", [mart.consolidated_events, mart.cart_add_index])
def test_stage_views_scan_event_log_at_most_four_times(
    spark, sample_data, plan_of, monkeypatch, job
):
    plans, original_keep = [], Scratch.keep

    def record_plan_and_keep(scratch, df, stage):
        plans.append(plan_of(df))
        return original_keep(scratch, df, stage)

    monkeypatch.setattr(Scratch, "keep", record_plan_and_keep)
    plans.append(plan_of(job(spark, sample_data)))
    assert 0 < len(re.findall(r"Location: .*app_events", "".join(plans))) <= 4


def test_page_rank_step_does_not_broadcast(spark, scratch, plan_of):
    links_df = spark.range(1000).selectExpr(
        "id % 50 AS source", "id div 20 AS target", "1 AS weight"
    )
    nodes_df = links_df.groupBy("source").agg(F.count("target").alias("out_weight"))
    transitions_df = scratch.keep(
        compute_transition_weights(links_df, nodes_df, 0.85), "moves"
    )
    scores_df = step(
        step(nodes_df.withColumn("score", F.lit(1.0)), transitions_df, 0.15),
        transitions_df,
        0.15,
    )
    assert len(scores_df.collect()) == 50
    assert "Broadcast" not in plan_of(scores_df)
