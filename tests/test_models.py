"""Test model accuracy on held-out data and check for target leakage."""

from collections import Counter, defaultdict
from itertools import islice, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from footfall.plans.models import jobs, propensity, related
from footfall.plans.models.recommendations import POPULARITY_WEIGHT, AFFINITY_SMOOTHING
from footfall.plans.models.segments import _fit_best_kmeans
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

CUTOFF = "2024-10-25"


def test_propensity_meets_auc_and_calibration_thresholds(spark, large_data, tmp_path):
    scored = records(
        jobs.purchase_propensity(spark, large_data, output=f"{tmp_path}/model")
    )
    held_out = [
        row
        for row in query_reference(large_data, "session_facts")
        if row["session_date"] >= CUTOFF
    ]
    assert values(scored, "max_session_id", "ordered") == values(
        held_out, "max_session_id", "ordered"
    )

    scores, labels = (
        np.array([row[name] for row in scored]) for name in ("score", "ordered")
    )
    margins = scores[labels][:, None] - scores[~labels]
    assert (np.sign(margins).mean() + 1) / 2 >= 0.58
    assert abs(scores.mean() - labels.mean()) <= 0.03
    assert PipelineModel.load(f"{tmp_path}/model").stages


def test_propensity_features_do_not_leak_future_events(spark, data_of, scratch):
    past = [
        make_event("app_open", -9000, session="s0"),
        make_event("add_to_cart", -8000, session="s0"),
    ]
    start_event = make_event("app_open", 0)
    future = [
        make_event("add_to_cart", 0, session="s2", app_open_user_engagement="1"),
        purchase("t", "5", 1, cid="sem", platform="Android", device="d0"),
        purchase("t", "5", 2, session="s0"),
    ]

    def get_features(*events):
        features_df = propensity.build_session_features(
            read_events(spark, data_of(*events)), scratch
        )
        return values(features_df.where("max_session_id = 's1'"), *propensity.FEATURES)

    assert (
        get_features(*past, start_event, *future)
        == get_features(*past, start_event)
        != get_features(start_event)
    )


def test_propensity_scores_without_training_data(spark, data_of):
    sparse_event = make_event(None, day="2024-10-30", device=None, platform=None)
    (score,) = values(jobs.purchase_propensity(spark, data_of(sparse_event)), "score")
    assert 0 <= score <= 1


def test_segments_converge_with_low_within_cluster_variance(spark, large_data):
    rows = jobs.device_segments(spark, large_data).collect()
    counts = defaultdict(lambda: np.zeros(4, int))
    for row in query_reference(large_data, "session_facts"):
        if row["app_instance_id"] is not None:
            counts[row["app_instance_id"]] += [
                1,
                row["viewed"],
                row["added"],
                row["ordered"],
            ]
    assert {row[0]: row[1:5] for row in rows} == {
        key: tuple(n) for key, n in counts.items()
    }

    points = np.log1p([row[1:5] for row in rows])
    segments = np.array([r.segment for r in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_segment_count_matches_distinct_device_profiles_up_to_k(spark, data_of, kinds):
    events = [
        make_event(
            "search",
            device=f"{num_sessions}{suffix}",
            session=f"{num_sessions}{suffix}{i}",
        )
        for num_sessions in range(1, kinds + 1)
        for suffix in "ab"
        for i in range(num_sessions)
    ]
    assignments = set(
        values(jobs.device_segments(spark, data_of(*events)), "sessions", "segment")
    )
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 5)))


def viewed_items(data_dir):
    """Return the items each device viewed before the cutoff, and those viewed on or after it."""
    before, after = defaultdict(set), defaultdict(set)
    for row in query_reference(data_dir, "shopped_items"):
        if row["action"] == "view" and row["app_instance_id"] is not None:
            period = before if row["event_date"] < CUTOFF else after
            period[row["app_instance_id"]].add(row["item"])
    return before, after


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    train_views, test_views = viewed_items(large_data)
    viewer_counts = Counter(item for items in train_views.values() for item in items)
    popular_items = [item for item, _ in viewer_counts.most_common()]
    recommendations = defaultdict(list)
    for row in jobs.item_recommendations(spark, large_data).orderBy("place").collect():
        recommendations[row.app_instance_id].append(row)
    assert recommendations.keys() == train_views.keys()

    hits = baseline_hits = 0
    for device, rows in recommendations.items():
        items = {row.item for row in rows}
        assert [row.place for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: -row.score)
        assert len(items & viewer_counts.keys() - train_views[device]) == 10
        unseen = (item for item in popular_items if item not in train_views[device])
        hits += not test_views[device].isdisjoint(items)
        baseline_hits += not test_views[device].isdisjoint(islice(unseen, 10))
    assert hits >= 1.2 * baseline_hits


def test_recommends_remaining_items_when_device_viewed_nearly_all(spark, data_of):
    catalog = [f"item-{i}" for i in range(300)]
    data = data_of(
        make_event(
            "view_item", device="robot", session=None, item_id=",".join(catalog)
        ),
        make_event(
            "view_item", device="keen", session=None, item_id=",".join(catalog[3:])
        ),
        make_event("view_item", device=None, item_id="seen by no device"),
        make_event("view_item", day=CUTOFF, device="late", item_id="seen too late"),
    )
    actual = values(jobs.item_recommendations(spark, data), "app_instance_id", "item")
    assert actual == [("keen", item) for item in catalog[:3]]


def test_division_prediction_is_accurate_without_label_leakage(
    spark, sample_data, data_of
):
    labels = query(sample_data, "SELECT * FROM item_labels")
    predictions = records(jobs.division_prediction(spark, sample_data))
    predicted = {row["item"]: row["predicted_division"] for row in predictions}
    held_out = {row["item"]: row["division"] for row in labels if row["held_out"]}
    is_correct = [
        predicted[item] == division for item, division in held_out.items() if division
    ]
    assert np.mean(is_correct) >= 0.75
    assert all(0.25 <= row["confidence"] <= 1 for row in predictions)

    logged_items = query(
        sample_data, "SELECT unnest(string_split(item_id, ',')) AS item FROM app_events"
    )
    rule_divisions = dict(
        values(
            query_reference(sample_data, "code_divisions"), "item", "product_division"
        )
    )
    unclassified = {
        item
        for item in values(logged_items, "item")
        if item and rule_divisions[item] == "Others"
    }
    assert values(predictions, "item") == sorted(unclassified | held_out.keys())

    corrupted_labels = [
        row | {"division": "IM"} if row["held_out"] else row for row in labels
    ]
    rerun_df = jobs.division_prediction(spark, data_of(item_labels=corrupted_labels))
    assert dict(values(rerun_df, "item", "predicted_division")) == {
        i: predicted[i] for i in held_out
    }


def test_forecast_meets_error_and_interval_coverage_thresholds(spark, large_data):
    rows = jobs.visit_forecast(spark, large_data).collect()
    visits = query_reference(large_data, "daily_visit_anomalies")
    last_week = values(visits, "visit_date", "platform", "shopper_visit")[-14:]
    assert sorted(row[:3] for row in rows) == last_week
    assert all(0 <= row.low <= row.forecast <= row.high for row in rows)
    assert sum(abs(row.forecast - row.actual) for row in rows) <= 0.2 * sum(
        r.actual for r in rows
    )
    assert sum(row.low <= row.actual <= row.high for row in rows) >= 10


def test_forecast_ignores_data_in_forecast_horizon(spark, messy_data, data_of):
    train_events = query(
        messy_data, "SELECT * FROM app_events WHERE event_date < '2024-10-08'"
    )
    with_horizon_df, without_horizon_df = (
        jobs.visit_forecast(spark, data, "2024-10-08")
        for data in (messy_data, data_of(*train_events))
    )
    assert max(values(with_horizon_df, "actual")) > 0
    assert_same_rows(with_horizon_df.drop("actual"), without_horizon_df.drop("actual"))


def test_visits_from_six_weeks_ago_affect_forecast(spark, data_of):
    def run_forecast(old_visit_count):
        daily_counts = {"2024-09-16": old_visit_count} | {
            f"2024-10-{day}": 3 for day in range(14, 28)
        }
        visits = [
            (day, str(i)) for day, count in daily_counts.items() for i in range(count)
        ]
        events = [
            make_event("app_open", day=d, session=s, app_open_user_engagement="1")
            for d, s in visits
        ]
        return values(jobs.visit_forecast(spark, data_of(*events)), "forecast")

    assert run_forecast(1) != pytest.approx(run_forecast(0), rel=1e-6)


def test_low_weight_edge_contributes_to_recommendation_score(spark, data_of):
    views = [
        make_event("view_item", offset, device=f"d{i}", session=f"s{i}", item_id=item)
        for i, next_item in enumerate(["common"] * 99 + ["rare"])
        for offset, item in enumerate(["start", next_item])
    ]
    result_df = jobs.item_recommendations(spark, data_of(*views)).where(
        "app_instance_id = 'd0'"
    )
    affinity = 1 / (100 + AFFINITY_SMOOTHING)
    popularity = POPULARITY_WEIGHT / 100
    assert values(result_df, "item", "score") == [
        ("rare", pytest.approx(affinity + popularity))
    ]


def test_kmeans_fit_raises_on_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr("footfall.plans.models.segments.MAX_STARTS", 2)
    constant_columns = {"features": array_to_vector(F.lit([1.0])), "weight": F.lit(1)}
    with pytest.raises(RuntimeError, match="empty"):
        _fit_best_kmeans(spark.range(5).withColumns(constant_columns), 2)


def test_top_k_scores_are_exact_without_shuffling_all_pairs(
    spark, data_of, rows_shuffled, monkeypatch
):
    monkeypatch.setattr(related, "LINKS_PER_SHARD", 1000)
    rng = Random(1)
    catalog = [f"item-{i}" for i in range(500)]
    view_paths = {f"d{i}": ["hub", *rng.sample(catalog, 2)] for i in range(800)}
    data = data_of(
        *(
            make_event("view_item", offset, device=device, session=device, item_id=item)
            for device, path in view_paths.items()
            for offset, item in enumerate(path)
        )
    )
    actual = []
    shuffle_counts = rows_shuffled(
        lambda: actual.extend(jobs.item_recommendations(spark, data).collect())
    )
    assert max(shuffle_counts) < len(view_paths) * len(catalog) / 10

    viewer_counts = Counter(item for path in view_paths.values() for item in path)
    edges = defaultdict(Counter)
    for a, b in (pair for path in view_paths.values() for pair in pairwise(path)):
        edges[a][b] += 1
        edges[b][a] += 1
    recommendations = defaultdict(dict)
    for device, _, item, score in sorted(actual):
        recommendations[device][item] = score
    for device, path in view_paths.items():
        scores = {
            item: count / len(view_paths) * POPULARITY_WEIGHT
            for item, count in viewer_counts.items()
        }
        for neighbours in map(edges.get, path):
            total = neighbours.total() + AFFINITY_SMOOTHING
            for item, weight in neighbours.items():
                scores[item] += weight / total
        scores = {item: score for item, score in scores.items() if item not in path}
        assert list(recommendations[device].values()) == pytest.approx(
            sorted(scores.values())[:-11:-1]
        )
        assert recommendations[device] == pytest.approx(
            {item: scores[item] for item in recommendations[device]}
        )
