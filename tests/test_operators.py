"""Test the generic operators against brute-force Python implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.grouping import full_outer_join, aggregate_with_subtotals
from footfall.operators.itemsets import find_frequent_itemsets
from footfall.operators.lookup import lookup
from footfall.operators.pagerank import compute_page_rank
from footfall.operators.timeline import (
    TIME_BUCKET_MICROS,
    RunningAggregate,
    as_of_join,
    compute_peak_rate,
    with_running_aggregates,
    with_next_row,
)
from tests.support import assert_same_rows, make_dataframe, values


def timeline(seed, size=300):
    """Generate distinct (key, time) pairs near time bucket boundaries, before and after the epoch."""
    rng = Random(seed)
    keys = rng.choices(["hot", "a", "b", None], [10, 2, 1, 1], k=size)
    pairs = {
        (key, rng.randint(-9, 30) * TIME_BUCKET_MICROS + rng.randint(-2, 2))
        for key in keys
    }
    return sorted(pairs, key=str)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("include_current", [False, True])
def test_running_sum(spark, descending, include_current):
    rows = timeline(1)
    result_df = with_running_aggregates(
        make_dataframe(spark, "key string, time bigint", rows),
        ["key"],
        ["time"],
        {"total": RunningAggregate(F.sum, F.col("time"))},
        include_current=include_current,
        descending=descending,
    )

    def expected_total(key, time):
        frame_times = [
            t for k, t in rows if k == key and (t > time if descending else t < time)
        ]
        frame_times += [time] * include_current
        return sum(frame_times) if frame_times else None

    assert_same_rows(
        result_df,
        [{"key": k, "time": t, "total": expected_total(k, t)} for k, t in rows],
    )


def test_with_next_row(spark):
    rows = [
        (key, time, name) for key, time in timeline(2) for name in "xy"[: 1 + time % 2]
    ]
    df = make_dataframe(spark, "key string, time bigint, name string", rows)
    actual = {
        row[:3]: row.next
        for row in with_next_row(df, ["key"], ["time", "name"]).collect()
    }
    assert actual == {
        row: min(
            (r[1:] for r in rows if r[0] == row[0] and r[1:] > row[1:]), default=None
        )
        for row in rows
    }


@pytest.mark.parametrize("direction, sign", [("forward", 1), ("backward", -1)])
@pytest.mark.parametrize("allow_exact", [False, True])
def test_as_of_join(spark, direction, sign, allow_exact):
    left_rows = timeline(3)
    right_rows = timeline(4, 80)
    tolerance = 2 * TIME_BUCKET_MICROS
    result_df = as_of_join(
        make_dataframe(spark, "key string, time bigint", left_rows),
        make_dataframe(spark, "key string, mark bigint", right_rows),
        ["key"],
        probe_time="time",
        mark_time="mark",
        direction=direction,
        within=tolerance,
        allow_exact=allow_exact,
    )

    def find_nearest(key, time):
        right_times = (t for k, t in right_rows if k == key and key is not None)
        candidates = (
            t
            for t in right_times
            if (not allow_exact) <= sign * (t - time) <= tolerance
        )
        return min(candidates, key=lambda t: abs(t - time), default=None)

    assert_same_rows(
        result_df,
        [{"key": k, "time": t, "mark": find_nearest(k, t)} for k, t in left_rows],
    )


@pytest.mark.parametrize("span", [3, TIME_BUCKET_MICROS, 3 * TIME_BUCKET_MICROS + 1])
def test_peak_rate(spark, span):
    rows = timeline(5) + timeline(6)
    result_df = compute_peak_rate(
        make_dataframe(spark, "key string, time bigint", rows), ["key"], "time", span
    )
    expected = []
    for key in {key for key, _ in rows}:
        times = [time for k, time in rows if k == key]
        peak = max(
            sum(start <= time < start + span for time in times) for start in times
        )
        expected.append({"key": key, "total": len(times), "peak": peak})
    assert_same_rows(result_df, expected)


def test_subtotals_and_full_outer_join_preserve_null_keys(spark):
    df = make_dataframe(
        spark, "key string, kind string, n int", [(None, "x", 1), (None, "y", 2)]
    )
    totals_df = aggregate_with_subtotals(
        df, ["key"], {"kind": "all"}, F.sum("n").alias("total")
    )
    joined_df = full_outer_join(["key", "kind"], totals_df, df)
    assert values(joined_df, "kind", "total", "n") == [
        ("all", 3, None),
        ("x", 1, 1),
        ("y", 2, 2),
    ]


def test_connected_components_on_long_chain_star_and_self_loop(spark, scratch):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(2000)]
    star = [("s", f"s{n}") for n in range(500)]
    edges_df = make_dataframe(
        spark, "a string, b string", [*chain, *star, *star, ("loop", "loop")]
    )
    result_rows = connected_components(edges_df, scratch).collect()
    assert len({row.component for row in result_rows}) == 3
    sizes = Counter((row.node[0], row.component[0]) for row in result_rows)
    assert sizes == {("c", "c"): 2001, ("s", "s"): 501, ("l", "l"): 1}


def exact_page_rank(links):
    nodes = sorted({source for source, _, _ in links})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in links:
        if target is not None:
            weights[nodes.index(source), nodes.index(target)] = weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = 0.85 * weights / np.maximum(out_weights, 1) + np.where(
        out_weights > 0, 0.15, 1
    ) / len(nodes)
    scores = np.linalg.matrix_power(transition_matrix, 512)[0]
    return [
        {"node": node, "out_weight": int(weight), "score": float(score)}
        for node, weight, score in zip(nodes, out_weights[:, 0], scores)
    ]


@pytest.mark.parametrize(
    "links",
    [
        [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("b", None, 9), ("c", None, 1)],
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)],
        [("a", None, 1), ("b", None, 1)],
    ],
    ids=["mixed", "closed loop", "dead ends"],
)
def test_page_rank(spark, scratch, links):
    links_df = make_dataframe(
        spark, "source string, target string, weight bigint", links
    )
    assert_same_rows(compute_page_rank(links_df, scratch), exact_page_rank(links))


def test_frequent_itemsets_respect_max_size(spark, scratch):
    rng = Random(7)
    baskets = [sorted(rng.sample(range(60), rng.randint(1, 6))) for _ in range(200)]
    baskets += [list(range(100, 140))] * 2
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_itemsets(
        make_dataframe(spark, "basket int, item int", basket_items), 2, 3, scratch
    )

    counts = Counter(
        s for basket in baskets for size in (2, 3) for s in combinations(basket, size)
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 2
    )
    assert (
        values(result_df.select("items.item", "baskets"), "item", "baskets") == expected
    )


def test_frequent_itemsets_handle_basket_with_300_frequent_items(spark, scratch):
    basket_items = [
        (basket_id, item) for item in range(300) for basket_id in (-1, item // 4)
    ]
    result_df = find_frequent_itemsets(
        make_dataframe(spark, "basket int, item int", basket_items), 2, 4, scratch
    )
    assert Counter(len(row.items) for row in result_df.collect()) == {
        2: 75 * 6,
        3: 75 * 4,
        4: 75,
    }


def test_lookup_rejects_mismatched_join_key_types(spark):
    int_df, bigint_df = (
        make_dataframe(spark, f"key {dtype}", [(1,)]) for dtype in ("int", "bigint")
    )
    with pytest.raises(TypeError, match="int among keys of type bigint"):
        lookup(int_df, bigint_df, ["key"])
