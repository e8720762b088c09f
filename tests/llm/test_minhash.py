from collections import Counter, defaultdict
from itertools import combinations

from footfall.llm import jobs, minhash
from footfall.llm.links import components
from footfall.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from footfall.llm.stages import StageStore
from tests.llm.support import (
    documents,
    mutate_text,
    in_order,
    edge_case_documents,
    random_text,
    sample_rows,
    split_words,
)
from tests.support import make_dataframe


def brute_force_groups(rows, shingle_words=3, threshold_percent=85):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {
                tuple(words[n : n + shingle_words])
                for n in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    inverted_index, roots = defaultdict(list), {doc_id: doc_id for doc_id, _ in rows}
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((roots[rows[a][0]], roots[rows[b][0]]))
            if low != high:
                roots = {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
    return in_order(
        (n, len(shingles), roots[n], roots[n] == n)
        for (n, _), shingles in zip(rows, shingle_sets)
    )


def test_sample_matches_brute_force(spark, sample_data):
    actual = jobs.near_duplicate_groups(spark, sample_data).collect()
    assert in_order(actual) == brute_force_groups(sample_rows(sample_data))


def test_edge_cases_short_texts_and_threshold_boundary(spark):
    words = random_text(1, 102).split()
    texts = [
        " ".join(words),
        " ".join(words[:87]),
        " ".join(words[16:]),
        "A b",
        "a\tB",
        "b a",
        "a b a",
    ]
    rows = [
        *enumerate(texts),
        (3, "another text of this id"),
        (7, "ANOTHER text of this id"),
    ]
    rows += edge_case_documents()
    actual = near_duplicates(documents(spark, rows), MinHashConfig(3, 85)).collect()
    assert in_order(actual) == brute_force_groups(rows)
    assert {row.doc_id for row in actual if not row.kept} == {1, 4, 7}


def test_groups_split_across_tasks_stay_connected(spark):
    original = random_text(1, 150)
    chain = [random_text(2, 150)]
    for step in range(40):
        chain.append(mutate_text(chain[-1], step, 3))
    variants = [mutate_text(original, seed, 1 + seed % 6) for seed in range(150)]
    distant_variants = [mutate_text(text, "further", 2) for text in variants[::7]]
    rows = list(
        enumerate([*variants, *distant_variants, *reversed(chain), *[original] * 50])
    )
    actual = near_duplicates(
        documents(spark, rows), MinHashConfig(3, 85, slice_rows=8)
    ).collect()
    assert in_order(actual) == brute_force_groups(rows)


def test_long_edit_chain_avoids_all_pairs_comparison(spark, rows_read):
    words = random_text(1, 20_000).split()
    chain_length = 3000
    slice_rows = 8
    rows = [
        (n, " ".join(words[6 * n : 6 * n + 90]))
        for n in range(chain_length)
        if n != 1000
    ]
    with rows_read() as stage_metrics:
        actual = near_duplicates(
            documents(spark, rows), MinHashConfig(3, 85, slice_rows=slice_rows)
        )
    assert dict(actual.select("doc_id", "component_id").collect()) == {
        n: 0 if n < 1000 else 1001 for n, _ in rows
    }
    max_shuffled = max(
        sum(shuffled for _, shuffled in tasks) for tasks in stage_metrics.values()
    )
    assert max_shuffled < chain_length**2 / slice_rows / 4


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text(1, 200)
    rows = [
        (2, text),
        (1, mutate_text(text, 1, 2)),
        (3, mutate_text(text, 1, 40)),
        (4, "x"),
        (4, "x"),
        (None, "x"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.schema == docs.schema
    assert in_order(deduplicated.collect()) == in_order(
        docs.where("doc_id IS DISTINCT FROM 2").distinct().collect()
    )


def test_pairing_half_keys_needs_far_fewer_hashes_than_tables():
    assert MinHashConfig(3, 85).half_keys == 16
    assert MinHashConfig(percent=100).half_keys == 2


def test_connected_components_of_chain_and_star_across_tasks(spark):
    edges = [*((n, n + 1) for n in range(300)), *((n, 1000) for n in range(1001, 1300))]
    with StageStore(spark) as stages:
        actual = components(
            make_dataframe(spark, "a bigint, b bigint", edges), stages, per_task=50
        ).collect()
    assert dict(actual) == dict.fromkeys(range(301), 0) | dict.fromkeys(
        range(1000, 1300), 1000
    )


def test_dense_cluster_does_not_repeat_edges_in_every_hash_table(spark, monkeypatch):
    original = random_text(1, 150)
    original_keep = StageStore.keep
    edge_counts = []
    rows = [(seed, mutate_text(original, seed, 1)) for seed in range(400)]

    def spy_keep(stages, df, stage):
        materialized = original_keep(stages, df, stage)
        edge_counts.append(materialized.count() if stage == "links" else 0)
        return materialized

    monkeypatch.setattr(StageStore, "keep", spy_keep)
    actual = near_duplicates(
        documents(spark, rows), MinHashConfig(3, 85, slice_rows=32)
    )
    assert [row.component_id for row in actual.collect()] == [0] * len(rows)
    assert sum(edge_counts) < 10 * len(rows)


def assert_loose_cluster_is_compared_once(spark, monkeypatch, config, max_edits=4):
    original = random_text(1, 150)
    original_spanning_links = minhash.spanning_links
    member_counts = []
    rows = [
        (seed, mutate_text(original, seed, 1 + seed % max_edits)) for seed in range(200)
    ]

    def spy_spanning_links(groups, *args):
        member_counts.append(groups.count())
        return original_spanning_links(groups, *args)

    monkeypatch.setattr(minhash, "spanning_links", spy_spanning_links)
    actual = near_duplicates(documents(spark, rows), config).collect()
    assert in_order(actual) == brute_force_groups(
        rows, config.shingle_words, config.percent
    )
    assert 20 < sum(row.kept for row in actual) < 180
    assert max(member_counts) < 2 * len(rows)


def test_partially_connected_cluster_is_compared_once(spark, monkeypatch):
    assert_loose_cluster_is_compared_once(
        spark, monkeypatch, MinHashConfig(slice_rows=32)
    )


def test_partially_connected_cluster_is_compared_once_with_short_shingles(
    spark, monkeypatch
):
    assert_loose_cluster_is_compared_once(
        spark, monkeypatch, MinHashConfig(3, 85, slice_rows=32), 5
    )


def test_buckets_merge_only_when_it_reduces_shuffled_rows(spark):
    dense_buckets = {group: set(range(8)) - {group} for group in range(8)}
    star_buckets = {group: {100, group} for group in range(101, 140)}
    rows = [
        (group, n, min(doc_ids), 1)
        for group, doc_ids in (dense_buckets | star_buckets).items()
        for n in doc_ids
    ]
    buckets = make_dataframe(
        spark, "group bigint, doc_id bigint, first bigint, slices bigint", rows
    )
    groups = defaultdict(set)
    with StageStore(spark) as stages:
        for row in minhash._merge_buckets(
            buckets, MinHashConfig(slice_rows=8), stages
        ).collect():
            groups[row.group].add(row.doc_id)
    assert groups == {0: set(range(8))} | star_buckets
