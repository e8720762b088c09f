from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import jobs
from footfall.llm.simhash import (
    BlockTables,
    find_similar_pairs,
    make_fingerprint_udf,
    with_neighbours,
)
from footfall.llm.words import FREQUENCY_BUCKETS, hash_strings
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


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def fingerprints(spark, rows):
    docs_df = documents(spark, rows)
    return docs_df.select("doc_id", make_fingerprint_udf(docs_df)("text")).collect()


def test_similar_words_get_distinct_hashes_with_unbiased_bits():
    words = [f"{'x' * (n % 20)}{n}" for n in range(200_000)] + [
        "\0" * n for n in range(40)
    ]
    hashes = hash_strings(pa.array([*words, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]))
    assert len(set(hashes)) == len(hashes)
    assert hash_strings(pa.array(words)[7:9]).tolist() == hashes[7:9].tolist()
    assert all(abs((hashes >> bit & 1).mean() - 0.5) < 0.005 for bit in range(64))


def test_fingerprints_use_tf_idf_weights(spark):
    rows = [
        *enumerate(["b a A a", "a c", "tie vote", random_text(1, 300, "abc")]),
        *edge_case_documents(),
    ]
    term_freqs = [
        Counter(hash_strings(pa.array(split_words(text), pa.string())).tolist())
        for _, text in rows
    ]
    doc_freqs = Counter(
        bucket
        for counts in term_freqs
        for bucket in {h % FREQUENCY_BUCKETS for h in counts}
    )

    def reference_simhash(counts):
        hashes = np.array(list(counts), np.uint64)
        idf = np.float32(
            [
                log(1 + (len(rows) + 1) / (doc_freqs[h % FREQUENCY_BUCKETS] + 1))
                for h in counts
            ]
        )
        weights = np.rint(1024 * (1 + np.log(list(counts.values()))) * idf)
        return sum(
            1 << bit
            for bit in range(64)
            if weights @ (2.0 * (hashes >> bit & 1) - 1) > 0
        )

    actual = [
        (doc_id, fingerprint % 2**64)
        for doc_id, fingerprint in fingerprints(spark, rows)
    ]
    assert in_order(actual) == in_order(
        (row[0], reference_simhash(counts)) for row, counts in zip(rows, term_freqs)
    )


def test_distance_grows_with_fraction_of_changed_words(spark):
    text = random_text(1, 1000)
    simhashes = dict(
        fingerprints(spark, [(n, mutate_text(text, n, n)) for n in (0, 2, 250, 1000)])
    )
    assert (
        hamming_distance(simhashes[0], simhashes[2])
        <= 3
        < hamming_distance(simhashes[0], simhashes[250])
        < 22
    )
    assert hamming_distance(simhashes[0], simhashes[1000]) >= 22


@pytest.mark.parametrize(
    "tables", [BlockTables(), BlockTables(4, 5, slice_rows=16), BlockTables(0, 1)]
)
def test_block_tables_find_each_pair_within_radius_once(spark, tables):
    rng = Random(2)
    centres = [0, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    rows = [
        (n, (rng.choice(centres) ^ mask) - 2**63) for n, mask in enumerate(flip_masks)
    ]
    rows += [rows[0], (None, rows[1][1])]
    fingerprints_df = make_dataframe(
        spark, "doc_id bigint, fingerprint bigint", [*rows, (-1, None)]
    )

    pairs = combinations(sorted({fingerprint for _, fingerprint in rows}), 2)
    expected_pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in pairs
        if hamming_distance(a, b) <= tables.radius
    ]
    assert in_order(find_similar_pairs(fingerprints_df, tables).collect()) == in_order(
        expected_pairs
    )

    expected = [(-1, None, None, None)]
    for doc_id, fingerprint in rows:
        matching_ids = [
            other_id
            for other_id, candidate in rows
            if hamming_distance(fingerprint, candidate) <= tables.radius
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                len(matching_ids) - 1,
                min(set(matching_ids) - {None}),
            )
        )
    assert in_order(with_neighbours(fingerprints_df, tables).collect()) == in_order(
        expected
    )


def test_exact_duplicates_in_sample_are_neighbours(spark, sample_data):
    actual = {
        row.doc_id: row
        for row in jobs.document_fingerprints(spark, sample_data).collect()
    }
    rows = sample_rows(sample_data)
    text_counts = Counter(text for _, text in rows)
    assert all(
        actual[doc_id].n_neighbours >= text_counts[text] - 1 for doc_id, text in rows
    )
    assert sum(row.n_neighbours == 0 for row in actual.values()) > 0.7 * len(rows)
