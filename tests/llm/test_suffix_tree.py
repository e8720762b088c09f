from collections import Counter, defaultdict
from dataclasses import replace
from math import log, log10
from random import Random
from zlib import crc32

import pytest

from footfall.llm import jobs, suffix_tree
from footfall.llm.suffix_tree import DISCOUNT, fit_suffix_tree
from footfall.session import configured
from tests.llm.support import (
    documents,
    in_order,
    edge_case_documents,
    random_text,
    sample_rows,
    split_words,
)

START, END = " start", " end"


def reference_scorer(training_texts, depth=3, min_count=5):
    """Build a dictionary-based reference implementation of the suffix tree model."""
    counts = Counter()
    for text in training_texts:
        tokens = (START, *split_words(text), END)
        for size in range(1, depth + 2):
            counts.update(tokens[n : n + size] for n in range(len(tokens) - size + 1))
    unigram_counts = [
        n for ngram, n in counts.items() if len(ngram) == 1 and ngram != (START,)
    ]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    successor_counts = defaultdict(dict)
    for ngram, n in counts.items():
        if n >= min_count and len(ngram) > 1:
            successor_counts[ngram[:-1]][ngram[-1]] = n

    def relative_frequency(context, token):
        return (
            counts[(*context, token)] / counts[context]
            if context
            else (counts[(token,)] + 0.1) / smoothed_total
        )

    backoff_weights = {}
    for context, successors in successor_counts.items():
        prob_pairs = [
            (relative_frequency(context, token), relative_frequency(context[1:], token))
            for token in successors
        ]
        prob_pairs.append([max(1 - sum(probs), 1e-12) for probs in zip(*prob_pairs)])
        if (
            counts[context] * sum(p * log(p / q) for p, q in prob_pairs)
            > len(successors) * log(sum(unigram_counts)) / 2
        ):
            for node in (context[n:] for n in range(len(context))):
                backoff_weights[node] = (
                    1
                    - sum(n - DISCOUNT for n in successor_counts[node].values())
                    / counts[node]
                )

    def probability(context, token):
        if not context:
            return relative_frequency((), token)
        if context not in backoff_weights:
            return probability(context[1:], token)
        discounted_prob = (
            successor_counts[context].get(token, DISCOUNT) - DISCOUNT
        ) / counts[context]
        return discounted_prob + backoff_weights[context] * probability(
            context[1:], token
        )

    def score(text):
        tokens = (START, *split_words(text), END)
        transitions = [
            (tokens[max(n - depth, 0) : n], tokens[n]) for n in range(1, len(tokens))
        ]
        in_vocab_count = sum((token,) in counts for _, token in transitions)
        base_score = sum(
            log10(relative_frequency((), token)) for _, token in transitions
        )
        return (
            len(transitions),
            in_vocab_count,
            base_score,
            sum(log10(probability(*transition)) for transition in transitions),
        )

    return score, probability, sum(unigram_counts)


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(in_order(actual), in_order(expected)):
        assert actual_row[:2] == expected_row[:2] and actual_row[2:] == pytest.approx(
            expected_row[2:], rel=1e-9
        )


def test_sample_scores_match_reference_and_beat_unigram_baseline(spark, sample_data):
    rows = [
        (doc_id, crc32(str(doc_id).encode()) % 10 == 0, text)
        for doc_id, text in sample_rows(sample_data)
    ]
    score, _, token_count = reference_scorer(
        text for _, held_out, text in rows if not held_out
    )
    actual = jobs.language_model_scores(spark, sample_data).collect()
    scored = ((doc_id, held_out, score(text)) for doc_id, held_out, text in rows)
    assert_close(
        actual,
        [
            (doc_id, held_out, *metrics[:2], token_count, *metrics[2:])
            for doc_id, held_out, metrics in scored
        ],
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("min_count", [5, 162])
def test_scores_edge_cases_and_non_broadcast_words(spark, min_count):
    rng = Random(1)
    phrases = ["a x y p", "b x y q", "c", "d"]
    texts = [
        " ".join([*rng.choices(phrases, k=30), random_text(n, 5, "efg")])
        for n in range(200)
    ]
    training_rows = [*enumerate(texts), (None, None), (None, "")]
    tree = fit_suffix_tree(
        documents(spark, training_rows), min_count=min_count, broadcast_rows=110
    )
    assert tree.vocabulary.count() > len(tree.symbols.value.words)

    rows = [*training_rows, (-1, "a x y p"), (-2, "a x y q"), *edge_case_documents()]
    score, probability, _ = reference_scorer(
        (text for _, text in training_rows), min_count=tree.min_count
    )
    actual = tree.score(documents(spark, rows)).collect()
    assert_close(actual, [(doc_id, *score(text)) for doc_id, text in rows])
    scores = {row.doc_id: row.score for row in actual}
    assert scores[-1] > scores[-2] + 2

    vocabulary = {word for text in texts for word in split_words(text)} | {
        END,
        "unseen",
    }
    for context in [(START,), ("a", "x", "y"), ("c", "d")]:
        assert sum(
            probability(context, token) for token in vocabulary
        ) == pytest.approx(1)


def test_phrase_seen_five_times_is_learned_among_millions_of_tokens(spark):
    filler_df = spark.range(60).selectExpr(
        "id AS doc_id", "repeat('a ', 100000) AS text"
    )
    phrase_df = documents(spark, [(n, "p q r s") for n in range(5)]).select(
        "doc_id", "text"
    )
    tree = fit_suffix_tree(filler_df.union(phrase_df))
    actual = tree.score(phrase_df).first()
    assert tree.tokens > 6_000_000 and actual.base_score < -20
    # 5 of the 65 documents start with the phrase, and each of its words has only one successor.
    expected = log10((5 - DISCOUNT) / 65) + 4 * log10((5 - DISCOUNT) / 5)
    assert actual.score == pytest.approx(expected, abs=1e-5)


def test_scores_match_reference_with_no_broadcast_rows_and_saturated_filter(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_FILTER_SLOTS", 1)
    rows = [*sample_rows(sample_data)[:100], *[(-1, ""), (-2, "p q")] * 30]
    docs_df = documents(spark, rows)
    score, _, _ = reference_scorer(text for _, text in rows)
    actual = fit_suffix_tree(docs_df, broadcast_rows=0).score(docs_df).collect()
    assert_close(actual, [(doc_id, *score(text)) for doc_id, text in rows])


def test_empty_training_set_maps_all_tokens_to_unknown(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert tree.score(documents(spark, [(1, "a b")])).collect() == [(1, 3, 0, 0.0, 0.0)]


def test_scoring_does_not_shuffle_non_broadcast_ngrams_individually(
    spark, rows_shuffled
):
    rng = Random(1)
    phrases = [random_text(n, 6) for n in range(30)]
    rows = [(n, " ".join(rng.choices(phrases, k=200))) for n in range(50)]
    docs_df, actual = documents(spark, rows), []
    tree = replace(fit_suffix_tree(docs_df), broadcast_rows=0)
    shuffle_counts = rows_shuffled(lambda: actual.extend(tree.score(docs_df).collect()))
    score, _, _ = reference_scorer(text for _, text in rows)
    assert_close(actual, [(doc_id, *score(text)) for doc_id, text in rows])
    assert sum(shuffle_counts) < tree.tokens / 10


def test_counting_does_not_shuffle_rare_ngrams_individually(spark, rows_shuffled):
    rng = Random(1)
    words = random_text(1, 500).split()
    docs_df = documents(
        spark, [(n, " ".join(rng.choices(words, k=1000))) for n in range(60)]
    )
    trees = []
    shuffle_counts = rows_shuffled(lambda: trees.append(fit_suffix_tree(docs_df)))
    assert max(shuffle_counts) < trees[0].tokens / 10


def test_counts_are_aggregated_across_tasks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_SEQUENCES_PER_SHARD", 40)
    monkeypatch.setattr(suffix_tree, "_SEQUENCES_COUNTED_AT_ONCE", 1)
    rows = list(
        enumerate(random_text(n, 6) for n in range(60) for _ in range(4 + n % 3))
    )
    docs_df = documents(spark, rows)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        tree = fit_suffix_tree(docs_df)
    score, _, _ = reference_scorer(text for _, text in rows)
    assert_close(
        tree.score(docs_df).collect(), [(doc_id, *score(text)) for doc_id, text in rows]
    )
