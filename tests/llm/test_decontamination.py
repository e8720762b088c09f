import re
from difflib import SequenceMatcher
from functools import cache
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import jobs
from footfall.llm.decontamination import (
    Search,
    flag_contamination,
    drop_contaminated,
    find_leaks,
    longest_common_substring,
    longest_common_subsequence,
)
from footfall.llm.latent import TermSpace, compute_singular_vectors
from footfall.llm.words import compute_idf, split_terms
from tests.llm.support import (
    documents,
    mutate_text,
    in_order,
    edge_case_documents,
    random_text,
    sample_rows,
)
from tests.support import make_dataframe, values


def benchmark(spark, rows):
    return make_dataframe(spark, "item_id bigint, text string, answer string", rows)


def test_sample_leaks_match_substring_search(spark, sample_data):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        (n, normalize(text))
        for n, text in sample_rows(sample_data, "benchmark", ("item_id", "text"))
    ]
    texts = [(doc_id, normalize(text)) for doc_id, text in sample_rows(sample_data)]
    leaks = [
        (doc_id, sorted(n for n, item in items if item in text))
        for doc_id, text in texts
    ]
    actual = jobs.benchmark_contamination(spark, sample_data).collect()
    assert in_order(actual) == in_order(
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in leaks
    )


def test_recall_on_reworded_items(spark, sample_data, large_data):
    items = sample_rows(large_data, "benchmark", ("item_id", "text"))
    rng = Random(1)
    tokenized_docs = [text.split(" ") for _, text in sample_rows(sample_data)]
    rows = []
    for doc_id, words in enumerate(tokenized_docs):
        _, item = items[doc_id % len(items)]
        words.insert(
            rng.randint(0, len(words)), mutate_text(item, doc_id, item.count(" ") // 5)
        )
        rows.append((doc_id, " ".join(words)))
    actual = set(
        values(
            find_leaks(documents(spark, rows), benchmark(spark, items)),
            "doc_id",
            "item_id",
        )
    )
    assert sum(
        (doc_id, items[doc_id % len(items)][0]) in actual for doc_id, _ in rows
    ) >= 0.95 * len(rows)


def test_leak_criteria_are_independent_of_block_size(spark):
    question = random_text(1, 24)
    long_item = random_text(2, 80)
    shuffled = " ".join(Random(1).sample(question.split(), 24))
    items = [
        (1, question, "forty two"),
        (2, long_item, None),
        (3, "who wrote zyx", None),
        (3, "who wrote zyx"),
    ]
    items += [(None, random_text(3, 20)), (4, None), (5, "?!")]
    cases = {
        question.upper().replace(" ", ",\n"): [1],
        f"{shuffled} Forty-two!": [1],
        shuffled: [],
        "forty two": [],
        " ".join(long_item.split()[30:44]): [2],
        " ".join(long_item.split()[30:40]): [],
        f"Who wrote “Zyx”? {long_item}": [2, 3],
        "who wrote it": [],
        random_text(3, 20): [None],
    }
    rows = [
        (n, f"{random_text(-n - 9, 50 + n)} {text} {random_text(n + 9, 50)}")
        for n, text in enumerate(cases)
    ]
    expected = in_order(
        (n, item_id)
        for n, leaked_ids in enumerate(cases.values())
        for item_id in leaked_ids
    )
    for search in (Search(), Search(block_chars=300)):
        actual = find_leaks(documents(spark, rows), benchmark(spark, items), search)
        assert in_order(actual.select("doc_id", "item_id").collect()) == expected


@pytest.mark.parametrize("search", [Search(), Search(min_cosine=float("inf"))])
def test_detects_verbatim_leaks_at_every_offset(spark, search):
    # Words that occur in every document have a low IDF compared with the rare words around them.
    common = random_text("common", 38).split()
    ngram, *short_items = (
        common[start:stop] for start, stop in [(0, 13), (13, 25), (25, 33), (33, 38)]
    )
    items = [(n, " ".join(words)) for n, words in enumerate(short_items)]
    items += [
        (n, f"{random_text(n, 190)} {' '.join(ngram)} {random_text(n + 9, 60)}")
        for n in (3, 4)
    ]
    cases = [(ngram, [3, 4]), (ngram[1:], []), (short_items[2][:-1], [])]
    cases += [(words, [n]) for n, words in enumerate(short_items)]
    shared_prefix = " ".join(f"{word} {random_text(word, 11)}" for word in common)
    rows, expected = [], []
    for (words, leaked_ids), offset, suffix_length in product(
        cases, range(12), (0, 30)
    ):
        doc_id = len(rows)
        before = random_text(f"before {doc_id}", 24 + offset)
        after = random_text(f"after {doc_id}", suffix_length)
        rows.append((doc_id, " ".join([shared_prefix, before, *words, after])))
        expected += [(doc_id, item_id) for item_id in leaked_ids]
    actual = find_leaks(documents(spark, rows), benchmark(spark, items), search)
    assert in_order(actual.select("doc_id", "item_id").collect()) == in_order(expected)


def test_drops_only_contaminated_rows_and_keeps_edge_cases(spark):
    item = random_text(1, 30)
    clean = [*edge_case_documents(), (1, "another text of this id")]
    contaminated = [
        (1, item),
        (1, item),
        (None, item),
        (2, f"{random_text(2, 100_000)} {item}"),
    ]
    docs = documents(spark, clean + contaminated)
    items = benchmark(spark, [(7, item)])
    assert in_order(drop_contaminated(docs, items).collect()) == in_order(
        documents(spark, clean).collect()
    )
    expected = [(n, False, []) for n, _ in clean] + [
        (n, True, [7]) for n, _ in contaminated
    ]
    assert in_order(flag_contamination(docs, items).collect()) == in_order(expected)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()
    assert flag_contamination(documents(spark, [(1, None)]), items).collect() == [
        (1, False, [])
    ]


def test_leading_singular_vectors_match_numpy_svd(spark):
    rng = Random(3)
    topics = [random_text(seed, 6).split() for seed in range(4)]
    texts = [" ".join(rng.choices(topics[min(n % 7, 3)], k=40)) for n in range(80)]
    docs = documents(spark, list(enumerate(texts)))
    queries = pa.array(map(" ".join, topics))
    space = TermSpace(
        split_terms(queries).vocabulary, compute_idf(docs, split_terms), 8
    )
    term_matrices = [space.read(part)[2] for part in (pa.array(texts), queries)]
    identity = np.eye(len(space.terms), dtype=np.float32)
    matrix = np.vstack(
        [rows.times(identity) / len(rows.owners) ** 0.5 for rows in term_matrices]
    )
    assert np.allclose(
        np.linalg.norm(term_matrices[0].times(identity), axis=1), 1, atol=1e-5
    )
    singular_vectors = compute_singular_vectors(
        docs, term_matrices[1], space, rank=4, passes=3
    )
    assert (
        np.linalg.svd(np.linalg.svd(matrix)[2][:4] @ singular_vectors)[1].min() > 0.999
    )


def test_common_subsequence_and_substring_match_reference():
    @cache
    def naive_lcs(a, b):
        if not a or not b:
            return 0
        return (
            1 + naive_lcs(a[1:], b[1:])
            if a[0] == b[0]
            else max(naive_lcs(a[1:], b), naive_lcs(a, b[1:]))
        )

    rng = Random(4)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(25))) for _ in "ab")
        assert longest_common_subsequence(a, b) == naive_lcs(a, b)
        assert (
            longest_common_substring(a, b)
            == SequenceMatcher(None, a, b).find_longest_match().size
        )


def test_detects_full_and_partial_leaks_of_very_long_item(spark):
    item = random_text(1, 20_000)
    rows = [
        (1, item),
        (2, " ".join(item.split()[9000:9030])),
        (3, random_text(2, 2000)),
    ]
    actual = find_leaks(documents(spark, rows), benchmark(spark, [(7, item)]))
    assert values(actual, "doc_id", "item_id") == [(1, 7), (2, 7)]
