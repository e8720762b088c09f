import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from footfall.llm import jobs
from footfall.llm.repeats import ParsingConfig, remove_repeated_substrings
from tests.llm.support import (
    documents,
    in_order,
    edge_case_documents,
    random_text,
    sample_rows,
)


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[n : n + length]) for n in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )


def removed(spark, rows, parsing):
    results = remove_repeated_substrings(documents(spark, rows), parsing).collect()
    return in_order(
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in results
    )


def test_sample_matches_brute_force(spark, sample_data):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force_repeats(
            sample_rows(sample_data), 400
        )
    ]
    assert in_order(jobs.repeated_substrings(spark, sample_data).collect()) == in_order(
        expected
    )


def test_handles_edge_cases_periodic_text_and_length_boundary(spark):
    passage = random_text(1, 100)
    other_passage = random_text(2, 100)
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{other_passage[:399]}>",
        f"[{other_passage[:399]}]",
    ]
    texts += [
        other_passage[:200],
        other_passage[200:],
        "a" * 400,
        "b" * 401,
        "é" * 30_000,
        random_text(3, 9) * 50,
    ]
    rows = [*enumerate(texts), (0, random_text(4, 100)), *edge_case_documents()]
    actual = removed(spark, rows, ParsingConfig())
    assert actual == in_order(brute_force_repeats(rows, 400))
    assert (0, 402, [(1, 401)], b"<>") in actual


@pytest.mark.parametrize(
    "parsing",
    [
        ParsingConfig(40, 4),
        ParsingConfig(40, 1),
        ParsingConfig(40, 30),
        ParsingConfig(30, 6, 2),
        ParsingConfig(7, 2),
    ],
    ids=str,
)
def test_matches_brute_force_across_parsing_configs(spark, parsing):
    rng = Random(5)
    source = "".join(rng.choices("ab\x00", k=1500))
    offsets_by_doc = [
        [rng.randrange(1500) for _ in range(rng.randint(1, 4))] for _ in range(60)
    ]
    rows = list(
        enumerate(
            "".join(source[n : n + rng.randrange(90)] for n in offsets)
            for offsets in offsets_by_doc
        )
    )
    assert removed(spark, rows, parsing) == in_order(
        brute_force_repeats(rows, parsing.length)
    )


def test_n_bytes_is_input_size_and_repeat_length_is_in_bytes(spark):
    short_text = random_text(1, 52)
    long_text = random_text(2, 90)
    assert len(short_text) < 400 < len(long_text)
    rows = list(
        enumerate(
            [f"<{short_text}>", f"[{short_text}]", f"<{long_text}>", f"[{long_text}]"]
        )
    )
    assert [row[1:3] for row in removed(spark, rows, ParsingConfig())] == [
        *[(len(short_text) + 2, [])] * 2,
        *[(len(long_text) + 2, [(1, len(long_text) + 1)])] * 2,
    ]
