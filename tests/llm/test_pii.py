"""All addresses and numbers in this module are synthetic test data."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from footfall.llm import jobs
from footfall.llm.pii import PII_TYPES, find_pii, mask_pii
from tests.llm.support import (
    write_corpus,
    documents,
    in_order,
    edge_case_documents,
    sample_rows,
)

OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(dot)doe(at)mail.example.org"),
    ("email", "jane at example dot com"),
    ("email", "jane AT example.com"),
    ("email", "jane.doe at example.com"),
    ("email", "jane @ example . com"),
    ("email", "jаnе＠ехаmple.cοm"),
    ("email", "ja​ne@exam­ple‍.com"),
    ("email", "oﬃce [at] example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "１９２．０．２．１７"),
    ("card", "four one one one 1111 1111 one one one one"),
    ("card", "4111 11one1 1111 1111"),
    ("card", "٤١١١١١١١١١١١١١١١"),
    ("phone", "plus one five five five five five five zero one two three"),
    ("phone", "+49 drei null fünf fünf fünf null eins zwei"),
    ("phone", "+1 (five five five) 555-0123"),
]
CLEAN_TEXTS = [
    "Meet me at the station. One or two of us will be at home at six.",
    "The source is available at example.com and the dot product is un, dos, tres.",
    "Версия 1.2.3 вышла в 2024 году.",
    "It was 300.1.2.3 at 4111 1111 1111 1112, plus 20 more.",
]


def reference_spans(text):
    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(int(d) * (1 + n % 2), 10))
                for n, d in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda *_: True,
        r"[0-9]+(\.[0-9]+){3}": lambda value, _: max(map(int, value.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda _, digits: 12 <= len(digits) <= 19
        and passes_luhn(digits),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda _, digits: 9 <= len(digits) <= 15,
    }
    return sorted(
        (match.start(), type_index, match.end())
        for type_index, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


def test_unobfuscated_spans_match_reference_regexes(spark, sample_data, tmp_path):
    rng = Random(1)
    fragments = [
        *"0123456789..@@+-- ()_a🙂",
        "255",
        "256",
        "1.1.",
        "4111 1111",
        "0000",
        "+1 555 ",
        "a.b",
    ]
    rows = [(-n, "".join(rng.choices(fragments, k=60))) for n in range(1, 3000)]
    rows += [*sample_rows(sample_data), *edge_case_documents()]
    actual = jobs.personal_data(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert len(actual) == len(rows)
    for (doc_id, text), row in zip(rows, actual):
        spans = [
            f"{PII_TYPES[type_index]}:{start}:{end}"
            for start, type_index, end in reference_spans(text)
        ]
        counts = (
            sum(span.startswith(pii_type) for span in spans) for pii_type in PII_TYPES
        )
        assert row[:6] == (
            doc_id,
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        ), text
        assert set(spans) <= set(row.spans.split(","))
        assert (doc_id or 0) < 0 or row.spans == ",".join(spans)


def test_obfuscated_span_offsets_match_original_text(spark):
    texts = [
        f"🙂 ﬁrst​: {pii_text}; then more" for _, pii_text in OBFUSCATED_PII
    ] + CLEAN_TEXTS
    spans_by_doc = dict(find_pii(documents(spark, list(enumerate(texts)))).collect())
    for doc_id, text in enumerate(texts):
        obfuscated = [
            (span.kind, text[span.start : span.end])
            for span in spans_by_doc[doc_id]
            if span.disguised
        ]
        assert obfuscated == OBFUSCATED_PII[doc_id : doc_id + 1], text


def test_masking_preserves_schema_and_non_pii_text(spark):
    repetitive_texts = [
        "1" * 300_000 + " 1.1.1 +1",
        "a" * 300_000 + " @",
        "one " * 50_000,
        " " * 300_000 + "[at]",
    ]
    clean_rows = [
        *edge_case_documents(),
        *enumerate([*CLEAN_TEXTS, *repetitive_texts], 2),
    ]
    pii_text = "Ask +15555550123@example.com or jane [at] example.com at 192.0.2.1."
    docs_df, expected_df = (
        documents(spark, [(1, text), *clean_rows]).withColumn(
            "n_chars", F.length("text").cast("long")
        )
        for text in (pii_text, "Ask <EMAIL> or <EMAIL> at <IP>.")
    )
    assert mask_pii(docs_df).dtypes == docs_df.dtypes
    assert in_order(mask_pii(docs_df).collect()) == in_order(expected_df.collect())
