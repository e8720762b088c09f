from zlib import crc32

import pytest

from footfall.llm import jobs
from footfall.llm.language import fit_language_model, filter_by_language
from tests.llm.support import (
    write_corpus,
    documents,
    edge_case_documents,
    random_text,
    sample_rows,
)
from tests.support import make_dataframe, values

# Synthetic alphabets keyed by real language codes. Related languages differ by a single letter.
LETTERS = {
    "cs": "aeikmnosř",
    "sk": "aeikmnosô",
    "pl": "aeikmnosł",
    "el": "αβγδεικλ",
    "en": "thewyrdu",
}


def labelled_texts(seeds):
    return [
        (random_text(f"{seed}{lang}", 40, alphabet), lang)
        for seed in seeds
        for lang, alphabet in LETTERS.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    noise = [(None, "en"), ("123", "fi"), ("unlabelled", None)]
    return fit_language_model(
        make_dataframe(
            spark, "text string, lang string", labelled_texts(range(60)) + noise
        ),
        30,
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    labels = dict(sample_rows(sample_data, columns=("doc_id", "lang")))
    actual = jobs.document_languages(spark, sample_data).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in actual
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert len(actual) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == (("cs", "pl", "sk"), ("el",), ("en",))
    assert len(model.machines) == 3 + 3
    test_df = make_dataframe(
        spark, "text string, lang string", labelled_texts(range(100, 140))
    )
    actual = test_df.select("lang", model.predictor(spark)("text")).collect()
    assert sum(
        lang == prediction.lang_pred for lang, prediction in actual
    ) >= 0.98 * len(actual)


def test_prediction_uses_full_text(spark, model):
    text = (
        f"{random_text(1, 3000, LETTERS['en'])} {random_text(2, 30_000, LETTERS['el'])}"
    )
    ((prediction,),) = (
        documents(spark, [(1, text)]).select(model.predictor(spark)("text")).collect()
    )
    assert prediction.lang_pred == "el"


def test_filter_keeps_confident_predictions_and_preserves_schema(spark, model):
    texts = [
        random_text(1, 30, LETTERS["sk"]),
        random_text(1, 30, LETTERS["en"]),
        None,
        "",
        "1 + 1",
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert filter_by_language(docs, model).schema == docs.schema
    assert values(filter_by_language(docs, model), "doc_id") == [0, 1]
    assert values(filter_by_language(docs, model, wanted=["en"]), "doc_id") == [1]


def test_handles_edge_cases_and_ignores_held_out_labels(spark, tmp_path):
    def get_label(doc_id):
        return "fr" if doc_id is None or crc32(str(doc_id).encode()) % 5 == 0 else "en"

    rows = [*((n, random_text(n, 20)) for n in range(20)), *edge_case_documents()]
    data_dir = write_corpus(
        tmp_path, documents=[(n, text, get_label(n)) for n, text in rows]
    )
    actual = jobs.document_languages(spark, data_dir).collect()
    expected = [
        (n, "en" if any(map(str.isalpha, text or "")) else "und") for n, text in rows
    ]
    assert [(row.doc_id, row.lang_pred) for row in actual] == expected
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in actual)


def test_learns_languages_with_only_duplicate_texts(spark):
    duplicates = make_dataframe(
        spark, "text string, lang string", labelled_texts([1]) * 500
    )
    predict = fit_language_model(duplicates, rows_per_language=2).predictor(spark)
    actual = duplicates.distinct().select("lang", predict("text")).collect()
    assert all(lang == prediction.lang_pred for lang, prediction in actual)
