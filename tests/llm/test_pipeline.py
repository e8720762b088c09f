import os

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from footfall.llm import jobs
from tests.llm.support import write_corpus, mutate_text, in_order, random_text

_JOBS = (
    jobs.document_fingerprints,
    jobs.document_languages,
    jobs.personal_data,
    jobs.near_duplicate_groups,
    jobs.archived_pages,
    jobs.url_verdicts,
    jobs.document_pieces,
    jobs.benchmark_contamination,
    jobs.repeated_substrings,
    jobs.language_model_scores,
    corpus_pipeline.run,
)
JOBS = {job.__name__: job for job in _JOBS}


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_return_no_rows(spark, tmp_path, side_by_side, name):
    data_dir = write_corpus(tmp_path, benchmark=[(1, "an item")])

    def check_job(name):
        assert JOBS[name](spark, data_dir).collect() == []

    side_by_side(check_job)


@pytest.mark.parametrize("name", JOBS)
def test_handles_all_null_rows(spark, tmp_path, side_by_side, name):
    null_rows = [(None, None, None)] * 2
    data_dir = write_corpus(
        tmp_path,
        documents=null_rows,
        pages=null_rows,
        benchmark=[*null_rows, (1, "an item")],
    )

    def check_job(name):
        assert len(JOBS[name](spark, data_dir).collect()) == (0 if name == "run" else 2)

    side_by_side(check_job)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch, tmp_path):
    benchmark_text = random_text("item", 30)
    long_text = " ".join([random_text("long", 500)] * 300)
    clean_rows = [(n, random_text(n, 120), "en") for n in range(10)]
    clean_rows += [(n, random_text(n, 120, "éàeiou"), "fr") for n in range(10, 20)]
    clean_rows += [(20, long_text, None), (None, random_text("no id", 50), None)]
    invalid_rows = [
        (30, None, "en"),
        (31, "", None),
        (32, "12 + 3", "fr"),
        (None, None, None),
    ]
    duplicate_rows = [
        clean_rows[0],
        (40, clean_rows[1][1], "en"),
        (41, mutate_text(clean_rows[2][1], 1, 1), "en"),
    ]
    contaminated_rows = [(50, f"{random_text(50, 99)} {benchmark_text}", "en")]
    # Synthetic email address.
    pii_rows = [(60, f"{random_text(60, 99)} jane [at] example.com", "en")]
    rows = clean_rows + invalid_rows + duplicate_rows + contaminated_rows + pii_rows
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs_df = jobs.read_table(spark, data_dir)
    dropped_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = scratch.keep(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        dropped_counts.append(input_df.count() - docs_df.count())
    assert dropped_counts == [
        len(invalid_rows),
        len(duplicate_rows),
        len(contaminated_rows),
        0,
    ]

    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    actual = [
        (row.doc_id, tokenizer.decode(row.piece_ids))
        for row in corpus_pipeline.run(spark, data_dir).collect()
    ]
    assert in_order(actual) == in_order(
        [*(row[:2] for row in clean_rows), (60, f"{random_text(60, 99)} <EMAIL>")]
    )
