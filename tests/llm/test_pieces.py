import os
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from footfall.llm import jobs
from footfall.llm.piece_model import UNKNOWN, Piece, PieceModel
from footfall.llm.pieces import make_decoder, encode
from tests.llm.support import documents, in_order, edge_case_documents, sample_rows

MODEL_FILE = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(MODEL_FILE)


def test_sample_ids_match_sentencepiece(spark, sample_data, library):
    encoded = [
        (doc_id, library.encode(text)) for doc_id, text in sample_rows(sample_data)
    ]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert in_order(jobs.document_pieces(spark, sample_data).collect()) == in_order(
        expected
    )


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_edge_cases_ties_and_join_path_match_sentencepiece(
    spark, library, model, broadcast_words
):
    rng = Random(1)
    pieces = [piece.text for piece in model.pieces]
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    texts += [
        unit * repeats + "x"
        for unit in (" ", "a", "=", "ab", " \n")
        for repeats in range(1, 40)
    ]
    rows = [
        *enumerate(texts),
        *((n, text and text[:20_000]) for n, text in edge_case_documents()),
    ]
    actual = encode(documents(spark, rows), model, broadcast_words).collect()
    expected = [
        (n, None if text is None else library.encode(text), True) for n, text in rows
    ]
    assert in_order(actual) == in_order(expected)


def test_long_runs_and_whitespace_marker_round_trip(spark, model):
    texts = [
        "a" * 100_001,
        "éя" * 9999,
        " " * 5000,
        "▁ a▁",
        "word " * 300_000,
        "",
        None,
    ]
    rows = list(enumerate(texts))
    encoded = encode(documents(spark, rows), model)
    actual = encoded.select(
        "doc_id", make_decoder(spark, model)("piece_ids"), "round_trip"
    ).collect()
    assert in_order(actual) == in_order((*row, True) for row in rows)


def test_long_run_ids_match_sentencepiece(spark, library, model):
    rng = Random(3)
    runs = [
        "a" * 20_001,
        "=" * 700,
        " " * 5000,
        "éя" * 999,
        "ation" * 400,
        "x" + "-" * 1023,
    ]
    runs += [
        "".join(rng.choices("aeinrst", k=size)) for size in (511, 512, 513, 30_000)
    ]
    rows = list(enumerate([*runs, *(f"before {run} after {run}" for run in runs)]))
    actual = encode(documents(spark, rows), model, broadcast_words=1).collect()
    assert in_order(actual) == in_order(
        (n, library.encode(text), True) for n, text in rows
    )


def test_bpe_merges_of_random_pieces_match_sentencepiece(library, model):
    rng = Random(4)
    pieces = [piece.text for piece in model.pieces] + [" ", "  ", "\n", "🙂"] * 1000
    texts = ["".join(rng.choices(pieces, k=60)) for _ in range(200)]
    actual = model.segment_runs(pa.array([f" {text}" for text in texts]))
    assert actual.to_pylist() == library.encode(texts)


def test_decodes_special_and_invalid_ids(spark, library, model):
    ids = [1, *library.encode("hi"), 2, 0, None, 99_999, library.piece_to_id("<0xFF>")]
    (text,) = spark.range(1).select(make_decoder(spark, model)(F.lit(ids))).first()
    assert text == "hi" + " ⁇ " * 3 + "�"


def test_unigram_selects_most_likely_segmentation(spark):
    rng = Random(2)
    texts = [
        "".join(letters) for size in (1, 2, 3) for letters in product("ab", repeat=size)
    ]
    pieces = [
        Piece("<unk>", kind=UNKNOWN),
        *(Piece(text, -rng.randint(2, 9)) for text in texts),
    ]

    def iter_segmentations(word):
        if not word:
            yield 0, []
        for piece_id, piece in enumerate(pieces):
            if word.startswith(piece.text):
                rest = iter_segmentations(word[len(piece.text) :])
                yield from (
                    (cost - piece.score, [piece_id, *ids]) for cost, ids in rest
                )

    words = ["".join(rng.choices("ab", k=rng.randint(1, 10))) for _ in range(60)]
    docs = documents(spark, [(doc_id, f"{word}?") for doc_id, word in enumerate(words)])
    unigram = PieceModel(pieces, dummy_prefix=False)
    actual = encode(docs, unigram).collect()
    assert sorted(actual) == [
        (n, [*min(iter_segmentations(word))[1], 0], False)
        for n, word in enumerate(words)
    ]

    # No piece spans the unknown character, so each word in a long run is segmented independently.
    (ids,) = unigram.segment_runs(pa.array(["?".join(words * 3)])).to_pylist()
    assert "".join(pieces[n].text for n in ids) == "<unk>".join(words * 3)
    assert -sum(pieces[n].score for n in ids) == 3 * sum(
        min(iter_segmentations(word))[0] for word in words
    )
