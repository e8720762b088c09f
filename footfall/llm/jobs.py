"""Jobs that run the corpus operators on a directory with `documents`, `pages` and `benchmark`."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    decontamination,
    language,
    minhash,
    pieces,
    pii,
    repeats,
    urls,
    warc,
)
from footfall.llm.piece_model import PieceModel
from footfall.llm.simhash import make_fingerprint_udf, with_neighbours
from footfall.llm.stages import StageStore
from footfall.llm.suffix_tree import fit_suffix_tree
from footfall.sources.inputs import input_path
from footfall.sources.scratch import new_scratch_path

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def held_out(num_folds: int) -> Column:
    """Return a boolean column flagging the one fold in `num_folds` held out from training.

    The flag is null for a document without an id, which also excludes it from training.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 0).alias("held_out")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and find its neighbours within Hamming distance 3."""
    docs = read_table(spark, data_dir)
    fingerprints = docs.select(
        "doc_id", make_fingerprint_udf(docs)("text").alias("fingerprint")
    )
    return with_neighbours(StageStore(spark).keep(fingerprints, "fingerprints"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir)
    predict = language.fit_language_model(docs.where(~held_out(5))).predictor(spark)
    predictions = docs.select(
        "doc_id", held_out(5), predict("text").alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(pii_type: str) -> Column:
        return F.size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == pii_type)
        ).cast("long")

    unobfuscated_spans = F.filter("spans", lambda span: ~span["disguised"])
    return pii.find_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in pii.PII_TYPES),
        F.sha2(format_spans(unobfuscated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    config = minhash.MinHashConfig(shingle_words=3, percent=85)
    return minhash.near_duplicates(read_table(spark, data_dir), config)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new directory and read back their record metadata."""
    output = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output)
    records = StageStore(spark).keep(
        warc.read_archives(spark, output, payloads=False), "records"
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return warc.resolve_revisits(records).select(*columns)


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[urls.Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by rule, falling back to a model of the rule-labelled URLs."""
    verdicts = urls.filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Tokenise documents into piece ids and counts, by default with the `TOKENIZER_DIR` model."""
    model = PieceModel.load(
        model_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    n_pieces = (
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces")
    )
    return pieces.encode(docs, model).select(
        "doc_id", n_pieces, "piece_ids", "round_trip"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_documents(read_table(spark, data_dir), model_file)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and identify the benchmark items they contain."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(read_table(spark, data_dir), benchmark)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning counts and a digest of the remaining text."""
    return repeats.remove_repeated_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out 10% of the documents from training."""
    docs = read_table(spark, data_dir)
    tree = fit_suffix_tree(docs.where(~held_out(10)))
    train_tokens = F.lit(tree.tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return tree.score(docs).select(*columns)
