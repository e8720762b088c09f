"""Five-stage pipeline that turns raw documents into training tokens.

Each stage reads the previous stage's output, and all but the last preserve their input columns,
including extra ones. The first stage drops texts that are null, empty or contain no letters; the
second removes duplicate rows. A row with a null id is treated as a separate document. Texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jobs import encode_documents, read_table
from footfall.llm.language import fit_language_model, filter_by_language
from footfall.llm.minhash import drop_near_duplicates
from footfall.llm.pii import mask_pii
from footfall.llm.stages import StageStore


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of those in the `lang` column."""
    return filter_by_language(docs, fit_language_model(docs))


def distinct_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping each cluster's smallest id."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated with items from the benchmark table in `data_dir`."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII by replacing addresses, card numbers and phone numbers with tags."""
    return mask_pii(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and check that it decodes back to the original text."""
    return encode_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", distinct_documents),
    ("decontamination", without_benchmark),
    ("pii", without_personal_data),
    ("sentencepiece", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `data_dir`, writing each stage's output to Parquet."""
    docs = read_table(spark, data_dir)
    stage_store = StageStore(spark)
    for name, stage in STAGES:
        docs = stage_store.keep(stage(spark, docs, data_dir), name)
    return docs
