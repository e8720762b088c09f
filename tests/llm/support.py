"""Helpers for building small corpora. All texts, addresses and numbers in these tests are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b count digest fingerprint group gram host kept masked0 n n_shingles name path payload rare "
    "row rule run score slice spans start text_hash tile url_digest verdict word"
).split()

_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def random_text(seed, num_words: int, alphabet: str = ascii_lowercase) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def mutate_text(text: str, seed, num_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng.random(), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    lower = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def edge_case_documents(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering nulls, empty, blank, non-ASCII and very long texts, and duplicates."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "\x00",
        "É é   漢字 🙂\r\nOK",
        "12 ?!",
        random_text("long", 200_000),
    ]
    duplicate = (first_id + len(texts), random_text("twice", 90))
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (None, random_text("no id", 90)),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    ).repartition(3)


def documents(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )


def pages(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "page_id bigint, url string, html string", rows)
    )


def write_corpus(data_dir, **tables) -> str:
    """Write the corpus tables with the conflicting columns added. Omitted tables are written empty."""
    for table, column_types in _SCHEMAS.items():
        rows = [
            dict(zip(column_types, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
            for row in tables.get(table, ())
        ]
        schema = pa.schema(
            column_types | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


def sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
