"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002, and Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling", 2007.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.stages import StageStore
from footfall.llm.tasks import map_groups, make_text_udf
from footfall.llm.words import (
    hash_strings,
    compute_idf,
    hashes_to_buckets,
    split_at_spaces,
)
from footfall.operators.lookup import lookup

FINGERPRINT_BITS = 64

_BYTE_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


@dataclass(frozen=True)
class BlockTables:
    """Hash tables over fingerprints split into `blocks`, for finding pairs within `radius` bits.

    Such pairs differ in at most `radius` blocks, so there is one table keyed on each combination of
    matching blocks. Buckets are compared in slices of about `slice_rows` fingerprints.
    """

    radius: int = 3
    blocks: int = 6
    slice_rows: int = 1024

    def __post_init__(self):
        if not 0 <= self.radius < self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                "there must be more blocks than the radius, and at most one per bit"
            )

    @property
    def masks(self) -> np.ndarray:
        """The bitmask that selects each table's key."""
        bit_offsets = (
            FINGERPRINT_BITS * block // self.blocks for block in range(self.blocks + 1)
        )
        block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bit_offsets)]
        masks = [
            sum(subset)
            for subset in combinations(block_masks, self.blocks - self.radius)
        ]
        return np.array(masks, np.uint64).view(np.int64)


def make_fingerprint_udf(corpus: DataFrame) -> Callable[[Column | str], Column]:
    """Build a UDF that maps texts to 64-bit fingerprints, using IDF weights from the full corpus.

    Each distinct word in the full text adds or subtracts its TF-IDF weight at each bit, according
    to its hash. Ties resolve to 0, so null, empty and blank texts have fingerprint 0. The same UDF
    always gives identical texts the same fingerprint.
    """
    spark = corpus.sparkSession
    idf = spark.sparkContext.broadcast(compute_idf(corpus, split_at_spaces))
    return make_text_udf(
        spark, lambda texts: _compute_fingerprints(texts, idf.value), "long"
    )


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits between two fingerprint columns."""
    return (
        1 - F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col))) / FINGERPRINT_BITS
    )


def find_similar_pairs(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Return all `fingerprint` pairs `a` < `b` within the radius, with their Hamming `distance`."""

    def generate_pairs(batch, bounds):
        values = batch["fingerprint"].to_numpy()
        for left, right in _iter_pairs_within_radius(batch, bounds, tables):
            a, b = values[left], values[right]
            yield [np.minimum(a, b), np.maximum(a, b), _popcount(a ^ b)]

    tiles = _build_tiles(fingerprints.select("fingerprint").dropna().distinct(), tables)
    return map_groups(
        tiles, _TILE_KEY_COLS, generate_pairs, "a long, b long, distance int"
    )


def with_neighbours(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Add neighbour statistics to a materialized DataFrame with `doc_id` and `fingerprint`.

    `n_neighbours` counts the other rows within the radius, including duplicates. `first_neighbour`
    is the minimum id among them and the row itself. Both overwrite existing columns and are null
    for a null fingerprint. Fingerprints are deduplicated first, and pairs are counted in each task.
    """

    def count_neighbours(batch, bounds):
        row_counts = batch["n_neighbours"].to_numpy()
        first_ids = batch["first_neighbour"].fill_null(_SENTINEL_ID).to_numpy()
        neighbour_counts = np.zeros_like(row_counts)
        min_ids = first_ids.copy()
        for left, right in _iter_pairs_within_radius(batch, bounds, tables):
            for row_idx, neighbour_idx in ((left, right), (right, left)):
                np.add.at(neighbour_counts, row_idx, row_counts[neighbour_idx])
                np.minimum.at(min_ids, row_idx, first_ids[neighbour_idx])
        has_neighbours = neighbour_counts > 0
        min_ids = pa.array(
            min_ids[has_neighbours], mask=min_ids[has_neighbours] == _SENTINEL_ID
        )
        yield [
            batch["fingerprint"].filter(has_neighbours),
            neighbour_counts[has_neighbours],
            min_ids,
        ]

    def aggregate_stats(df: DataFrame, count_expr: Column, id_col: str) -> DataFrame:
        return df.groupBy("fingerprint").agg(
            count_expr.alias("n_neighbours"), F.min(id_col).alias("first_neighbour")
        )

    distinct = aggregate_stats(
        fingerprints.where(F.col("fingerprint").isNotNull()), F.count("*"), "doc_id"
    )
    distinct = StageStore(fingerprints.sparkSession).keep(distinct, "fingerprints")
    schema = "fingerprint long, n_neighbours long, first_neighbour long"
    partial_stats = map_groups(
        _build_tiles(distinct, tables), _TILE_KEY_COLS, count_neighbours, schema
    )
    stats = aggregate_stats(
        distinct.union(partial_stats), F.sum("n_neighbours") - 1, "first_neighbour"
    )
    return lookup(
        fingerprints.drop("n_neighbours", "first_neighbour"), stats, ["fingerprint"]
    )


_SENTINEL_ID = np.iinfo(np.int64).max
_TILE_KEY_COLS = ("table", "key", "low", "high")


def _compute_fingerprints(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    words = split_at_spaces(texts)
    hashes = hash_strings(words.vocabulary)
    stride = len(words.vocabulary) + 1
    doc_term_keys, term_counts = np.unique(
        words.owners * stride + words.codes, return_counts=True
    )
    doc_idx, codes = np.divmod(doc_term_keys, stride)
    # Round weights to integers so that their sums do not depend on summation order.
    weights = np.rint(
        1024 * (1 + np.log(term_counts)) * idf[hashes_to_buckets(hashes)][codes]
    )
    hash_bytes = hashes[codes].view(np.uint8).reshape(-1, 8)
    bit_sums = [
        np.bincount(doc_idx * 256 + values, weights, len(texts) * 256).reshape(-1, 256)
        @ _BYTE_SIGNS
        for values in hash_bytes.T
    ]
    return pa.array(np.packbits(np.hstack(bit_sums) > 0).view(np.int64))


def _build_tiles(distinct: DataFrame, tables: BlockTables) -> DataFrame:
    """Replicate each entry of a multi-fingerprint bucket once per slice it is compared with."""
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(int(mask)) for mask in tables.masks)
    )
    entries = distinct.select("*", F.posexplode(keys).alias("table", "key"))
    candidate_buckets = entries.groupBy("table", "key").count().where("count > 1")
    n_slices = F.ceil(F.col("count") / tables.slice_rows)
    return (
        lookup(entries, candidate_buckets, ["table", "key"], "inner")
        .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), n_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("count", "other")
    )


def _iter_pairs_within_radius(
    batch: pa.RecordBatch, bounds: np.ndarray, tables: BlockTables
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row index pairs within the radius, skipping those in an earlier table."""
    values, table_ids, slice_ids, low, high = (
        batch[name].to_numpy()
        for name in ("fingerprint", "table", "slice", "low", "high")
    )
    masks = tables.masks
    for start, stop in pairwise(bounds):
        left = start + np.flatnonzero(slice_ids[start:stop] == low[start])
        right = start + np.flatnonzero(slice_ids[start:stop] == high[start])
        within_radius = _popcount(values[left, None] ^ values[right]) <= tables.radius
        a, b = np.nonzero(
            np.triu(within_radius, 1) if low[start] == high[start] else within_radius
        )
        left, right = left[a], right[b]
        for mask in masks[: table_ids[start]]:
            if len(left):
                is_new = (values[left] ^ values[right]) & mask != 0
                left, right = left[is_new], right[is_new]
        if len(left):
            yield left, right


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
