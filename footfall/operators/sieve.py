"""Bloom prefiltering to avoid shuffling wide rows when only a few of them can match.

The Bloom filter is a broadcast table of bounded size. It has no false negatives and a few false
positives. An exact step follows, so a saturated filter affects performance but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup

SLOTS = 1 << 19

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (46, 52, 58)
)


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows with a null-safe key match in `table`, plus a few false positives."""
    return _bloom_split_by_keys(rows, table, keys)[0]


def sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Perform a left `lookup` that only shuffles the rows that may match. Scans `rows` twice."""
    candidates, unmatched = _bloom_split_by_keys(rows, table, keys)
    return union_by_name(
        lookup(candidates, table, keys, nulls_match=nulls_match), unmatched
    )


def repeated_rows(rows: DataFrame, row_hash: Column | None = None) -> DataFrame:
    """Return each duplicated row with its number of extra copies in `repeats`.

    Only rows whose hash may be duplicated are compared on all columns. Nulls compare as equal.
    """
    row_hash = (
        F.xxhash64(*rows.columns) if row_hash is None else row_hash.cast("bigint")
    )
    duplicate_hashes = (
        rows.groupBy(row_hash.alias("_hash")).count().where(F.col("count") > 1)
    )
    candidates, _ = _bloom_split_by_hash(rows, row_hash, duplicate_hashes)
    duplicate_counts = candidates.groupBy(*rows.columns).agg(
        (F.count("*") - 1).alias("repeats")
    )
    return duplicate_counts.where(F.col("repeats") > 0)


def _bloom_split_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    # Cast the keys first, because equal values of different types hash differently.
    table_keys = (F.col(key).cast(rows.schema[key].dataType) for key in keys)
    return _bloom_split_by_hash(
        rows, F.xxhash64(*keys), table.select(F.xxhash64(*table_keys).alias("_hash"))
    )


def _bloom_split_by_hash(
    rows: DataFrame, row_hash: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `_hash` in `wanted`."""
    slot = F.pmod("_hash", F.lit(SLOTS))
    mask = F.expr(_BLOOM_MASK_SQL)
    bloom_filter = wanted.groupBy(slot.alias("_slot")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_hash", row_hash).withColumn("_slot", slot)
    probed = probed.join(F.broadcast(bloom_filter), "_slot", "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.where(may_match).select(*rows.columns), probed.where(
        ~may_match
    ).select(*rows.columns)
