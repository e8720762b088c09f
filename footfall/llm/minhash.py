"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every LSH table. Here each document gets a few half keys
of three minhashes each, and every pair of half keys forms the key of one table: 48 minhashes cover
120 tables that would otherwise need 720 (Andoni and Indyk, 2006; Christiani, "Fast
locality-sensitive hashing frameworks for approximate near neighbor search", 2019).
"""

from dataclasses import dataclass
from hashlib import sha256
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.links import components, spanning_links
from footfall.llm.stages import StageStore, broadcast_if_small
from footfall.llm.tasks import (
    sizes_to_offsets,
    map_chunks,
    expand_run_indices,
    find_run_offsets,
)
from footfall.llm.words import (
    Words,
    strings_to_bytes,
    hash_strings,
    mix64,
    split_at_spaces,
)
from footfall.operators.lookup import lookup

_HASHES_PER_HALF = 3
_PARITY_BITS = 1024
_MAX_MATRIX_CELLS = 1 << 22
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, halves array<long>, parity binary"
)


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least `percent`.
    `miss` bounds the probability that a pair at that threshold collides in no LSH table; it is far
    lower for more similar pairs. Each task compares slices of about `slice_rows` documents or
    `slice_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-5
    slice_rows: int = 256
    slice_shingles: int = 300_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.miss <= 0:
            raise ValueError(f"no documents can be linked by {self}")

    @property
    def half_keys(self) -> int:
        """Minimum number of half keys for at least two to match with probability 1 - `miss`."""
        p_match = (self.percent / 100) ** _HASHES_PER_HALF
        p_diff = 1 - p_match
        return next(
            n
            for n in count(2)
            if p_diff ** (n - 1) * (p_diff + n * p_match) <= self.miss
        )


def near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` for each
    input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    has one shingle. A null, empty or blank text has none and never matches. Rows with a null id
    never match either, and are kept. Rows sharing an id are treated as one document with the union
    of their matches. Texts are compared in full, regardless of length.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    with StageStore(spark) as stages:
        signatures = map_chunks(
            texts, lambda chunk: _compute_signatures(chunk, config), _SIGNATURE_SCHEMA
        )
        signatures = stages.keep(signatures, "signatures")
        eligible = signatures.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        signature_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "halves", "parity")
        )
        unique_signatures = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *signature_aggs
        )
        unique_signatures = stages.keep(unique_signatures, "sets")

        buckets = stages.keep(_buckets(unique_signatures, config, stages), "buckets")
        candidates = _candidates(buckets, unique_signatures, config, stages)
        # Group candidates by connected component to shuffle each text once, not once per pair.
        clusters = components(candidates, stages).withColumnRenamed(
            "component", "group"
        )
        verified_edges = spanning_links(
            stages.keep(
                _with_slice_counts(clusters, unique_signatures, config), "clusters"
            ),
            lambda members: texts.join(broadcast_if_small(members), "doc_id"),
            lambda tile: _meets_jaccard_threshold(tile["text"], config),
            stages,
            lambda members: _with_slice_counts(
                _group_by_bucket(members, buckets), unique_signatures, config
            ),
        )

        canonical_ids = unique_signatures.select("digest", F.col("doc_id").alias("b"))
        exact_edges = lookup(
            eligible.select("digest", F.col("doc_id").alias("a")),
            canonical_ids,
            ["digest"],
        )
        exact_edges = stages.keep(
            exact_edges.where("a != b").select("a", "b"), "copies"
        )
        doc_components = components(verified_edges.union(exact_edges), stages)
        component = F.coalesce("component", "doc_id")
        result = lookup(
            signatures.select("doc_id", "n_shingles"), doc_components, ["doc_id"]
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return StageStore(spark).keep(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by `near_duplicates`, with all columns and repeated rows deduplicated."""
    duplicate_ids = near_duplicates(docs, config).where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        duplicate_ids.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    duplicate_ids = StageStore(docs.sparkSession).keep(duplicate_ids, "verdicts")
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(duplicate_ids.where("kept")), "doc_id", "semi"
    )
    return unique_docs.unionByName(
        repeated_docs.dropDuplicates(["doc_id", "text"])
    ).select(*docs.columns)


def _compute_signatures(chunk: pa.RecordBatch, config: MinHashConfig) -> list:
    words = split_at_spaces(chunk["text"])
    word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
    doc_indices, columns = _extract_shingles(words, config.shingle_words)
    hashes = np.zeros(len(doc_indices), np.uint64)
    for codes in columns:
        hashes = mix64(hashes + word_hashes[codes])
    for start, stop in pairwise(find_run_offsets(doc_indices)):
        hashes[start:stop].sort()
    distinct = find_run_offsets(doc_indices, hashes)[:-1]
    doc_indices, hashes = doc_indices[distinct], hashes[distinct]
    sizes = np.bincount(doc_indices, minlength=len(chunk))

    digests = [
        sha256(hashes[a:b]).digest() for a, b in pairwise(sizes_to_offsets(sizes))
    ]
    bits = doc_indices * _PARITY_BITS + (hashes >> 32).astype(np.int64) % _PARITY_BITS
    parity = np.packbits(np.bincount(bits, minlength=len(chunk) * _PARITY_BITS) & 1)
    half_keys = _compute_half_keys(hashes, sizes, config.half_keys)
    return [
        chunk["doc_id"],
        sizes,
        digests,
        pa.FixedSizeListArray.from_arrays(half_keys.ravel(), config.half_keys),
        [row.tobytes() for row in parity.reshape(len(chunk), -1)],
    ]


def _extract_shingles(words: Words, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each shingle's document index and word codes by position; -1 pads short texts."""
    sizes = words.sizes
    doc_indices, offsets = expand_run_indices(
        np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    )
    starts = words.bounds[doc_indices] + offsets
    lengths = sizes[doc_indices]
    return doc_indices, [
        np.where(
            position < lengths, words.codes.take(starts + position, mode="clip"), -1
        )
        for position in range(width)
    ]


def _compute_half_keys(
    hashes: np.ndarray, sizes: np.ndarray, n_keys: int
) -> np.ndarray:
    seeds = mix64(np.arange(1, n_keys * _HASHES_PER_HALF + 1, dtype=np.uint64))
    multipliers = (seeds.astype(np.uint32) | 1).reshape(n_keys, -1)
    values = hashes.astype(np.uint32) | 1
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    keys = np.zeros((len(sizes), n_keys), np.uint64)
    for key_index, key_multipliers in enumerate(multipliers):
        key = np.full(len(starts), seeds[key_index])
        for multiplier in key_multipliers:
            key = mix64(key + np.minimum.reduceat(values * multiplier, starts))
        keys[sizes > 0, key_index] = key
    return keys.view(np.int64)


def _buckets(
    signatures: DataFrame, config: MinHashConfig, stages: StageStore
) -> DataFrame:
    """Return the members of each multi-document LSH bucket, with its smallest id as `first`."""
    # A half key unique to one document cannot be part of a shared table key.
    half_keys = signatures.select("doc_id", F.explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().where("count > 1").select("half")
    half_keys = lookup(half_keys, shared_keys, ["half"], "semi").groupBy("doc_id")
    half_keys = stages.keep(
        half_keys.agg(F.collect_set("half").alias("halves")), "halves"
    )
    table_keys = (
        half_keys.withColumn("left", F.explode("halves"))
        .withColumn("right", F.explode("halves"))
        .where(F.col("left") < F.col("right"))
        .select(F.xxhash64("left", "right").alias("group"), "doc_id")
    )
    # Similar documents collide in most tables, so deduplicate buckets with identical members.
    member_aggs = F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias(
        "members"
    )
    buckets = (
        table_keys.groupBy("group")
        .agg(F.min("doc_id").alias("first"), *member_aggs)
        .where("size > 1")
    )
    buckets = buckets.groupBy("first", "size", "members").agg(
        F.min("group").alias("group")
    )
    slices = F.ceil(F.col("size") / config.slice_rows).alias("slices")
    return lookup(
        table_keys, buckets.select("group", "first", slices), ["group"], "inner"
    )


def _candidates(
    buckets: DataFrame, signatures: DataFrame, config: MinHashConfig, stages: StageStore
) -> DataFrame:
    """Return edges connecting all documents that share a bucket and pass the parity filter."""
    parities = signatures.select("doc_id", "n_shingles", "parity")
    return spanning_links(
        stages.keep(_merge_buckets(buckets, config, stages), "groups"),
        lambda members: lookup(members, parities, ["doc_id"], "inner"),
        lambda tile: _passes_parity_filter(tile, config),
        stages,
    )


def _merge_buckets(
    buckets: DataFrame, config: MinHashConfig, stages: StageStore
) -> DataFrame:
    """Merge whole buckets into groups, and return the members with each group's `slices` count.

    A cluster of similar documents collides in most tables and would be compared again in each. To
    avoid that, buckets are merged on `home`: the smallest id that shares any bucket with the
    bucket's first member. They stay separate if the merged group could shuffle more rows than the
    individual buckets could.
    """
    merge_keys = buckets.groupBy("doc_id").agg(F.min("first")).toDF("first", "home")
    keyed_buckets = stages.keep(
        lookup(buckets, merge_keys, ["first"], "inner"), "placed"
    )
    group = F.min("group").alias("group")
    shuffle_cost = F.sum("slices").alias("trips")
    members = stages.keep(
        keyed_buckets.groupBy("home", "doc_id").agg(group, shuffle_cost), "residents"
    )
    slices = F.ceil(F.count("*") / config.slice_rows)
    should_merge = F.count("*") * slices <= F.sum("trips")
    merged_groups = members.groupBy("home").agg(
        group, slices.alias("slices"), should_merge.alias("cheaper")
    )
    merged_groups = stages.keep(merged_groups.where("cheaper"), "merged")
    merged_members = lookup(
        members.select("home", "doc_id"), merged_groups, ["home"], "inner"
    )
    unmerged_members = lookup(
        keyed_buckets, merged_groups.select("home"), ["home"], "anti"
    )
    columns = ("group", "doc_id", "slices")
    return merged_members.select(*columns).union(unmerged_members.select(*columns))


def _group_by_bucket(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split each cluster, identified by `whole`, into one `group` per bucket its members are in."""
    bucket_members = buckets.select("group", "doc_id").join(members, "doc_id")
    return bucket_members.withColumn("group", F.xxhash64("group", "whole"))


def _with_slice_counts(
    groups: DataFrame, signatures: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Add the number of `slices` needed to hold the texts of each `group`."""
    members = groups.join(signatures.select("doc_id", "n_shingles"), "doc_id")
    n_rows = F.count("*")
    n_slices = F.greatest(
        n_rows / config.slice_rows, F.sum("n_shingles") / config.slice_shingles
    )
    slice_counts = members.groupBy("group").agg(
        F.least(F.ceil(n_slices), n_rows).alias("slices")
    )
    return lookup(members.drop("n_shingles"), slice_counts, ["group"], "inner")


def _passes_parity_filter(tile: pa.RecordBatch, config: MinHashConfig) -> np.ndarray:
    """Return a pairwise mask that rejects most false positives, with no false negatives.

    Each shingle flips one bit of its document's parity, so the Hamming distance between two
    parities is a lower bound on the size of the symmetric difference of their shingle sets.
    """
    sizes = tile["n_shingles"].to_numpy()
    bits = (
        np.unpackbits(strings_to_bytes(tile["parity"])[0])
        .reshape(len(tile), -1)
        .astype(np.float32)
    )
    shared_bits = (bits @ bits.T).astype(np.int64)
    popcounts = shared_bits.diagonal()
    min_difference = np.maximum(
        popcounts[:, None] + popcounts - 2 * shared_bits, np.abs(sizes[:, None] - sizes)
    )
    total_sizes = sizes[:, None] + sizes
    return (100 + config.percent) * min_difference <= (
        100 - config.percent
    ) * total_sizes


def _meets_jaccard_threshold(texts: pa.Array, config: MinHashConfig) -> np.ndarray:
    """Check each pair's exact Jaccard similarity, using the shingles rather than their hashes."""
    words, n_docs = split_at_spaces(texts), len(texts)
    doc_indices, columns = _extract_shingles(words, config.shingle_words)
    base = len(words.vocabulary) + 1
    shingles = np.zeros(len(doc_indices), np.int64)
    id_range = 1
    for codes in columns:
        if id_range * base * n_docs >= 1 << 63:
            unique_ids, shingles = np.unique(shingles, return_inverse=True)
            id_range = len(unique_ids)
        shingles = shingles * base + codes + 1
        id_range = id_range * base
    cells = np.sort(shingles * n_docs + doc_indices)
    shingles, doc_indices = np.divmod(cells[find_run_offsets(cells)[:-1]], n_docs)
    sizes = np.bincount(doc_indices, minlength=n_docs)

    doc_freqs = np.diff(find_run_offsets(shingles))
    doc_indices = doc_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    shingles, _ = expand_run_indices(doc_freqs[doc_freqs > 1])
    overlap = np.zeros((n_docs, n_docs), np.int64)
    block_width = _MAX_MATRIX_CELLS // n_docs
    for start, stop in pairwise(find_run_offsets(shingles // block_width)):
        incidence = np.zeros(
            (n_docs, shingles[stop - 1] - shingles[start] + 1), np.float32
        )
        incidence[doc_indices[start:stop], shingles[start:stop] - shingles[start]] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return (overlap > 0) & (
        100 * overlap >= config.percent * (sizes[:, None] + sizes - overlap)
    )
