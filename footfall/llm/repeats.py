"""Exact substring deduplication, using a prefix-free parse to sort suffixes.

A rolling hash selects trigger strings, which split every text into phrases (Boucher et al.,
"Prefix-free parsing for building big BWTs", 2019). The first `length` bytes of a corpus suffix then
consist of a phrase suffix, a run of whole phrases and a phrase prefix. Triggers depend only on
content, so suffixes that share those bytes have the same run and fall in one interval of the
parse's suffix array. These intervals are the unit of work:

1. Adjacent suffixes with the same run form a bundle. Bundles with the same phrases around the run
   are deduplicated, so repetitive text is reduced to one copy before any of its bytes are shuffled.
2. In intervals with multiple distinct bundles, the suffixes of the preceding phrases are ranked
   (dictionary order), as are the following phrases (parse order).
3. The two ranks combine into a sort key for the corpus suffixes, which makes repeats adjacent.

Runs and bundles are identified by 64-bit hashes. Two bundles are duplicates if both hashes match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.stages import StageStore
from footfall.llm.tasks import (
    map_chunks,
    map_groups,
    expand_run_indices,
    find_run_offsets,
)
from footfall.llm.words import strings_to_bytes
from footfall.operators.lookup import lookup

TRIGGER_BYTES = 8

_DOC_KEY_COLS = ["doc_id", "text_hash"]
_SUFFIX_SCHEMA = "doc_id long, text_hash long, start int, size int"
_SORT_BATCH_ROWS = 2000


@dataclass(frozen=True)
class ParsingConfig:
    """Parse settings: `length` is the minimum repeat in bytes, and 1 / `modulus` the trigger rate.

    An interval with more than `interval_rows` distinct bundles is distributed across tasks. Only
    `length` affects the result.
    """

    length: int = 400
    modulus: int = 64
    interval_rows: int = 10_000

    def __post_init__(self):
        if self.length < 1 or self.modulus < 1:
            raise ValueError("length and modulus must be positive")


def remove_repeated_substrings(
    docs: DataFrame, config: ParsingConfig = ParsingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans (`start`, `end`) and `kept` bytes per row.

    A byte of the UTF-8 text is removed if it is part of a substring of the configured length that
    also occurs elsewhere, in the same text or another. All occurrences are removed, including those
    in duplicate rows. Null texts are treated as empty, texts are never truncated, and ids may be
    null or duplicated. `kept` is binary because a span may start or end inside a character.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    with StageStore(spark) as stages:
        bundles = stages.keep(_deduplicate_bundles(texts, config), "bundles")
        intervals = bundles.groupBy("run").count().where("count > 1")
        candidates = stages.keep(
            lookup(bundles.drop("name"), intervals, ["run"], "inner"), "rivals"
        )
        matched = stages.keep(
            _find_repeated_suffixes(texts, candidates, config), "matched"
        )
        # A suffix is unique if its bundle has no duplicate and it was not matched individually.
        signed_ranges = bundles.where("single").select(
            *matched.columns, F.lit(1).alias("sign")
        )
        signed_ranges = signed_ranges.union(matched.withColumn("sign", F.lit(-1)))
        boundaries = StageStore(spark).keep(
            _find_unique_suffix_boundaries(signed_ranges), "unique"
        )
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    annotated = lookup(texts, boundaries, _DOC_KEY_COLS, nulls_match=True)
    return map_chunks(
        annotated, lambda chunk: _remove_chunk_repeats(chunk, config.length), schema
    )


class _ParsedChunk:
    """Prefix-free parse of a chunk of texts. Offsets are relative to the start of the chunk."""

    def __init__(self, texts: pa.Array, config: ParsingConfig):
        content, self.bounds = strings_to_bytes(texts)
        self.content = content.tobytes()
        self.length = config.length
        # Reading eight bytes as an integer gives their base-256 Karp-Rabin hash.
        n_windows = max(len(content) - TRIGGER_BYTES + 1, 0)
        rolling_hashes = (
            np.ndarray(n_windows, "<u8", self.content, strides=1) * 0x9E3779B97F4A7C15
        )
        self.triggers = np.flatnonzero(rolling_hashes <= (2**64 - 1) // config.modulus)

    def bundles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each bundle's text index, start and size, skipping suffixes below `length`."""
        ends = np.maximum(self.bounds[1:] - self.length + 1, self.bounds[:-1])
        window_exits = self.triggers + 1
        window_entries = self.triggers + TRIGGER_BYTES - self.length
        splits = np.sort(
            np.concatenate([self.bounds, ends, window_exits, window_entries])
        )
        splits = splits[find_run_offsets(splits)[:-1]]
        splits = splits[(splits >= 0) & (splits <= self.bounds[-1])]
        doc_idx = np.searchsorted(self.bounds, splits[:-1], "right") - 1
        long_enough = splits[:-1] < ends[doc_idx]
        doc_idx, starts, sizes = np.stack([doc_idx, splits[:-1], np.diff(splits)])[
            :, long_enough
        ]
        # A suffix whose window lies within one long phrase has no run and forms its own bundle.
        first, last = self._triggers_in(starts)
        bundle_idx, positions = expand_run_indices(np.where(first > last, sizes, 1))
        return (
            doc_idx[bundle_idx],
            starts[bundle_idx] + positions,
            np.where(first > last, 1, sizes)[bundle_idx],
        )

    def runs(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of each suffix's phrase run, or its full window if it has no run."""
        first, last = self._triggers_in(starts)
        has_trigger = first <= last
        run_starts = starts.copy()
        run_ends = starts + self.length
        run_starts[has_trigger] = self.triggers[first[has_trigger]]
        run_ends[has_trigger] = self.triggers[last[has_trigger]] + TRIGGER_BYTES
        return run_starts, run_ends

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return map(self.content.__getitem__, map(slice, starts.tolist(), ends.tolist()))

    def names(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        hashes = (
            xxh3_64_intdigest(substring, seed)
            for substring in self.strings(starts, ends)
        )
        return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)

    def _triggers_in(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        stop_idx = np.searchsorted(
            self.triggers, starts + self.length - TRIGGER_BYTES, "right"
        )
        return np.searchsorted(self.triggers, starts), stop_idx - 1


def _deduplicate_bundles(texts: DataFrame, config: ParsingConfig) -> DataFrame:
    """Return one row per distinct bundle, with its `run` hash and `single` set if it occurs once."""

    def hash_bundles(chunk):
        parsed = _ParsedChunk(chunk["text"], config)
        doc_idx, starts, sizes = parsed.bundles()
        return [
            parsed.names(*parsed.runs(starts), seed=0),
            parsed.names(starts, starts + sizes + config.length - 1, seed=1),
            *(chunk[name].take(doc_idx) for name in _DOC_KEY_COLS),
            starts - parsed.bounds[doc_idx],
            sizes,
        ]

    hashed_bundles = map_chunks(
        texts, hash_bundles, f"run long, name long, {_SUFFIX_SCHEMA}"
    )
    location_cols = (
        F.first(name).alias(name) for name in (*_DOC_KEY_COLS, "start", "size")
    )
    return hashed_bundles.groupBy("run", "name").agg(
        *location_cols, (F.count("*") == 1).alias("single")
    )


def _find_repeated_suffixes(
    texts: DataFrame, candidates: DataFrame, config: ParsingConfig
) -> DataFrame:
    """Find suffixes of `single` bundles that match a suffix of another bundle in their interval."""

    def with_bundles(selected: DataFrame) -> DataFrame:
        bundles = F.collect_list(F.struct("run", "start", "size", "single")).alias(
            "bundles"
        )
        return lookup(
            texts,
            selected.groupBy(_DOC_KEY_COLS).agg(bundles),
            _DOC_KEY_COLS,
            "inner",
            nulls_match=True,
        )

    def locate_bundles(chunk):
        parsed = _ParsedChunk(chunk["text"], config)
        bundles = chunk["bundles"].flatten()
        doc_idx, _ = expand_run_indices(
            pc.list_value_length(chunk["bundles"]).to_numpy()
        )
        return (
            parsed,
            bundles,
            doc_idx,
            parsed.bounds[doc_idx] + bundles.field("start").to_numpy(),
        )

    def add_phrases(chunk):
        parsed, bundles, doc_idx, starts = locate_bundles(chunk)
        run_starts, run_ends = parsed.runs(starts)
        ends = starts + bundles.field("size").to_numpy() + config.length - 1
        return [
            *(chunk[name].take(doc_idx) for name in _DOC_KEY_COLS),
            *(bundles.field(name) for name in ("start", "size", "run", "single")),
            [phrase[::-1] for phrase in parsed.strings(starts, run_starts)],
            list(parsed.strings(run_ends, ends)),
        ]

    def hash_suffixes(chunk):
        parsed, bundles, doc_idx, starts = locate_bundles(chunk)
        bundle_idx, positions = expand_run_indices(bundles.field("size").to_numpy())
        starts, doc_idx = starts[bundle_idx] + positions, doc_idx[bundle_idx]
        return [
            *(chunk[name].take(doc_idx) for name in _DOC_KEY_COLS),
            starts - parsed.bounds[doc_idx],
            np.ones_like(starts),
            parsed.names(starts, starts + config.length, seed=0),
            bundles.field("single").take(bundle_idx),
            parsed.names(starts, starts + config.length, seed=1),
        ]

    fits_in_task = F.col("count") <= config.interval_rows
    base_schema = f"{_SUFFIX_SCHEMA}, run long, single boolean"
    phrases = map_chunks(
        with_bundles(candidates.where(fits_in_task)),
        add_phrases,
        f"{base_schema}, before binary, after binary",
    )
    matched = map_groups(phrases, ["run"], _match_sorted_suffixes, _SUFFIX_SCHEMA)
    if candidates.where(~fits_in_task).isEmpty():
        return matched
    # Hash-partition the suffixes of skewed intervals individually, so equal ones share a task.
    hashed_suffixes = map_chunks(
        with_bundles(candidates.where(~fits_in_task)),
        hash_suffixes,
        f"{base_schema}, name long",
    )
    duplicate_keys = (
        hashed_suffixes.groupBy("run", "name").count().where("count > 1").drop("count")
    )
    repeats = lookup(
        hashed_suffixes.where("single"), duplicate_keys, ["run", "name"], "semi"
    )
    return matched.union(repeats.select(*matched.columns))


def _match_sorted_suffixes(
    intervals: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    batch_offsets = bounds[find_run_offsets(bounds[:-1] // _SORT_BATCH_ROWS)]
    for start, stop in pairwise(batch_offsets):
        batch = intervals.slice(start, stop - start)
        runs = batch["run"].to_numpy()
        sizes = batch["size"].to_numpy()
        bundle_idx, positions = expand_run_indices(sizes)
        # Each successive suffix of a bundle has one byte fewer before the run and one more after it.
        dictionary_ranks = _rank_prefixes(batch["before"], runs, bundle_idx, positions)
        parse_ranks = _rank_prefixes(
            batch["after"], runs, bundle_idx, sizes[bundle_idx] - 1 - positions
        )
        ranks = dictionary_ranks * (parse_ranks.max() + 1) + parse_ranks
        order = np.argsort(ranks)
        tie_idx = np.flatnonzero(np.diff(ranks[order]) == 0)
        is_repeated = np.zeros(len(order), bool)
        is_repeated[order[tie_idx]] = is_repeated[order[tie_idx + 1]] = True
        is_repeated &= batch["single"].to_numpy(zero_copy_only=False)[bundle_idx]

        range_offsets = find_run_offsets(bundle_idx, is_repeated)
        is_repeated_range = is_repeated[range_offsets[:-1]]
        range_starts = range_offsets[:-1][is_repeated_range]
        yield [
            *(batch[name].take(bundle_idx[range_starts]) for name in _DOC_KEY_COLS),
            batch["start"].to_numpy()[bundle_idx[range_starts]]
            + positions[range_starts],
            np.diff(range_offsets)[is_repeated_range],
        ]


def _rank_prefixes(
    phrases: pa.Array, runs: np.ndarray, row_idx: np.ndarray, trim_bytes: np.ndarray
) -> np.ndarray:
    """Rank the phrases at `row_idx`, minus their last `trim_bytes`, by length, run and content."""
    content, bounds = strings_to_bytes(phrases)
    lengths = np.diff(bounds)
    width = lengths.max() + 1
    padded = np.zeros((len(phrases), width), np.uint8)
    padded[np.arange(width) < lengths[:, None]] = content
    order = np.lexsort((padded.view(f"S{width}").ravel(), runs))
    mismatches = padded[order[1:]] != padded[order[:-1]]
    mismatches[:, -1] = True
    lcp_lengths = np.where(
        runs[order[1:]] == runs[order[:-1]], mismatches.argmax(axis=1), -1
    )
    ranks = np.zeros(padded.shape, np.int32)
    ranks[order[1:]] = np.cumsum(
        lcp_lengths[:, None] < np.arange(width), axis=0, dtype=np.int32
    )
    prefix_lengths = lengths[row_idx] - trim_bytes
    return prefix_lengths * len(phrases) + ranks[row_idx, prefix_lengths]


def _find_unique_suffix_boundaries(signed_ranges: DataFrame) -> DataFrame:
    """Return, per text, the sorted offsets where ranges of unique suffixes start and end."""

    def compute_boundaries(batch, bounds):
        doc_idx, _ = expand_run_indices(np.diff(bounds))
        starts = (doc_idx << 32) + batch["start"].to_numpy()
        signs = batch["sign"].to_numpy()
        endpoints = np.concatenate([starts, starts + batch["size"].to_numpy()])
        endpoints, inverse = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints[
            np.bincount(inverse, np.concatenate([signs, -signs])) != 0
        ]
        offsets = np.searchsorted(endpoints >> 32, np.arange(len(bounds)))
        keys = (batch[name].take(bounds[:-1]) for name in _DOC_KEY_COLS)
        yield [*keys, pa.ListArray.from_arrays(offsets, endpoints % 2**32)]

    return map_groups(
        signed_ranges,
        _DOC_KEY_COLS,
        compute_boundaries,
        "doc_id long, text_hash long, turns array<int>",
    )


def _remove_chunk_repeats(chunk: pa.RecordBatch, length: int) -> list:
    removed_spans, cleaned_texts = [], []
    for text, boundaries in zip(chunk["text"].to_pylist(), chunk["turns"].to_pylist()):
        endpoints, splits = [0, *(boundaries or ()), len(text) - length + 1], []
        for start, stop in zip(endpoints[::2], endpoints[1::2]):
            if start < stop:
                if splits and start <= splits[-1]:
                    splits[-1] = stop + length - 1
                else:
                    splits += [start, stop + length - 1]
        removed_spans.append(list(zip(splits[::2], splits[1::2])))
        cleaned_texts.append(
            b"".join(
                text[a:b] for a, b in zip([0, *splits[1::2]], [*splits[::2], len(text)])
            )
        )
    return [
        chunk["doc_id"],
        pc.binary_length(chunk["text"]),
        removed_spans,
        cleaned_texts,
    ]
