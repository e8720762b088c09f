"""Benchmark decontamination: detect verbatim or paraphrased benchmark items in a corpus.

A passage is a candidate if it has high cosine similarity to a segment of an item in a latent
semantic space, or if an exact match of an item's n-gram or of a whole short item starts in it. The
text around each candidate is then aligned with the item and searched for the item's answer.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.latent import PassageVectors, TermSpace, compute_singular_vectors
from footfall.llm.stages import StageStore, broadcast_if_small
from footfall.llm.tasks import map_chunks, find_run_offsets
from footfall.llm.words import (
    hash_strings,
    compute_idf,
    mix64,
    hashes_to_buckets,
    split_terms,
)
from footfall.operators.lookup import lookup
from footfall.sources.schemas import empty_dataframe

_DOC_KEY_COLS = ["doc_id", "text_hash"]
_LEAK_SCHEMA = (
    "doc_id long, text_hash long, item_id long, cosine double, in_order double, coverage double,"
    " longest_run int, has_answer boolean"
)
_SCORES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Search:
    """Configuration for candidate retrieval and leak verification.

    A candidate passage has a cosine similarity of at least `min_cosine` to a segment of the item
    in a `rank`-dimensional latent space. The item's words must also account for `min_shared` of
    the passage's weight; this threshold is scaled down for items shorter than a passage. Verbatim
    leaks are also found by hash lookup, independently of these three settings.

    A candidate is confirmed as a leak if the surrounding text contains any of:

    - `run_words` consecutive words of the item;
    - `min_in_order` of the item's words in order, and the same fraction of its TF-IDF weight;
    - the item's answer, and `min_coverage` of its weight in any order.

    If an item has no answer, its last `answer_words` words are used instead. Items shorter than
    `short_item` words must match verbatim. Items longer than `long_item` words are split into
    sections of that length, and a match on any section counts as a leak. The benchmark is
    processed in blocks of about `block_chars` characters.
    """

    passage_words: int = 12
    rank: int = 160
    min_cosine: float = 0.35
    min_shared: float = 0.2
    run_words: int = 13
    min_in_order: float = 0.55
    min_coverage: float = 0.5
    answer_words: int = 3
    short_item: int = 8
    long_item: int = 200
    block_chars: int = 1_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the best match's scores.

    `benchmark` has `item_id`, `text` and an optional `answer` column. Matching ignores case and
    punctuation and covers the full text. Documents and items that are null or contain no words
    never match. Ids may be null or duplicated: `text_hash` distinguishes such documents, and
    identical rows are deduplicated.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select("item_id", "text", answer.cast("string").alias("answer"))
    items = items.where(F.col("text").rlike(r"[\p{L}\p{N}]")).distinct()
    total_chars = items.agg(F.sum(F.length(F.concat_ws("", "text", "answer")))).first()[
        0
    ]
    if not total_chars:
        return empty_dataframe(spark, _LEAK_SCHEMA)

    texts = _select_with_doc_key(docs)
    idf = compute_idf(docs, split_terms)
    num_blocks = -(-total_chars // config.block_chars)
    leak_dfs = []
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    for block_id in range(num_blocks):
        block = items.where(item_block_id == block_id).toArrow()
        if len(block):
            block = block.sort_by([(name, "ascending") for name in block.column_names])
            index = spark.sparkContext.broadcast(_ItemIndex(docs, block, idf, config))
            leak_dfs.append(
                map_chunks(
                    texts,
                    lambda chunk, index=index: index.value.leaks(chunk),
                    _LEAK_SCHEMA,
                )
            )
    return reduce(DataFrame.union, leak_dfs).dropDuplicates([*_DOC_KEY_COLS, "item_id"])


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Search = Search()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the `item_ids` from `find_leaks` for each row."""
    leaks = find_leaks(docs, benchmark, config).groupBy(_DOC_KEY_COLS)
    leaks = leaks.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return lookup(
        _select_with_doc_key(docs).drop("text"), leaks, _DOC_KEY_COLS, nulls_match=True
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Search = Search()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all input columns."""
    leaks = find_leaks(docs, benchmark, config).select(_DOC_KEY_COLS).distinct()
    leaks = broadcast_if_small(StageStore(docs.sparkSession).keep(leaks, "leaks"))
    keyed_docs = _select_with_doc_key(docs, F.struct("*").alias("row")).drop("text")
    return lookup(keyed_docs, leaks, _DOC_KEY_COLS, "anti", nulls_match=True).select(
        "row.*"
    )


def _select_with_doc_key(docs: DataFrame, *extra_cols) -> DataFrame:
    text_hash = F.xxhash64("text").alias("text_hash")
    return docs.select(F.col("doc_id").cast("long"), text_hash, "text", *extra_cols)


def _split_into_sections(items: pa.Table, config: Search) -> pa.Table:
    """Split items into sections of at most `long_item` words, overlapping so no n-gram is lost."""
    words = split_terms(items["text"].combine_chunks())
    rows = []
    sections = []
    for row, (start, stop) in enumerate(pairwise(words.bounds)):
        terms = words.vocabulary.take(words.codes[start:stop]).to_pylist()
        last_offset = max(len(terms) - config.long_item, 0)
        for offset in [
            *range(0, last_offset, config.long_item - config.run_words),
            last_offset,
        ]:
            rows.append(row)
            sections.append(" ".join(terms[offset : offset + config.long_item]))
    return (
        items.drop_columns("text").take(rows).append_column("text", pa.array(sections))
    )


def _iter_ngram_hashes(
    columns: np.ndarray, bounds: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, start offsets, hashes) for the word n-grams of each requested length.

    Skips n-grams that cross a text boundary or contain an out-of-vocabulary word, which has a
    negative index in `columns`.
    """
    positions = np.arange(len(columns))
    stops = np.where(columns < 0, positions, np.repeat(bounds[1:], np.diff(bounds)))
    max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions
    term_hashes = mix64(columns.astype(np.uint64))
    hashes = np.zeros(len(columns) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + term_hashes[length - 1 :]
        if length in lengths:
            starts = np.flatnonzero(max_lengths >= length)
            yield length, starts, hashes[starts]


class _NgramIndex:
    """Hash index of the items' word n-grams. Items shorter than `ngram_size` are hashed whole."""

    def __init__(self, columns: np.ndarray, bounds: np.ndarray, ngram_size: int):
        ngram_sizes = np.minimum(np.diff(bounds), ngram_size)
        self._runs = {}
        for length, starts, hashes in _iter_ngram_hashes(
            columns, bounds, set(ngram_sizes.tolist())
        ):
            items = np.searchsorted(bounds, starts, "right") - 1
            entries = np.stack([hashes.view(np.int64), items])[
                :, ngram_sizes[items] == length
            ]
            self._runs[length] = np.ascontiguousarray(np.unique(entries, axis=1))

    def find(
        self, columns: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield the start offset of each n-gram match and the items that contain the n-gram."""
        for length, starts, hashes in _iter_ngram_hashes(columns, bounds, self._runs):
            (indexed_hashes, items), hashes = self._runs[length], hashes.view(np.int64)
            lower_bounds = np.searchsorted(indexed_hashes, hashes)
            hits = indexed_hashes.take(lower_bounds, mode="clip") == hashes
            upper_bounds = np.searchsorted(indexed_hashes, hashes[hits], "right")
            for start, lo, hi in zip(
                starts[hits].tolist(), lower_bounds[hits], upper_bounds
            ):
                yield start, items[lo:hi].tolist()


class _ItemIndex:
    """Search index over one block of benchmark items, broadcast to the executors."""

    def __init__(
        self, docs: DataFrame, block: pa.Table, idf: np.ndarray, config: Search
    ):
        block = _split_into_sections(block, config)
        texts, answers = (block[name].combine_chunks() for name in ("text", "answer"))
        tokens = split_terms(pa.concat_arrays([texts, answers]))
        sequences = [
            tokens.codes[start:stop].tolist() for start, stop in pairwise(tokens.bounds)
        ]
        self._search = config
        self._ids = block["item_id"].to_pylist()
        self._items = sequences[: len(texts)]
        self._answers = [
            answer or item[-config.answer_words :]
            for item, answer in zip(self._items, sequences[len(texts) :])
        ]
        self._weights = idf[hashes_to_buckets(hash_strings(tokens.vocabulary))].tolist()
        self._space = TermSpace(tokens.vocabulary, idf, config.passage_words)
        pair_keys = [
            (idx << 32) | term for idx, item in enumerate(self._items) for term in item
        ]
        self._item_terms = np.unique(pair_keys)
        fill_ratios = np.minimum(tokens.sizes[: len(texts)] / config.passage_words, 1)
        self._least_shared = config.min_shared * fill_ratios**2

        # Segments are two passages long and overlap by one passage, so any passage of a verbatim
        # copy falls entirely within a segment.
        words, columns, segments = self._space.read(texts, overlap=config.passage_words)
        self._runs = _NgramIndex(columns, words.bounds, config.run_words)
        self._axes = compute_singular_vectors(docs, segments, self._space, config.rank)
        latent = segments.times(self._axes)
        # Normalize cosines against that of a verbatim passage to compensate for projection loss.
        lengths = np.minimum(words.sizes[segments.owners] / config.passage_words, 2)
        scale = np.maximum((latent**2).sum(axis=1), 1e-12) * np.minimum(
            lengths, lengths**-0.5
        )
        self._parts = (latent / scale[:, None]).astype(np.float32)
        self._part_items = segments.owners

    def leaks(self, chunk: pa.RecordBatch) -> list:
        words, columns, passages = self._space.read(chunk["text"])
        best_scores = {}
        exact_matches = self._copies(columns, words.bounds, passages)
        for passage, item, cosine in chain(self._candidates(passages), exact_matches):
            row = passages.owners[passage]
            start = passages.starts[passage]
            margin = len(self._items[item]) * 5 // 4
            context_start = max(start - margin, words.bounds[row])
            context_end = min(
                start + self._search.passage_words + margin, words.bounds[row + 1]
            )
            if scores := self._evidence(
                item, columns[context_start:context_end].tolist()
            ):
                key = (row, self._ids[item])
                best_scores[key] = max(
                    best_scores.get(key, ()), (*scores, round(cosine, 4))
                )
        if not best_scores:
            return []
        rows, item_ids = zip(*best_scores)
        *scores, cosines = zip(*best_scores.values())
        doc_keys = (chunk[name].take(list(rows)) for name in _DOC_KEY_COLS)
        return [*doc_keys, item_ids, cosines, *scores]

    def _candidates(self, passages: PassageVectors) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item, cosine) for pairs that meet the cosine and term overlap thresholds.

        The cosine is the maximum over the item's segments.
        """
        # Prefilter: most passages miss the overlap threshold even against all items' terms combined.
        eligible = np.flatnonzero(
            (passages.weights**2).sum(axis=1) >= self._least_shared.min()
        )
        latent = PassageVectors(*(values[eligible] for values in passages)).times(
            self._axes
        )
        batch_size = _SCORES_PER_BATCH // len(self._parts) + 1
        for start in range(0, len(latent), batch_size):
            cosines = (latent[start : start + batch_size] @ self._parts.T).ravel()
            hits = np.flatnonzero(cosines >= self._search.min_cosine)
            rows, segments = np.divmod(hits, len(self._parts))
            offsets = find_run_offsets(rows, self._part_items[segments])[:-1]
            rows = eligible[start + rows[offsets]]
            items = self._part_items[segments[offsets]]
            cosines = np.minimum(np.maximum.reduceat(cosines[hits], offsets), 1)

            pair_keys = (items[:, None] << 32) | passages.columns[rows]
            nearest = self._item_terms.take(
                np.searchsorted(self._item_terms, pair_keys), mode="clip"
            )
            shared_weight = (passages.weights[rows] ** 2 * (nearest == pair_keys)).sum(
                axis=1
            )
            valid = shared_weight >= self._least_shared[items]
            yield from zip(
                rows[valid].tolist(), items[valid].tolist(), cosines[valid].tolist()
            )

    def _copies(
        self, columns: np.ndarray, bounds: np.ndarray, passages: PassageVectors
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item, cosine) where an exact match starts, ignoring `min_cosine`."""
        current_passage, seen = None, set()
        for start, items in self._runs.find(columns, bounds):
            passage = passages.starts.searchsorted(start, "right") - 1
            if passage != current_passage:
                current_passage, seen = passage, set()
                latent = (
                    passages.weights[passage] @ self._axes[passages.columns[passage]]
                )
            for item in set(items) - seen:
                lo, hi = self._part_items.searchsorted([item, item + 1])
                yield passage, item, min(
                    float((self._parts[lo:hi] @ latent).max()), 1.0
                )
            seen.update(items)

    def _evidence(self, item_idx: int, context: list[int]) -> tuple | None:
        config = self._search
        item = self._items[item_idx]
        answer = self._answers[item_idx]
        terms = set(item)
        get_weight = self._weights.__getitem__
        shared_terms = terms.intersection(context)
        coverage = sum(map(get_weight, shared_terms)) / sum(map(get_weight, terms))
        may_have_ngram = bytes([True] * config.run_words) in bytes(
            map(terms.__contains__, context)
        )
        if (
            coverage < min(config.min_in_order, config.min_coverage)
            and not may_have_ngram
        ):
            return None
        lcs_ratio = longest_common_subsequence(item, context) / len(item)
        longest_run = longest_common_substring(item, context)
        has_answer = longest_common_substring(answer, context) == len(answer)
        is_paraphrase = min(lcs_ratio, coverage) >= config.min_in_order or (
            has_answer and coverage >= config.min_coverage
        )
        if longest_run >= min(config.run_words, len(item)) or (
            is_paraphrase and len(item) >= config.short_item
        ):
            return lcs_ratio, round(coverage, 6), longest_run, has_answer
        return None


def longest_common_subsequence(a: Sequence, b: Sequence) -> int:
    """Return the length of the longest common subsequence.

    Uses the bit-parallel algorithm of Crochemore et al. (2001), with one bit per element of `a`.
    """
    position_masks = _places(a)
    full_mask = (1 << len(a)) - 1
    unmatched = full_mask
    for element in b:
        matches = unmatched & position_masks.get(element, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(a) - unmatched.bit_count()


def longest_common_substring(a: Sequence, b: Sequence) -> int:
    """Return the length of the longest contiguous subsequence common to `a` and `b`."""
    masks, length = _places(a), 0
    runs = {end: masks[element] for end, element in enumerate(b) if element in masks}
    unigrams = dict(runs)
    while runs:
        length += 1
        extended = (
            (end + 1, (mask << 1) & unigrams.get(end + 1, 0))
            for end, mask in runs.items()
        )
        runs = {end: mask for end, mask in extended if mask}
    return length


def _places(sequence: Sequence) -> dict:
    position_masks = {}
    for position, element in enumerate(sequence):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    return position_masks
