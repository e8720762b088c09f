"""Text scoring with a word-level probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The power of amnesia", 1996. The root is the smoothed unigram
distribution. A longer context becomes a node if it is frequent and its next-word distribution
diverges from that of its suffix. Each node discounts its counts and backs off to its suffix with
the remaining probability mass. Each word is predicted from the longest matching context node.

The tree is stored as a table of any size. A sequence is identified by a 64-bit hash, its `key`. Its
`context` is the key of all but its last token, and its `suffix` is the key of all but its first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import log, log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.key_sums import sum_key_weights
from footfall.llm.stages import StageStore
from footfall.llm.tasks import (
    sizes_to_offsets,
    iter_chunks,
    map_batches,
    map_chunks,
    map_groups,
    expand_run_indices,
    find_run_offsets,
)
from footfall.llm.words import (
    WordIndex,
    Words,
    strings_to_bytes,
    hash_words,
    hash_strings,
    get_most_frequent,
    mix64,
    split_at_spaces,
    bytes_to_strings,
    count_words,
)
from footfall.operators.lookup import lookup

PSEUDO_COUNT = 0.1
DISCOUNT = 0.75

# Words never contain spaces, so these markers cannot collide with one.
_START, _END = " start", " end"
_SEQUENCES_COUNTED_AT_ONCE = 2_000_000
_SEQUENCES_PER_SHARD = 250_000
_FILTER_SLOTS = 1 << 22
_TRAVERSAL_SCHEMA = (
    "doc_id long, n_tokens long, known long, base double, gain double, rare array<string>,"
    " rare_keys array<long>"
)


class SymbolTable(NamedTuple):
    """The most frequent words and their `counts`, in matching order."""

    words: WordIndex
    counts: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree model. Token counts include the end markers.

    `vocabulary` holds each training `word` and its count `n`. `weights` holds each sequence's `key`,
    count `n` and the `weight` that each occurrence adds to a text's unigram log10 probability.
    """

    vocabulary: DataFrame
    weights: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    depth: int
    min_count: int
    broadcast_rows: int
    symbols: Broadcast

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two full-text log10 probabilities per row.

        `base_score` uses only the root and `score` the full tree. Tokens are the words plus an end
        marker, so a null or empty text has one. Rows are scored independently, regardless of id.
        """
        spark = docs.sparkSession
        symbols = self.symbols
        n_texts = self.texts
        depth = self.depth
        hot_weights = spark.sparkContext.broadcast(
            _HotWeights(self.weights, self.broadcast_rows)
        )
        smoothed_total = _compute_smoothed_total(self.tokens, self.distinct_tokens)

        def score_chunk(chunk):
            words = split_at_spaces(chunk["text"])
            symbol_idx = symbols.value.words.find(words.vocabulary)[words.codes]
            is_rare = symbol_idx < 0
            log_probs = np.log10(
                (symbols.value.counts[symbol_idx[~is_rare]] + PSEUDO_COUNT)
                / smoothed_total
            )
            doc_idx = words.owners[~is_rare]
            gains, rare_keys = hot_weights.value.add_up(words, depth + 1)
            rare_words = words.vocabulary.take(words.codes[is_rare])
            return [
                chunk["doc_id"],
                words.sizes + 1,
                np.bincount(doc_idx, minlength=len(chunk)) + (n_texts > 0),
                np.bincount(doc_idx, log_probs, len(chunk))
                + log10((n_texts + PSEUDO_COUNT) / smoothed_total),
                gains,
                pa.ListArray.from_arrays(
                    sizes_to_offsets(is_rare)[words.bounds], rare_words
                ),
                rare_keys,
            ]

        partial_scores = map_chunks(
            docs.select("doc_id", "text"), score_chunk, _TRAVERSAL_SCHEMA
        )
        partial_scores = partial_scores.withColumn(
            "row", F.monotonically_increasing_id()
        )
        stages = StageStore(spark)
        partial_scores = stages.keep(partial_scores, "walked")
        rare_gains = sum_key_weights(
            partial_scores.select("row", F.col("rare_keys").alias("keys")), self.weights
        )
        rare_gains = stages.keep(
            rare_gains.withColumnRenamed("total", "rare_gain"), "gains"
        )
        rare_df = partial_scores.select("row", F.explode("rare").alias("word"))
        rare_df = lookup(rare_df, self.vocabulary, ["word"]).groupBy("row")
        log_prob = F.log10(F.coalesce("n", F.lit(0)) + PSEUDO_COUNT) - log10(
            smoothed_total
        )
        rare_df = rare_df.agg(
            F.count("n").alias("rare_known"), F.sum(log_prob).alias("rare_base")
        )
        base_score = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
        partial_scores = partial_scores.drop("rare", "rare_keys")
        return (
            partial_scores.join(rare_df, "row", "left")
            .join(rare_gains, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                base_score.alias("base_score"),
                (
                    base_score + F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
                ).alias("score"),
            )
        )


def fit_suffix_tree(
    corpus: DataFrame,
    depth: int = 3,
    *,
    min_count: int = 5,
    broadcast_rows: int = 1_100_000,
) -> SuffixTree:
    """Fit a suffix tree on the full corpus, with contexts of up to `depth` words.

    Texts are split on ASCII whitespace and A-Z is lowercased. Null texts are treated as empty and
    duplicate rows all count. With no rows, the root has one unknown symbol and all scores are 0.

    A sequence is frequent if it occurs at least `min_count` times, regardless of corpus size. Up to
    `broadcast_rows` of the most frequent words, and as many sequences, are broadcast for scoring.
    The rest are looked up through a shuffle, so this limit does not affect the scores.
    """
    spark = corpus.sparkSession
    model_store = StageStore(corpus.sparkSession)
    vocabulary = model_store.keep(count_words(corpus, split_at_spaces), "vocabulary")
    n_words, n_distinct = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    n_texts = corpus.count()
    n_tokens = n_words + n_texts
    n_distinct = n_distinct + (n_texts > 0)

    with StageStore(spark) as stages:
        levels = [
            stages.keep(_find_frequent_tokens(vocabulary, n_texts, min_count), "tokens")
        ]
        for length in range(2, depth + 2):
            level = _find_frequent_sequences(
                corpus, levels[-1], length, min_count, n_tokens
            )
            levels.append(stages.keep(level, "sequences"))
        root = (F.col("n") + PSEUDO_COUNT) / _compute_smoothed_total(
            n_tokens, n_distinct
        )
        root = levels[0].select("key", root.alias("share"))
        sequences = stages.keep(
            _with_conditional_probabilities(reduce(DataFrame.union, levels)), "shares"
        )
        contexts = stages.keep(
            _flag_divergent_contexts(sequences, root, n_tokens), "contexts"
        )
        nodes = stages.keep(_select_tree_nodes(contexts, depth), "nodes")
        weights = model_store.keep(
            _compute_smoothed_weights(sequences, root, nodes, depth, stages), "weights"
        )

    top_words = get_most_frequent(vocabulary, broadcast_rows)
    symbols = spark.sparkContext.broadcast(
        SymbolTable(
            WordIndex(top_words["word"].combine_chunks()), top_words["n"].to_numpy()
        )
    )
    return SuffixTree(
        vocabulary,
        weights,
        n_texts,
        n_tokens,
        n_distinct,
        depth,
        min_count,
        broadcast_rows,
        symbols,
    )


class _KeyBloomFilter:
    """Bloom filter over a materialized table's keys, to drop most absent keys before a shuffle.

    It has no false negatives. The false positive rate rises as the filter fills up.
    """

    _SHIFTS, _SLOT_SHIFT = (0, 6, 12), 18

    def __init__(self, df: DataFrame):
        self._slots = np.zeros(
            min(1 << (df.count() // 4).bit_length(), _FILTER_SLOTS), np.int64
        )
        slot = F.shiftright("key", self._SLOT_SHIFT).bitwiseAND(len(self._slots) - 1)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in self._SHIFTS
        )
        rows = (
            df.groupBy(slot.alias("slot"))
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        self._slots[rows["slot"].to_numpy()] = rows["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = reduce(np.bitwise_or, (1 << ((keys >> n) & 63) for n in self._SHIFTS))
        return (
            self._slots[(keys >> self._SLOT_SHIFT) & (len(self._slots) - 1)] & masks
            == masks
        )


class _HotWeights:
    """In-memory weights of the most frequent sequences, plus a Bloom filter of all weighted keys."""

    def __init__(self, weights: DataFrame, limit: int):
        hot_weights = get_most_frequent(weights, limit)
        self._keys = pd.Index(hot_weights["key"].to_numpy())
        self._weights = hot_weights["weight"].to_numpy()
        self._weighted = _KeyBloomFilter(weights)

    def add_up(self, words: Words, max_length: int) -> tuple[np.ndarray, pa.Array]:
        """Return, per text, the sum of in-memory weights and the keys that still need a lookup."""
        doc_idx, positions = expand_run_indices(words.sizes + 2)
        sums = np.zeros(len(words.sizes))
        ends = np.arange(len(doc_idx))
        unresolved = []
        hashes = hash_strings(words.vocabulary)[words.codes]
        for length, keys in enumerate(
            _iter_sequence_keys(hashes, words.sizes, max_length), 1
        ):
            # A sequence of three or more tokens only has a weight if its suffix has one.
            ends = (
                np.flatnonzero(positions)
                if length == 2
                else ends[positions[ends] >= length - 1]
            )
            ends = ends.compress(self._weighted.may_hold(keys[ends]))
            weight_idx = self._keys.get_indexer(keys[ends])
            hits = np.flatnonzero(weight_idx >= 0)
            rare_ends = ends.compress(weight_idx < 0)
            sums += np.bincount(
                doc_idx[ends[hits]], self._weights[weight_idx[hits]], len(sums)
            )
            unresolved.append(np.stack([doc_idx[rare_ends], keys[rare_ends]]))
        doc_idx, keys = np.concatenate(unresolved, axis=1)
        bounds = sizes_to_offsets(np.bincount(doc_idx, minlength=len(sums)))
        return sums, pa.ListArray.from_arrays(
            bounds, keys[np.argsort(doc_idx, kind="stable")]
        )


def _compute_smoothed_total(tokens: int, n_distinct: int) -> float:
    return tokens + PSEUDO_COUNT * (n_distinct + 1)


def _hash_sequence_key(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    combined = contexts.view(np.uint64) * 0x9E3779B97F4A7C15 + suffixes.view(np.uint64)
    return mix64(combined).view(np.int64)


def _iter_sequence_keys(
    hashes: np.ndarray, sizes: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    """Yield, per length, the keys of the sequences ending at each start marker, word and end marker.

    Callers must filter out sequences that begin before their text's start marker.
    """
    start_key, end_key = hash_strings(pa.array([_START, _END])).view(np.int64)
    marker_offsets = sizes_to_offsets(sizes).repeat(2)[1:-1]
    keys = np.insert(
        hashes.view(np.int64), marker_offsets, np.tile([start_key, end_key], len(sizes))
    )
    yield keys
    for _ in range(1, max_length):
        keys = _hash_sequence_key(np.roll(keys, 1), keys)
        yield keys


def _find_frequent_tokens(
    vocabulary: DataFrame, n_texts: int, min_count: int
) -> DataFrame:
    """Return the frequent unigrams, with null `context` and `suffix`."""

    def hash_tokens(batches):
        for batch in batches:
            yield [hash_strings(batch["word"]).view(np.int64), batch["n"]]

    markers = F.explode(F.lit([_START, _END])).alias("word")
    markers = vocabulary.sparkSession.range(0, 1, 1, 1).select(
        markers, F.lit(n_texts).alias("n")
    )
    tokens = vocabulary.union(markers).where(F.col("n") >= min_count)
    tokens = map_batches(tokens, hash_tokens, "key long, n long")
    null_cols = (F.lit(None).cast("long").alias(name) for name in ("context", "suffix"))
    return tokens.select("key", *null_cols, "n", F.lit(1).alias("length"))


def _find_frequent_sequences(
    corpus: DataFrame,
    previous_level: DataFrame,
    length: int,
    min_count: int,
    tokens: int,
) -> DataFrame:
    """Find frequent sequences of `length` tokens. `previous_level` has their contexts and suffixes.

    Most sequences occur once per task, so one row per sequence would shuffle nearly a row per token.
    Instead, keys are partitioned into shards, whose number scales with the corpus size in `tokens`.
    Tasks pack their partial counts into one row per shard, and each shard is aggregated separately.
    """
    bloom_filter = corpus.sparkSession.sparkContext.broadcast(
        _KeyBloomFilter(previous_level)
    )
    n_shards = tokens // _SEQUENCES_PER_SHARD + 1

    def flush_counts(buffer):
        pairs = np.concatenate(buffer, axis=1)
        buffer.clear()
        pairs = pairs.take(_argsort_by_high_bits(_hash_sequence_key(*pairs)), axis=1)
        bounds = find_run_offsets(*pairs)
        pairs = pairs.take(bounds[:-1], axis=1)
        shard_ids = (((_hash_sequence_key(*pairs) >> 32) + 2**31) * n_shards) >> 32
        shard_offsets = find_run_offsets(shard_ids)
        return [
            shard_ids[shard_offsets[:-1]],
            *(
                _pack_int64(values, shard_offsets)
                for values in (*pairs, np.diff(bounds))
            ),
        ]

    def count_sequences(batches):
        buffer = []
        for chunk in iter_chunks(batches):
            hashes, sizes = hash_words(chunk["text"])
            *_, keys = _iter_sequence_keys(hashes, sizes, length - 1)
            is_candidate = bloom_filter.value.may_hold(keys)
            positions = expand_run_indices(sizes + 2)[1]
            ends = np.flatnonzero(
                is_candidate & np.roll(is_candidate, 1) & (positions >= length - 1)
            )
            buffer.append(np.stack([keys[ends - 1], keys[ends]]))
            if sum(pairs.shape[1] for pairs in buffer) >= _SEQUENCES_COUNTED_AT_ONCE:
                yield flush_counts(buffer)
        if buffer:
            yield flush_counts(buffer)

    def merge_counts(batch, bounds):
        for start, stop in pairwise(bounds):
            shard = {
                name: _unpack_int64(batch[name][start:stop])
                for name in ("context", "suffix", "n")
            }
            sums = pa.table(shard).group_by(["context", "suffix"], use_threads=False)
            sums = sums.aggregate([("n", "sum")])
            sums = sums.filter(sums["n_sum"].to_numpy() >= min_count)
            pairs = sums["context"].to_numpy(), sums["suffix"].to_numpy()
            yield [_hash_sequence_key(*pairs), *pairs, sums["n_sum"].to_numpy()]

    packed_schema = "shard long, context binary, suffix binary, n binary"
    partial_counts = map_batches(corpus.select("text"), count_sequences, packed_schema)
    sequences = map_groups(
        partial_counts,
        ["shard"],
        merge_counts,
        "key long, context long, suffix long, n long",
    )
    return sequences.withColumn("length", F.lit(length))


def _argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort keys by their high bits, packing indices into the low bits to allow a faster sort."""
    index_mask = (1 << len(keys).bit_length()) - 1
    return np.sort((keys & ~index_mask) | np.arange(len(keys))) & index_mask


def _pack_int64(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack runs of int64 values as binary, which Spark copies in bulk rather than per element."""
    return bytes_to_strings(values, 8 * bounds).view(pa.binary())


def _unpack_int64(packed: pa.Array) -> np.ndarray:
    return strings_to_bytes(packed)[0].view(np.int64)


def _with_conditional_probabilities(counts: DataFrame) -> DataFrame:
    """Add the context's count (`total`) and suffix (`parent`), and P(word | context) as `share`."""
    contexts = counts.selectExpr("key AS context", "n AS total", "suffix AS parent")
    sequences = lookup(counts.where("length > 1"), contexts, ["context"], "inner")
    return sequences.withColumn("share", F.col("n") / F.col("total"))


def _flag_divergent_contexts(
    sequences: DataFrame, root: DataFrame, tokens: int
) -> DataFrame:
    """Return each context with a `divergent` flag and its `escape` (backoff) probability.

    The test compares the context's next-token distribution with its suffix's, pooling infrequent
    tokens into one bin. The context's count times that Kullback-Leibler divergence must exceed the
    Bayesian information criterion (BIC) penalty for the added parameters.
    """
    suffixes = root.union(sequences.select("key", "share")).toDF("suffix", "expected")
    observed = F.col("share")
    expected = F.col("expected")
    total = F.col("total")
    observed_tail, expected_tail = (
        F.greatest(1 - F.sum(prob), F.lit(1e-12)) for prob in (observed, expected)
    )
    divergence = F.sum(observed * F.log(observed / expected)) + observed_tail * F.log(
        observed_tail / expected_tail
    )
    contexts = lookup(sequences, suffixes, ["suffix"], "inner")
    return contexts.groupBy("context", "parent", "total").agg(
        (total * divergence > F.count("*") * log(max(tokens, 1)) / 2).alias(
            "divergent"
        ),
        (1 - F.sum(F.col("n") - DISCOUNT) / total).alias("escape"),
    )


def _select_tree_nodes(contexts: DataFrame, depth: int) -> DataFrame:
    """Select the contexts that pass the divergence test or are a suffix of one that does."""
    node_sets = [contexts.where("divergent")]
    for _ in range(1, depth):
        parents = node_sets[-1].select(F.col("parent").alias("context")).distinct()
        node_sets.append(contexts.join(parents, "context", "semi"))
    return reduce(DataFrame.unionByName, node_sets).dropDuplicates(["context"])


def _compute_smoothed_weights(
    sequences: DataFrame,
    root: DataFrame,
    nodes: DataFrame,
    depth: int,
    stages: StageStore,
) -> DataFrame:
    """Factor the tree's probabilities into log10 weights that each depend on a single sequence.

    A node scales the lower-order probability of any next word by its escape probability. For a
    frequent next word, the node's own discounted estimate is then added.
    """
    predictions = lookup(
        sequences, nodes.select("context", "escape"), ["context"], "inner"
    )
    predictions = stages.keep(
        predictions.drop("context", "parent", "share"), "predicted"
    )
    backoff_prob = F.col("escape") * F.col("shorter")
    prob = (F.col("n") - DISCOUNT) / F.col("total") + backoff_prob
    columns = (
        "key",
        "n",
        prob.alias("share"),
        F.log10(prob / backoff_prob).alias("weight"),
    )
    weights = nodes.selectExpr(
        "context AS key", "total AS n", "log10(escape) AS weight"
    )
    level = root
    for length in range(2, depth + 2):
        suffixes = level.selectExpr("key AS suffix", "share AS shorter")
        level = lookup(
            predictions.where(F.col("length") == length), suffixes, ["suffix"], "inner"
        )
        level = stages.keep(level.select(*columns), "smoothed")
        weights = weights.union(level.drop("share"))
    return weights.groupBy("key").agg(
        F.max("n").alias("n"), F.sum("weight").alias("weight")
    )
