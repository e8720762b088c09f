"""SentencePiece encoding and decoding using a relational lattice.

Each distinct word in the corpus is segmented once, in Spark SQL: its substrings are exploded and
joined to the piece table, the edges are grouped by word, and a higher-order aggregate runs Viterbi
over them. Documents then only need to look up their words. Words too long for the aggregate are
segmented, also exactly, in the task that processes their document.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.piece_model import (
    BPE,
    MAX_WORD_BYTES,
    MAX_POSITIONS,
    PieceModel,
    concat_selected_lists,
)
from footfall.llm.stages import StageStore
from footfall.llm.tasks import CHUNK_BYTES, map_batches, map_chunks, prepare_session
from footfall.llm.words import WordIndex, get_most_frequent, count_words
from footfall.operators.lookup import lookup

WORDS_PER_TASK = 20_000


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece `ids` of each word's minimum-cost path.

    Each input row holds a distinct, non-empty `word` of at most `MAX_WORD_BYTES` and its count `n`.
    Ties, which only occur in unigram models, are resolved in favour of earlier splits.
    """
    edge_table = model.edges()
    # Safe to broadcast: the table's size is bounded by the model's vocabulary.
    pieces = F.broadcast(words.sparkSession.createDataFrame(edge_table))
    lengths = pc.utf8_length(edge_table["piece"]).to_pylist() or [1]
    min_len, max_len = min(lengths), max(lengths)

    start, stop = F.col("start"), F.col("stop")
    starts = F.sequence(
        F.greatest(stop - max_len, F.lit(0)), F.greatest(stop - min_len, F.lit(0))
    )
    substrings = (
        words.select(F.xxhash64("word").alias("hash"), "word", "n")
        .withColumn("stop", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("start", F.explode(starts))
        .withColumn("piece", F.substring("word", start + 1, stop - start))
    )
    # Keep the first character's row so that words without any edges are not dropped.
    matched = F.col("id").isNotNull()
    edges = substrings.join(pieces, "piece", "left").where(matched | (stop == 1))
    edge = F.when(matched, F.struct("start", "stop", "id", "cost"))
    # Group by the hash first so that the aggregate's sort compares integers instead of strings.
    lattices = edges.groupBy("hash", "word", "n").agg(
        F.collect_list(edge).alias("edges")
    )
    paths = lattices.select("word", "n", _viterbi(model).alias("path"))

    def resolve_piece_ids(batches):
        return (
            [batch["word"], batch["n"], model.spell_out(batch["path"])]
            for batch in batches
        )

    return map_batches(paths, resolve_piece_ids, "word string, n long, ids array<int>")


def encode(
    docs: DataFrame, model: PieceModel, broadcast_words: int = 600_000
) -> DataFrame:
    """Encode each row's full text, returning `doc_id`, `piece_ids` and `round_trip`.

    `round_trip` is true if the ids decode back to the text. A null text gives null ids and an empty
    text gives an empty array. Rows are processed independently, regardless of id. The ids match the
    SentencePiece library for words of any length, except that a literal space marker (U+2581) is
    encoded as bytes so that it does not decode to a space.

    The ids of up to `broadcast_words` frequent words are broadcast, which removes the hot keys from
    the join used for all other words.
    """
    spark = docs.sparkSession
    stages = StageStore(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    with StageStore(spark) as temp_stages:
        counts = count_words(texts, model.split).where(
            F.octet_length("word") <= MAX_WORD_BYTES
        )
        counts = temp_stages.keep(counts, "counts")
        # Each word explodes into dozens of edges, so size partitions by word count, not bytes.
        n_partitions = max(
            counts.count() // WORDS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        words = stages.keep(
            segment_words(counts.repartition(n_partitions, "word"), model), "words"
        )
    frequent_words = get_most_frequent(words, broadcast_words)
    frequent_index = spark.sparkContext.broadcast(
        WordIndex(frequent_words["word"].combine_chunks())
    )
    frequent_ids = spark.sparkContext.broadcast(frequent_words["ids"].combine_chunks())

    def extract_rare_words(chunk):
        tokens = model.split(chunk["text"])
        not_broadcast = frequent_index.value.find(tokens.vocabulary) < 0
        is_rare = (not_broadcast & ~_exceeds_max_word_bytes(tokens.vocabulary))[
            tokens.codes
        ]
        return [
            chunk["row"].take(tokens.owners[is_rare]),
            tokens.vocabulary.take(tokens.codes[is_rare]),
        ]

    def compress_texts(chunk):
        compress = zstandard.ZstdCompressor(1).compress
        compressed = [
            text and compress(text)
            for text in chunk["text"].cast(pa.binary()).to_pylist()
        ]
        return [chunk["doc_id"], chunk["row"], compressed]

    def encode_chunk(chunk):
        decompress = zstandard.ZstdDecompressor().decompress
        decompressed = [
            blob and decompress(blob) for blob in chunk["packed"].to_pylist()
        ]
        text = pa.array(decompressed, pa.string())
        tokens = model.split(text)
        rare_words = chunk["rare"].flatten()
        positions = frequent_index.value.find(tokens.vocabulary)
        matched_ids = frequent_ids.value.take(positions[positions >= 0])
        long_words = tokens.vocabulary.filter(
            _exceeds_max_word_bytes(tokens.vocabulary)
        )
        unmatched_words = pa.concat_arrays([rare_words.field("word"), long_words])
        unmatched_indices = pc.index_in(
            tokens.vocabulary.filter(positions < 0), unmatched_words
        ).to_numpy()
        encoding_indices = np.cumsum(positions >= 0) - 1
        encoding_indices[positions < 0] = len(matched_ids) + unmatched_indices
        encodings = pa.concat_arrays(
            [matched_ids, rare_words.field("ids"), model.segment_runs(long_words)]
        )
        ids = concat_selected_lists(
            encodings, encoding_indices[tokens.codes], tokens.bounds
        )
        round_trip = pc.equal(model.decode(ids), text.fill_null(""))
        ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=text.is_null())
        return [chunk["doc_id"], ids, round_trip]

    rare_df = lookup(
        map_chunks(texts, extract_rare_words, "row long, word string"),
        words,
        ["word"],
        "inner",
    )
    rare_df = rare_df.groupBy("row").agg(
        F.collect_set(F.struct("word", "ids")).alias("rare")
    )
    # Compress with zstd first: Spark's own shuffle compression leaves prose about 50% larger.
    compressed_df = map_chunks(
        texts, compress_texts, "doc_id long, row long, packed binary"
    )
    joined_df = lookup(compressed_df, stages.keep(rare_df, "rare-words"), ["row"])
    schema = "doc_id long, piece_ids array<int>, round_trip boolean"
    return map_chunks(joined_df, encode_chunk, schema, "packed", CHUNK_BYTES // 2)


def make_decoder(spark: SparkSession, model: PieceModel):
    """Return a UDF that decodes arrays of piece ids to text.

    A null array decodes to null and control pieces are skipped. Unknown, null or out-of-range ids
    decode to the unknown marker (U+2047), and invalid UTF-8 decodes to replacement characters.
    """
    prepare_session(spark)

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return F.arrow_udf(decode, "string")


def _exceeds_max_word_bytes(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > MAX_WORD_BYTES


def _viterbi(model: PieceModel) -> Column:
    """Return the ids on the best path through `word`; an unmatched character is -1 - code point."""

    def splits_to_ids(splits: Column) -> Column:
        def get_piece_id(stop, i):
            edges = F.filter(
                "edges", lambda e: (e["stop"] == stop) & (e["start"] == splits[i])
            )
            encoded_char = -1 - F.ascii(F.substring("word", stop, F.lit(1)))
            return F.coalesce(F.get(edges, 0)["id"], encoded_char)

        return F.transform(F.array_remove(splits, 0), get_piece_id)

    splits = (
        _find_bpe_splits()
        if model.kind == BPE
        else _find_unigram_splits(model.unknown_cost)
    )
    return F.transform(F.array(splits), splits_to_ids)[0]


def _find_unigram_splits(unknown_cost: float) -> Column:
    """Return the split positions of the path with the lowest total cost."""

    def extend_path(path, cost, stop):
        splits = F.concat(path["cuts"], F.array(stop))
        return F.struct((path["cost"] + cost).alias("cost"), splits.alias("cuts"))

    return _find_min_cost_path(
        F.struct(F.lit(0.0).alias("cost"), F.lit([0]).alias("cuts")),
        lambda path, edge: extend_path(path, edge["cost"], edge["stop"]),
        lambda path, stop: extend_path(path, unknown_cost, stop),
    )["cuts"]


def _find_bpe_splits() -> Column:
    """Return the unmerged positions of the path with lexicographically smallest sorted merges."""

    def extend_path(merges, edge):
        # Spark interprets lambdas, and in that mode `flatten` is several times faster than `concat`.
        shifted_merges = F.transform(edge["cost"], lambda merge: merge + edge["start"])
        return F.sort_array(F.flatten(F.array(merges, shifted_merges)))

    # The trailing max-int sentinel makes a path with an extra merge sort before one without it.
    merges = _find_min_cost_path(
        F.lit([2**31 - 1]), extend_path, lambda merges, _: merges
    )
    merged_positions = F.transform(merges, lambda merge: merge % MAX_POSITIONS)
    return F.array_except(F.sequence(F.lit(0), F.length("word")), merged_positions)


def _find_min_cost_path(
    initial: Column, extend_by_edge: Callable, extend_by_char: Callable
) -> Column:
    """Run Viterbi over `edges`, extending the best path to the start of each incoming edge."""

    def advance(best_paths, stop):
        def relax(acc, edge):
            return F.least(acc, extend_by_edge(best_paths[edge["start"]], edge))

        incoming_edges = F.filter("edges", lambda edge: edge["stop"] == stop)
        fallback_path = extend_by_char(best_paths[stop - 1], stop)
        return F.array_append(
            best_paths, F.aggregate(incoming_edges, fallback_path, relax)
        )

    positions = F.sequence(F.lit(1), F.length("word"))
    return F.element_at(F.aggregate(positions, F.array(initial), advance), -1)
