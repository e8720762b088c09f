"""Vectorised tokenisation and hashing of text batches, and corpus-level word statistics."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tasks import (
    BATCH_BYTES,
    sizes_to_offsets,
    map_chunks,
    expand_run_indices,
    sum_over_texts,
)

FREQUENCY_BUCKETS = 1 << 19

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text `i` consists of the `vocabulary` entries at `codes[bounds[i]:bounds[i + 1]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)


Splitter = Callable[[pa.Array], Words]


def split_at_spaces(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return Words.of(
        tokens.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
    )


def split_terms(texts: pa.Array) -> Words:
    """Split into lowercase runs of Unicode letters and digits. Null texts produce no words."""
    cleaned = pc.replace_substring_regex(
        texts.fill_null(""), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = strings_to_bytes(pc.utf8_lower(cleaned))
    return split_at_spaces(bytes_to_strings(_PUNCTUATION_TO_SPACE.take(data), offsets))


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must have no nulls."""
    strings = strings.cast(pa.binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of `strings_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing its 8-byte blocks, each mixed with its position."""
    data, offsets = strings_to_bytes(strings)
    return _hash_byte_ranges(data, offsets[:-1], offsets[1:])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word counts, tokenising as `split_at_spaces` does.

    Words are hashed directly from the text buffer to avoid copying them and building a vocabulary.
    """
    padded = pc.binary_join_element_wise(
        "", texts.fill_null("").cast(pa.string()), "", " "
    )
    data, offsets = strings_to_bytes(pc.ascii_lower(padded))
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    return _hash_byte_ranges(data, starts, ends), np.diff(
        np.searchsorted(starts, offsets)
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    blocks = np.ndarray(len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1)

    def hash_blocks(block_starts, remaining_bytes):
        masked = blocks[block_starts] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(masked + mix64(remaining_bytes.view(np.uint64) + 1))

    sizes = ends - starts
    sums = hash_blocks(starts, sizes)
    multiblock_ids = np.flatnonzero(sizes >= 8)
    range_ids, block_indices = expand_run_indices(sizes[multiblock_ids] // 8)
    range_ids = multiblock_ids[range_ids]
    offsets = 8 * (block_indices + 1)
    np.add.at(
        sums,
        range_ids,
        hash_blocks(starts[range_ids] + offsets, sizes[range_ids] - offsets),
    )
    return mix64(sums)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def compute_idf(docs: DataFrame, tokenizer: Splitter) -> np.ndarray:
    """Compute inverse document frequencies, indexed by word hash modulo `FREQUENCY_BUCKETS`."""

    def accumulate_doc_counts(acc, texts):
        words = tokenizer(texts)
        buckets = hashes_to_buckets(hash_strings(words.vocabulary))[words.codes]
        doc_buckets, _ = np.unique(
            words.owners * FREQUENCY_BUCKETS + buckets, return_counts=True
        )
        np.add.at(acc, doc_buckets % FREQUENCY_BUCKETS, 1.0)
        acc[-1] += len(texts)

    counts = sum_over_texts(docs, accumulate_doc_counts, (FREQUENCY_BUCKETS + 1,))
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % FREQUENCY_BUCKETS).astype(np.int64)


def count_words(docs: DataFrame, tokenizer: Splitter) -> DataFrame:
    """Return each distinct `word` in the corpus with its occurrence count `n`."""

    def count_chunk(chunk):
        words = tokenizer(chunk["text"])
        return [
            words.vocabulary,
            np.bincount(words.codes, minlength=len(words.vocabulary)),
        ]

    counts = map_chunks(
        docs.select("text"), count_chunk, "word string, n long", limit=BATCH_BYTES // 2
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def get_most_frequent(word_counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows with the highest counts `n` from a materialised DataFrame."""
    count_bin = F.floor(8 * F.log2("n"))
    remaining, min_bin = limit, float("inf")
    for bin_id, num_rows in sorted(
        word_counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        remaining -= num_rows
        if remaining >= 0:
            min_bin = bin_id
    return word_counts.where(count_bin >= min_bin).toArrow().combine_chunks()


class WordIndex:
    """A word-to-index lookup over sorted hashes that uses far less memory than a dict."""

    def __init__(self, words: pa.Array):
        hashes = hash_strings(words)
        self._words = words
        self._places = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._places]

    def __len__(self) -> int:
        return len(self._words)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word in the vocabulary, or -1 if it is not found."""
        if not len(self):
            return np.full(len(words), -1)
        hashes = hash_strings(words)
        # Run the binary searches in sorted order for better CPU cache locality.
        order = np.argsort(hashes)
        indices = np.empty(len(words), np.int32)
        indices[order] = self._places.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        is_match = pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, indices, np.int64(-1))
