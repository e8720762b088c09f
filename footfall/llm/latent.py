"""Latent semantic analysis of TF-IDF passage vectors using a distributed randomised SVD.

The matrix has one row per corpus or query passage and one column per query term; other terms only
contribute to a passage's norm. It is never materialised. Each task multiplies its rows by a thin
test matrix, and the singular vectors are computed from the sum of those products (Halko,
Martinsson and Tropp, "Finding structure with randomness", 2011, section 5.4).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.tasks import sizes_to_offsets, expand_run_indices, sum_over_texts
from footfall.llm.words import Words, hash_strings, hashes_to_buckets, split_terms

_OVERSAMPLING = 8
_ROWS_PER_BATCH = 512


class PassageVectors(NamedTuple):
    """A sparse matrix of L2-normalised TF-IDF rows.

    Row `i` has values `weights[i]` at indices `columns[i]`. Duplicate indices are summed.
    """

    owners: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return _compute_weighted_sums(self.columns, self.weights, matrix)

    def gram_times(self, matrix: np.ndarray) -> np.ndarray:
        """Return `A.T @ A @ matrix`, where `A` is this sparse matrix."""
        entries = np.flatnonzero(self.weights)
        width = self.weights.shape[1]
        entries = np.sort((self.columns.ravel()[entries] << 32) | entries)
        column_sizes = np.bincount(entries >> 32, minlength=len(matrix))
        # Store the transpose in the same fixed-width layout, splitting long columns across rows.
        (columns, positions), offsets = expand_run_indices(
            column_sizes
        ), sizes_to_offsets(-(-column_sizes // width))
        row_indices, weights = (
            np.zeros((offsets[-1], width), dtype) for dtype in (np.int64, np.float32)
        )
        positions = offsets[columns] * width + positions
        entries = entries & 0xFFFFFFFF
        row_indices.ravel()[positions], weights.ravel()[positions] = (
            entries // width,
            self.weights.ravel()[entries],
        )
        partial_sums = _compute_weighted_sums(row_indices, weights, self.times(matrix))
        product = np.zeros(matrix.shape)
        product[column_sizes > 0] = np.add.reduceat(
            partial_sums, offsets[:-1][column_sizes > 0]
        )
        return product


@dataclass(frozen=True)
class TermSpace:
    """A TF-IDF vectoriser for passages of `passage_words` words.

    `terms` defines the matrix columns, and `rarity` holds the IDF weight of each term hash bucket.
    """

    terms: pa.Array
    rarity: np.ndarray
    passage_words: int

    def read(
        self, texts: pa.Array, overlap: int = 0
    ) -> tuple[Words, np.ndarray, PassageVectors]:
        """Return the texts' words, each word's column index (or -1), and the passage vectors.

        Each passage is extended by `overlap` words.
        """
        stride = self.passage_words
        words = split_terms(texts)
        width, word_counts = stride + overlap, words.sizes
        hashes = hash_strings(words.vocabulary)
        columns = (
            pc.index_in(words.vocabulary, self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(int)
        )
        last_starts = np.maximum(word_counts - width, 0)
        text_indices, passage_positions = expand_run_indices(
            (word_counts > 0) + (last_starts + stride - 1) // stride
        )
        # Shift the last passage of each text back so that it is as long as the others.
        starts = words.bounds[text_indices] + np.minimum(
            passage_positions * stride, last_starts[text_indices]
        )
        codes = words.codes.take(
            starts + np.arange(width)[:, None], mode="clip"
        ).astype(np.int32)
        weights = self.rarity[hashes_to_buckets(hashes)][codes] * (
            np.arange(width)[:, None] < word_counts[text_indices]
        )
        squared_norms = (weights**2).sum(axis=0)
        for lag in range(1, width):
            is_repeat = codes[lag:] == codes[:-lag]
            squared_norms += 2 * (weights[lag:] * weights[:-lag] * is_repeat).sum(
                axis=0
            )
        passage_columns = columns[codes]
        weights *= (passage_columns >= 0) / np.sqrt(squared_norms)
        row_arrays = (
            np.ascontiguousarray(values.T)
            for values in (np.maximum(passage_columns, 0), weights)
        )
        return (
            words,
            columns[words.codes],
            PassageVectors(text_indices, starts, *row_arrays),
        )


def compute_singular_vectors(
    docs: DataFrame,
    queries: PassageVectors,
    term_space: TermSpace,
    rank: int,
    passes: int = 1,
) -> np.ndarray:
    """Return the top `rank` right singular vectors as columns, scanning the corpus `passes` times.

    Query rows are scaled to have the same total weight as corpus rows. Otherwise, common words
    would dominate the latent space.
    """
    sc = docs.sparkSession.sparkContext
    num_terms = len(term_space.terms)
    random_matrix = np.random.default_rng(0).standard_normal(
        (num_terms, min(rank + _OVERSAMPLING, num_terms))
    )
    sketch = queries.gram_times(random_matrix.astype(np.float32)) + 1e-3 * random_matrix
    for _ in range(passes):
        basis = np.linalg.qr(sketch)[0]
        broadcast_state = sc.broadcast((term_space, basis.astype(np.float32)))

        def accumulate_gram_product(acc, texts, broadcast_state=broadcast_state):
            vectoriser, matrix = broadcast_state.value
            _, _, passages = vectoriser.read(texts)
            acc[:-1] += passages.gram_times(matrix)
            acc[-1] += len(passages.owners)

        total = sum_over_texts(
            docs, accumulate_gram_product, (num_terms + 1, basis.shape[1])
        )
        sketch = total[:-1] / max(total[-1, 0], 1)
        sketch += queries.gram_times(basis.astype(np.float32)) / len(queries.owners)

    eigenvalues, eigenvectors = np.linalg.eigh(
        (basis.T @ sketch + sketch.T @ basis) / 2
    )
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    nystrom_factor = sketch @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    return np.ascontiguousarray(
        np.linalg.svd(nystrom_factor, full_matrices=False)[0][:, :rank], np.float32
    )


def _compute_weighted_sums(
    row_indices: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    sums = np.empty((len(row_indices), 1, matrix.shape[1]), np.float32)
    for start in range(0, len(row_indices), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        np.matmul(
            weights[batch_slice, None],
            matrix.take(row_indices[batch_slice], 0),
            out=sums[batch_slice],
        )
    return sums[:, 0]
