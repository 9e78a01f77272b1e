"""Latent semantic analysis of passages, using TF-IDF vectors and a distributed randomized SVD.

The passage matrix A is never materialized. One scan counts passage frequencies. A second sums A'A times
a Gaussian matrix over all tasks, from which the Nyström method (Tropp et al., 2017) gives the leading
right singular vectors. Tasks return only fixed-size arrays.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.arrays import (
    hash_isin,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    hash_windows,
)
from tiffin.llm.frames import tree_aggregate_array
from tiffin.llm.texts import Words

STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS

_TERM_BITS = 20
_MIN_PASSAGE_FREQUENCY = 1e-4
_QUOTE_WORDS = 5
_OVERSAMPLING = 8
_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Passages:
    """A batch of texts stored as zero-padded blocks of hashed terms. A passage is two adjacent blocks."""

    blocks: np.ndarray
    block_offsets: np.ndarray
    rows: np.ndarray
    first_blocks: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Passages":
        """Split texts into overlapping passages. Every text containing a word produces at least one."""
        words = Words.folded(strings)
        passage_counts = np.maximum(
            -(-words.counts // STRIDE_WORDS) - 1, words.counts > 0
        )
        offsets = lengths_to_offsets(passage_counts + (passage_counts > 0))
        terms = np.zeros(offsets[-1] * STRIDE_WORDS, np.int32)
        terms[concat_ranges(offsets[:-1] * STRIDE_WORDS, words.counts)] = np.maximum(
            words.hashes() >> (64 - _TERM_BITS), 1
        )
        return cls(
            terms.reshape(-1, STRIDE_WORDS),
            offsets,
            lengths_to_run_ids(passage_counts),
            concat_ranges(offsets[:-1], passage_counts),
        )

    @property
    def starts(self) -> np.ndarray:
        """The word offset of each passage within its text."""
        return STRIDE_WORDS * (self.first_blocks - self.block_offsets[self.rows])

    def text(self, row: int) -> np.ndarray:
        """Return the terms of one text, including padding."""
        return self.blocks[
            self.block_offsets[row] : self.block_offsets[row + 1]
        ].ravel()

    def phrases(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every word n-gram."""
        terms = self.blocks.ravel()
        rows = lengths_to_run_ids(STRIDE_WORDS * np.diff(self.block_offsets))
        hashes = hash_windows(terms, ngram_size)
        last_rows = rows[ngram_size - 1 :]
        within_text = (rows[: len(hashes)] == last_rows) & (
            terms[ngram_size - 1 :] != 0
        )
        return last_rows[within_text], hashes[within_text]

    def sorted_terms(self) -> np.ndarray:
        """Return each passage's terms, sorted so that duplicates are adjacent."""
        return np.sort(
            self.blocks.take(self.first_blocks[:, None] + [0, 1], axis=0).reshape(
                -1, PASSAGE_WORDS
            )
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return each passage's TF-IDF L2 norm. A term's nth occurrence adds (2n - 1) * idf**2 to the squared norm."""
        squared_norms = np.zeros(len(self.rows), np.float32)
        factor = np.float32(1)
        prev_terms = -1
        for terms in np.ascontiguousarray(self.sorted_terms().T):
            factor = 1 + (factor + 1) * (terms == prev_terms)
            prev_terms = terms
            squared_norms += factor * idf.take(terms) ** 2
        return np.sqrt(squared_norms)


@dataclass(frozen=True)
class TermWeights:
    """The passage-level IDF and matrix column index of every term. Column zero is unused."""

    idf: np.ndarray
    columns: np.ndarray
    column_idf: np.ndarray

    def product(self, passages: Passages, weighted_matrix: np.ndarray) -> np.ndarray:
        """Multiply the passages' term counts by a matrix whose rows are already IDF-weighted."""
        block_sums = _row_sums(weighted_matrix, self.columns.take(passages.blocks))
        return block_sums[passages.first_blocks] + block_sums[passages.first_blocks + 1]

    def gram_product(
        self, passages: Passages, weighted_matrix: np.ndarray
    ) -> np.ndarray:
        """Multiply A'A by a matrix, where the rows of A are the L2-normalized passage vectors."""
        projected = (
            self.product(passages, weighted_matrix)
            / passages.norms(self.idf)[:, None] ** 2
        )
        block_projections = np.zeros(
            (len(passages.blocks) + 1, weighted_matrix.shape[1]), np.float32
        )
        block_projections[passages.first_blocks] = projected
        block_projections[passages.first_blocks + 1] += projected

        columns = self.columns.take(passages.blocks).ravel().astype(np.int64)
        nonzero_indices = np.flatnonzero(columns)
        blocks_by_column = (
            np.sort(columns[nonzero_indices] << 32 | nonzero_indices // STRIDE_WORDS)
            & 0xFFFFFFFF
        )
        counts = np.bincount(columns[nonzero_indices], minlength=len(weighted_matrix))
        return (
            _ragged_row_sums(block_projections, blocks_by_column, counts)
            * self.column_idf[:, None]
        )


def fit_term_weights(texts_df: DataFrame, queries: Passages) -> tuple[TermWeights, int]:
    """Fit IDF weights on the passages of ``texts_df`` and return them with the total passage count.

    Passage frequency is clamped to a fixed minimum, so rare-term weights do not diverge as the corpus
    grows. Texts that share an n-gram with a query are excluded from the frequencies. Otherwise the terms
    of a heavily duplicated query would be weighted like stop words, and its matches would be missed.

    Only query terms are assigned a column. Other terms cannot contribute to the dot product with a
    query, though they still count towards the passage norm.
    """
    query_ngrams = np.unique(queries.phrases(_QUOTE_WORDS)[1])

    def add_frequencies(frequencies: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = Passages.of(batch["text"])
        rows, ngrams = passages.phrases(_QUOTE_WORDS)
        terms = passages.sorted_terms()[
            ~np.isin(passages.rows, rows[hash_isin(ngrams, query_ngrams)])
        ]
        np.add.at(frequencies, terms[np.diff(terms, prepend=0) != 0], 1)
        frequencies[0] += len(terms)
        frequencies[-1] += len(passages.rows)

    frequencies = tree_aggregate_array(
        texts_df, add_frequencies, ((1 << _TERM_BITS) + 1,), np.int64
    )
    relative_frequencies = (1 + frequencies[:-1]) / (1 + frequencies[0])
    idf = (1 - np.log(np.maximum(relative_frequencies, _MIN_PASSAGE_FREQUENCY))).astype(
        np.float32
    )
    idf[0] = 0
    vocabulary = np.union1d(queries.blocks, [0])
    columns = np.zeros(len(idf), np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))
    return TermWeights(idf, columns, idf[vocabulary]), int(frequencies[-1])


def randomized_svd(
    texts_df: DataFrame,
    n_passages: int,
    queries: Passages,
    weights: TermWeights,
    rank: int,
) -> np.ndarray:
    """Return up to ``rank`` right singular vectors of the passage matrix, as columns.

    Query passages are included with the same total weight as the corpus, so the latent space
    represents the queries even when their content is rare.
    """
    random_matrix = np.random.default_rng(0).standard_normal(
        (len(weights.column_idf), rank + _OVERSAMPLING), np.float32
    )
    weighted_matrix = random_matrix * weights.column_idf[:, None]
    broadcast_state = texts_df.sparkSession.sparkContext.broadcast(
        (vars(weights), weighted_matrix)
    )

    def add_sketch(sketch: np.ndarray, batch: pa.RecordBatch) -> None:
        fields, matrix = broadcast_state.value
        sketch += TermWeights(**fields).gram_product(Passages.of(batch["text"]), matrix)

    sketch = tree_aggregate_array(
        texts_df, add_sketch, random_matrix.shape, np.float32
    ).astype(np.float64) / max(n_passages, 1)
    sketch += weights.gram_product(queries, weighted_matrix) / len(queries.rows)
    core = random_matrix.T @ sketch
    eigvals, eigvecs = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigvals > 1e-5 * eigvals[-1]
    singular_vectors = np.linalg.svd(
        sketch @ (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])),
        full_matrices=False,
    )[0]
    return singular_vectors[:, :rank].astype(np.float32)


def _row_sums(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), matrix.shape[1]), np.float32)
    for start in range(0, len(indices), _ROW_BATCH_SIZE):
        batch_sums = sums[start : start + _ROW_BATCH_SIZE]
        for column in indices[start : start + _ROW_BATCH_SIZE].T:
            batch_sums += matrix.take(column, axis=0)
    return sums


def _ragged_row_sums(
    matrix: np.ndarray, indices: np.ndarray, counts: np.ndarray, fan_in: int = 8
) -> np.ndarray:
    """Sum rows for variable-length groups of indices, ``fan_in`` at a time. ``matrix`` must end with a zero row."""
    n_rows = -(-counts // fan_in)
    offsets = lengths_to_offsets(n_rows)
    padded = np.full(fan_in * (offsets[-1] + 1), len(matrix) - 1)
    padded[concat_ranges(fan_in * offsets[:-1], counts)] = indices
    partial_sums = _row_sums(matrix, padded.reshape(-1, fan_in))
    sums = partial_sums[np.where(counts > 0, offsets[:-1], -1)]
    if (large_groups := np.flatnonzero(n_rows > 1)).size:
        sums[large_groups] = _ragged_row_sums(
            partial_sums,
            concat_ranges(offsets[large_groups], n_rows[large_groups]),
            n_rows[large_groups],
        )
    return sums
