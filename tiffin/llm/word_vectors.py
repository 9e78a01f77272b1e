"""Random indexing word vectors (Kanerva et al., 2000) and pooled document vectors.

Each term has a fixed sparse random index vector. Its embedding is the sum of its neighbours' index
vectors across the corpus. Each word yields two terms: the word itself and its word shape, which
provides a signal even for out-of-vocabulary words. The most frequent words get dedicated slots; the
rest are hashed into shared slots.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tiffin.llm.arrays import (
    mix64,
    lengths_to_run_ids,
    run_sums,
    find_runs,
    mark_run_starts,
)
from tiffin.llm.frames import Batches, tree_aggregate_array
from tiffin.llm.texts import Words, slice_batches
from tiffin.operators.relational import aggregate
from tiffin.scratch import materialize

DIMENSIONS = 32
POOLED_SIZE = 2 * (DIMENSIONS + 2) + 1

_DEDICATED_SLOTS = 1 << 15
_SHARED_SLOTS = 1 << 15
_WORD_SLOTS = _DEDICATED_SLOTS + _SHARED_SLOTS
_SHAPE_SLOTS = 1 << 12
_NONZEROS = 4
_WORDS_PER_CHUNK = 1 << 12

# Lowercase letters and non-ASCII bytes map to class 0.
_CLASSES = ("", ascii_uppercase, digits, ".", ",;:", "!?", "\"'()-", punctuation)
_BYTE_CLASS = np.array(
    [
        next((n for n, members in enumerate(_CLASSES) if chr(b) in members), 0)
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class WordVectors:
    """Hashes of the most frequent words, and the embedding table for dedicated, shared and shape slots."""

    frequent: np.ndarray
    table: np.ndarray


def fit_word_vectors(docs_df: DataFrame) -> WordVectors:
    """Fit a vector with L2 norm at most 1 for every term from its contexts in the corpus.

    Context vectors are mean-centred, and rare terms are shrunk towards zero. Each shared slot's vector
    is divided by the number of words hashed to it, so that a rare or out-of-vocabulary word does not
    inherit the embedding of unrelated words.
    """
    frequent, words_per_slot = _build_vocabulary(docs_df)
    shape = (_WORD_SLOTS + _SHAPE_SLOTS, DIMENSIONS + 1)
    sums = tree_aggregate_array(
        docs_df.select("text"), partial(_add_contexts, frequent), shape, np.int64
    )
    contexts, counts = sums[:, :-1], sums[:, -1:]
    centred = contexts.astype(np.float64)
    for slots in (slice(_WORD_SLOTS), slice(_WORD_SLOTS, None)):
        centred[slots] -= counts[slots] * (
            contexts[slots].sum(axis=0) / max(counts[slots].sum(), 1)
        )
    embeddings = centred / (np.linalg.norm(centred, axis=1, keepdims=True) + _NONZEROS)
    embeddings[_DEDICATED_SLOTS:_WORD_SLOTS] /= np.maximum(words_per_slot, 1)[:, None]
    return WordVectors(frequent, embeddings.astype(np.float32))


def pooled(vectors: WordVectors, texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: its log word count and three pooled features each for words and shapes.

    The pooled features are the mean vector, its L2 norm, and the mean similarity of adjacent terms.
    The last two are higher for repetitive text.
    """
    words = Words.as_written(texts)
    doc_indices = lengths_to_run_ids(words.counts)
    features = [np.log1p(words.counts)[:, None]]
    has_prev = ~mark_run_starts(doc_indices)
    for terms in _terms(vectors.frequent, words):
        sums = np.zeros((len(texts), DIMENSIONS + 1))
        prev_terms = np.roll(terms, 1)
        for start in range(0, len(terms), _WORDS_PER_CHUNK):
            chunk = slice(start, start + _WORDS_PER_CHUNK)
            embeddings = vectors.table.take(terms[chunk], axis=0)
            similarity = (
                np.einsum(
                    "ij,ij->i",
                    embeddings,
                    vectors.table.take(prev_terms[chunk], axis=0),
                )
                * has_prev[chunk]
            )
            run_starts, lengths = find_runs(mark_run_starts(doc_indices[chunk]))
            sums[doc_indices[chunk][run_starts]] += np.vstack(
                [run_sums(embeddings.T, lengths), run_sums(similarity, lengths)]
            ).T
        means = sums / np.maximum(words.counts, 1)[:, None]
        features += [means, np.linalg.norm(means[:, :-1], axis=1, keepdims=True)]
    return np.hstack(features).astype(np.float32)


def _build_vocabulary(docs_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the most frequent words and the number of other words in each shared slot."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, counts = np.unique(
                Words.as_written(batch["text"]).hashes().view(np.int64),
                return_counts=True,
            )
            yield pa.record_batch({"word": hashes, "n": counts})

    aggregated_df = aggregate(
        docs_df.select("text").mapInArrow(count_words, "word BIGINT, n BIGINT"),
        ["word"],
        n="sum(n)",
    )
    counts_df = materialize(aggregated_df, "words").rows
    frequent = np.array(
        [
            row.word
            for row in counts_df.orderBy(desc("n"), "word").take(_DEDICATED_SLOTS)
        ],
        np.int64,
    )
    slot_counts = aggregate(
        counts_df.selectExpr(f"pmod(word, {_SHARED_SLOTS}) AS slot"),
        ["slot"],
        n="count(*)",
    ).toArrow()
    words_per_slot = -np.bincount(frequent % _SHARED_SLOTS, minlength=_SHARED_SLOTS)
    words_per_slot[slot_counts["slot"].to_numpy()] += slot_counts["n"].to_numpy()
    return frequent, words_per_slot


def _terms(frequent: np.ndarray, words: Words) -> Iterator[np.ndarray]:
    """Yield word slots, then shape slots. A shape encodes length and the classes of the first and last two bytes."""
    hashes = words.hashes().view(np.int64)
    vocab_indices = pc.index_in(hashes, pa.array(frequent)).fill_null(-1).to_numpy()
    yield np.where(
        vocab_indices >= 0, vocab_indices, _DEDICATED_SLOTS + hashes % _SHARED_SLOTS
    )
    shape = np.minimum(words.lengths // 2, 7)
    last_offsets = words.starts + words.lengths - 1
    for offsets in (
        words.starts,
        np.maximum(last_offsets - 1, words.starts),
        last_offsets,
    ):
        shape = shape * len(_CLASSES) + _BYTE_CLASS[words.data[offsets]]
    yield _WORD_SLOTS + shape


def _add_contexts(
    frequent: np.ndarray, sums: np.ndarray, batch: pa.RecordBatch
) -> None:
    """Accumulate each term's neighbour count and neighbour index vectors, rotating the right neighbour's vector."""
    words = Words.as_written(batch["text"])
    bigram_ends = np.flatnonzero(~mark_run_starts(lengths_to_run_ids(words.counts)))
    for terms in _terms(frequent, words):
        term_hashes = mix64(terms + 1).view(np.int64)
        for rotation, (target, neighbour) in enumerate(
            [(bigram_ends, bigram_ends - 1), (bigram_ends - 1, bigram_ends)]
        ):
            row_offsets = terms[target] * sums.shape[1]
            hash_bytes = term_hashes[neighbour].view(np.int8).reshape(-1, 8)
            np.add.at(sums.ravel(), row_offsets + DIMENSIONS, 1)
            for hash_byte in np.ascontiguousarray(hash_bytes.T[:_NONZEROS]):
                signs = (hash_byte >> 7 | 1).astype(np.int64)
                np.add.at(
                    sums.ravel(),
                    row_offsets + ((hash_byte + rotation) & (DIMENSIONS - 1)),
                    signs,
                )
