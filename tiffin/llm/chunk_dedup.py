"""Substring deduplication using content-defined chunking.

A gear rolling hash (Xia et al., "FastCDC", 2016) derives chunk boundaries from the content. A passage
therefore produces the same chunks regardless of its position, and an insertion affects only nearby
chunks. Chunks are compared by digest only.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tiffin.llm.arrays import (
    to_binary_array,
    hash_isin,
    mix64,
    lengths_to_offsets,
    run_sums,
    find_runs,
    mark_run_starts,
)
from tiffin.llm.frames import (
    Batches,
    left_join_on_doc_id,
    select_non_null_docs,
    with_arrow_columns,
    alias_passthrough_columns,
    with_results,
)
from tiffin.llm.texts import Texts, is_continuation, slice_batches
from tiffin.operators.relational import aggregate

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
GEAR_WINDOW = 16
GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)


@dataclass(frozen=True)
class Chunker:
    """Splits texts at character boundaries into chunks of about ``mean_bytes``."""

    min_bytes: int = 16
    mean_bytes: int = 36
    max_bytes: int = 256

    def __post_init__(self) -> None:
        if not GEAR_WINDOW <= self.min_bytes < self.mean_bytes < self.max_bytes:
            raise ValueError(
                f"chunk sizes must satisfy {GEAR_WINDOW} <= min < mean < max"
            )

    def cuts(self, texts: Texts) -> np.ndarray:
        """Return each chunk's start offset in the buffer, followed by the end offset of the last chunk."""
        hashes = GEAR_TABLE.take(texts.data)
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        continuation_mask = is_continuation(texts.data)
        is_candidate = hashes[:-1] <= 0xFFFF // (self.mean_bytes - self.min_bytes)
        candidates = [
            *(np.flatnonzero(is_candidate & ~continuation_mask[1:]) + 1).tolist(),
            len(hashes) + self.max_bytes,
        ]

        boundaries, boundary, candidate_idx = [0], 0, 0
        for end in texts.offsets[1:].tolist():
            while boundary < end:
                candidate_idx = bisect_left(
                    candidates, boundary + self.min_bytes, candidate_idx
                )
                limit = boundary + self.max_bytes
                boundary = min(candidates[candidate_idx], end)
                if boundary > limit:
                    boundary = next(
                        (
                            pos
                            for pos in range(limit, limit - 4, -1)
                            if not continuation_mask[pos]
                        ),
                        limit,
                    )
                boundaries.append(boundary)
        return np.array(boundaries)


def remove_repeated_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), min_span_bytes: int = 96
) -> DataFrame:
    """Remove from each text the chunks that also occur in a document with a smaller ``doc_id``.

    A run of duplicate chunks is removed only if it reaches ``min_span_bytes`` or covers the whole text, which
    preserves common phrases. Every row is returned with ``kept_text``, ``n_bytes``, ``n_chunks``, ``n_removed``
    (bytes) and ``n_spans``; these replace input columns of the same names, and other columns pass through.

    Null text is treated as empty, and long texts are never truncated. Rows that share an id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id keep their text and do
    not affect other rows. Empty input produces an empty result.

    Each digest is aggregated to its minimum ``doc_id`` before the shuffle and joined back to that
    document only, so a chunk shared by most of the corpus does not cause skew.
    """
    digests_df = select_non_null_docs(docs).mapInArrow(
        partial(_iter_chunk_digests, chunker), "high BIGINT, low BIGINT, doc_id BIGINT"
    )
    first_occurrences_df = aggregate(digests_df, ["high", "low"], doc_id="min(doc_id)")
    digests_by_doc_df = aggregate(
        first_occurrences_df, ["doc_id"], owned="collect_list(low)"
    )
    deduplicated_df = with_arrow_columns(
        left_join_on_doc_id(alias_passthrough_columns(docs), digests_by_doc_df),
        lambda batches: (
            _remove_duplicate_spans(chunker, min_span_bytes, batch) for batch in batches
        ),
        "kept_text STRING, n_bytes BIGINT, n_chunks BIGINT, n_removed BIGINT, n_spans BIGINT",
        *("text", "owned", "doc_id IS NOT NULL AS has_id"),
    )
    return with_results(
        docs,
        deduplicated_df,
        "kept_text",
        "n_bytes",
        "n_chunks",
        "n_removed",
        "n_spans",
    )


def _hash_chunks(texts: Texts, boundaries: np.ndarray) -> np.ndarray:
    """Return the high and low halves of each chunk's 128-bit digest."""
    data = texts.data.tobytes()
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(data[start:end])
            for start, end in pairwise(boundaries.tolist())
        ]
    )
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _iter_chunk_digests(chunker: Chunker, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"])
        boundaries = chunker.cuts(texts)
        high, low = _hash_chunks(texts, boundaries)
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "doc_id": batch["doc_id"].take(texts.rows_at(boundaries[:-1])),
            }
        )


def _remove_duplicate_spans(
    chunker: Chunker, min_span_bytes: int, batch: pa.RecordBatch
) -> dict:
    """Remove runs of chunks first seen in another document if they reach ``min_span_bytes`` or cover the text."""
    texts = Texts.of(batch["text"])
    boundaries = chunker.cuts(texts)
    chunk_sizes = np.diff(boundaries)
    row_indices = texts.rows_at(boundaries[:-1])
    first_occurrence_keys = (
        batch["owned"].flatten().to_numpy()
        ^ batch["owned"].value_parent_indices().to_numpy()
    )
    is_duplicate = (
        ~hash_isin(
            _hash_chunks(texts, boundaries)[1] ^ row_indices, first_occurrence_keys
        )
        & np.asarray(batch["has_id"])[row_indices]
    )

    starts, lengths = find_runs(mark_run_starts(row_indices, is_duplicate))
    is_duplicate_span = is_duplicate[starts] & (
        run_sums(chunk_sizes, lengths)
        >= np.minimum(min_span_bytes, texts.lengths[row_indices[starts]])
    )
    is_removed = np.repeat(is_duplicate_span, lengths)
    n_chunks = np.bincount(row_indices, minlength=len(batch))
    n_removed = run_sums(chunk_sizes * is_removed, n_chunks)
    deduplicated_texts = to_binary_array(
        texts.data[np.repeat(~is_removed, chunk_sizes)],
        lengths_to_offsets(texts.lengths - n_removed),
    )
    return {
        "kept_text": deduplicated_texts.view(pa.string()),
        "n_bytes": texts.lengths,
        "n_chunks": n_chunks,
        "n_removed": n_removed,
        "n_spans": np.bincount(
            row_indices[starts[is_duplicate_span]], minlength=len(batch)
        ),
    }
