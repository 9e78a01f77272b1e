"""Pack documents, in order, into training sequences that minimize padding and split penalties.

The corpus is range-partitioned by ``doc_id`` into partitions of similar size. Within a partition, each
segment of a few megabytes is tokenized and split optimally by dynamic programming. Text is shuffled
once, and token ids are never shuffled.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from tiffin.llm.arrays import (
    to_binary_array,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    mark_run_starts,
)
from tiffin.llm.frames import Batches, total_text_bytes
from tiffin.llm.texts import Texts
from tiffin.llm.tokenizer import CompiledTokenizer, BroadcastTokenizer
from tiffin.operators.relational import aggregate

_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 32
_SEGMENT_BYTES = 4 << 20
_ROW_SIZE_EXPR = "coalesce(octet_length(text), 0) + 1L"


@dataclass(frozen=True)
class CutPenalties:
    """Penalties, in padding tokens, for splitting a document between sentences or within a sentence.

    Only sentences longer than ``long_sentence_tokens`` may be split, at multiples of that length.
    """

    between_sentences: int = 16
    within_sentence: int = 64
    long_sentence_tokens: int = 64


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 1024,
    separator_id: int = 0,
    tokenizer_path: str | None = None,
    penalties: CutPenalties = CutPenalties(),
    range_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize documents and pack all tokens into sequences, with a separator after each document.

    Returns one row per document chunk: ``doc_id``, ``start`` within the document, ``length``,
    ``token_ids`` (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` within the
    sequence. Sequence ids increase with ``doc_id`` but are not consecutive. The result does not depend
    on how the input is partitioned.

    A null or empty text produces only a separator, and a long text spans as many sequences as needed.
    Duplicate rows are all packed, and rows with the same id are ordered by text hash. Rows with a null
    id use that hash as their sort key. Other columns are ignored. Empty input returns an empty result.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    keyed_df = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "text",
        "coalesce(doc_id, xxhash64(text)) AS place",
    )
    bounds = _sample_range_bounds(keyed_df, range_bytes)

    @arrow_udf("INT")
    def get_partition_ids(sort_keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, sort_keys), pa.int32())

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for segment in _iter_segments(batches):
            next_sequence_id = max(next_sequence_id, segment["range"][0].as_py() << 32)
            chunks = _pack_segment(
                segment,
                tokenizer.compiled(),
                sequence_length,
                separator_id,
                penalties,
                next_sequence_id,
            )
            next_sequence_id = chunks["sequence_id"][-1].as_py() + 1
            yield chunks

    return (
        keyed_df.withColumn("range", get_partition_ids("place"))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("place", xxhash64("text"))
        .selectExpr(
            "range",
            "doc_id",
            "make_valid_utf8(text) AS text",
            f"{_ROW_SIZE_EXPR} AS size",
        )
        .mapInArrow(
            pack_partition,
            "doc_id BIGINT, start BIGINT, length BIGINT, token_ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, "
            "offset BIGINT",
        )
    )


def assemble_sequences(chunks_df: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``, with ``length``, ``doc_ids`` and ``token_ids``."""
    sorted_chunks_expr = "sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    grouped_df = aggregate(
        chunks_df, ["sequence_id"], length="sum(length)", parts=sorted_chunks_expr
    )
    token_ids_expr = (
        "aggregate(parts.token_ids, X'', (ids, part) -> concat(ids, part)) AS token_ids"
    )
    return grouped_df.selectExpr(
        "sequence_id", "length", "parts.doc_id AS doc_ids", token_ids_expr
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], sequence_length: int
) -> list[int]:
    """Select the split points in ``positions`` that minimize padding plus penalties, including both endpoints.

    A sequence from position i to position j costs ``sequence_length - (j - i)`` plus the penalty at j.
    The best i minimizes cost plus position over the preceding ``sequence_length`` tokens. A monotonic
    queue tracks this sliding-window minimum.
    """
    predecessors = {}
    queue = deque([(positions[0], positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while position - queue[0][1] > sequence_length:
            queue.popleft()
        score, predecessors[position] = queue[0]
        score += sequence_length + penalty
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position))

    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _sample_range_bounds(keyed_df: DataFrame, range_bytes: int) -> np.ndarray:
    """Estimate balanced partition bounds from a bounded, size-weighted, deterministic hash sample."""
    total_bytes = total_text_bytes(keyed_df) + keyed_df.count()
    sample_interval = max(
        1, max(range_bytes, total_bytes // _MAX_RANGES) // _SAMPLES_PER_RANGE
    )
    sample = (
        keyed_df.filter(f"pmod(xxhash64(place), {sample_interval}) < {_ROW_SIZE_EXPR}")
        .select("place")
        .distinct()
        .toArrow()
    )
    return np.sort(sample["place"].to_numpy())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _iter_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's rows into segments whose boundaries depend only on row sizes."""
    buffer, current_segment_id, total_bytes = [], 0, 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        segment_ids = (total_bytes + np.cumsum(sizes) - sizes) // _SEGMENT_BYTES
        total_bytes += sizes.sum()
        for start, length in zip(*find_runs(mark_run_starts(segment_ids))):
            if segment_ids[start] != current_segment_id:
                yield pa.concat_batches(buffer)
                buffer = []
                current_segment_id = segment_ids[start]
            buffer.append(batch.slice(start, length))
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_segment(
    segment: pa.RecordBatch,
    tokenizer: CompiledTokenizer,
    sequence_length: int,
    separator_id: int,
    penalties: CutPenalties,
    first_sequence_id: int,
) -> pa.RecordBatch:
    texts = Texts.of(segment["text"])
    encoded = tokenizer.encode(texts)
    byte_offsets = encoded.byte_offsets
    id_offsets = encoded.id_offsets
    text_bounds = id_offsets[np.searchsorted(byte_offsets, texts.offsets)]
    token_ids = np.insert(encoded.ids, text_bounds[1:], separator_id)
    doc_bounds = text_bounds + np.arange(len(text_bounds))

    prev_bytes = texts.data[byte_offsets[1:-1] - 1]
    next_bytes = texts.data[byte_offsets[1:-1]]
    sentence_starts = 1 + np.flatnonzero(
        (prev_bytes == ord("\n"))
        | (np.isin(prev_bytes, list(b".!?")) & (next_bytes == ord(" ")))
    )
    sentence_bounds = _merged(
        doc_bounds,
        id_offsets[sentence_starts] + texts.rows_at(byte_offsets[sentence_starts]),
    )
    step = min(penalties.long_sentence_tokens, sequence_length)
    split_counts = (np.diff(sentence_bounds) - 1) // step
    positions = np.sort(
        np.concatenate(
            [
                sentence_bounds,
                sentence_bounds[lengths_to_run_ids(split_counts)]
                + step * concat_ranges(1, split_counts),
            ]
        )
    )
    costs = np.full(len(positions), penalties.within_sentence)
    costs[np.searchsorted(positions, sentence_bounds)] = penalties.between_sentences
    costs[np.searchsorted(positions, doc_bounds)] = 0

    cuts = np.array(choose_cuts(positions.tolist(), costs.tolist(), sequence_length))
    chunk_bounds = _merged(cuts, doc_bounds)
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, chunk_bounds[:-1], "right") - 1
        for bounds in (doc_bounds, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": segment["doc_id"].take(doc_indices),
            "start": chunk_bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(chunk_bounds),
            "token_ids": to_binary_array(token_ids.view(np.uint8), 4 * chunk_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": chunk_bounds[:-1] - cuts[sequence_indices],
        }
    )


def _merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(np.concatenate([left, right]))
    return sorted_values[mark_run_starts(sorted_values)]
