"""Exact substring deduplication using suffix arrays built with prefix-free parsing.

Each window of ``match_bytes`` has a seed (its minimizer): the substring of about half that length with
the smallest hash. Equal windows have equal seeds, so the corpus can be sorted in independent shards.

Exact duplicates of an earlier text are removed entirely and add no new matches, so they are handled first. Then:

1. Match seeds across documents. A window whose seed occurs in no other document cannot be a duplicate
   and is excluded from the sort. The remainder is highly repetitive, which suits prefix-free parsing.
2. Partition the remaining windows by seed, grouping consecutive windows into one segment ("piece") of
   text. To avoid skew, windows with a very common seed are partitioned individually by content hash.
3. Sort the suffixes in each shard. Equal windows are then adjacent, and all except those of the
   earliest document are reported as duplicates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tiffin.llm.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    group_into_lists,
    hash_isin,
    group_min,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
    find_runs,
    mark_run_starts,
    flatten_list_column,
    sliding_uint64,
)
from tiffin.llm.frames import (
    Batches,
    left_join_on_doc_id,
    select_non_null_docs,
    with_arrow_columns,
    alias_passthrough_columns,
    total_text_bytes,
    with_results,
)
from tiffin.llm.prefix_free import argsort_suffixes
from tiffin.llm.texts import Texts, is_continuation, slice_batches
from tiffin.operators.relational import aggregate, with_group_aggregates
from tiffin.scratch import materialize

_BUNDLE_BYTES = 8 << 20
_SCAN_BYTES = 1 << 15
_PIECE_WINDOWS = 256
_PIECE_BATCH_SIZE = 1 << 16
_MAX_MATCH_BYTES = 1 << 14


def remove_repeated_substrings(
    docs: DataFrame,
    match_bytes: int = 50,
    shard_bytes: int = 4 << 20,
    common_seed_docs: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``match_bytes`` substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never span documents. Every row is returned with
    ``kept_bytes``, ``kept_text`` (the same content with partial UTF-8 characters dropped), ``n_bytes``,
    ``n_removed`` and ``removed_spans`` (maximal byte ranges, ends exclusive). These replace input
    columns of the same names, and other columns pass through.

    Null text is treated as empty, and long texts are never truncated. Rows that share an id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from
    matching and keep all their bytes. Empty input produces an empty result.

    One shard is created per ``shard_bytes`` of the corpus. A seed is common if it occurs in at least
    ``common_seed_docs`` documents, or in a proportional number (at least two) within one input slice.
    Neither setting changes the result. Drop unneeded columns before the call rather than after it,
    or the texts are shuffled twice.
    """
    if not 0 < match_bytes <= _MAX_MATCH_BYTES:
        raise ValueError(f"match_bytes must be between 1 and {_MAX_MATCH_BYTES}")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = max(total_text_bytes(docs), 1)
    common_in_slice = max(2, common_seed_docs * _BUNDLE_BYTES // total_bytes)
    search = _DuplicateSpanSearch(
        match_bytes,
        max(num_partitions, total_bytes // shard_bytes),
        common_seed_docs,
        common_in_slice,
    )
    input_df = alias_passthrough_columns(docs)
    exact_duplicates = _find_exact_duplicates(docs, match_bytes)

    # No step filters input_df or drops its other columns, so all three joins reuse the same shuffle.
    search_condition = (
        "doc_id IS NOT NULL AND array_contains(copied, hash(text)) IS NOT TRUE"
    )
    shared_seeds = (
        left_join_on_doc_id(
            input_df,
            aggregate(exact_duplicates, ["doc_id"], copied="collect_set(text_key)"),
        )
        .withColumns(
            {
                "doc_id": expr("coalesce(doc_id, 0L)"),
                "text": expr(f"if({search_condition}, text, '')"),
            }
        )
        .mapInArrow(
            search.deal_seeds, "key BIGINT, tag ARRAY<INT>, doc_id ARRAY<BIGINT>"
        )
        .groupBy("key")
        .applyInArrow(lambda shard: search.match_seeds(shard), "doc_id BIGINT, tag INT")
    )
    duplicate_spans = (
        left_join_on_doc_id(
            input_df, aggregate(shared_seeds, ["doc_id"], tags="collect_set(tag)")
        )
        .withColumns(
            {"doc_id": col("doc_id").cast("BIGINT"), "text_key": F.hash("text")}
        )
        .mapInArrow(
            search.deal_pieces,
            "key BIGINT, doc_id ARRAY<BIGINT>, text_key ARRAY<INT>, start ARRAY<INT>, windows ARRAY<SMALLINT>, "
            "length ARRAY<SMALLINT>, packed BINARY",
        )
        .groupBy("key")
        .applyInArrow(
            lambda shard: search.sort_shard(shard),
            "doc_id BIGINT, text_key INT, start INT, end INT",
        )
        .unionByName(exact_duplicates)
    )
    deduplicated = with_arrow_columns(
        left_join_on_doc_id(
            input_df,
            aggregate(
                duplicate_spans,
                ["doc_id"],
                repeats="collect_set(struct(text_key, start, end))",
            ),
        ),
        lambda batches: map(_remove_duplicate_spans, batches),
        "kept_bytes BINARY, n_bytes BIGINT, n_removed BIGINT, removed_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, "
        "mended STRING",
        *("text", "hash(text) AS text_key", "repeats"),
    ).selectExpr("*", "coalesce(mended, CAST(kept_bytes AS STRING)) AS kept_text")
    return with_results(
        docs,
        deduplicated,
        "kept_bytes",
        "kept_text",
        "n_bytes",
        "n_removed",
        "removed_spans",
    )


def _find_exact_duplicates(docs: DataFrame, match_bytes: int) -> DataFrame:
    """Return the full byte range of each text of at least ``match_bytes`` that duplicates an earlier document."""
    digests = select_non_null_docs(docs).selectExpr(
        *(
            "doc_id",
            "hash(text) AS text_key",
            "0 AS start",
            "octet_length(text) AS end",
        ),
        "unhex(sha2(text, 256)) AS digest",
    )
    digests = materialize(digests.filter(f"end >= {match_bytes}"), "digests").rows
    duplicates = with_group_aggregates(
        digests, ["digest"], original="min(doc_id)"
    ).filter("original < doc_id")
    return materialize(duplicates.drop("digest", "original"), "copies").rows


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """Executor-side functions for the three search steps.

    Within a shard, a seed is identified by a 31-bit tag, and the spare lowest bit flags it as common.
    Tag collisions only send extra text to the sort.
    """

    match_bytes: int
    shards: int
    common_in_corpus: int
    common_in_slice: int

    def pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the buffer offset, window count and seed of each run of windows that share a seed."""
        seed_bytes = max(1, self.match_bytes * 5 // 9)
        candidates_per_window = self.match_bytes - seed_bytes + 1
        is_valid_start = np.ones(len(texts.data), bool)
        tail_lengths = np.minimum(texts.lengths, self.match_bytes - 1)
        is_valid_start[
            concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        is_text_start = np.zeros(len(is_valid_start) + 1, bool)
        is_text_start[texts.offsets] = True

        results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for block_start in range(
            0, len(is_valid_start) - self.match_bytes + 1, _SCAN_BYTES
        ):
            words64 = sliding_uint64(
                texts.data[
                    block_start : block_start + _SCAN_BYTES + self.match_bytes - 1
                ]
            )
            count = len(words64) - seed_bytes
            seeds = _sliding_min(
                _hash_fixed_length_strings(
                    lambda offset: words64[offset : offset + count], seed_bytes
                ),
                candidates_per_window,
            )
            block = slice(block_start, block_start + len(seeds))
            starts, lengths = find_runs(
                mark_run_starts(seeds, is_valid_start[block]) | is_text_start[block]
            )
            starts, lengths = (
                starts[is_valid_start[block][starts]],
                lengths[is_valid_start[block][starts]],
            )
            piece_counts = -(-lengths // _PIECE_WINDOWS)
            run_ids = lengths_to_run_ids(piece_counts)
            piece_offsets = _PIECE_WINDOWS * concat_ranges(0, piece_counts)
            window_counts = np.minimum(lengths[run_ids] - piece_offsets, _PIECE_WINDOWS)
            results.append(
                (
                    block_start + starts[run_ids] + piece_offsets,
                    window_counts,
                    mix64(seeds[starts[run_ids]]),
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id for each seed or window hash."""
        return (hashes >> 32).astype(np.int64) % self.shards

    def deal_seeds(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Partition each document's seeds into shards, salting all but one occurrence of a common seed per slice."""
        for batch in slice_batches(batches, _BUNDLE_BYTES):
            texts = Texts.of(batch["text"])
            starts, _, seeds = self.pieces(texts)
            order = np.argsort(seeds)
            seed_ids = np.empty(len(seeds), np.int64)
            seed_ids[order] = np.cumsum(mark_run_starts(seeds[order])) - 1
            rows = texts.rows_at(starts)
            unique_indices = np.unique(rows << 32 | seed_ids, return_index=True)[1]
            seeds = seeds[unique_indices]
            seed_ids = seed_ids[unique_indices]
            doc_ids = batch["doc_id"].to_numpy()[rows[unique_indices]]

            is_common = np.bincount(seed_ids)[seed_ids] >= self.common_in_slice
            indices = np.arange(len(seeds))
            is_unsalted = ~is_common | (
                group_min(seed_ids, indices)[seed_ids] == indices
            )
            shard_ids = self.shard_of(
                np.where(is_unsalted, seeds, mix64(seeds ^ mix64(doc_ids)))
            )
            yield group_into_lists(
                shard_ids, tag=_seeds_to_tags(seeds) | is_common, doc_id=doc_ids
            )

    def match_seeds(self, shard: pa.Table) -> pa.Table:
        """Return each document's shared seeds, propagating the common flag to all occurrences of a seed."""
        tags, doc_ids = (
            flatten_list_column(shard, name).to_numpy() for name in ("tag", "doc_id")
        )
        _, seed_ids, doc_counts = np.unique(
            tags >> 1, return_inverse=True, return_counts=True
        )
        is_common = (
            (np.bincount(seed_ids, tags & 1) > 0)
            | (doc_counts >= self.common_in_corpus)
        )[seed_ids]
        return pa.table({"doc_id": doc_ids, "tag": tags | is_common}).filter(
            is_common | (doc_counts[seed_ids] > 1)
        )

    def deal_pieces(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Partition the windows with shared seeds into shards.

        A piece that also occurs in an earlier document of the same slice is a known duplicate. It is
        shuffled without its bytes and partitioned by document id.
        """
        for batch in slice_batches(
            map(_filter_candidates, batches), _BUNDLE_BYTES // 2
        ):
            texts = Texts.of(batch["text"])
            starts, window_counts, seeds = self.pieces(texts)
            shared_keys = batch["tags"].value_parent_indices().to_numpy() << 32 | batch[
                "tags"
            ].flatten().to_numpy().view("u4")
            piece_keys = texts.rows_at(starts) << 32 | _seeds_to_tags(seeds).view("u4")
            for is_common in (False, True):
                matches = np.flatnonzero(hash_isin(piece_keys | is_common, shared_keys))
                for chunk_start in range(0, len(matches), _PIECE_BATCH_SIZE):
                    chunk = matches[chunk_start : chunk_start + _PIECE_BATCH_SIZE]
                    yield from self._dealt(
                        batch,
                        texts,
                        starts[chunk],
                        window_counts[chunk],
                        seeds[chunk],
                        is_common,
                    )

    def _dealt(
        self,
        batch: pa.RecordBatch,
        texts: Texts,
        starts: np.ndarray,
        window_counts: np.ndarray,
        seeds: np.ndarray,
        partition_by_content: bool,
    ) -> Iterator[pa.RecordBatch]:
        def extract_substrings(starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
            return to_binary_array(
                texts.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )

        def build_shuffle_batch(
            hashes: np.ndarray,
            starts: np.ndarray,
            window_counts: np.ndarray,
            with_bytes: bool,
        ) -> pa.RecordBatch:
            rows = texts.rows_at(starts)
            lengths = (window_counts + self.match_bytes - 1) * with_bytes
            grouped = group_into_lists(
                self.shard_of(hashes),
                doc_id=batch["doc_id"].take(rows),
                text_key=batch["text_key"].take(rows),
                start=(starts - texts.offsets[rows]).astype(np.int32),
                windows=window_counts.astype(np.int16),
                length=lengths.astype(np.int16),
                piece=extract_substrings(starts, lengths),
            )
            return grouped.drop_columns("piece").append_column(
                "packed", _compress_lists(grouped["piece"])
            )

        doc_ids = batch["doc_id"].to_numpy()[texts.rows_at(starts)]
        content_ids = (
            extract_substrings(starts, window_counts + self.match_bytes - 1)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_duplicate = group_min(content_ids, doc_ids)[content_ids] < doc_ids
        yield build_shuffle_batch(
            mix64(doc_ids[is_duplicate]),
            starts[is_duplicate],
            window_counts[is_duplicate],
            with_bytes=False,
        )
        if not partition_by_content:
            yield build_shuffle_batch(
                seeds[~is_duplicate],
                starts[~is_duplicate],
                window_counts[~is_duplicate],
                with_bytes=True,
            )
            return
        words64 = sliding_uint64(texts.data)
        window_starts = concat_ranges(
            starts[~is_duplicate], window_counts[~is_duplicate]
        )
        for chunk in np.array_split(
            window_starts,
            1 + 2 * len(window_starts) * self.match_bytes // _BUNDLE_BYTES,
        ):
            content_hashes = mix64(
                _hash_fixed_length_strings(
                    lambda offset: words64[chunk + offset], self.match_bytes
                )
            )
            yield build_shuffle_batch(
                content_hashes, chunk, np.ones_like(chunk), with_bytes=True
            )

    def sort_shard(self, shard: pa.Table) -> pa.Table:
        """Return the byte ranges of the shard's windows that also occur in an earlier document."""
        doc_ids, text_keys, starts, window_counts, sizes = (
            flatten_list_column(shard, name).to_numpy()
            for name in ("doc_id", "text_key", "start", "windows", "length")
        )
        data = b"".join(
            map(zstandard.ZstdDecompressor().decompress, shard["packed"].to_pylist())
        )
        has_bytes = sizes > 0
        pieces = to_binary_array(
            np.frombuffer(data, np.uint8), lengths_to_offsets(sizes[has_bytes])
        ).dictionary_encode()
        unique_pieces = Texts.of(pieces.dictionary)
        content_ids = pieces.indices.to_numpy()
        unique_window_counts = unique_pieces.lengths - self.match_bytes + 1
        min_doc_ids = self._earliest_holders(
            unique_pieces,
            concat_ranges(unique_pieces.offsets[:-1], unique_window_counts),
            np.repeat(group_min(content_ids, doc_ids[has_bytes]), unique_window_counts),
        )

        piece_ids = lengths_to_run_ids(window_counts)
        is_duplicate = ~has_bytes[piece_ids]
        needs_check = has_bytes[piece_ids]
        window_indices = concat_ranges(
            lengths_to_offsets(unique_window_counts)[content_ids],
            window_counts[has_bytes],
        )
        is_duplicate[needs_check] = (
            min_doc_ids[window_indices] < doc_ids[piece_ids[needs_check]]
        )
        run_starts, run_lengths = find_runs(mark_run_starts(piece_ids, is_duplicate))
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        span_starts = (starts - lengths_to_offsets(window_counts)[:-1])[
            piece_ids[run_starts]
        ] + run_starts
        return pa.table(
            {
                "doc_id": doc_ids[piece_ids[run_starts]],
                "text_key": text_keys[piece_ids[run_starts]],
                "start": span_starts.astype(np.int32),
                "end": (span_starts + run_lengths + self.match_bytes - 1).astype(
                    np.int32
                ),
            }
        )

    def _earliest_holders(
        self, texts: Texts, positions: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return each window's minimum document id over equal windows, which are adjacent in suffix order."""
        order = argsort_suffixes(texts, positions)
        words64 = sliding_uint64(texts.data)
        suffixes = positions[order]
        is_group_start = np.zeros(len(order), bool)
        for offset in range(0, self.match_bytes, 8):
            is_group_start |= mark_run_starts(
                words64[suffixes + offset]
                & LOW_BYTE_MASKS[min(8, self.match_bytes - offset)]
            )
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = np.cumsum(is_group_start) - 1
        return group_min(group_ids, doc_ids)[group_ids]


def _filter_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows that have a shared seed, deduplicated by ``doc_id`` and ``text_key``."""
    rows = np.flatnonzero(batch["tags"].is_valid())
    dedup_keys = np.column_stack(
        [batch[name].take(rows) for name in ("doc_id", "text_key")]
    )
    return batch.take(rows[np.unique(dedup_keys, axis=0, return_index=True)[1]])


def _hash_fixed_length_strings(
    read_words64: Callable[[int], np.ndarray], length: int
) -> np.ndarray:
    """Hash equal-length strings, given a function that returns their 64-bit words at a byte offset."""
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        hashes = (
            read_words64(offset) & LOW_BYTE_MASKS[min(8, length - offset)]
        ) + hashes
        hashes *= np.uint64(0x9FB21C651E98DF25)
        hashes ^= hashes >> 31
    return hashes


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _compress_lists(lists: pa.ListArray) -> pa.Array:
    """Concatenate and compress each list of byte strings. Spark's own fast codec does poorly on short pieces."""
    pieces = Texts.of(lists.values)
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_offsets = pieces.offsets[lists.offsets].tolist()
    return pa.array(
        [compress(pieces.data[start:end]) for start, end in pairwise(byte_offsets)],
        pa.binary(),
    )


def _seeds_to_tags(seeds: np.ndarray) -> np.ndarray:
    return seeds.astype(np.int32) & ~1


def _remove_duplicate_spans(batch: pa.RecordBatch) -> dict:
    """Merge each text's duplicate byte ranges into maximal spans and remove them."""
    texts = Texts.of(batch["text"])
    rows = batch["repeats"].value_parent_indices().to_numpy()
    text_keys, starts, ends = (
        field.to_numpy() for field in batch["repeats"].flatten().flatten()
    )
    matches_text_key = text_keys == batch["text_key"].to_numpy()[rows]
    starts, ends = (
        np.sort((rows << 32 | offsets)[matches_text_key]) for offsets in (starts, ends)
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    rows, starts, ends = (
        starts[is_span_start] >> 32,
        starts[is_span_start] & 0xFFFFFFFF,
        ends[np.roll(is_span_start, -1)] & 0xFFFFFFFF,
    )

    n_spans = np.bincount(rows, minlength=len(batch))
    n_removed = run_sums(ends - starts, n_spans)
    removed_positions = concat_ranges(texts.offsets[rows] + starts, ends - starts)
    kept_bytes = to_binary_array(
        np.delete(texts.data, removed_positions),
        lengths_to_offsets(texts.lengths - n_removed),
    )

    is_mid_char = np.append(is_continuation(texts.data), False)
    rows_to_repair = set(
        rows[
            is_mid_char[texts.offsets[rows] + starts]
            | is_mid_char[texts.offsets[rows] + ends]
        ]
    )
    repaired_texts = [
        (
            kept_bytes[row].as_py().decode(errors="ignore")
            if row in rows_to_repair
            else None
        )
        for row in range(len(batch))
    ]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "kept_bytes": kept_bytes,
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "removed_spans": pa.ListArray.from_arrays(
            lengths_to_offsets(n_spans).astype(np.int32), spans
        ),
        "mended": pa.array(repaired_texts, pa.string()),
    }
