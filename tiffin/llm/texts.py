"""Executor-side text utilities: contiguous byte buffers for batches of documents, and word splitting."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm.arrays import (
    LOW_BYTE_MASKS,
    mix64,
    concat_ranges,
    run_sums,
    find_runs,
    mark_run_starts,
    sliding_uint64,
)

SLICE_BYTES = 1 << 20

_BYTE_VALUES = np.arange(256)
_NOT_SPACE = ~np.isin(_BYTE_VALUES, list(b" \t\n\v\f\r"))
_LETTER_OR_DIGIT = (_BYTE_VALUES >= 0x80) | np.array(
    [bytes([byte]).isalnum() for byte in range(256)]
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` of ``text`` each, to limit memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, length in zip(
            *find_runs(mark_run_starts((np.cumsum(sizes) - sizes) // slice_bytes))
        ):
            yield batch.slice(start, length)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from an Arrow string array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order. ``counts`` holds the number of words per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def as_written(cls, strings: pa.Array) -> "Words":
        """Split on ASCII whitespace, preserving case and punctuation."""
        texts = Texts.of(strings)
        return cls._split(texts, _NOT_SPACE.take(texts.data), texts.offsets)

    @classmethod
    def folded(cls, strings: pa.Array) -> "Words":
        """Split into lowercase alphanumeric runs. Each Chinese or Japanese character is a separate word."""
        texts = Texts.of(pc.utf8_lower(strings))
        data = texts.data
        is_word_byte = _LETTER_OR_DIGIT.take(texts.data)
        lead_positions = np.flatnonzero(data >= 0xC2)
        first_byte = data[lead_positions]
        second_byte = data[lead_positions + 1]
        latin_punctuation = lead_positions[first_byte == 0xC2]
        wide_punctuation = lead_positions[
            ((first_byte == 0xE2) & (second_byte <= 0x81))
            | ((first_byte == 0xE3) & (second_byte == 0x80))
        ]
        is_word_byte[latin_punctuation[:, None] + np.arange(2)] = False
        is_word_byte[wide_punctuation[:, None] + np.arange(3)] = False
        ideographs = lead_positions[(first_byte >= 0xE3) & (first_byte <= 0xE9)]
        return cls._split(
            texts,
            is_word_byte,
            np.concatenate([texts.offsets, ideographs, ideographs + 3]),
        )

    @classmethod
    def _split(
        cls, texts: Texts, is_word_byte: np.ndarray, boundaries: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[boundaries] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            texts.data,
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, texts.offsets)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        words64 = sliding_uint64(self.data)
        totals = words64[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        long_words = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            words64[self.starts[word_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        )
        totals[long_words] += run_sums(
            mix64(tail_blocks + mix64(offsets)), tail_block_counts
        )
        return mix64(totals)
