"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).

A trigger is a short window whose rolling hash is divisible by a modulus. A phrase runs from one
trigger through the next, so repetitive text has few distinct phrases. These form the dictionary, and
the text is compressed to a sequence of phrase ranks called the parse.

A phrase suffix that is longer than the window is never a proper prefix of another, unless it ends a
text. Text suffixes can therefore be ordered by their phrase suffixes, with ties broken by the parse
suffixes that follow them.
"""

from dataclasses import dataclass

import numpy as np

from tiffin.llm.arrays import (
    LOW_BYTE_MASKS,
    mix64,
    concat_ranges,
    mark_run_starts,
    sliding_uint64,
)
from tiffin.llm.texts import Texts


@dataclass(frozen=True)
class Parse:
    """Phrases in text order, each with its start, length, dictionary rank and count of later phrases in its text."""

    starts: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    following: np.ndarray

    @classmethod
    def of(cls, texts: Texts, window_size: int, modulus: int) -> "Parse":
        """Parse each text independently. ``window_size`` must be at most eight bytes."""
        is_start = (
            mix64(sliding_uint64(texts.data)[:-1] & LOW_BYTE_MASKS[window_size]).astype(
                np.uint32
            )
            % modulus
            == 0
        )
        tail_lengths = np.minimum(texts.lengths, window_size - 1)
        is_start[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = False
        is_start[texts.offsets[:-1][texts.lengths > 0]] = True

        starts = np.flatnonzero(is_start)
        phrase_offsets = np.searchsorted(starts, texts.offsets)
        n_following = (
            np.repeat(phrase_offsets[1:], np.diff(phrase_offsets))
            - np.arange(len(starts))
            - 1
        )
        lengths = np.diff(starts, append=len(texts.data)) + window_size * (
            n_following > 0
        )
        return cls(
            starts, lengths, rank_strings(texts.data, starts, lengths), n_following
        )

    def suffix_ranks(self) -> np.ndarray:
        """Compute the inverse suffix array of the parse by prefix doubling. Equal suffixes share a rank."""
        ranks, prefix_length = self.ranks, 1
        while prefix_length <= self.following.max(initial=0):
            ranks = np.unique(
                ranks * (len(ranks) + 1) + self.ahead(ranks, prefix_length),
                return_inverse=True,
            )[1]
            prefix_length *= 2
        return ranks

    def ahead(self, ranks: np.ndarray, offset: int) -> np.ndarray:
        """Return one plus the rank ``offset`` phrases ahead, or zero past the end of the text."""
        return np.where(self.following >= offset, np.roll(ranks, -offset) + 1, 0)


def argsort_suffixes(
    texts: Texts, positions: np.ndarray, window_size: int = 4, modulus: int = 16
) -> np.ndarray:
    """Return the indices that sort the suffixes starting at ``positions``. Suffixes stop at text boundaries."""
    parse = Parse.of(texts, window_size, modulus)
    phrase_indices = np.searchsorted(parse.starts, positions, "right") - 1

    # Use one representative occurrence per phrase, so each dictionary suffix is sorted only once.
    representatives = np.empty(len(parse.ranks), np.int64)
    representatives[parse.ranks] = np.arange(len(parse.ranks))
    offsets_in_phrase = positions - parse.starts[phrase_indices]
    dictionary_positions = (
        parse.starts[representatives[parse.ranks[phrase_indices]]] + offsets_in_phrase
    )
    suffix_starts, first_indices, inverse_indices = np.unique(
        dictionary_positions, return_index=True, return_inverse=True
    )
    dictionary_ranks = rank_strings(
        texts.data,
        suffix_starts,
        (parse.lengths[phrase_indices] - offsets_in_phrase)[first_indices],
    )

    parse_ranks = parse.ahead(parse.suffix_ranks(), 1)
    return np.argsort(
        dictionary_ranks[inverse_indices] * (len(parse_ranks) + 1)
        + parse_ranks[phrase_indices]
    )


def rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each substring's lexicographic rank, defined as the number of strictly smaller substrings.

    Ties are refined seven bytes at a time. The eighth byte of the sort key holds the remaining length,
    capped at eight, so a string sorts before any longer string that it is a prefix of.
    """
    windows = sliding_uint64(data)
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        remaining = np.minimum(lengths[tied] - depth, 8)
        keys = (
            windows[starts[tied] + depth] & LOW_BYTE_MASKS[np.minimum(remaining, 7)]
        ).byteswap() | remaining.astype(np.uint64)
        positions = np.arange(len(tied))
        key_order = np.argsort(keys)
        order = key_order[
            np.sort(ranks[tied[key_order]] << 32 | positions) & 0xFFFFFFFF
        ]
        tied, keys = tied[order], keys[order]

        is_group_start = mark_run_starts(ranks[tied])
        is_subgroup_start = mark_run_starts(ranks[tied], keys)
        ranks[tied] += np.maximum.accumulate(
            positions * is_subgroup_start
        ) - np.maximum.accumulate(positions * is_group_start)
        is_singleton = is_subgroup_start & np.append(is_subgroup_start[1:], True)
        tied = tied[~is_singleton & (keys & 0xFF == 8)]
        depth = depth + 7
    return ranks
