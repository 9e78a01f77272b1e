"""The two deterministic finite-state transducers that make up a byte-level BPE tokenizer.

``Splitter`` is the pre-tokenizer: it cuts text into pieces, roughly words with their leading space.
``Merger`` reads a piece and emits its tokens. Both agree exactly with the ``tokenizers`` library.
"""

import re
from array import array
from enum import IntEnum
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tiffin.llm.arrays import to_binary_array, mix64, concat_ranges, sliding_uint64
from tiffin.llm.merge_rules import MergeRules
from tiffin.llm.texts import Texts, is_continuation

# Character classes. The letters in the contractions 's 't 'm 'd 're 've 'll have dedicated classes.
CharClass = IntEnum(
    "Kind", "LETTER S_T_M_D R_V E L DIGIT MARK QUOTE SPACE BLANK", start=0
)

# Contents of the current pre-token. BLANK is whitespace other than a space; a RUN has two or more characters.
SplitterState = IntEnum(
    "State",
    "START LETTERS DIGITS MARKS SPACE BLANK SPACE_RUN BLANK_RUN QUOTE QUOTE_R_V QUOTE_L",
    start=0,
)

_CUT_HERE, _CUT_BEFORE_LAST = 1, 2
_SCAN_BYTES = 1 << 15


def _splitter_transition(
    state: SplitterState, char_class: CharClass
) -> tuple[SplitterState, int]:
    """Return the next state and flags for whether a pre-token starts at the current or previous character."""
    in_run = state in (SplitterState.SPACE_RUN, SplitterState.BLANK_RUN)
    if char_class in (CharClass.SPACE, CharClass.BLANK) and (
        in_run or state in (SplitterState.SPACE, SplitterState.BLANK)
    ):
        return (
            SplitterState.SPACE_RUN
            if char_class == CharClass.SPACE
            else SplitterState.BLANK_RUN
        ), 0
    if (state, char_class) in (
        (SplitterState.QUOTE, CharClass.S_T_M_D),
        (SplitterState.QUOTE_R_V, CharClass.E),
        (SplitterState.QUOTE_L, CharClass.L),
    ):
        return SplitterState.START, 0
    if state == SplitterState.QUOTE and char_class in (CharClass.R_V, CharClass.L):
        return (
            SplitterState.QUOTE_R_V
            if char_class == CharClass.R_V
            else SplitterState.QUOTE_L
        ), 0

    # The last character of a whitespace run or an incomplete contraction starts the next pre-token.
    incomplete_contraction = state in (SplitterState.QUOTE_R_V, SplitterState.QUOTE_L)
    deferred_split = _CUT_BEFORE_LAST * (in_run or incomplete_contraction)
    state = (
        SplitterState.LETTERS
        if incomplete_contraction
        else SplitterState.MARKS if state == SplitterState.QUOTE else state
    )
    if char_class in (CharClass.SPACE, CharClass.BLANK):
        return SplitterState[char_class.name], deferred_split | _CUT_HERE
    run_state = (
        SplitterState.LETTERS
        if char_class < CharClass.DIGIT
        else (
            SplitterState.DIGITS
            if char_class == CharClass.DIGIT
            else SplitterState.MARKS
        )
    )
    if state in (run_state, SplitterState.SPACE, SplitterState.SPACE_RUN):
        return run_state, deferred_split
    return (
        SplitterState.QUOTE if char_class == CharClass.QUOTE else run_state
    ), deferred_split | _CUT_HERE


class PreTokenizer:
    """Vectorized pre-tokenizer that processes whole buffers without a per-byte loop.

    Each chunk of text defines a state-to-state map on the automaton. Only a few such maps exist, so
    each gets an ID and their compositions are precomputed. A parallel prefix scan (Ladner and
    Fischer, 1980) composes chunks of 1, 2, 4 ... bytes to compute the state before every byte.
    """

    # Besides the character class, a symbol can encode the start of a text or a skipped byte.
    _OPENING, _SKIP = len(CharClass), 2 * len(CharClass)

    def __init__(self, special_tokens: list[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            b"|".join(re.escape(token.encode()) for token in longest_first) or b"(?!)"
        )
        self._library = ByteLevel(add_prefix_space=False)
        self._kinds: dict[str, CharClass] = {
            "'": CharClass.QUOTE,
            " ": CharClass.SPACE,
            "e": CharClass.E,
            "l": CharClass.L,
        }
        self._kinds |= dict.fromkeys("stmd", CharClass.S_T_M_D) | dict.fromkeys(
            "rv", CharClass.R_V
        )
        self._byte_symbols = bytes(
            [self._kind(chr(byte)) for byte in range(128)] + [self._SKIP] * 128
        )

        transitions = [
            [_splitter_transition(state, char_class) for state in SplitterState]
            for char_class in CharClass
        ]
        end_flags = [
            _CUT_HERE
            | _CUT_BEFORE_LAST
            * (state in (SplitterState.QUOTE_R_V, SplitterState.QUOTE_L))
            for state in SplitterState
        ]
        transitions += [
            [
                (_splitter_transition(SplitterState.START, char_class)[0], split_flags)
                for split_flags in end_flags
            ]
            for char_class in CharClass
        ]
        transitions.append([(state, 0) for state in SplitterState])
        generators, split_flags = np.array(transitions, np.uint8).transpose(2, 0, 1)

        # The skip symbol is the identity map. Put it first so that it gets ID 0.
        state_maps = list(dict.fromkeys(row.tobytes() for row in generators[::-1]))
        for state_map in state_maps:
            composed = dict.fromkeys(
                row.tobytes() for row in generators[:, list(state_map)]
            )
            state_maps += [
                candidate for candidate in composed if candidate not in state_maps
            ]
        map_ids = {row: map_id for map_id, row in enumerate(state_maps)}
        table = np.array(list(map(list, state_maps)), np.uint8)
        self._symbol_maps = np.array([map_ids[row.tobytes()] for row in generators])
        self._composed = np.array(
            [
                [map_ids[row.tobytes()] for row in table[:, first_map]]
                for first_map in table
            ]
        )
        self._cuts_after = np.ascontiguousarray(
            split_flags[:, table[:, SplitterState.START]].T
        )

    def pieces(self, texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts and their buffer offsets. Each special token is one pre-token."""
        symbols = self._symbols(texts)
        split_flags, carry_map = np.empty_like(symbols), 0
        for start in range(0, len(symbols), _SCAN_BYTES):
            block = symbols[start : start + _SCAN_BYTES]
            prefix_maps = self._prefix_maps(self._symbol_maps.take(block), carry_map)
            split_flags[start : start + _SCAN_BYTES] = self._cuts_after.take(
                prefix_maps * self._cuts_after.shape[1] + block
            )
            carry_map = self._composed[prefix_maps[-1], self._symbol_maps[block[-1]]]
        deferred_offsets = np.flatnonzero(split_flags >= _CUT_BEFORE_LAST) - 1
        for _ in range(3):
            deferred_offsets -= is_continuation(texts.data[deferred_offsets])
        split_flags[deferred_offsets] |= _CUT_HERE
        offsets = np.flatnonzero((split_flags & _CUT_HERE).view(bool))
        return to_binary_array(texts.data, offsets).dictionary_encode(), offsets

    def _prefix_maps(self, state_maps: np.ndarray, carry_map: int) -> np.ndarray:
        """Compute an exclusive prefix scan: for each chunk, compose ``carry_map`` with all preceding maps."""
        prefix_maps = np.full_like(state_maps, carry_map)
        if len(state_maps) > 1:
            left, right = state_maps[:-1:2], state_maps[1::2]
            pair_maps = self._composed.take(left * len(self._composed) + right)
            prefix_maps[::2] = self._prefix_maps(
                np.concatenate([pair_maps, state_maps[2 * len(pair_maps) :]]), carry_map
            )
            prefix_maps[1::2] = self._composed.take(
                prefix_maps[:-1:2] * len(self._composed) + left
            )
        return prefix_maps

    def _symbols(self, texts: Texts) -> np.ndarray:
        """Return one input symbol per byte, plus a sentinel that terminates the last text."""
        data = texts.data.tobytes()
        symbols = np.append(
            np.frombuffer(data.translate(self._byte_symbols), np.uint8),
            np.uint8(CharClass.MARK),
        )
        lead_offsets = np.flatnonzero(texts.data >= 0xC0)
        width = (
            2 + (texts.data[lead_offsets] >= 0xE0) + (texts.data[lead_offsets] >= 0xF0)
        )
        encoded = sliding_uint64(texts.data)[lead_offsets].view(np.int64) & (
            (1 << 8 * width) - 1
        )
        characters, inverse = np.unique(encoded, return_inverse=True)
        char_classes = [
            self._kind(code.to_bytes(4, "little").decode()[0])
            for code in characters.tolist()
        ]
        symbols[lead_offsets] = np.array(char_classes, np.uint8)[inverse]

        segment_starts = texts.offsets.tolist()
        for start, end in pairwise(texts.offsets.tolist()):
            for match in self._special.finditer(data, start, end):
                symbols[match.start() + 1 : match.end()] = self._SKIP
                segment_starts += match.span()
        symbols[np.unique(segment_starts)] += self._OPENING
        return symbols

    def _kind(self, character: str) -> CharClass:
        """Classify a character by probing ``tokenizers``, so that both use the same Unicode version."""
        if character not in self._kinds:
            samples = {
                "a": CharClass.LETTER,
                "1": CharClass.DIGIT,
                "!": CharClass.MARK,
            }.items()
            matching_classes = (
                char_class
                for sample, char_class in samples
                if len(self._library.pre_tokenize_str(sample + character)) == 1
            )
            self._kinds[character] = next(matching_classes, CharClass.BLANK)
        return self._kinds[character]


class BpeTransducer:
    """Lazily compiled subsequential transducer that applies BPE merges.

    A state represents the pending bytes, whose tokenization can still change. A transition consumes a
    byte or the end of the pre-token, and stores the tokens it finalizes along with their count.
    """

    _END, _SYMBOLS = 256, 257
    _CACHE_BITS = 21
    _FEW_PIECES = 32

    def __init__(self, rules: MergeRules) -> None:
        self._rules = rules
        self._pending = [b""]
        self._states = {b"": 0}
        self._transitions = {}
        self._keys, self._targets, self._counts, self._first_ids, self._ids = (
            array("i") for _ in range(5)
        )
        self._cache = np.full(
            1 << self._CACHE_BITS, self._transition(self._END), np.int32
        )

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return len(self._keys)

    def run(self, pre_tokens: Texts) -> np.ndarray:
        """Return the transition IDs for each pre-token: one per byte and one for the end marker.

        Pre-tokens are processed in lockstep until so few remain that a scalar loop is faster.
        """
        symbols = np.insert(
            pre_tokens.data.astype(np.int32), pre_tokens.offsets[1:], self._END
        )
        transition_ids = np.empty(len(symbols), np.int64)
        positions = pre_tokens.offsets[:-1] + np.arange(len(pre_tokens.offsets) - 1)
        states = np.zeros(len(positions), np.int32)
        while len(positions) > self._FEW_PIECES:
            inputs = symbols[positions]
            transition_ids[positions] = transitions = self._look_up(
                states * self._SYMBOLS + inputs
            )
            positions = positions[inputs != self._END] + 1
            states = np.asarray(self._targets)[transitions[inputs != self._END]]

        ends = np.flatnonzero(symbols == self._END)
        for start, state in zip(positions.tolist(), states.tolist()):
            for position, symbol in enumerate(
                symbols[start : ends[np.searchsorted(ends, start)] + 1].tolist(), start
            ):
                transition_ids[position] = transition = self._transition(
                    state * self._SYMBOLS + symbol
                )
                state = self._targets[transition]
        return transition_ids

    def emitted_counts(self, transitions: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by each transition."""
        return np.asarray(self._counts)[transitions].astype(np.int64)

    def emitted_ids(self, transitions: np.ndarray) -> np.ndarray:
        """Return the concatenated token IDs emitted by the transitions."""
        positions = concat_ranges(
            np.asarray(self._first_ids)[transitions], self.emitted_counts(transitions)
        )
        return np.asarray(self._ids)[positions]

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up ``_transition`` for an array of keys using a direct-mapped cache."""
        slots = (mix64(keys) >> (64 - self._CACHE_BITS)).view(np.int64)
        transitions = self._cache[slots]
        misses = np.flatnonzero(np.asarray(self._keys)[transitions] != keys)
        unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
        transitions[misses] = np.array(
            [self._transition(key) for key in unique_keys.tolist()], np.int32
        )[inverse]
        self._cache[slots[misses]] = transitions[misses]
        return transitions

    def _transition(self, key: int) -> int:
        """Return the transition ID for a packed (state, symbol) key, compiling the transition on first use."""
        if key not in self._transitions:
            state, symbol = divmod(key, self._SYMBOLS)
            if symbol == self._END:
                token_ids = self._rules.ids(self._pending[state])
                remainder = b""
            else:
                token_ids, remainder = self._rules.settle(
                    self._pending[state] + bytes([symbol])
                )
            if remainder not in self._states:
                self._states[remainder] = len(self._pending)
                self._pending.append(remainder)
            self._transitions[key] = len(self._keys)
            self._keys.append(key)
            self._targets.append(self._states[remainder])
            self._counts.append(len(token_ids))
            self._first_ids.append(len(self._ids))
            self._ids.extend(token_ids)
        return self._transitions[key]
