"""Byte-pair encoding (BPE) of short strings, and detection of tokens that further input cannot change."""


class MergeRules:
    """The merge rules of a byte-level BPE vocabulary.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is. The last token of
    a string can therefore be derived from the last tokens of its prefixes, which are memoized.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        # Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 256)
        )

        def decode_token(token: str) -> bytes:
            return token.translate(codepoint_to_byte).encode("latin-1")

        self._ids = {
            decode_token(token): vocabulary[token]
            for token in map(chr, [*printable, *codepoint_to_byte])
        }
        self._made_by = dict.fromkeys(self._ids, (-1, b"", b""))
        self._ranks: dict[tuple[bytes, bytes], int] = {}
        for rank, merge in enumerate(merges):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = map(decode_token, pair)
            if (
                left not in self._ids
                or right not in self._ids
                or not self._stay_apart(left, right)
            ):
                raise ValueError(f"merge {rank} does not build on the merges before it")
            self._ids[left + right] = vocabulary["".join(pair)]
            self._made_by[left + right] = (rank, left, right)
            self._ranks[left, right] = rank
        self._beginnings = {
            token[:length] for token in self._ids for length in range(len(token))
        }
        self._last_lengths: dict[bytes, int] = {}

    def ids(self, text: bytes) -> list[int]:
        """Encode a complete pre-token as token ids."""
        return self._between(text, self._cuts(text, len(text)))

    def settle(self, text: bytes) -> tuple[list[int], bytes]:
        """Return the leading token ids that no continuation of ``text`` can change, and the remaining bytes.

        A token that extends past the end of ``text`` must start where the remaining suffix is a prefix
        of some token. Tokens common to the encodings up to all such positions are stable.
        """
        boundaries = self._cuts(text, len(text))
        for start in range(len(text)):
            if text[start:] in self._beginnings:
                prefix_boundaries = self._cuts(text, start)
                boundaries = [
                    boundary for boundary in boundaries if boundary in prefix_boundaries
                ]
        return self._between(text, boundaries), text[boundaries[-1] :]

    def forget(self) -> None:
        """Clear the memoization cache."""
        self._last_lengths.clear()

    def _between(self, text: bytes, boundaries: list[int]) -> list[int]:
        return [
            self._ids[text[start:end]] for start, end in zip(boundaries, boundaries[1:])
        ]

    def _cuts(self, text: bytes, end: int) -> list[int]:
        """Return the token boundaries of ``text[:end]``."""
        boundaries = [end]
        while end:
            end -= self._last_length(text[:end])
            boundaries.append(end)
        return boundaries[::-1]

    def _last_length(self, text: bytes) -> int:
        if text not in self._last_lengths:
            for start in range(len(text)):
                prefix, token = text[:start], text[start:]
                if token in self._ids and (
                    not prefix
                    or self._stay_apart(prefix[-self._last_length(prefix) :], token)
                ):
                    self._last_lengths[text] = len(token)
                    break
        return self._last_lengths[text]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Check that no merge across the tokens' boundary takes priority, undoing their merges in reverse order."""
        rank_limit = no_merge_rank = len(self._ranks) + 1
        while self._ranks.get((left, right), no_merge_rank) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._made_by[left],
                self._made_by[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
