"""Load a ``tokenizers`` file and compile it into transducers on each executor."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tiffin.llm.arrays import to_binary_array, lengths_to_offsets, run_sums
from tiffin.llm.merge_rules import MergeRules
from tiffin.llm.texts import Texts
from tiffin.llm.transducers import BpeTransducer, PreTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MERGE_BYTES = 1 << 18


def read_tokenizer_json(path: str | None = None) -> str:
    """The JSON of a ``tokenizers`` file, by default from ``$TOKENIZER_DIR``. Only plain byte-level BPE is accepted."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or further options is supported"
        )
    return definition


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated token ids for a batch of texts, with the byte offset and id offset of each pre-token."""

    ids: np.ndarray
    byte_offsets: np.ndarray
    id_offsets: np.ndarray


class CompiledTokenizer:
    """A pre-tokenizer followed by a BPE transducer.

    Every piece (pre-token) starts in the same state, so duplicate pieces are encoded only once.
    The BPE transducer is reset when it exceeds ``max_transitions``, which bounds its memory usage.
    """

    def __init__(self, definition: str, max_transitions: int = 500_000) -> None:
        config = json.loads(definition)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pieces = pa.array(special_tokens, pa.binary())
        self._special_ids = np.array(list(special_tokens.values()))
        self._rules = MergeRules(config["model"]["vocab"], config["model"]["merges"])
        self._splitter, self._merger = PreTokenizer(
            list(special_tokens)
        ), BpeTransducer(self._rules)
        self._max_transitions = max_transitions

    def count(self, texts: Texts) -> np.ndarray:
        """Count the tokens in each text from the transitions, without materializing token ids."""
        pieces, offsets = self._splitter.pieces(texts)
        counts = np.concatenate(
            [counts for counts, _, _ in self._merge(pieces.dictionary)]
        )
        return run_sums(
            counts[pieces.indices], np.diff(np.searchsorted(offsets, texts.offsets))
        )

    def encode(self, texts: Texts) -> EncodedBatch:
        """Encode the texts as token ids."""
        pieces, byte_offsets = self._splitter.pieces(texts)
        unique_encodings = pa.concat_arrays(
            [self._ids(*merged) for merged in self._merge(pieces.dictionary)]
        )
        encodings = Texts.of(unique_encodings.take(pieces.indices))
        return EncodedBatch(
            encodings.data.view("<u4"), byte_offsets, encodings.offsets // 4
        )

    def _merge(
        self, unique_pieces: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Apply BPE in chunks, yielding token counts, special token indices and the regular pieces' transitions."""
        boundaries = (
            np.flatnonzero(np.diff(Texts.of(unique_pieces).offsets // _MERGE_BYTES)) + 1
        )
        for start, end in pairwise([0, *boundaries, len(unique_pieces)]):
            if len(self._merger) > self._max_transitions:
                self._rules.forget()
                self._merger = BpeTransducer(self._rules)
            special_indices = pc.index_in(
                unique_pieces[start:end], self._special_pieces
            )
            regular_pieces = Texts.of(
                unique_pieces[start:end].filter(special_indices.is_null())
            )
            transitions = self._merger.run(regular_pieces)
            counts = np.ones(end - start, np.int64)
            counts[special_indices.is_null()] = run_sums(
                self._merger.emitted_counts(transitions), regular_pieces.lengths + 1
            )
            yield counts, special_indices, transitions

    def _ids(
        self, counts: np.ndarray, special_indices: pa.Array, transitions: np.ndarray
    ) -> pa.Array:
        is_special = np.repeat(special_indices.is_valid(), counts)
        ids = np.empty(len(is_special), "<u4")
        ids[is_special] = self._special_ids[special_indices.drop_null()]
        ids[~is_special] = self._merger.emitted_ids(transitions)
        return to_binary_array(ids.view(np.uint8), 4 * lengths_to_offsets(counts))


class BroadcastTokenizer:
    """A tokenizer file that is read once and broadcast. Each worker caches the compiled tokenizer across tasks."""

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"definition": read_tokenizer_json(path)}
        )

    def compiled(self) -> CompiledTokenizer:
        """Return this worker's tokenizer, compiling it on first use."""
        cache = self._broadcast.value
        if "compiled" not in cache:
            cache["compiled"] = CompiledTokenizer(cache["definition"])
        return cache["compiled"]
