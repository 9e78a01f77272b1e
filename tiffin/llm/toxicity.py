"""Toxicity scores from a recurrent network that reads all overlapping windows of a text.

A word enters the network twice: as a whole, and by character n-grams from all over it. Each part has a
learned embedding and a fixed piece of evidence: how surely the training documents that contain it are toxic.
The evidence lets a few hundred examples suffice.

A document scores as its worst window. Labels do not say where that is, so training alternates
between two steps (Andrews et al., 2002): executors pick each example's worst window under the current
network, and the network is fitted to those windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm import recurrent
from tiffin.llm.arrays import (
    LOW_BYTE_MASKS,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
    mark_run_starts,
    sliding_uint64,
)
from tiffin.llm.frames import (
    Batches,
    tree_aggregate_array,
    with_arrow_columns,
    alias_passthrough_columns,
    with_results,
)
from tiffin.llm.texts import Words
from tiffin.llm.training import Weights, optimize_adamw, sample_labelled_docs, sigmoid

WINDOW_WORDS = 32
STRIDE_WORDS = 24

# A word's character n-grams: lengths in bytes of its prefixes, its suffixes, and those taken at every offset.
_PREFIXES = (3, 4, 5, 6, 7, 8)
_SUFFIXES = (3, 5)
_INNER = (4, 6)
_SKETCH_BUCKETS = 1 << 21
_EMBEDDING_BUCKETS = 1 << 13
_EMBEDDING_SIZE = 4
_EMBEDDING_PENALTY = 0.1
_EVIDENCE_GAIN = 4.0
_WORD_DROPOUT = 0.3
_WINDOW_BATCH_SIZE = 256
_BATCH_SIZE = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network, and a count-min sketch of the clean and the toxic examples that have each feature.

    Its size is fixed, at about 17 megabytes.
    """

    counts: np.ndarray
    weights: Weights


@dataclass(frozen=True)
class _Features:
    """The 31-bit hashes of some words and of their n-grams. ``sizes`` tells how many n-grams each word has."""

    words: np.ndarray
    grams: np.ndarray
    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """Where each word's n-grams begin."""
        return lengths_to_offsets(self.sizes)[:-1]

    def take(self, entries: np.ndarray) -> "_Features":
        """A copy of the given words."""
        sizes = self.sizes[entries]
        return _Features(
            self.words[entries],
            self.grams[concat_ranges(self.starts[entries], sizes)],
            sizes,
        )


@dataclass(frozen=True)
class _Windows:
    """The windows of some texts, as rows of indices into a table of words whose last entry is blank."""

    spellings: Words
    features: _Features
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "_Windows":
        """Every text gets at least one window, and the last window of a long text ends with it."""
        words = Words.folded(strings)
        encoded = pa.array(words.hashes()).dictionary_encode()
        entries = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        example = np.empty(len(hashes), np.int64)
        example[entries] = np.arange(len(entries))

        last_start = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = 1 - (-last_start // STRIDE_WORDS)
        rows = lengths_to_run_ids(counts)
        places = np.minimum(STRIDE_WORDS * concat_ranges(0, counts), last_start[rows])[
            :, None
        ] + np.arange(WINDOW_WORDS)
        places = np.where(
            places < words.counts[rows, None],
            lengths_to_offsets(words.counts)[rows, None] + places,
            -1,
        )
        spellings = Words(
            words.data,
            words.starts[example],
            words.lengths[example],
            np.array([len(hashes)]),
        )
        features = _extract_features(
            hashes, spellings.data, spellings.starts, spellings.lengths
        )
        return cls(spellings, features, np.append(entries, len(hashes))[places], counts)

    def text(self, window: int) -> bytes:
        """The words of one window, as a text of its own."""
        data = self.spellings.data
        starts = self.spellings.starts
        lengths = self.spellings.lengths
        entries = [entry for entry in self.words[window] if entry < len(starts)]
        return b" ".join(
            data[starts[entry] : starts[entry] + lengths[entry]].tobytes()
            for entry in entries
        )

    def logits(
        self, weights: Weights, counts: np.ndarray, own_label: int | None = None
    ) -> np.ndarray:
        """The network's verdict on each window."""
        table = _build_word_inputs(
            weights, self.features, _compute_evidence(counts, self.features, own_label)
        )
        # Batches are filled up to one size, so that rounding does not depend on where a window stands.
        batches = np.resize(
            self.words,
            (
                -(-len(self.words) // _WINDOW_BATCH_SIZE),
                _WINDOW_BATCH_SIZE,
                WINDOW_WORDS,
            ),
        )
        logits = [
            recurrent.forward(weights, table.take(words.T, axis=0).mT).logits
            for words in batches
        ]
        return np.concatenate(logits)[: len(self.words)]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    units: int = 8,
    passes: int = 3,
    steps: int = 150,
) -> ToxicityModel:
    """Fit on at most ``max_examples`` labelled documents; ``labels`` has ``doc_id`` and ``label``.

    Each of the ``passes`` collects the words of one window per example and takes ``steps`` of
    gradient descent. Without examples every score is a half.
    """
    context = docs.sparkSession.sparkContext
    sample = sample_labelled_docs(docs, labels, max_examples)
    counts = tree_aggregate_array(
        sample, _count_features, (_SKETCH_BUCKETS, 2), np.int32
    )
    shared = context.broadcast(counts)
    chance = np.random.default_rng(0)
    weights = recurrent.init_weights(2 * _EMBEDDING_SIZE + 2, units, chance)
    weights["embeddings"] = np.zeros((_EMBEDDING_BUCKETS, _EMBEDDING_SIZE), np.float32)

    clean = []
    for done in range(passes):
        picked = with_arrow_columns(
            sample,
            lambda batches: _select_most_toxic_windows(
                weights if done else None, shared.value, batches
            ),
            "window BINARY",
            *("text", "label"),
        )
        examples = picked.drop("text").toArrow().sort_by("example")
        if not len(examples):
            break
        is_toxic = examples["label"].to_numpy() == 1
        clean += examples["window"].filter(~is_toxic).to_pylist()
        windows = _Windows.of(
            pa.array(
                clean + examples["window"].filter(is_toxic).to_pylist(),
                pa.large_string(),
            )
        )
        by_label = np.split(windows.words, [windows.counts[: len(clean)].sum()])
        gradients = partial(
            _compute_gradients, weights, counts, windows.features, by_label, chance
        )
        optimize_adamw(weights, gradients, steps, rate=0.03, decay=0.01)
    return ToxicityModel(counts, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1: how toxic the worst window of the text is.

    A null text is scored as an empty one, which is one blank window; every window of a long text is
    scored. Rows are scored alone and without a shuffle, so null ids and repeated rows need no care. An
    input column named ``score`` is replaced and the others pass through; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.counts))

    def score(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            windows = _Windows.of(batch["text"])
            worst = np.maximum.reduceat(
                windows.logits(*shared.value), lengths_to_offsets(windows.counts)[:-1]
            )
            yield {"score": sigmoid(worst.astype(np.float64))}

    return with_results(
        docs,
        with_arrow_columns(
            alias_passthrough_columns(docs),
            score,
            "score DOUBLE",
            "make_valid_utf8(text) AS text",
        ),
        "score",
    )


def _extract_features(
    hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> _Features:
    """The features of each word, and zeros for the blank after them. An inner n-gram hashes alike at any offset."""
    lanes = sliding_uint64(data)
    once = np.ones(len(hashes), np.int64)
    kinds = [(starts, once, size) for size in _PREFIXES]
    kinds += [
        (starts + np.maximum(lengths - size, 0), once, size) for size in _SUFFIXES
    ]
    kinds += [(starts, np.maximum(lengths - size + 1, 0), size) for size in _INNER]
    sizes = np.append(sum(counts for _, counts, _ in kinds), 1)
    grams = np.zeros(sizes.sum(), np.int32)
    free = lengths_to_offsets(sizes)[:-2]
    for (firsts, counts, size), salt in zip(kinds, mix64(np.arange(len(kinds)) + 1)):
        values = lanes[concat_ranges(firsts, counts)] & np.repeat(
            LOW_BYTE_MASKS[np.minimum(lengths, size)], counts
        )
        grams[concat_ranges(free, counts)] = mix64(values ^ salt) >> 33
        free += counts
    return _Features(
        np.append((mix64(hashes) >> 33).astype(np.int32), np.int32(0)), grams, sizes
    )


def _hash_to_sketch_buckets(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature is counted in two places, so that one collision does not make a harmless word look toxic."""
    return features % _SKETCH_BUCKETS, features // ((1 << 31) // _SKETCH_BUCKETS)


def _count_features(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Count each feature once per example, under the example's label."""

    def distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort((rows[:, None] << 32 | values).ravel())
        return np.divmod(pairs[mark_run_starts(pairs)], 1 << 32)

    windows = _Windows.of(batch["text"])
    rows, words = distinct(lengths_to_run_ids(windows.counts), windows.words)
    features = windows.features.take(words)
    rows, hashes = np.append(rows, np.repeat(rows, features.sizes)), np.append(
        features.words, features.grams
    )
    rows, slots = distinct(rows, np.column_stack(_hash_to_sketch_buckets(hashes)))
    np.add.at(counts.ravel(), 2 * slots + batch["label"].to_numpy()[rows], np.int32(1))


def _compute_evidence(
    counts: np.ndarray,
    features: _Features,
    own_label: int | None,
    deviations: float = 2.0,
) -> np.ndarray:
    """For each word itself and for its most telling n-gram, Wilson's lower bound on the toxic share of examples.

    An example is not counted as evidence for itself, so it looks to the network as a new text will.
    """
    hashes = np.append(features.words, features.grams)
    seen = np.minimum(
        *(counts.take(slots, axis=0) for slots in _hash_to_sketch_buckets(hashes))
    )
    clean, toxic = (
        np.maximum(seen[..., label] - (label == own_label), 0).astype(np.float32)
        for label in (0, 1)
    )
    spread = deviations * np.sqrt(
        clean * toxic / np.maximum(clean + toxic, 1) + deviations**2 / 4
    )
    bounds = (toxic + deviations**2 / 2 - spread) / (clean + toxic + deviations**2)
    of_words, of_grams = np.split(bounds, [len(features.words)])
    return np.stack([of_words, np.maximum.reduceat(of_grams, features.starts)], axis=-1)


def _build_word_inputs(
    weights: Weights, features: _Features, evidence: np.ndarray
) -> np.ndarray:
    words = weights["embeddings"].take(
        features.words & (_EMBEDDING_BUCKETS - 1), axis=0
    )
    grams = weights["embeddings"].take(
        features.grams & (_EMBEDDING_BUCKETS - 1), axis=0
    )
    pooled = np.add.reduceat(grams, features.starts) / features.sizes[:, None].astype(
        np.float32
    )
    return np.concatenate([words, pooled, _EVIDENCE_GAIN * evidence], axis=-1)


def _select_most_toxic_windows(
    weights: Weights | None, counts: np.ndarray, batches: Batches
) -> Iterator[dict]:
    """The words of each example's worst window; before any training, of that with the strongest evidence."""
    for batch in batches:
        picked = np.empty(len(batch), object)
        for label in np.unique(batch["label"]):
            rows = np.asarray(batch["label"]) == label
            windows = _Windows.of(batch["text"].filter(rows))
            if weights:
                scores = windows.logits(weights, counts, label)
            else:
                scores = (
                    _compute_evidence(counts, windows.features, label).max(axis=1) ** 4
                )[windows.words].sum(axis=1)
            worst = np.lexsort((-scores, lengths_to_run_ids(windows.counts)))[
                lengths_to_offsets(windows.counts)[:-1]
            ]
            picked[rows] = np.array([windows.text(window) for window in worst], object)
        yield {"window": pa.array(picked, pa.binary())}


def _compute_gradients(
    weights: Weights,
    counts: np.ndarray,
    table: _Features,
    by_label: list,
    chance: np.random.Generator,
) -> Weights:
    """The cross-entropy's gradients on a draw of windows, a quarter of them toxic if there are both kinds."""
    sizes = [
        size * bool(len(windows))
        for size, windows in zip((3 * _BATCH_SIZE // 4, _BATCH_SIZE // 4), by_label)
    ]
    drawn = [chance.choice(windows, size) for windows, size in zip(by_label, sizes)]
    features = table.take(np.concatenate(drawn).ravel())
    # Some windows lose their whole-word inputs, so that the characters alone learn to tell a new form.
    features.words[
        np.repeat(chance.random(sum(sizes)) < _WORD_DROPOUT, WINDOW_WORDS)
    ] = 0
    parts = np.split(np.arange(len(features.words)), [drawn[0].size])
    evidence = np.concatenate(
        [
            _compute_evidence(counts, features.take(part), label)
            for label, part in enumerate(parts)
        ]
    )
    inputs = _build_word_inputs(weights, features, evidence).reshape(
        sum(sizes), WINDOW_WORDS, -1
    )

    run = recurrent.forward(weights, inputs.transpose(1, 2, 0))
    targets = np.repeat(np.array([0, 1], np.float32), sizes)
    gradients, of_inputs = recurrent.backward(
        weights, run, (sigmoid(run.logits) - targets) / len(targets)
    )

    word_slots = features.words & (_EMBEDDING_BUCKETS - 1)
    gram_slots = features.grams & (_EMBEDDING_BUCKETS - 1)
    of_word, of_grams = of_inputs.transpose(1, 2, 0)[: 2 * _EMBEDDING_SIZE].reshape(
        2, _EMBEDDING_SIZE, -1
    )
    of_embeddings = [
        np.bincount(word_slots, word, _EMBEDDING_BUCKETS)
        + np.bincount(
            gram_slots,
            np.repeat(grams / features.sizes, features.sizes),
            _EMBEDDING_BUCKETS,
        )
        for word, grams in zip(of_word, of_grams)
    ]
    return gradients | {
        "embeddings": np.transpose(of_embeddings)
        + _EMBEDDING_PENALTY * weights["embeddings"]
    }
