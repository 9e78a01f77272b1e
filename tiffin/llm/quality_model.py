"""Document quality classifier: a two-layer network over pooled word vectors, with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.frames import (
    Batches,
    with_arrow_columns,
    alias_passthrough_columns,
    with_results,
)
from tiffin.llm.training import Weights, optimize_adamw, sample_labelled_docs, sigmoid
from tiffin.llm.word_vectors import POOLED_SIZE, WordVectors, fit_word_vectors, pooled

_BATCH_SIZE = 128
_CALIBRATION_DIVISOR = 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with a fixed size of about 9 MB."""

    vectors: WordVectors
    centre: np.ndarray
    scale: np.ndarray
    weights: Weights
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated logits for pooled word vectors."""
        return (
            forward(self.weights, (features - self.centre) / self.scale)[1]
            / self.temperature
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    steps: int = 1500,
) -> QualityModel:
    """Fit word vectors on all of ``docs`` and train the network on up to ``max_examples`` labelled documents.

    ``labels`` must have ``doc_id`` and ``label`` columns. 20% of the examples are held out for temperature
    calibration. Examples are collected to the driver as pooled vectors, without their text. If there
    are no examples, the model scores every document 0.5.
    """
    vectors = fit_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batches: Batches):
        for batch in batches:
            yield {
                "features": pa.array(
                    [
                        row.tobytes()
                        for row in pooled(broadcast_vectors.value, batch["text"])
                    ]
                )
            }

    sample_df = with_arrow_columns(
        sample_labelled_docs(docs, labels, max_examples),
        extract_features,
        "features BINARY",
        "text",
    )
    examples = sample_df.drop("text").toArrow().sort_by("example")
    features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float32
    ).reshape(-1, POOLED_SIZE)
    targets = examples["label"].to_numpy()

    rng = np.random.default_rng(0)
    weights = {
        "hidden": rng.normal(0, POOLED_SIZE**-0.5, (POOLED_SIZE, hidden_units)),
        "hidden_bias": np.zeros(hidden_units),
        "output": np.zeros(hidden_units),
        "output_bias": np.zeros(1),
    }
    if not len(targets):
        return QualityModel(
            vectors, np.zeros(POOLED_SIZE), np.ones(POOLED_SIZE), weights
        )

    model = QualityModel(
        vectors, features.mean(axis=0), features.std(axis=0) + 1e-3, weights
    )
    inputs = (features - model.centre) / model.scale
    n_calibration = len(targets) // _CALIBRATION_DIVISOR

    def compute_batch_gradients() -> Weights:
        batch_indices = rng.integers(n_calibration, len(targets), _BATCH_SIZE)
        return compute_gradients(weights, inputs[batch_indices], targets[batch_indices])

    optimize_adamw(weights, compute_batch_gradients, steps, rate=0.01, decay=0.1)
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(features[:n_calibration]), targets[:n_calibration]
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed from the text only.

    Null text is treated as empty, and long text is not truncated. Rows are scored independently with
    no shuffle, so null ids and duplicate rows need no special handling. An existing ``score`` column
    is replaced and all other columns pass through. Empty input returns an empty result.
    """
    broadcast_model_fields = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batches(batches: Batches):
        local_model = QualityModel(**broadcast_model_fields.value)
        for batch in batches:
            yield {
                "score": sigmoid(
                    local_model.logits(pooled(local_model.vectors, batch["text"]))
                )
            }

    return with_results(
        docs,
        with_arrow_columns(
            alias_passthrough_columns(docs), score_batches, "score DOUBLE", "text"
        ),
        "score",
    )


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass and return the hidden activations and logits."""
    hidden = np.tanh(inputs @ weights["hidden"] + weights["hidden_bias"])
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss with respect to the weights."""
    hidden, logits = forward(weights, inputs)
    grad_logits = (sigmoid(logits) - targets) / len(targets)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
    return {
        "hidden": inputs.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid search for the temperature that minimizes cross-entropy (Guo et al., 2017).

    Targets are smoothed with one pseudo-count per class, so a perfectly classified sample does not
    make the model overconfident.
    """
    if not len(targets):
        return 1.0
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + 2)
    temperatures = np.geomspace(0.05, 20, 121)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - smoothed_targets * logits / t)
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
