"""Training utilities shared by the two classifiers: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tiffin.operators.relational import aggregate
from tiffin.scratch import materialize

Weights = dict[str, np.ndarray]

_ROWS_PER_TASK = 2000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows of ``example`` (a hash used as the sort key), ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, as are documents
    with conflicting labels. Sampling is deterministic by hash, and only the sampled ids are broadcast.
    """
    consistent_labels = aggregate(
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)"),
        ["doc_id"],
        label="max(label)",
        least="min(label)",
    ).filter("label = least")
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = sample.selectExpr(
        "xxhash64(doc_id) AS example",
        "make_valid_utf8(coalesce(text, '')) AS text",
        "CAST(label AS INT) AS label",
        "row_number() OVER (PARTITION BY doc_id ORDER BY xxhash64(text)) AS copy",
    ).filter("copy = 1")
    repartitioned = deduplicated.drop("copy").repartition(
        -(-max_examples // _ROWS_PER_TASK)
    )
    return materialize(repartitioned, "examples").rows


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def optimize_adamw(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float,
) -> None:
    """Update ``weights`` in place using Adam with decoupled weight decay and a learning rate that decays to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        learning_rate = rate * min(1.0, 2 * (steps + 1 - step) / steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-4)
            )
            weights[name] -= learning_rate * (direction + decay * weights[name])
