"""A bidirectional gated recurrent network with attention pooling, and its gradients.

Inputs have the axes (step, feature, window). Both directions run in the same array operations, the
second on the reversed steps.
"""

from dataclasses import dataclass

import numpy as np

from tiffin.llm.training import Weights, sigmoid


@dataclass(frozen=True)
class ForwardPass:
    """The logits of some windows, and what back-propagation needs."""

    logits: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    outputs: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def init_weights(features: int, units: int, chance: np.random.Generator) -> Weights:
    """Small random weights. The gates are stacked in the order reset, update, candidate."""
    weights = {
        "input": chance.normal(0, features**-0.5, (2, 3 * units, features)),
        "recurrent": chance.normal(0, 0.3 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": np.zeros(2 * units),
        "output": np.zeros(2 * units),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray) -> ForwardPass:
    """Run the network over a batch of windows."""
    units = weights["recurrent"].shape[2]
    both_ways = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, units, inputs.shape[2]), inputs.dtype)
    outputs = np.empty((len(inputs), 2 * units, inputs.shape[2]), inputs.dtype)
    steps = []
    for step, step_inputs in enumerate(both_ways):
        fresh = weights["input"] @ step_inputs + weights["gate_bias"]
        carried = weights["recurrent"] @ state
        gates = sigmoid(fresh[:, :-units] + carried[:, :-units])
        reset, update = gates[:, :units], gates[:, units:]
        candidate = np.tanh(fresh[:, -units:] + reset * carried[:, -units:])
        steps.append((state, reset, update, candidate, carried[:, -units:]))
        outputs[step, :units], outputs[-1 - step, units:] = state = (
            candidate + update * (state - candidate)
        )

    salience = weights["attention"] @ outputs
    attention = np.exp(salience - salience.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,tuw->uw", attention, outputs)
    return ForwardPass(
        weights["output"] @ pooled + weights["output_bias"],
        attention,
        pooled,
        outputs,
        both_ways,
        steps,
    )


def backward(
    weights: Weights, run: ForwardPass, of_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """The gradients of the weights and of the inputs, given that of the logits."""
    units = weights["recurrent"].shape[2]
    share = run.attention * of_logits
    of_salience = share * (weights["output"] @ (run.outputs - run.pooled))
    of_outputs = (
        share[:, None] * weights["output"][:, None]
        + of_salience[:, None] * weights["attention"][:, None]
    )
    gradients = {
        "output": run.pooled @ of_logits,
        "output_bias": of_logits.sum(keepdims=True),
        "attention": np.einsum("tw,tuw->u", of_salience, run.outputs),
        **{
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        },
    }

    of_inputs, of_state = np.empty_like(run.inputs), 0
    for step, (before, reset, update, candidate, carried) in reversed(
        list(enumerate(run.steps))
    ):
        of_state = of_state + np.stack(
            [of_outputs[step, :units], of_outputs[-1 - step, units:]]
        )
        of_candidate = of_state * (1 - update) * (1 - candidate**2)
        of_reset = of_candidate * carried * reset * (1 - reset)
        of_update = of_state * (before - candidate) * update * (1 - update)
        of_fresh = np.concatenate([of_reset, of_update, of_candidate], axis=1)
        of_carried = np.concatenate([of_reset, of_update, of_candidate * reset], axis=1)
        gradients["input"] += of_fresh @ run.inputs[step].mT
        gradients["recurrent"] += of_carried @ before.mT
        gradients["gate_bias"] += of_fresh.sum(axis=2, keepdims=True)
        of_inputs[step] = weights["input"].mT @ of_fresh
        of_state = of_state * update + weights["recurrent"].mT @ of_carried
    return gradients, of_inputs[:, 0] + of_inputs[::-1, 1]
