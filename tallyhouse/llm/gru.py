"""Forward and backward passes for a bidirectional GRU with attention pooling.

The gates follow Cho et al. (2014) and the pooling follows Yang et al. (2016). Inputs have shape
(time, batch, feature). Internally, both directions are computed together, with the batch axis last.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


class _PoolingOutput(NamedTuple):
    keys: np.ndarray
    attention: np.ndarray
    summary: np.ndarray
    logits: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "key": (hidden_size // 2, 2 * hidden_size),
        "query": (hidden_size // 2,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "offset": np.zeros(1)}
    return {name: array.astype(np.float32) for name, array in weights.items()}


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one logit per sequence.

    `mask` is false for padding, and must have at least one true value per sequence.
    """
    return _pool(weights, _compute_hidden_states(weights, inputs, mask), mask).logits


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of the mean logistic loss with respect to the weights and inputs."""
    tape: list[tuple[np.ndarray, ...]] = []
    states = _compute_hidden_states(weights, inputs, mask, tape)
    keys, attention, pooled, scores = _pool(weights, states, mask)

    d_logits = ((sigmoid(scores) - labels) / len(labels)).astype(inputs.dtype)
    d_pooled = weights["output"][:, None] * d_logits
    d_attention = (states * d_pooled).sum(axis=1)
    d_energy = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_key = d_energy[:, None] * weights["query"][:, None] * (1 - keys**2)
    d_states = attention[:, None] * d_pooled + weights["key"].T @ d_key
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    } | {
        "key": np.tensordot(d_key, states, ((0, 2), (0, 2))),
        "query": (d_energy[:, None] * keys).sum(axis=(0, 2)),
        "output": pooled @ d_logits,
        "offset": d_logits.sum(keepdims=True),
    }

    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_step_states = np.stack([d_forward, d_backward[::-1]], 1)
    d_inputs = np.zeros_like(inputs)
    d_state = 0
    for step in reversed(range(len(inputs))):
        step_inputs, prev_state, reset, update, recurrent_proj, candidate = tape[step]
        d_state = d_state + d_step_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * recurrent_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_recurrent_proj = np.concatenate(
            [d_reset, d_update, d_candidate * reset], axis=1
        )
        gradients["input"] += d_input_proj @ step_inputs
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += d_recurrent_proj @ prev_state.mT
        d_forward_input, d_backward_input = d_input_proj.mT @ weights["input"]
        d_inputs[step] += d_forward_input
        d_inputs[-1 - step] += d_backward_input
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_recurrent_proj
    return gradients, d_inputs


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return stacked forward and backward states per time step. Padding leaves states unchanged."""
    num_steps, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((num_steps, 2 * hidden_size, batch_size), inputs.dtype)
    for step in range(num_steps):
        time_indices = [step, -1 - step]
        step_inputs = inputs[time_indices]
        input_proj = weights["input"] @ step_inputs.mT + weights["bias"]
        recurrent_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + recurrent_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:] * mask[time_indices, None]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * recurrent_proj[:, -hidden_size:]
        )
        if tape is not None:
            tape.append(
                (
                    step_inputs,
                    state,
                    reset,
                    update,
                    recurrent_proj[:, -hidden_size:],
                    candidate,
                )
            )
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _pool(weights: Weights, states: np.ndarray, mask: np.ndarray) -> _PoolingOutput:
    keys = np.tanh(weights["key"] @ states)
    energies = np.where(mask, weights["query"] @ keys, -np.inf)
    attention = np.exp(energies - energies.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("ts,ths->hs", attention, states)
    return _PoolingOutput(
        keys, attention, pooled, weights["output"] @ pooled + weights["offset"]
    )
