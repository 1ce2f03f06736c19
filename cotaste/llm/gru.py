"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Inputs have shape ``symbols[step, window]`` and hidden states ``[unit, window]``, so each step is a few
operations on long contiguous rows. The gates use softsign, x / (1 + |x|), at a fifth of the cost of exp.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. Padding leaves the hidden state unchanged and has no label.
PADDING = 256

LEARNING_RATE = 0.03
ADAM_DECAYS = (0.9, 0.99)

_DIRECTION_SLICES = (slice(None), slice(None, None, -1))
_CLOSED_GATE_LOGIT = -1e30


class Network(NamedTuple):
    """Network weights. Each ``gate`` axis concatenates the reset gate, update gate and candidate state."""

    embedding: np.ndarray  # [direction, symbol, gate]
    recurrent: np.ndarray  # [direction, gate, unit]
    readout: np.ndarray  # [direction, label, unit]
    bias: np.ndarray  # [label, 1]


class _StepState(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(n_labels: int, n_units: int, rng: np.random.Generator) -> Network:
    """Initialise small random weights. Update gates start nearly closed to retain long-range context."""
    shapes = (
        (2, PADDING + 1, 3 * n_units),
        (2, 3 * n_units, n_units),
        (2, n_labels, n_units),
        (n_labels, 1),
    )
    network = Network(
        *(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
    )
    network.embedding[..., n_units : 2 * n_units] -= 1
    return network


def _forward_pass(
    network: Network, direction: int, symbols: np.ndarray
) -> Iterator[_StepState]:
    n_units = network.readout.shape[2]
    embedding = network.embedding[direction].copy()
    embedding[PADDING, n_units : 2 * n_units] = _CLOSED_GATE_LOGIT
    state = np.zeros((n_units, symbols.shape[1]), embedding.dtype)
    for row in symbols[_DIRECTION_SLICES[direction]]:
        input_proj = embedding.take(row, axis=0).T.copy()
        hidden_proj = network.recurrent[direction] @ state
        gates = input_proj[: 2 * n_units]
        candidate = input_proj[2 * n_units :]
        candidate_proj = hidden_proj[2 * n_units :]
        gates += hidden_proj[: 2 * n_units]
        gates /= 2 + 2 * np.abs(gates)
        gates += 0.5
        reset, update = gates[:n_units], gates[n_units:]
        candidate += reset * candidate_proj
        np.tanh(candidate, out=candidate)
        prev_state = state
        state = state + update * (candidate - state)
        yield _StepState(prev_state, reset, update, candidate_proj, candidate, state)


def _softmax(
    network: Network, symbols: np.ndarray, passes: list[Iterable[_StepState]]
) -> np.ndarray:
    scores = np.tile(network.bias, (len(symbols), 1, symbols.shape[1]))
    for steps, order, readout in zip(
        passes, _DIRECTION_SLICES, network.readout, strict=True
    ):
        for step, step_scores in zip(steps, scores[order], strict=True):
            step_scores += readout @ step.after
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def predict_position_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape ``[step, label, window]``."""
    return _softmax(
        network,
        symbols,
        [_forward_pass(network, direction, symbols) for direction in (0, 1)],
    )


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean per-position cross-entropy through time. Each window has one label."""
    passes = [list(_forward_pass(network, direction, symbols)) for direction in (0, 1)]
    is_byte = symbols != PADDING
    d_logits = _softmax(network, symbols, passes)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= is_byte[:, None] / is_byte.sum()

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTION_SLICES):
        d_state, d_input_proj = 0, []
        for step, d_step_logits in zip(
            passes[direction][::-1], d_logits[order][::-1], strict=True
        ):
            grads.readout[direction] += d_step_logits @ step.after.T
            d_state = d_state + network.readout[direction].T @ d_step_logits
            d_candidate = d_state * step.update * (1 - step.candidate**2)
            d_update = (
                d_state * (step.candidate - step.before) * _gate_derivative(step.update)
            )
            d_reset = d_candidate * step.recalled * _gate_derivative(step.reset)
            d_input_proj.append(np.concatenate([d_reset, d_update, d_candidate]))
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * step.reset]
            )
            grads.recurrent[direction] += d_hidden_proj @ step.before.T
            d_state = (
                d_state * (1 - step.update)
                + network.recurrent[direction].T @ d_hidden_proj
            )
        flat_symbols = symbols[order][::-1].ravel()
        grads.embedding[direction].T[:] = [
            np.bincount(flat_symbols, row, PADDING + 1)
            for row in np.hstack(d_input_proj)
        ]
    return grads


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
) -> None:
    """Train in place on batches of symbols and labels, using Adam with linear learning rate decay."""
    beta1, beta2 = ADAM_DECAYS
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, n_steps + 1):
        step_size = LEARNING_RATE * (1 - (step - 1) / n_steps)
        step_size *= np.sqrt(1 - beta2**step) / (1 - beta1**step)
        grads = compute_gradients(network, *next_batch())
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments, strict=True
        ):
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
