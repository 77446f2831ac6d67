"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences.

The unnormalized log probability of a label sequence is the sum of `scores` at the positions
labelled 1, plus `transitions[a, b]` for every transition from label a to label b. Sequences are
concatenated into one array, and `bounds` holds their offsets.
"""

import math
from collections.abc import Callable

import numpy as np

_MAX_SCORE = 30.0
_TRAINING_STEPS = 120

# Rprop step size multipliers: after a skipped update, an unchanged gradient sign, and a sign flip.
_STEP_FACTORS = np.array([1.0, 1.2, 0.5])


def marginals(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the probability of label 1 at each position with the forward-backward algorithm."""
    odds, forward, backward = _forward_backward(scores, bounds, transitions)
    odds = odds * forward * backward
    return odds / (1 + odds)


def compute_gradients(
    scores: np.ndarray,
    bounds: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradients with respect to the scores and the transitions.

    Labels may be probabilities. Each position's contribution is scaled by `sample_weights`.
    """
    odds, forward, backward = _forward_backward(scores, bounds, transitions)
    (w00, w01), (w10, w11) = weights = np.exp(transitions)
    alpha = (odds * forward)[:-1]
    beta = (odds * backward)[1:]
    edge_weights = (~_sequence_start_mask(bounds) * sample_weights)[1:]
    scale = edge_weights / (w00 + w01 * beta + alpha * (w10 + w11 * beta))
    expected = weights * [
        [row.sum(), (row * beta).sum()] for row in (scale, scale * alpha)
    ]
    label_probs = 1.0 - labels, labels
    observed = [
        [(edge_weights * a[:-1] * b[1:]).sum() for b in label_probs]
        for a in label_probs
    ]
    odds = odds * forward * backward
    return (labels - odds / (1 + odds)) * sample_weights, observed - expected


def fit(
    score_fn: Callable[[np.ndarray], np.ndarray],
    transpose_fn: Callable[[np.ndarray], np.ndarray],
    penalties: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    transition_penalty: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and transitions by maximum likelihood, with a per-weight L2 penalty.

    `score_fn` is the linear map from weights to per-position scores and `transpose_fn` is its
    transpose, so features may be dense or sparse.
    """
    labels = labels.astype(np.int64)
    penalties = np.append(penalties, [transition_penalty] * 4)

    def gradient_fn(params: np.ndarray) -> np.ndarray:
        weights = params[:-4]
        transitions = params[-4:].reshape(2, 2)
        score_grad, transition_grad = compute_gradients(
            score_fn(weights), bounds, transitions, labels
        )
        return np.append(transpose_fn(score_grad), transition_grad) - penalties * params

    params = maximize_rprop(gradient_fn, np.zeros(len(penalties)))
    return params[:-4], params[-4:].reshape(2, 2)


def maximize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    n_steps: int = _TRAINING_STEPS,
    l1_penalty: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Maximize a function from the initial `params` using Rprop, which handles rare features well.

    With an `l1_penalty`, a parameter that would cross zero is clipped to zero, and stays there
    until the magnitude of its gradient exceeds the penalty.
    """
    prev_sign = np.zeros(len(params), np.int8)
    step_sizes = np.full(len(params), 0.1)
    for _ in range(n_steps):
        grad = gradient_fn(params)
        grad -= np.where(
            params == 0,
            np.clip(grad, -l1_penalty, l1_penalty),
            l1_penalty * np.sign(params),
        )
        grad_sign = np.sign(grad).astype(np.int8)
        sign_agreement = grad_sign * prev_sign
        step_sizes = np.minimum(step_sizes * _STEP_FACTORS[sign_agreement], 1.0)
        prev_sign = grad_sign * (sign_agreement >= 0)
        updated = params + prev_sign * step_sizes
        params = updated * ((updated * params >= 0) | (l1_penalty == 0))
    return params


def _sequence_start_mask(bounds: np.ndarray) -> np.ndarray:
    is_start = np.zeros(bounds[-1], bool)
    is_start[bounds[bounds < bounds[-1]]] = True
    return is_start


def _forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple:
    """Return each position's unary potential, forward and backward message as odds of label 1."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    weights = np.exp(transitions)
    forward = _propagate_messages(odds, _sequence_start_mask(bounds), weights)
    backward = _propagate_messages(
        odds[::-1], _sequence_start_mask(bounds[-1] - bounds[::-1]), weights.T
    )[::-1]
    return odds, forward, backward


def _propagate_messages(
    odds: np.ndarray, is_start: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the message, as odds, that each position receives from earlier ones in its sequence.

    Each step multiplies the message by a 2 x 2 matrix. This is a blocked prefix scan: the n
    positions are split into about sqrt(n) blocks that are scanned in parallel, so a million
    positions take a thousand vectorized steps regardless of the number of sequences.
    """
    block_size = math.isqrt(len(odds)) + 1

    def to_blocks(values: np.ndarray, shift: int) -> np.ndarray:
        padded = np.ones(block_size * block_size, values.dtype)
        padded[shift : shift + len(values)] = values
        return np.ascontiguousarray(padded.reshape(block_size, block_size).T)

    prev_odds = to_blocks(odds, 1)
    reset_mask = to_blocks(is_start, 0)
    prefix_products = np.empty((block_size, 2, 2, block_size))
    product = np.repeat(np.eye(2)[..., None], block_size, axis=2)
    for i in range(block_size):
        product = weights[0, :, None, None] * product[0] + weights[1, :, None, None] * (
            product[1] * prev_odds[i]
        )
        product /= product.sum(axis=(0, 1))
        product[..., reset_mask[i]] = 0.25
        prefix_products[i] = product

    block_inputs = [1.0]
    for (a, b), (c, d) in product.transpose(2, 0, 1)[:-1].tolist():
        block_inputs.append((c + d * block_inputs[-1]) / (a + b * block_inputs[-1]))
    messages = prefix_products[:, :, 0] + prefix_products[:, :, 1] * np.array(
        block_inputs
    )
    return (messages[:, 1] / messages[:, 0]).T.ravel()[: len(odds)]
