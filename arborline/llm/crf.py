"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are processed as a batch: their items are concatenated into one array, and each timestep of a recursion is
vectorised over all sequences that are long enough.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from arborline.llm.arrays import lengths_to_offsets


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the flat indices of the items at each timestep, starting from the second."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    neg_lengths = -lengths[longest_first]
    return [
        starts[: neg_lengths.searchsorted(-step)] + step
        for step in range(1, lengths.max(initial=0))
    ]


def _potentials(
    weights: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's emission scores for both labels, and the 2x2 transition scores (the last four weights)."""
    emissions = np.zeros((len(features), 2))
    emissions[:, 1] = features @ weights[:-4].astype(np.float32)
    return emissions, weights[-4:].reshape(2, 2)


def viterbi(
    weights: np.ndarray, features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the most likely labels for each sequence. Ties resolve to label 0."""
    best_scores, transitions = _potentials(weights, features)
    backpointers = np.zeros((len(best_scores), 2), int)
    timesteps = _timestep_indices(lengths)
    for idx in timesteps:
        candidate_scores = best_scores[idx - 1, :, None] + transitions
        backpointers[idx] = candidate_scores.argmax(axis=1)
        best_scores[idx] += candidate_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for idx in reversed(timesteps):
        labels[idx - 1] = backpointers[idx, labels[idx]]
    return labels


def loss_and_gradient(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    row_indices: np.ndarray | None = None,
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood of ``labels`` and its gradient with the forward-backward algorithm.

    Items with identical features can share a row of ``features``; ``row_indices`` then maps each item to its row.
    """
    row_indices = np.arange(len(features)) if row_indices is None else row_indices
    row_emissions, transitions = _potentials(weights, features)
    emissions = row_emissions[row_indices]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    timesteps = _timestep_indices(lengths)
    for idx in timesteps:
        forward[idx] += np.logaddexp(
            forward[idx - 1, :1] + transitions[0], forward[idx - 1, 1:] + transitions[1]
        )
    for idx in reversed(timesteps):
        suffix_scores = emissions[idx] + backward[idx]
        backward[idx - 1] = np.logaddexp(
            suffix_scores[:, :1] + transitions[:, 0],
            suffix_scores[:, 1:] + transitions[:, 1],
        )
    log_z = np.logaddexp(*(forward + backward).T)

    non_initial = np.concatenate([np.empty(0, int), *timesteps])
    suffix_scores = (
        emissions[non_initial] + backward[non_initial] - log_z[non_initial, None]
    )
    expected = (
        np.exp(
            forward[non_initial - 1, :, None] + transitions + suffix_scores[:, None, :]
        )
        .sum(axis=0)
        .ravel()
    )
    observed = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    residuals = np.exp(forward[:, 1] + backward[:, 1] - log_z) - labels
    loss = (
        log_z.sum()
        - log_z[non_initial].sum()
        - emissions[:, 1] @ labels
        - transitions.ravel() @ observed
    )
    feature_gradient = (
        np.bincount(row_indices, residuals, len(features)).astype(np.float32) @ features
    )
    return loss, np.concatenate([feature_gradient, expected - observed])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            direction = direction / (1 + np.linalg.norm(gradient))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )
        for step_size in 0.5 ** np.arange(12):
            next_value, next_gradient = objective(x + step_size * direction)
            has_sufficient_decrease = next_value < value + 1e-4 * step_size * (
                gradient @ direction
            )
            if has_sufficient_decrease and direction @ (next_gradient - gradient) > 0:
                break
        else:
            return x
        history.append((step_size * direction, next_gradient - gradient))
        x = x + step_size * direction
        value = next_value
        gradient = next_gradient
    return x


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    row_indices: np.ndarray,
    l2_penalty: float = 1.0,
    max_iter: int = 80,
) -> np.ndarray:
    """Fit the weights by maximum likelihood with L2 regularisation (a Gaussian prior). Empty input gives all zeros."""
    features = features.astype(np.float32)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(
            weights, features, labels, lengths, row_indices
        )
        return (
            loss + l2_penalty / 2 * weights @ weights,
            gradient + l2_penalty * weights,
        )

    return _minimise_lbfgs(objective, np.zeros(features.shape[1] + 4), max_iter)
