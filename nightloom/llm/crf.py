"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

With two tags, and untagged states before and after each sequence, any transition matrix reduces to a
bias on tagged tokens and one ``coupling`` between adjacent tagged tokens. A tag sequence ``y`` then has weight
``exp(sum(y[t] * score[t]) + coupling * sum(y[t - 1] * y[t]))``.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_BLOCK = 200
_SCORE_LIMIT = 60.0


@dataclass(frozen=True)
class Marginals:
    """Per-token probabilities that the token is tagged, and that both it and the previous token are tagged."""

    tagged: np.ndarray
    with_previous: np.ndarray


def forward_backward(
    scores: np.ndarray, is_first: np.ndarray, coupling: float
) -> Marginals:
    """Compute marginals from per-token scores. ``is_first`` marks the start of each sequence."""
    emission = np.exp(np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT))
    transition = np.exp(coupling)
    has_prev = ~is_first
    forward = _forward_odds(emission, has_prev, transition)
    backward = _forward_odds(emission[::-1], np.roll(has_prev, -1)[::-1], transition)[
        ::-1
    ]
    odds = forward * backward / emission
    prev_forward = np.roll(forward, 1) * has_prev
    pair_weight = prev_forward * backward * transition
    return Marginals(
        odds / (1 + odds), pair_weight / (1 + prev_forward + backward + pair_weight)
    )


def _forward_odds(
    emission: np.ndarray, has_prev: np.ndarray, transition: float
) -> np.ndarray:
    """Compute the odds that each token is tagged, given the tokens up to and including it.

    The recursion is vectorized across blocks of tokens, then rerun from the final state of each preceding block
    until it converges. The influence of the initial state decays along the chain, so this takes few steps.
    """
    n_tokens = len(emission)
    padding = -len(emission) % _BLOCK
    emission, has_prev = (
        np.pad(values, (0, padding)).reshape(-1, _BLOCK).T.copy()
        for values in (emission, has_prev)
    )
    odds = np.empty_like(emission)
    state = np.zeros(emission.shape[1])
    for iteration in itertools.count():
        step = iteration % _BLOCK
        state = (state if step else np.roll(state, 1)) * has_prev[step]
        state = emission[step] * (1 + transition * state) / (1 + state)
        if iteration >= _BLOCK and (np.abs(state - odds[step]) <= 1e-12 * state).all():
            return odds.T.ravel()[:n_tokens]
        odds[step] = state


def fit(
    features: np.ndarray,
    type_ids: np.ndarray,
    is_first: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    l2: float,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and coupling by maximizing the L2-regularized conditional likelihood.

    The features of token ``t`` are in column ``type_ids[t]`` of ``features``; the value ``n_features`` is padding.
    """
    n_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~is_first)

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, (bias, coupling) = np.append(params[:-2], 0.0), params[-2:]
        marginals = forward_backward(
            (weights[features].sum(axis=0) + bias)[type_ids], is_first, coupling
        )
        residuals = np.bincount(type_ids, marginals.tagged - tags, features.shape[1])
        weight_grad = np.bincount(
            features.ravel(), np.tile(residuals, len(features)), n_features + 1
        )[:-1]
        return (
            np.append(
                weight_grad, [residuals.sum(), marginals.with_previous.sum() - n_pairs]
            )
            + l2 * params
        )

    initial_params = np.zeros(n_features + 2)
    initial_params[-2] = np.log(
        (np.count_nonzero(tags) + 0.5) / (np.count_nonzero(~tags) + 1)
    )
    params = minimise_rprop(gradient, initial_params, steps=40)
    return params[:-2], float(params[-2]), float(params[-1])


def minimise_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int
) -> np.ndarray:
    """Run Rprop: each parameter's step size grows while its gradient keeps its sign, and halves when it flips."""
    params = start.copy()
    step_size = np.full(len(start), 0.1)
    prev_sign = np.zeros(len(start))
    for _ in range(steps):
        sign = np.sign(gradient(params))
        agreement = sign * prev_sign
        step_size = np.minimum(
            step_size * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 1.0
        )
        prev_sign = np.where(agreement < 0, 0.0, sign)
        params -= prev_sign * step_size
    return params
