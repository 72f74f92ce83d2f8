"""The cube method of balanced sampling (Deville and Tillé, 2004), for one block of documents.

The two balancing totals are the expected number of sampled documents and their expected total size.
"""

import numpy as np

# The flight phase stops at this many undecided documents, few enough for the landing phase to try every rounding.
LANDING_SIZE = 12

# In the landing phase, a count error of one costs as much as a size error of this fraction of the median document size.
_COUNT_WEIGHT = 0.05
_EPSILON = 1e-9


def is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most ``LANDING_SIZE`` inclusion probabilities to 0 or 1, preserving both balancing totals.

    For three documents, the cross product of their sizes with (1, 1, 1) spans the null space of the constraints. Each
    step moves along that vector until a probability reaches 0 or 1, with a random sign that preserves every expectation.
    Disjoint triples of adjacent documents are updated together, so each iteration resolves a third of those remaining.
    """
    probs, pending = probs.copy(), np.flatnonzero(is_fractional(probs))
    while len(pending) > LANDING_SIZE:
        triples = pending[
            : 3 * min(len(pending) // 3, len(pending) - LANDING_SIZE)
        ].reshape(-1, 3)
        direction = np.cross(sizes[triples], [1.0, 1.0, 1.0])
        direction[~direction.any(axis=1)] = 1, -1, 0
        forward = _max_step_size(probs[triples], direction)
        backward = _max_step_size(probs[triples], -direction)
        step = np.where(
            rng.random(len(triples)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = probs[triples] + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _EPSILON, updated.round(), updated
        )
        pending = pending[is_fractional(probs[pending])]
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional probabilities to minimize the error in both totals, breaking ties randomly."""
    probs, pending = probs.copy(), np.flatnonzero(is_fractional(probs))
    if len(pending):
        roundings = np.arange(2 ** len(pending))[:, None] >> np.arange(len(pending)) & 1
        errors = roundings - probs[pending]
        scale = max(np.median(sizes[pending]), 1)
        cost = abs(errors @ sizes[pending]) / scale + _COUNT_WEIGHT * abs(
            errors.sum(axis=1)
        )
        best = roundings[cost <= cost.min() + _EPSILON]
        likelihood = np.where(best, probs[pending], 1 - probs[pending]).prod(axis=1)
        probs[pending] = rng.choice(best, p=likelihood / likelihood.sum())
    return probs


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple inside the unit cube."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=1)
