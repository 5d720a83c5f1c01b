"""The cube method (Deville and Tillé 2004) for sampling balanced on total size and unit count.

A sample is a vertex of the hypercube of inclusion probabilities. The flight phase takes a random
walk towards a vertex while preserving the expected total size and unit count. The landing phase
rounds the remaining fractional probabilities.
"""

import numpy as np

# Maximum fractional units left by the flight phase; the landing phase enumerates their roundings.
MAX_LANDING_UNITS = 12
_ROUNDING_TOLERANCE = 1e-9


def fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``MAX_LANDING_UNITS`` are fractional.

    Preserves the size and count totals, and the expected value of each probability.
    """
    probs = probs.astype(np.float64)
    while len(units := fractional_indices(probs)) > MAX_LANDING_UNITS:
        # Three units under two constraints have one degree of freedom; a step fixes one at 0 or 1.
        triples = units[
            : 3 * min(len(units) // 3, len(units) - MAX_LANDING_UNITS)
        ].reshape(-1, 3)
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        forward = _max_step_sizes(current, direction)
        backward = _max_step_sizes(current, -direction)
        step = np.where(
            rng.random(len(current)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def _max_step_sizes(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` that keeps ``probs`` within [0, 1]."""
    distance = np.where(direction > 0, 1 - probs, probs)
    with np.errstate(divide="ignore"):
        return (distance / abs(direction)).min(axis=1)


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    """Round the fractional inclusion probabilities left by the flight phase.

    Candidates are the roundings within ``tolerance`` of the total size, or the closest if none
    qualify. Among those with the smallest count error, one is sampled in proportion to its
    likelihood.
    """
    units = fractional_indices(probs)
    candidates = (np.arange(1 << len(units))[:, None] >> np.arange(len(units))) & 1
    size_error = abs((candidates - probs[units]) @ sizes[units])
    candidates = candidates[
        size_error <= max(tolerance, size_error.min()) + _ROUNDING_TOLERANCE
    ]
    count_error = np.floor(
        abs((candidates - probs[units]).sum(axis=1)) + _ROUNDING_TOLERANCE
    )
    candidates = candidates[count_error == count_error.min()]
    likelihood = np.where(candidates, probs[units], 1 - probs[units]).prod(axis=1)
    rounded = probs.copy()
    rounded[units] = candidates[
        rng.choice(len(candidates), p=likelihood / likelihood.sum())
    ]
    return rounded
