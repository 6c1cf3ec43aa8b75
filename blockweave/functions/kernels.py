"""Neighbourhood kernels and temperature schedules of topological co-clustering.

A kernel weighs block (r, l) when recomputing the prototype of block (a, b);
the weight depends on their distance on the map.  All supported kernels are
exponentials of a distance that is a sum of a row part and a column part, so
they factor into a row matrix and a column matrix.  We keep their logarithms
and shift every target's exponents by the largest one among occupied blocks,
which keeps the weights finite whatever the map size and temperature.
"""

from __future__ import annotations

import math

import numpy as np

# Documented cooling: T falls from t_max towards t_min over the rounds.
DEFAULT_T_MAX = 8.0
DEFAULT_T_MIN = 0.9


def documented_temperature(t: int, rounds: int, t_max: float = DEFAULT_T_MAX,
                           t_min: float = DEFAULT_T_MIN) -> float:
    """``T = t_max * (t_min / t_max) ** (t / rounds)``."""
    return t_max * (t_min / t_max) ** (t / rounds)


def coded_temperature(t: int, rounds: int, t_max: float = DEFAULT_T_MAX,
                      t_min: float = DEFAULT_T_MIN) -> float:
    """The ``as_coded`` cooling: ``(t_max * t_min / t_max) ** (t / rounds)``.

    With the defaults this is ``0.9 ** (t / rounds)``, from 1 towards 0.9.
    """
    return (t_max * t_min / t_max) ** (t / rounds)


def chain_distance(k: int) -> np.ndarray:
    """|i - j| for ids on a one-dimensional chain of ``k`` cells."""
    ids = np.arange(k)
    return np.abs(ids[:, None] - ids[None, :]).astype(float)


def grid_distance(k: int, width: int) -> np.ndarray:
    """Manhattan distance of ids laid row by row on a map ``width`` cells wide."""
    ids = np.arange(k)
    rows, cols = ids // width, ids % width
    return (np.abs(rows[:, None] - rows[None, :])
            + np.abs(cols[:, None] - cols[None, :])).astype(float)


# Log-weights by map distance and temperature, to pass as a kernel of one's own.
NEIGHBOURHOODS = {
    "exponential": lambda d, t: -d / t,
    "gaussian": lambda d, t: -(d**2) / (2 * t**2),
    "bubble": lambda d, t: np.where(d <= t, 0.0, -np.inf),
}


def _sign(kernel: str) -> float:
    if kernel == "decay":
        return -1.0
    if kernel == "inverse":
        return 1.0
    raise ValueError(f"unknown kernel {kernel!r}; use 'decay' or 'inverse'")


def kernel_weights(distance: np.ndarray, occupied: np.ndarray, temperature: float,
                   kernel) -> np.ndarray:
    """Weights ``exp(s * d / T)`` per (target, source), scaled per target.

    ``kernel`` is ``"decay"``, ``"inverse"`` or a callable ``(distance, T) ->
    log-weights`` on NumPy arrays for a neighbourhood of one's own.

    ``decay`` (s = -1) is the documented neighbourhood; ``inverse`` (s = +1) is
    the ``as_coded`` variant, where the weight grows with distance.  Each target's exponents are shifted by the largest one among
    occupied sources, so its largest weight on an occupied source is exactly 1
    and no sum overflows or vanishes.  The shift is taken on the integer map
    distances before dividing by T, which keeps targets whose weights are equal
    in exact arithmetic bit-identical (so their prototypes tie exactly).
    """
    if not (temperature > 0 and math.isfinite(temperature)):
        raise ValueError(f"temperature must be positive and finite, got {temperature}")
    if not occupied.any():
        return np.zeros_like(distance)
    if callable(kernel):
        # A custom kernel gives log-weights for a matrix of distances at T.
        log_w = np.where(occupied[None, :], np.asarray(kernel(distance, temperature), dtype=float), -np.inf)
        largest = np.max(log_w, axis=1)[:, None]
        # a target that no occupied source reaches has only weights of 0
        return np.exp(log_w - np.where(np.isfinite(largest), largest, 0.0))
    # Sources without cells weigh nothing; their exponents could overflow on a large map.
    signed = np.where(occupied[None, :], _sign(kernel) * distance, -np.inf)
    return np.exp((signed - np.max(signed, axis=1)[:, None]) / temperature)
