"""Locality-sensitive hashing of unit vectors with the E8 lattice (Jégou et al., 2008).

E8 is the set of 8-dimensional points whose coordinates are all integers or all half-integers and
have an even sum. Its Voronoi cells are more spherical than cubes, so fewer close pairs are split
across cells.
"""

from itertools import product

import numpy as np

DIMENSIONS = 8

# The 240 shortest lattice vectors, which are the offsets from a cell to its neighbours.
ROOTS = np.array(
    [
        step
        for step in product((-1, 0, 1), repeat=DIMENSIONS)
        if sum(map(abs, step)) == 2
    ]
    + [step for step in product((-0.5, 0.5), repeat=DIMENSIONS) if sum(step) % 2 == 0]
)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row (Conway and Sloane, 1982)."""
    integer = _nearest_even_sum_points(points)
    half_integer = _nearest_even_sum_points(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


def probe_cells(
    projected: np.ndarray, hash_coefficients: np.ndarray, n_probes: int
) -> np.ndarray:
    """Return each row's cell key, followed by the keys of its ``n_probes`` nearest adjacent cells.

    Each block of eight columns is quantised independently, and the resulting lattice points
    together identify a cell. The key is a linear hash of those points with the random
    ``hash_coefficients``, so computing a neighbour's key takes a single addition.
    """
    n_rows = len(projected)
    blocks = projected.reshape(-1, DIMENSIONS)
    points = nearest_points(blocks)
    base_keys = (2 * points).astype(np.int64).reshape(n_rows, -1) @ hash_coefficients
    key_deltas = (
        hash_coefficients.reshape(-1, DIMENSIONS) @ (2 * ROOTS).astype(np.int64).T
    ).ravel()
    probe_scores = ((blocks - points) @ ROOTS.T).reshape(n_rows, -1)
    keys = [base_keys]
    for _ in range(n_probes):
        nearest = probe_scores.argmax(axis=1)
        probe_scores[np.arange(n_rows), nearest] = -np.inf
        keys.append(base_keys + key_deltas[nearest])
    return np.column_stack(keys)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Round all coordinates; if the sum is odd, round the largest-error one the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_dim = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dim] += np.where(
        errors[np.arange(len(odd_rows)), max_error_dim] >= 0, 1, -1
    )
    return rounded
