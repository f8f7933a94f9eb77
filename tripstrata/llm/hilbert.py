"""Locality-preserving vector keys from randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

N_DIMENSIONS = 12
BITS_PER_DIMENSION = 4
MAX_SHIFT = 0.2


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. The first axis of `cells` holds the coordinates.

    See Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.copy()
    for bit in reversed(range(1, bits)):
        lower_bits = axes.dtype.type(2**bit - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= swap_mask | invert_mask
    index = np.zeros(axes.shape[1:], np.uint64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    for shift in (1, 2, 4, 8, 16, 32):
        index ^= index >> shift
    return index


def project_to_unit_sphere(
    vectors: np.ndarray, radius: float | np.ndarray
) -> np.ndarray:
    """Divide by `radius` and append a component that gives each vector unit norm.

    With a common radius for all stored vectors, and each query's norm as its radius, the nearest
    neighbour on the sphere is the vector with the maximum inner product.
    """
    scaled = vectors / np.maximum(radius, np.finfo(float).tiny)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class Curves:
    """Hilbert curves, each over `N_DIMENSIONS` random projections and with its own grid shift."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Create random curves with grids centred on and scaled to `points`."""
        rng = np.random.default_rng(seed)
        dimension = points.shape[1]
        gaussian_matrices = rng.normal(
            size=(n_curves, max(dimension, N_DIMENSIONS), N_DIMENSIONS)
        )
        directions = np.hstack(np.linalg.qr(gaussian_matrices).Q[:, :dimension])
        projected = points @ directions
        std_devs = np.maximum(projected.std(axis=0), 1e-6)
        shifts = rng.uniform(0, MAX_SHIFT, n_curves * N_DIMENSIONS)
        return cls(directions, projected.mean(axis=0), std_devs, shifts)

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys, with one row per point and one column per curve."""
        standardized = (points @ self.directions - self.centres) / self.spreads
        unit_coords = self.shifts + (1 - MAX_SHIFT) * (1 + np.tanh(standardized)) / 2
        cells = (
            (unit_coords * 2**BITS_PER_DIMENSION)
            .astype(np.uint8)
            .reshape(len(points), -1, N_DIMENSIONS)
        )
        return hilbert_index(np.moveaxis(cells, 2, 0), BITS_PER_DIMENSION)
