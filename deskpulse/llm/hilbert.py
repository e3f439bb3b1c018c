"""Compute sort keys for vectors using random projections and shifted Hilbert curves."""

from typing import NamedTuple

import numpy as np

AXES, BITS = 12, 5

# Maximum grid shift along each axis, as a fraction of the grid's side length.
_MAX_SHIFT = 0.25
_QUANTILES = np.linspace(0, 1, 129)


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row's grid cell. Based on Skilling, "Programming the Hilbert curve" (2004)."""
    axes = [np.ascontiguousarray(axis) for axis in cells.T]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for i, axis in enumerate(axes):
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[i] = axis ^ swap_mask
            axes[0] = axes[0] ^ (swap_mask | low_mask * is_set)

    gray = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


class HilbertCurve(NamedTuple):
    """A Hilbert curve defined by a low-dimensional orthogonal projection, per-axis data quantiles and a grid shift."""

    projection: np.ndarray
    quantiles: np.ndarray
    shift: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index. Each axis uses quantile binning, so dense regions get more cells."""
        projected = (vectors @ self.projection).T
        cdf = np.column_stack(
            [
                np.interp(*axis, _QUANTILES)
                for axis in zip(projected, self.quantiles, strict=True)
            ]
        )
        return compute_hilbert_keys(
            ((cdf * (1 - _MAX_SHIFT) + self.shift) * (1 << BITS)).astype(np.uint8), BITS
        )


def fit_curves(sample: np.ndarray, num_curves: int, seed: int) -> list[HilbertCurve]:
    """Fit random curves to a sample of vectors, deduplicated because no grid can separate identical vectors."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    num_dims = sample.shape[1]
    curves = []
    for _ in range(num_curves):
        projection = np.linalg.qr(rng.normal(size=(num_dims, min(num_dims, AXES))))[0]
        quantiles = np.quantile(sample @ projection, _QUANTILES, axis=0).T
        curves.append(
            HilbertCurve(
                projection, quantiles, rng.uniform(0, _MAX_SHIFT, projection.shape[1])
            )
        )
    return curves
