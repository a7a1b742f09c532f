"""Order vectors along shifted Hilbert curves, so that vectors with a large inner product tend to sort together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEY_BITS = 63

# Maximum shift of a curve's grid along each axis, as a fraction of the data's range.
MAX_SHIFT = 0.25


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates, using Skilling's (2004) transform."""
    axes = coordinates.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level) & 1 == 1
            swap_bits = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_bits)
            axis ^= swap_bits
    keys, parity = np.zeros((2, len(coordinates)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True, eq=False)
class HilbertCurves:
    """A set of low-dimensional projections, each with its own shifted grid.

    Vectors are first lifted onto a sphere by adding one dimension (Bachrach et al., 2014), which reduces maximum inner
    product search to nearest neighbour search.
    """

    radius: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        radius: float,
        num_curves: int,
        num_axes: int,
        seed: int,
    ) -> HilbertCurves:
        """Draw ``num_curves`` random sets of orthogonal axes, biased towards the sample's high-variance directions."""
        rng = np.random.default_rng(seed)
        points = _lift_to_sphere(sample, radius)
        centre = points.mean(axis=0)
        num_axes = min(num_axes, points.shape[1])
        points = points - centre
        directions = rng.standard_normal((num_curves, points.shape[1], num_axes))
        projections = np.linalg.qr(
            points.T @ (points @ directions) + 1e-9 * directions
        ).Q
        scale = np.maximum(
            (points @ projections).std(axis=(1, 2), keepdims=True), 1e-12
        )
        return cls(
            radius,
            centre,
            projections / scale,
            rng.uniform(0, MAX_SHIFT, (num_curves, num_axes)),
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return each vector's key on each curve. Queries are normalised, so only their direction matters."""
        radii = np.where(
            is_query, np.hypot.reduce(vectors, axis=1, initial=0), self.radius
        )
        points = _lift_to_sphere(vectors, radii[:, None]) - self.centre
        bits = min(KEY_BITS // self.shifts.shape[1], 16)
        keys = []
        for projection, shift in zip(self.projections, self.shifts):
            # Approximate the normal CDF to spread the points evenly over the grid.
            unit_coords = 0.5 + 0.5 * np.tanh(0.8 * points @ projection)
            keys.append(
                hilbert_keys(
                    ((unit_coords + shift) / (1 + MAX_SHIFT) * (1 << bits)).astype(
                        np.int64
                    ),
                    bits,
                )
            )
        return np.stack(keys, axis=1)


def _lift_to_sphere(vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
