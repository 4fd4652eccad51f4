"""Sort keys for unit vectors along multiple shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

# Maximum shift as a fraction of an axis. Larger shifts would unbalance the top-level splits.
_MAX_SHIFT = 0.25


@dataclass(frozen=True)
class Curves:
    """Hilbert curves, each with a low-dimensional random orthogonal projection and a grid shift.

    Points separated by a coarse cell boundary on one curve are unlikely to be separated on all
    of them (Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling
    Curves", 2001).
    """

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, n_axes: int, seed: int) -> "Curves":
        """Generate random axes, centred and scaled so that ``sample`` fills the grid evenly."""
        rng = np.random.default_rng(seed)
        n_axes = min(n_axes, sample.shape[1])
        axes = np.linalg.qr(rng.normal(size=(n_curves, sample.shape[1], n_axes))).Q
        std = np.maximum((sample @ axes).std(axis=1, keepdims=True), 1e-9)
        shifts = rng.uniform(0, _MAX_SHIFT, (n_curves, 1, n_axes))
        return cls(sample.mean(axis=0), axes / std, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index on each curve, one row per vector."""
        n_curves, _, n_axes = self.projections.shape
        n_bits = min(63 // n_axes, 16)
        # Approximate the normal CDF so that points are spread roughly evenly across cells.
        quantiles = 0.5 + 0.5 * np.tanh(
            0.85 * ((vectors - self.centre) @ self.projections)
        )
        cells = ((quantiles + self.shifts) / (1 + _MAX_SHIFT) * (1 << n_bits)).astype(
            np.int32
        )
        return hilbert_index(cells.reshape(-1, n_axes), n_bits).reshape(n_curves, -1).T


def hilbert_index(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the reflections and swaps at
    each level, interleave the bits, and decode the result as a Gray code.
    """
    axes = cells.T.copy()
    for level in range(n_bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            reflect_mask = (axis >> level & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ reflect_mask)
            axis ^= swap_mask
            axes[0] ^= reflect_mask | swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in range(n_bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
