"""Cross-polytope LSH: apply a pseudo-random rotation, then hash to the nearest signed axis.

The rotation is three passes of random sign flips and a fast Hadamard transform. See Andoni et al.,
"Practical and Optimal LSH for Angular Distance" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROTATION_PASSES = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    n_dims, n_columns = columns.shape
    result = np.array(columns, np.float32, order="C")
    stride = 1
    while stride < n_dims:
        pairs = result.reshape(n_dims // (2 * stride), 2, stride * n_columns)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result / np.float32(np.sqrt(n_dims))


@dataclass(frozen=True)
class CrossPolytopeHash:
    """`n_tables` hash functions for inner-product search, each concatenating `n_polytopes` signed axes.

    Indexed vectors are divided by `max_norm` and padded to unit length with an extra coordinate, which is
    zero in queries. The largest inner product then corresponds to the smallest angle (Neyshabur and Srebro, 2015).
    """

    dimensions: int
    max_norm: float
    n_tables: int
    n_polytopes: int = 1
    seed: int = 0

    @property
    def n_axes(self) -> int:
        """Number of signed axes in the padded vector space."""
        return 2 << self.dimensions.bit_length()

    @property
    def n_buckets(self) -> int:
        """Number of buckets per hash table."""
        return self.n_axes**self.n_polytopes

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each indexed vector's bucket in every table. Bucket ids are unique across tables."""
        scaled = vectors / self.max_norm
        extra_coordinate = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return self._nearest_buckets(np.column_stack([scaled, extra_coordinate]), 1)[
            :, :, 0
        ]

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest buckets for each query and table, nearest first."""
        return self._nearest_buckets(
            queries / np.abs(queries).max(axis=1, keepdims=True), n_probes
        )

    def _nearest_buckets(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        padded = np.zeros((self.n_axes // 2, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        buckets_by_table = []
        for table in range(self.n_tables):
            buckets = np.full((len(vectors), 1), table)
            scores = np.zeros((len(vectors), 1), np.float32)
            for polytope in range(self.n_polytopes):
                rotated = self._rotated(padded, table, polytope)
                axes, axis_scores = _top_k(np.hstack([rotated, -rotated]), n_probes)
                # Prune candidates: the i-th best bucket paired with the j-th best axis is dominated by i * j - 1 pairs.
                ranks = np.outer(
                    np.arange(1, buckets.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
                )
                bucket_idx, axis_idx = np.nonzero(ranks <= n_probes)
                top_idx, scores = _top_k(
                    scores[:, bucket_idx] + axis_scores[:, axis_idx], n_probes
                )
                buckets = np.take_along_axis(
                    buckets[:, bucket_idx] * self.n_axes + axes[:, axis_idx],
                    top_idx,
                    axis=1,
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)

    def _rotated(self, columns: np.ndarray, table: int, polytope: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, polytope])
        for signs in rng.choice(
            np.float32([-1, 1]), (_ROTATION_PASSES, len(columns), 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns.T


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the `k` largest entries in each row, in descending order."""
    if k == 1:
        indices = values.argmax(axis=1)[:, None]
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
