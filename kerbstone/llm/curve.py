"""Map documents onto a Hilbert curve, so that documents with similar tokens tend to get nearby keys."""

from __future__ import annotations

import numpy as np

from kerbstone.llm.batches import parent_indices

DIMENSIONS = 6
BITS = 10

_BUCKET_BITS = 10
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_DOCUMENT_BATCH_SIZE = 1024


def compute_hilbert_keys(
    token_ids: np.ndarray, doc_lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a Hilbert key for each document from the documents' concatenated token ids.

    A document's feature vector holds the square roots of its hashed token frequencies, mean-centred and
    scaled to unit length. A seeded Gaussian random projection reduces it to a few standard normal
    coordinates, which a sigmoid maps onto the grid. Nothing is fitted, so a key depends only on its document.
    """
    n_buckets = 1 << _BUCKET_BITS
    projection = np.random.default_rng(seed).normal(size=(n_buckets, DIMENSIONS))
    buckets = (token_ids * _GOLDEN_RATIO_32) >> np.uint32(32 - _BUCKET_BITS)
    points = np.empty((len(doc_lengths), DIMENSIONS))
    token_offset = 0
    for batch_start in range(0, len(doc_lengths), _DOCUMENT_BATCH_SIZE):
        lengths = doc_lengths[batch_start : batch_start + _DOCUMENT_BATCH_SIZE]
        flat_indices = (
            parent_indices(lengths) * n_buckets
            + buckets[token_offset : token_offset + lengths.sum()]
        )
        vectors = np.sqrt(
            np.bincount(flat_indices, minlength=len(lengths) * n_buckets).reshape(
                -1, n_buckets
            )
        )
        vectors -= vectors.mean(axis=1, keepdims=True)
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        points[batch_start : batch_start + len(lengths)] = vectors @ projection / norms
        token_offset += len(flat_indices)
    unit_coords = 0.5 + 0.5 * np.tanh(0.85 * points)
    return hilbert_index(
        np.minimum(unit_coords * 2**BITS, 2**BITS - 1).astype(np.int64).T, BITS
    )


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of grid coordinates, with `bits` bits per coordinate.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(coords.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code, so each bit of the index also depends on the previous one.
            index = index << 1 | ((axis >> level) ^ index) & 1
    return index
