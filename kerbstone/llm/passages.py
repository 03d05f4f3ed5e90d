"""Split texts into passages and extract a fixed-length feature vector for each."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbstone.llm.batches import (
    WordBatch,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    raw_bytes,
    mix64,
)

PASSAGE_WORDS = 64

# Byte classes, numbered from 1. Class 0 covers all other ASCII characters, and the last class covers non-ASCII bytes.
_BYTE_CLASSES = (
    " \t",
    "\n\v\f\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    ":;'\"()-",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_WHITESPACE_CLASSES = (1, 2)
_WORD_BUCKETS = 128
_LENGTH_BUCKETS = 16
_N_REPETITION_FEATURES = 3

N_FEATURES = (
    _N_BYTE_CLASSES**2 + _WORD_BUCKETS + _LENGTH_BUCKETS + _N_REPETITION_FEATURES + 1
)


class PassageBags(NamedTuple):
    """Passages grouped by document: one `features` row per passage, and per-document passage counts in `sizes`."""

    features: np.ndarray
    sizes: np.ndarray

    def of_documents(self, indices: np.ndarray) -> PassageBags:
        """Select the bags of the documents at the given indices."""
        sizes = self.sizes[indices]
        return PassageBags(
            self.features[
                np.repeat(sizes_to_offsets(self.sizes)[indices], sizes)
                + local_indices(sizes)
            ],
            sizes,
        )


def extract_passage_features(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of at most `PASSAGE_WORDS` words and compute their features.

    A text with no words yields one empty passage. Features are the square roots of the relative frequencies
    of byte class pairs, hashed words, word lengths, and three kinds of repetition: consecutive duplicate
    words, duplicate words within the passage, and duplicate bigrams within the document.
    """
    words = WordBatch.of(texts)
    sizes = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    n_passages = int(sizes.sum())
    doc_idx = parent_indices(words.counts)
    passage_idx = (
        sizes_to_offsets(sizes)[doc_idx]
        + local_indices(words.counts) * sizes[doc_idx] // words.counts[doc_idx]
    )

    unique_hashes, inverse = words.distinct_hashes()
    hashes = unique_hashes[inverse]
    prev_hashes = np.where(
        local_indices(words.counts) > 0, np.roll(hashes, 1), np.uint64(0)
    )
    repetition_masks = (
        hashes == prev_hashes,
        pd.Index(hashes ^ mix64(passage_idx)).duplicated(),
        pd.Index(hashes ^ mix64(prev_hashes ^ mix64(doc_idx))).duplicated(),
    )
    length_buckets = np.minimum(raw_bytes(words.values)[1], _LENGTH_BUCKETS) - 1
    n_words = np.bincount(passage_idx, minlength=n_passages)
    frequencies = [
        _byte_pair_frequencies(texts, passage_idx, n_passages),
        _bucket_frequencies(
            passage_idx,
            (hashes % _WORD_BUCKETS).astype(np.int64),
            n_passages,
            _WORD_BUCKETS,
        ),
        _bucket_frequencies(passage_idx, length_buckets, n_passages, _LENGTH_BUCKETS),
        *[
            np.bincount(passage_idx, mask, n_passages) / np.maximum(n_words, 1)
            for mask in repetition_masks
        ],
        n_words / PASSAGE_WORDS,
    ]
    return PassageBags(np.sqrt(np.column_stack(frequencies), dtype=np.float32), sizes)


def _byte_pair_frequencies(
    texts: pa.Array, word_to_passage: np.ndarray, n_passages: int
) -> np.ndarray:
    """Compute the relative frequencies of byte class pairs in each passage.

    Each byte of a word is paired with the next byte. The last byte of a text is paired with a newline.
    """
    text_bytes, sizes = raw_bytes(texts)
    byte_to_class = np.where(np.arange(256) < 128, 0, _N_BYTE_CLASSES - 1).astype(
        np.uint8
    )
    for class_id, characters in enumerate(_BYTE_CLASSES, start=1):
        byte_to_class[list(characters.encode())] = class_id
    classes = np.insert(
        byte_to_class[text_bytes], sizes_to_offsets(sizes), byte_to_class[ord("\n")]
    )
    in_word = ~np.isin(classes, _WHITESPACE_CLASSES, kind="sort")
    word_lengths = np.flatnonzero(in_word[:-1] & ~in_word[1:]) - np.flatnonzero(
        ~in_word[:-1] & in_word[1:]
    )
    pairs = (classes[:-1] * np.uint8(_N_BYTE_CLASSES) + classes[1:])[in_word[:-1]]
    return _bucket_frequencies(
        np.repeat(word_to_passage, word_lengths), pairs, n_passages, _N_BYTE_CLASSES**2
    )


def _bucket_frequencies(
    passage_idx: np.ndarray, buckets: np.ndarray, n_passages: int, n_buckets: int
) -> np.ndarray:
    counts = np.bincount(
        passage_idx * n_buckets + buckets, minlength=n_passages * n_buckets
    ).reshape(-1, n_buckets)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
