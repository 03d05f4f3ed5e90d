"""Encode words as 64-bit codes and build n-grams from the encoded token streams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from kerbstone.llm.batches import WordBatch, map_texts

# Special tokens: START pads the beginning of a text and END follows its last word.
START, END = np.uint64(0), np.uint64(1)
# Texts are processed in blocks of this size, which is a little over a million tokens.
BLOCK_BYTES = 8 * 2**20
# At 12 bytes per word, this caps the broadcast codebook at 48 MiB.
MAX_SHORT_CODES = 2**22

_FIRST_SHORT_CODE = 2
_HASHED_FLAG = np.uint64(1 << 63)


@dataclass(frozen=True)
class CodeBook:
    """Encodes frequent words by frequency rank and all other words by hash.

    Words stay distinct under either encoding, so results do not depend on which words have short
    codes. Short codes only make packed n-grams about four times smaller.
    """

    sorted_hashes: np.ndarray
    short_codes: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, min_count: int) -> CodeBook:
        """Assign short codes to words from `count_words` that reach `min_count` (see `short_code_threshold`)."""
        frequent_words = vocabulary.filter(col("count") >= min_count).toArrow()
        hashes = frequent_words["word"].to_numpy().view(np.uint64)
        counts = frequent_words["count"].to_numpy()
        hash_order = np.argsort(hashes)
        codes = np.empty(len(hashes), np.uint32)
        codes[np.argsort(-counts[hash_order], kind="stable")] = (
            np.arange(len(hashes)) + _FIRST_SHORT_CODE
        )
        return cls(hashes[hash_order], codes)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to codes, leaving `END` unchanged."""
        codes = hashes | _HASHED_FLAG
        if len(self.sorted_hashes):
            # Sort by the top 16 bits to improve CPU cache locality during the codebook lookup.
            lookup_order = np.argsort((hashes >> 48).astype(np.uint16), kind="stable")
            positions = np.searchsorted(self.sorted_hashes, hashes[lookup_order]).clip(
                max=len(self.sorted_hashes) - 1
            )
            has_short_code = self.sorted_hashes[positions] == hashes[lookup_order]
            codes[lookup_order[has_short_code]] = self.short_codes[
                positions[has_short_code]
            ]
        return np.where(hashes == END, END, codes)

    def tokens(self, texts: pa.Array) -> np.ndarray:
        """Encode texts as a flat array of word codes, with `END` after each text."""
        words = WordBatch.of(texts)
        hashes, positions = words.distinct_hashes()
        return np.insert(
            self.codes(hashes).take(positions), np.cumsum(words.counts), END
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return (word, count) for the `text` column, where `word` is a 64-bit hash and the `END` row counts documents."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, positions = WordBatch.of(batch["text"]).distinct_hashes()
        counts = np.append(np.bincount(positions), batch.num_rows)
        yield pa.record_batch(
            {"word": np.append(hashes, END).view(np.int64), "count": counts}
        )

    partial_counts = map_texts(
        docs.select("text"), count_batch, "word bigint, count bigint", BLOCK_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def short_code_threshold(vocabulary: DataFrame) -> int:
    """Return the lowest power-of-two count threshold (minimum 2) that selects at most `MAX_SHORT_CODES` words."""
    n_words = 0
    histogram = (
        vocabulary.groupBy(floor(log2("count")).alias("magnitude")).count().collect()
    )
    for magnitude, bucket_size in sorted(histogram, reverse=True):
        n_words += bucket_size
        if n_words > MAX_SHORT_CODES:
            return 2 ** (magnitude + 1)
    return 2


def ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return one column per token with the `order`-gram ending at it, left-padded with `START` at text boundaries."""
    is_text_start = np.roll(tokens == END, 1)
    rows = [tokens]
    while len(rows) < order:
        rows.insert(0, np.where(is_text_start, START, np.roll(rows[0], 1)))
    return np.stack(rows)
