"""Helpers for running NumPy code in Spark tasks, slicing Arrow batches to bound memory usage."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from kerbstone.runtime.files import get_qualified_uri, write_bytes
from kerbstone.runtime.scratch import new_scratch_path

# Keep slices small: intermediate arrays use tens of times more memory than the input text.
SLICE_BYTES = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = "kerbstone"
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()
_worker_cache: dict[bytes, Any] = {}


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so executors can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, _PACKAGE)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(get_qualified_uri(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batch slices containing about `slice_bytes` of `text` each. Rows are never split."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield from func(batch[row_slice])

    return map_batches(docs_df, process_batches, schema)


def make_batched_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    *,
    uses_resident: bool = False,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a string or binary column. `func` takes a slice and returns one result per value.

    Spark's default batches use hundreds of megabytes of off-heap memory for long texts, so this lowers the
    session's batch size unless it is already configured. Results are unaffected. Workers are reused across jobs,
    so the worker cache is cleared first; set `uses_resident` to keep it if `func` uses `get_or_build_cached`.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _free_memory(keep_resident=uses_resident)
        for values in batches:
            for row_slice in slice_by_bytes(values, SLICE_BYTES):
                yield func(values[row_slice])
            pa.default_memory_pool().release_unused()
        _free_memory(keep_resident=True)

    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    return arrow_udf(apply, return_type)


def get_or_build_cached[T](definition: bytes, build: Callable[[bytes], T]) -> T:
    """Return `build(definition)`, cached across tasks in this worker process."""
    if definition not in _worker_cache:
        _worker_cache[definition] = build(definition)
    return _worker_cache[definition]


def _free_memory(*, keep_resident: bool) -> None:
    """Release unused memory to the OS, first clearing the worker cache unless `keep_resident` is set."""
    if not keep_resident:
        _worker_cache.clear()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(values: pa.Array, slice_bytes: int) -> list[slice]:
    """Return contiguous slices of similar byte size, each at most `slice_bytes` excluding its last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    offsets = sizes_to_offsets(sizes)
    total_bytes = max(offsets[-1], 1)
    return group_slices(offsets[:-1] * -(-total_bytes // slice_bytes) // total_bytes)


def group_slices(labels: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal labels."""
    if not len(labels):
        return []
    bounds = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(labels)]
    return list(map(slice, bounds, bounds[1:]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and byte lengths of string or binary values, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array as a zero-copy view of `data`, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class WordBatch:
    """Flattened words from a batch of texts, with a word count per text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Lower-case ASCII letters and split on ASCII whitespace. Null texts yield no words."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        values = tokens.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        word_offsets = sizes_to_offsets(is_word)[
            sizes_to_offsets(tokens.value_lengths().to_numpy())
        ]
        return cls(
            values if is_word.all() else values.filter(is_word), np.diff(word_offsets)
        )

    def distinct_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words, and each word's index into those hashes."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return (
            np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
            encoded.indices.to_numpy(),
        )
