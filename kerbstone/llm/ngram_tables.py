"""N-gram aggregation and lookup that shuffles compressed arrays instead of individual rows.

A corpus has nearly as many distinct n-grams as tokens, and as Spark rows they would take several
times the size of the text. Instead, each task sends a single compressed payload to each hash shard,
at three or four bytes per n-gram. The shard key is the whole n-gram and each sender deduplicates its
n-grams, so frequent words or phrases cannot cause skew. With very many shards each payload would hold
only a few n-grams, so payloads are then routed through intermediate relays; see `ShardRouter`.

Keys are unsigned 64-bit matrices with one row per word position and one column per n-gram. Values are
float matrices of the same orientation.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from kerbstone.llm.batches import map_batches, sizes_to_offsets, group_slices, mix64

SHARDS_SCHEMA = "shard bigint, keys binary, values binary"
# Maximum number of receivers that a sender partitions its n-grams across.
MAX_FAN_OUT = 512

Record = dict[str, Any]

_WORD_BYTES = 8
_SMALL_CODE_LIMIT = 2**22
# Each shard replica serves about this many blocks' worth of keys.
_BLOCKS_PER_SHARD = 2
# Requests carry compressed keys; responses carry compressed values with the same routing columns.
_MESSAGES_SCHEMA = (
    "copy bigint, table bigint, sender bigint, shard bigint, content binary"
)
_RECEIVER = ("copy", "table", "shard")
_SENDER = ("copy", "table", "sender")


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys to shards in `n_hops` shuffles, each resolving one base-`fan_out` digit of the shard id.

    A relay's id combines the digits resolved so far with the sender's remaining digits. Each relay therefore
    receives from `fan_out` senders, merges duplicate keys, and forwards to `fan_out` receivers.
    """

    fan_out: int
    n_hops: int

    @classmethod
    def covering(cls, n_shards: int) -> ShardRouter:
        """Create a router that reaches at least `n_shards` shards in the fewest hops."""
        n_hops = next(
            n_hops for n_hops in itertools.count(1) if MAX_FAN_OUT**n_hops >= n_shards
        )
        return cls(
            next(
                fan_out for fan_out in itertools.count(1) if fan_out**n_hops >= n_shards
            ),
            n_hops,
        )

    @property
    def n_shards(self) -> int:
        """The number of shards, which is also the number of relays per hop."""
        return self.fan_out**self.n_hops

    def deal(self, keys: np.ndarray, sender: int, hop: int) -> dict[int, np.ndarray]:
        """Hash-partition the keys, returning each receiver's key indices in ascending order."""
        hashes = reduce(lambda acc, words: mix64(acc ^ words), keys, np.uint64(0))
        stride = self.fan_out ** (self.n_hops - 1 - hop)
        prefixes = (hashes % self.n_shards // stride).astype(
            np.min_scalar_type(self.n_shards)
        )
        order = np.argsort(prefixes, kind="stable")
        suffix = sender % stride
        return {
            int(prefixes[order[run.start]]) * stride + suffix: order[run]
            for run in group_slices(prefixes[order])
        }


@dataclass(frozen=True)
class NgramTable:
    """A sharded table with one `SHARDS_SCHEMA` row per non-empty shard and `n_values` values per key."""

    shards: DataFrame
    n_values: int


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a 64-bit matrix with zstd, byte-shuffling it first to group bytes of equal significance."""
    height, width = matrix.shape
    element_bytes = (
        np.ascontiguousarray(matrix).view(np.uint8).reshape(height, width, _WORD_BYTES)
    )
    planes = np.ascontiguousarray(element_bytes.transpose(0, 2, 1)).reshape(
        height * _WORD_BYTES, width
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    chunks = [bytes([height])]
    for plane in planes:
        # Flush a block after each byte plane so that it gets its own entropy code.
        chunks += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def decompress_matrix(payload: bytes, dtype: type = np.float64) -> np.ndarray:
    """Decompress the output of `compress_matrix`."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], _WORD_BYTES, -1
    )
    return np.stack([planes[:, byte] for byte in range(_WORD_BYTES)], axis=2).view(
        dtype
    )[:, :, 0]


def compress_keys(keys: np.ndarray) -> bytes:
    """Delta-encode the first row of sorted keys, then compress them with `compress_matrix`."""
    return compress_matrix(
        np.vstack([np.diff(keys[0], prepend=np.uint64(0)), keys[1:]])
    )


def decompress_keys(payload: bytes) -> np.ndarray:
    """Decompress the output of `compress_keys`."""
    keys = decompress_matrix(payload, np.uint64)
    keys[0] = np.cumsum(keys[0])
    return keys


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each input key's index among them."""
    inverse, n_unique = _word_ranks(keys[0])
    for words in keys[1:]:
        ranks, n_ranks = _word_ranks(words)
        inverse, n_unique = _dense_ranks(inverse * n_ranks + ranks, n_unique * n_ranks)
    unique_indices = np.empty(n_unique, np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return keys.take(unique_indices, axis=1), inverse


def totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by key, returning the sorted unique keys and their sums."""
    unique_keys, inverse = distinct(keys)
    return unique_keys, np.stack(
        [np.bincount(inverse, row, unique_keys.shape[1]) for row in values]
    )


def build_partial_sums(
    keys: np.ndarray, values: np.ndarray, router: ShardRouter
) -> pa.RecordBatch:
    """Pre-aggregate entries into `SHARDS_SCHEMA` rows for `merge_partial_sums`. Must be called in a Spark task."""
    # Use the partition id as the sender so that a retried task routes each key the same way.
    return _partition_entries(
        *totals(keys, values), router, TaskContext.get().partitionId(), hop=0
    )


def merge_partial_sums(
    partial_sums: DataFrame,
    router: ShardRouter,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
    hop: int = 0,
) -> DataFrame:
    """Merge partial sums by key into table shards, applying `finalize` to the summed values."""
    is_last_hop = hop + 1 == router.n_hops

    def merge(group: pa.Table) -> pa.Table:
        # Sort to fix the order of addition, keeping floating-point sums deterministic.
        payloads = sorted(zip(group["keys"].to_pylist(), group["values"].to_pylist()))
        keys, values = totals(
            np.hstack([decompress_keys(keys) for keys, _ in payloads]),
            np.hstack([decompress_matrix(sums) for _, sums in payloads]),
        )
        if not is_last_hop:
            return pa.table(
                _partition_entries(
                    keys, values, router, group["shard"][0].as_py(), hop + 1
                )
            )
        return pa.table(
            {
                "shard": group["shard"][:1],
                "keys": [compress_keys(keys)],
                "values": [compress_matrix(finalize(values))],
            }
        )

    merged = partial_sums.groupBy("shard").applyInArrow(merge, SHARDS_SCHEMA)
    return (
        merged if is_last_hop else merge_partial_sums(merged, router, finalize, hop + 1)
    )


def lookup_blocks(
    blocks: DataFrame,
    n_blocks: int,
    tables: Sequence[NgramTable],
    router: ShardRouter,
    get_keys: Callable[[Record], Sequence[np.ndarray]],
    finalize: Callable[[Record, list[np.ndarray]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Look up each block's keys in `tables` and compute its result with `finalize`.

    `blocks` must be materialized, with unique, evenly distributed ids in `block`. `get_keys` returns a block's
    keys for each table, duplicates allowed, and `finalize` receives their values in the same order, with zeros
    for missing keys. Responses omit the keys because each block can recompute them.
    """
    # Replicate a small model so that a large corpus does not overload its few shards.
    n_replicas = max(1, math.ceil(n_blocks / router.n_shards / _BLOCKS_PER_SHARD))

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in records(batches):
            replica_id = block["block"] // router.n_shards % n_replicas
            for table_id, keys in enumerate(get_keys(block)):
                yield _build_requests(
                    keys, router, 0, replica_id, table_id, block["block"]
                )

    def finalize_block(group: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = group.to_pylist()
        values = [
            _gather_responses(
                keys,
                router,
                0,
                block["block"],
                responses.filter(pc.equal(responses["table"], table_id)),
            )
            for table_id, keys in enumerate(get_keys(block))
        ]
        return pa.table(finalize(block, values))

    shard_dfs = [
        table.shards.withColumn("table", lit(table_id).cast("long"))
        for table_id, table in enumerate(tables)
    ]
    replica_ids = explode(
        sequence(lit(0).cast("long"), lit(n_replicas - 1).cast("long"))
    )
    entries = reduce(DataFrame.union, shard_dfs).withColumn("copy", replica_ids)
    requests = map_batches(blocks, emit_requests, _MESSAGES_SCHEMA)
    responses = _serve_requests(
        requests, entries, [table.n_values for table in tables], router, hop=0
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(finalize_block, schema)
    )


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    """Yield rows as dictionaries, converting one at a time because rows are large."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def _word_ranks(codes: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each word code's zero-based dense rank and the distinct count. Only large codes need sorting."""
    is_large = codes >= _SMALL_CODE_LIMIT
    slots = np.where(is_large, 0, codes).astype(np.intp)
    slots[is_large] = (
        slots.max() + 1 + np.unique(codes[is_large], return_inverse=True)[1]
    )
    is_used = np.zeros(slots.max() + 1, bool)
    is_used[slots] = True
    used_slots = np.flatnonzero(is_used)
    rank_by_slot = np.empty(len(is_used), np.intp)
    rank_by_slot[used_slots] = np.arange(len(used_slots))
    return rank_by_slot.take(slots), len(used_slots)


def _dense_ranks(numbers: np.ndarray, upper_bound: int) -> tuple[np.ndarray, int]:
    """Return each number's zero-based dense rank and the distinct count. Numbers must be below `upper_bound`."""
    index_bits = len(numbers).bit_length()
    if upper_bound.bit_length() + index_bits < 64:
        # np.sort is several times faster than np.argsort, so pack each number's index into the low bits.
        packed = np.sort(numbers << index_bits | np.arange(len(numbers)))
        order = packed & (1 << index_bits) - 1
        sorted_numbers = packed >> index_bits
    else:
        order = np.argsort(numbers)
        sorted_numbers = numbers[order]
    is_new = np.diff(sorted_numbers, prepend=-1) != 0
    ranks = np.empty(len(numbers), np.intp)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks, int(is_new.sum())


def _partition_entries(
    keys: np.ndarray, values: np.ndarray, router: ShardRouter, sender: int, hop: int
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard,
                "keys": compress_keys(keys.take(indices, axis=1)),
                "values": compress_matrix(values.take(indices, axis=1)),
            }
            for shard, indices in router.deal(keys, sender, hop).items()
        ]
    )


def _build_requests(
    keys: np.ndarray, router: ShardRouter, hop: int, copy: int, table: int, sender: int
) -> pa.RecordBatch:
    unique_keys, _ = distinct(keys)
    header = {"copy": copy, "table": table, "sender": sender}
    return pa.RecordBatch.from_pylist(
        [
            {
                **header,
                "shard": shard,
                "content": compress_keys(unique_keys.take(indices, axis=1)),
            }
            for shard, indices in router.deal(unique_keys, sender, hop).items()
        ]
    )


def _gather_responses(
    keys: np.ndarray, router: ShardRouter, hop: int, sender: int, responses: pa.Table
) -> np.ndarray:
    """Return the values for `keys` in input order, given the responses to their `_build_requests` messages."""
    unique_keys, inverse = distinct(keys)
    indices_by_shard = router.deal(unique_keys, sender, hop)
    payloads = dict(
        zip(responses["shard"].to_pylist(), responses["content"].to_pylist())
    )
    positions = np.empty(unique_keys.shape[1], np.intp)
    positions[np.concatenate(list(indices_by_shard.values()))] = np.arange(
        len(positions)
    )
    return np.hstack(
        [decompress_matrix(payloads[shard]) for shard in indices_by_shard]
    ).take(positions[inverse], axis=1)


def _serve_requests(
    requests: DataFrame,
    entries: DataFrame,
    n_values: Sequence[int],
    router: ShardRouter,
    hop: int,
) -> DataFrame:
    """Return a response for each lookup request.

    Shards respond from their entries. Relays merge and forward requests, then split the responses by sender.
    """
    is_last_hop = hop + 1 == router.n_hops

    def forward_requests(group: pa.Table) -> pa.Table:
        keys = np.hstack(
            [decompress_keys(payload) for payload in group["content"].to_pylist()]
        )
        return pa.table(
            _build_requests(
                keys, router, hop + 1, *[group[name][0].as_py() for name in _RECEIVER]
            )
        )

    def build_responses(group: pa.Table, source: pa.Table) -> pa.Table:
        if not group.num_rows:
            return group
        requested_keys = [
            decompress_keys(payload) for payload in group["content"].to_pylist()
        ]
        if is_last_hop:
            values = _lookup_shard_values(
                np.hstack(requested_keys), source, n_values[group["table"][0].as_py()]
            )
        else:
            values = _gather_responses(
                np.hstack(requested_keys),
                router,
                hop + 1,
                group["shard"][0].as_py(),
                source,
            )
        bounds = itertools.pairwise(
            sizes_to_offsets([keys.shape[1] for keys in requested_keys])
        )
        payloads = pa.array(
            [compress_matrix(values[:, start:stop]) for start, stop in bounds]
        )
        return group.drop_columns("content").append_column("content", payloads)

    if is_last_hop:
        sources = entries.groupBy(*_RECEIVER)
    else:
        forwarded = requests.groupBy(*_RECEIVER).applyInArrow(
            forward_requests, _MESSAGES_SCHEMA
        )
        sources = _serve_requests(
            forwarded, entries, n_values, router, hop + 1
        ).groupBy(*_SENDER)
    return (
        requests.groupBy(*_RECEIVER)
        .cogroup(sources)
        .applyInArrow(build_responses, _MESSAGES_SCHEMA)
    )


def _lookup_shard_values(
    keys: np.ndarray, shard: pa.Table, n_values: int
) -> np.ndarray:
    """Look up `keys` in a shard, returning zeros for missing keys. `shard` has one row, or none if it is empty."""
    if not shard.num_rows:
        return np.zeros((n_values, keys.shape[1]))
    unique_keys, inverse = distinct(
        np.hstack([keys, decompress_keys(shard["keys"][0].as_py())])
    )
    values = np.zeros((n_values, unique_keys.shape[1]))
    values[:, inverse[keys.shape[1] :]] = decompress_matrix(shard["values"][0].as_py())
    return values.take(inverse[: keys.shape[1]], axis=1)
