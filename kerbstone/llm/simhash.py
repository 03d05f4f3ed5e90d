"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, one segment differs in
at most one bit. Such segments are equal once that bit is replaced by a wildcard, so an equi-join
on the single-wildcard variants finds every candidate, and the full fingerprints are then compared. See
Zhang et al., "HmSearch: An Efficient Hamming Distance Query Processing Algorithm" (2013).

Fingerprints are deduplicated first, and variants are generated per distinct segment value, so no
signature has more than two entries. Documents are grouped by the connected components of the match graph.
Fingerprints, edges and components use shuffle joins regardless of size and are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from kerbstone.llm.batches import (
    WordBatch,
    make_batched_udf,
    map_batches,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    raw_bytes,
)
from kerbstone.llm.id_flags import IdBitmap
from kerbstone.operators.components import (
    COMPONENTS_SCHEMA,
    connected_components,
    union_find,
)
from kerbstone.operators.dedup import first_per_key
from kerbstone.operators.joins import shuffle_lookup_join
from kerbstone.runtime.session import get_compute_partition_count
from kerbstone.runtime.snapshots import Snapshot, snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Segment values with more fingerprints than this are hot buckets. Two hot buckets are not compared pairwise.
CROWDED = 16
# Contract the graph until at most this many edges remain, which a single task can process in about 100 MB.
TASK_LINKS = 500_000

_BITS = 64
_HASH_SEED = 42
_MAX_SUPPORTED_DISTANCE = 4
_SEGMENT_KEYS = ("mask", "value")


def fingerprint(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased, including duplicates. Text with
    fewer than `shingle_words` words forms a single shingle, and null or blank text has a fingerprint of zero.
    """
    return make_batched_udf(
        spark,
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "bigint",
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the connected component's smallest id) for each input row.

    Texts are hashed in full regardless of length, and blank texts are grouped like any others. Duplicate rows
    are preserved, sharing an id does not connect rows, and a group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the smallest id and breaking ties by row hash.

    Texts are joined only with flags for dropped or duplicate ids, so they are not shuffled unless the flags
    are too large to broadcast. Edge cases are handled as in `near_duplicate_groups`.
    """
    members = snapshot(_assign_duplicate_groups(docs, shingle_words, max_distance))
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    id_stats = members.rows.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.max(is_canonical).alias("leads")
    )
    flags = IdBitmap.of(
        id_stats.filter("n_rows > 1 OR NOT leads"),
        affected=lit(True),
        shared=F.col("leads"),
    )
    flagged_df = flags.added_to(docs.select("doc_id", struct("*").alias("row")))
    unaffected_df = flagged_df.filter("NOT affected").select("row.*")
    if not flags.count("shared"):
        return unaffected_df

    # A duplicate id does not identify the canonical row, so recompute the fingerprints for those rows.
    fingerprint_col = fingerprint(docs.sparkSession, F.col("row.text"), shingle_words)
    ambiguous_df = flagged_df.filter("shared").select(
        "doc_id", fingerprint_col.alias("fingerprint"), "row"
    )
    canonical_df = shuffle_lookup_join(
        ambiguous_df,
        members.rows.filter(is_canonical).distinct(),
        ["doc_id", "fingerprint"],
        "inner",
    )
    return unaffected_df.union(
        first_per_key(
            canonical_df, [F.col("group")], [xxhash64(to_json("row"))]
        ).select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: Snapshot, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges (a, b) between distinct fingerprints so that a path connects any two within `max_distance` bits."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be between 0 and {_MAX_SUPPORTED_DISTANCE} bits"
        )
    n_segments = max_distance // 2 + 1
    bounds = [_BITS * i // n_segments for i in range(n_segments + 1)]
    masks = _long_array_literal(
        [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    )
    segments = fingerprints.rows.select("fingerprint", explode(masks).alias("mask"))
    segments = segments.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    values = snapshot(
        segments.groupBy(*_SEGMENT_KEYS).agg((count("*") > CROWDED).alias("crowded"))
    )
    segments = snapshot(
        shuffle_lookup_join(segments, values.rows, _SEGMENT_KEYS, "inner")
    ).rows

    # Probing only from non-hot buckets bounds the number of candidates per fingerprint on the other side.
    probes = segments.filter("NOT crowded").join(
        _expand_segment_neighbours(values).hint("merge"), list(_SEGMENT_KEYS)
    )
    probes = probes.selectExpr("mask", "near AS value", "fingerprint AS a")
    candidates = shuffle_lookup_join(
        segments.withColumnRenamed("fingerprint", "b"), probes, _SEGMENT_KEYS, "inner"
    )
    verified = candidates.filter(
        bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    )

    hot_segments = segments.filter("crowded")
    edges = verified.select("a", "b").union(
        _build_hot_bucket_edges(
            hot_segments.select("fingerprint").distinct(), max_distance
        )
    )
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _expand_segment_neighbours(values: Snapshot) -> DataFrame:
    """Return (mask, value, near) rows pairing each non-hot segment value with all values within one bit of it."""
    repartitioned = values.rows.repartition(
        get_compute_partition_count(
            values.rows.sparkSession, values.n_rows * _BITS // 2
        )
    )
    variants = (
        repartitioned.withColumn(
            "wildcard", explode(_long_array_literal([1 << bit for bit in range(_BITS)]))
        )
        .filter(F.col("mask").bitwiseAND(F.col("wildcard")) != 0)
        .withColumn("variant", F.col("value").bitwiseOR(F.col("wildcard")))
    )
    is_bit_set = F.col("value") == F.col("variant")
    set_bit_variants = variants.filter(is_bit_set).selectExpr(
        "wildcard", "variant", "crowded AS other_crowded"
    )
    # Force a sort-merge join: Spark estimates the variants to be no larger than their input and might broadcast them.
    pairs = variants.filter(~is_bit_set).join(
        set_bit_variants.hint("merge"), ["wildcard", "variant"]
    )
    symmetric_pairs = pairs.selectExpr(
        "mask",
        "stack(2, value, variant, crowded, variant, value, other_crowded) AS (value, near, crowded)",
    )
    return symmetric_pairs.union(
        values.rows.selectExpr("mask", "value", "value", "crowded")
    ).filter("NOT crowded")


def _build_hot_bucket_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build exact edges in linear time by grouping fingerprints on their bit-flip variants.

    Nearby fingerprints share a variant when each flips up to half of `max_distance` bits, rounded up.
    All fingerprints sharing a variant are connected to one hub that needed at most `max_distance // 2` flips.
    """
    flip_counts = range(-(-max_distance // 2) + 1)
    flip_masks = _long_array_literal(
        [
            sum(1 << bit for bit in bits)
            for n in flip_counts
            for bits in combinations(range(_BITS), n)
        ]
    )
    variant_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.min(
        when(bit_count("flip") <= max_distance // 2, F.col("fingerprint"))
    ).over(variant_window)
    variants = fingerprints.withColumn("flip", explode(flip_masks))
    return variants.select(hub.alias("a"), F.col("fingerprint").alias("b")).filter(
        "a != b"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (doc_id, fingerprint, group, component_id) rows, where `group` is a representative fingerprint."""
    fingerprint_col = fingerprint(
        docs.sparkSession, F.col("text"), shingle_words
    ).alias("fingerprint")
    members = snapshot(docs.select("doc_id", fingerprint_col)).rows
    fingerprints = snapshot(
        members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance), _solve_components_in_task
    )

    joined = fingerprints.rows.join(
        components.rows.toDF("fingerprint", "group").hint("merge"),
        "fingerprint",
        "left",
    )
    grouped = snapshot(
        joined.withColumn("group", coalesce("group", "fingerprint"))
    ).rows
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return shuffle_lookup_join(
        members,
        shuffle_lookup_join(grouped.drop("first_id"), component_ids, ["group"]),
        ["fingerprint"],
    )


def _solve_components_in_task(links: Snapshot) -> Snapshot | None:
    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots = union_find(
            edge
            for batch in batches
            for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist())
        )
        yield pa.record_batch(
            [np.fromiter(col, np.int64) for col in (roots, roots.values())],
            ["node", "component"],
        )

    if links.n_rows > TASK_LINKS:
        return None
    return snapshot(
        map_batches(links.rows.coalesce(1), find_components, COMPONENTS_SCHEMA)
    )


def _long_array_literal(unsigned: list[int]) -> Column:
    signed = np.array(unsigned, np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{number}L' for number in signed)})")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordBatch.of(texts)
    word_bytes, sizes = raw_bytes(words.values)
    buffer = np.insert(word_bytes, np.cumsum(sizes), ord(" ")).tobytes()
    word_offsets = sizes_to_offsets(sizes + 1)

    n_shingles = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_idx = parent_indices(n_shingles)
    start_word = sizes_to_offsets(words.counts)[text_idx] + local_indices(n_shingles)
    stop_word = start_word + np.minimum(words.counts, shingle_words)[text_idx]
    spans = zip(
        word_offsets[start_word].tolist(), (word_offsets[stop_word] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:stop], _HASH_SEED) for start, stop in spans],
        np.uint64,
    )

    has_words = n_shingles > 0
    shingle_offsets = sizes_to_offsets(n_shingles)[:-1][has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in map(np.uint64, range(_BITS)):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), shingle_offsets)
        fingerprints[has_words] |= (2 * bit_counts > n_shingles[has_words]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)
