"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its nearest buckets. Queries and
vectors are cogrouped by bucket and split into tiles of bounded size. Each tile scores its candidates
exactly and emits only the top k per query. Tables are searched a few at a time to limit how many
copies of the vectors are shuffled at once. The number of probes is calibrated by measuring recall
against brute-force search on a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from kerbstone.llm.batches import map_batches, local_indices
from kerbstone.llm.cross_polytope import CrossPolytopeHash
from kerbstone.llm.shuffles import shuffle_cleanup
from kerbstone.operators.joins import can_broadcast, lookup_join
from kerbstone.runtime.snapshots import Snapshot, create_local_table, snapshot

# Buckets with more vectors or more queries than this are split into tiles.
TILE_ROWS = 4096
# Each table uses as many polytopes as possible while averaging at least this many vectors per bucket.
# Probing one more bucket costs about as much as scoring this many candidates.
MIN_BUCKET_ROWS = 256
# Fall back to exact search if this many probes per table do not reach the target recall.
MAX_PROBES = 1024

_ROW_BATCH_SIZE = 256
_INDEX_BATCH_SIZE = 32_768
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_HITS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_TILE_KEYS = ("bucket", "query_part", "vector_part")

log = logging.getLogger(__name__)


class Calibration(NamedTuple):
    """The number of probes per table and the recall it achieved on the sampled queries."""

    n_probes: int
    recall: float


@dataclass(frozen=True)
class NeighbourIndex:
    """Top-`k` nearest neighbour index over (vec_id, embedding) rows. Queries use the same schema.

    On both sides, rows are dropped if the id is null or the vector is null, all zeros, or contains a null
    or non-finite value. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors
    are zero-padded, other columns are ignored, and an empty table yields no neighbours.
    """

    vectors: Snapshot
    hashing: CrossPolytopeHash
    k: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, k: int, n_tables: int = 8, seed: int = 0
    ) -> NeighbourIndex:
        """Build an index over all valid embeddings."""
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        valid_embeddings = _filter_valid_embeddings(
            embeddings, squared_norm.alias("squares")
        )
        # Ties go to the smaller id, so keep only the first k identical vectors, plus one in case of a self-match.
        vectors = _top_n_per_key(valid_embeddings, "embedding", "vec_id", k + 1)
        n_rows, max_norm = vectors.rows.agg(count("*"), sqrt(F.max("squares"))).first()
        hashing = CrossPolytopeHash(
            vectors.figures["dimensions"] or 1, max_norm or 1.0, n_tables, seed=seed
        )
        n_polytopes = max(
            1, int(math.log(max(1, n_rows / MIN_BUCKET_ROWS), hashing.n_axes))
        )
        return cls(
            vectors.narrowed(vectors.rows.drop("squares")),
            replace(hashing, n_polytopes=n_polytopes),
            k,
        )

    def search(
        self,
        queries: DataFrame,
        min_recall: float = 0.96,
        n_sampled: int = 200,
        tables_per_pass: int = 2,
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours as (query_id, rank, vec_id, score).

        If there are fewer than `k` other rows, all are returned. Scores are exact double-precision inner
        products, with ties broken by the smaller id. Queries with too few candidates fall back to exact
        search. Lowering `tables_per_pass` uses less disk and more Spark jobs without changing the result.
        """
        if tables_per_pass < 1:
            raise ValueError("a pass must search at least one table")
        valid_queries = _filter_valid_embeddings(queries)
        if (valid_queries.figures["dimensions"] or 0) > self.hashing.dimensions:
            widened_index = replace(
                self,
                hashing=replace(
                    self.hashing, dimensions=valid_queries.figures["dimensions"]
                ),
            )
            return widened_index.search(
                valid_queries.rows, min_recall, n_sampled, tables_per_pass
            )
        n_probes, recall = self.calibrate(valid_queries.rows, min_recall, n_sampled)
        log.info(
            "%d probes in each table give a sampled recall of %.3f", n_probes, recall
        )
        if recall < min_recall:
            return self._exact(valid_queries)

        hits = self._probed(valid_queries.rows, n_probes, tables_per_pass)
        complete_ids = hits.filter(col("rank") == self.k).select(
            col("query_id").alias("vec_id")
        )
        incomplete_queries = snapshot(
            valid_queries.rows.join(complete_ids, "vec_id", "left_anti")
        )
        if not incomplete_queries.n_rows:
            return hits
        complete_hits = hits.join(
            complete_ids.withColumnRenamed("vec_id", "query_id"),
            "query_id",
            "left_semi",
        )
        return complete_hits.unionByName(self._exact(incomplete_queries))

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Like `search`, but compare every query with every row using tiled brute-force search."""
        return self._exact(_filter_valid_embeddings(queries))

    def calibrate(
        self, queries: DataFrame, min_recall: float, n_sampled: int
    ) -> Calibration:
        """Find the minimum number of probes that reaches `min_recall` on `n_sampled` valid queries.

        The ground truth is computed in one pass over all vectors. At most `n_sampled * k` rows are collected.
        """
        hashing, k = self.hashing, self.k
        sample = (
            queries.orderBy(xxhash64("vec_id"))
            .limit(n_sampled)
            .toArrow()
            .sort_by("vec_id")
        )
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = _to_matrix(sample, hashing.dimensions)
        no_thresholds = np.full(len(query_ids), np.nan)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                vectors = _to_matrix(batch, hashing.dimensions)
                for query_idx, vec_idx, scores in _top_k_pairs(
                    query_ids, query_vectors, ids, vectors, k, no_thresholds
                ):
                    hits = {
                        "query_id": query_ids[query_idx],
                        "vec_id": ids[vec_idx],
                        "score": scores,
                    }
                    yield pa.record_batch(
                        {
                            **hits,
                            "buckets": _to_list_array(
                                hashing.buckets(vectors[vec_idx])
                            ),
                        }
                    )

        hits = map_batches(
            self.vectors.rows, search_batches, f"{_HITS_SCHEMA}, buckets array<bigint>"
        )
        ground_truth = _rank_hits(hits, k).select("query_id", "buckets").toArrow()
        if not ground_truth.num_rows:
            return Calibration(1, 1.0)
        probe_limit = min(MAX_PROBES, hashing.n_buckets)
        probes = dict(
            zip(query_ids.tolist(), hashing.probes(query_vectors, probe_limit))
        )
        n_found = np.zeros(probe_limit)
        for query_id, buckets in zip(
            ground_truth["query_id"].to_pylist(), ground_truth["buckets"].to_pylist()
        ):
            n_found += np.maximum.accumulate(
                (probes[query_id] == np.array(buckets)[:, None]).any(axis=0)
            )
        recalls = n_found / ground_truth.num_rows
        n_probes = min(int(np.searchsorted(recalls, min_recall)) + 1, probe_limit)
        return Calibration(n_probes, float(recalls[n_probes - 1]))

    def _probed(
        self, queries: DataFrame, n_probes: int, tables_per_pass: int
    ) -> DataFrame:
        """Return a materialized DataFrame of each query's ranked top-k hits from its probed buckets.

        Each query's current k-th best score becomes its score threshold (`floor`) in the next pass, so
        later tiles emit very few rows.
        """
        spark = queries.sparkSession
        hashing = self.hashing
        k = self.k
        vectors = _explode_buckets(
            snapshot(
                _with_buckets(
                    self.vectors.rows, hashing, hashing.buckets, hashing.n_tables
                )
            ).rows
        )
        query_probes = snapshot(
            _with_buckets(
                queries,
                hashing,
                lambda rows: hashing.probes(rows, n_probes),
                hashing.n_tables * n_probes,
            )
        ).rows
        part_counts = _parts_per_bucket(_explode_buckets(query_probes), vectors)
        top_hits = create_local_table(spark, [], f"{_HITS_SCHEMA}, rank int")
        with shuffle_cleanup(spark):
            for start in range(0, hashing.n_tables, tables_per_pass):
                in_pass = expr(f"bucket DIV {hashing.n_buckets}").between(
                    start, start + tables_per_pass - 1
                )
                thresholds = top_hits.rows.filter(col("rank") == k).selectExpr(
                    "query_id AS vec_id", "score AS floor"
                )
                bucketed_queries = _explode_buckets(
                    lookup_join(query_probes, top_hits.narrowed(thresholds), ["vec_id"])
                )
                hits = _search_tiles(
                    bucketed_queries.filter(in_pass),
                    vectors.filter(in_pass),
                    part_counts,
                    k,
                )
                top_hits = snapshot(
                    _select_top_hits(hits.unionByName(top_hits.rows.drop("rank")), k)
                )
        return top_hits.rows

    def _exact(self, queries: Snapshot) -> DataFrame:
        query_df, vector_df = (
            side.rows.withColumn("bucket", lit(0).cast("long"))
            for side in (queries, self.vectors)
        )
        query_df = query_df.withColumn("floor", lit(None).cast("double"))
        return _select_top_hits(
            _search_tiles(
                query_df, vector_df, _parts_per_bucket(query_df, vector_df), self.k
            ),
            self.k,
        )


def _filter_valid_embeddings(embeddings: DataFrame, *extra_cols: Column) -> Snapshot:
    """Snapshot the valid embeddings, deduplicated by id, with the maximum length as the `dimensions` metric."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    valid_df = (
        embeddings.select(col("vec_id").cast("long"), "embedding")
        .filter(is_valid)
        .select("*", *extra_cols)
    )
    return _top_n_per_key(
        snapshot(valid_df, {"dimensions": F.max(size("embedding"))}),
        "vec_id",
        "embedding",
        1,
    )


def _top_n_per_key(table: Snapshot, key: str, order: str, n: int) -> Snapshot:
    """Keep the first `n` rows per `key`, sorted by `order`.

    Counting rows by key hash identifies keys that may exceed the limit. If those hashes can be broadcast,
    only their rows are shuffled. Spark also applies the limit before the shuffle, reducing skew from hot keys.
    """
    key_hash = xxhash64(key)
    counts = table.rows.groupBy(key_hash.alias("key_hash")).count()
    over_limit_keys = snapshot(counts.filter(col("count") > n).drop("count"))
    if not over_limit_keys.n_rows:
        return table

    def limit_per_key(rows: DataFrame) -> DataFrame:
        position = row_number().over(Window.partitionBy(key_hash, key).orderBy(order))
        return snapshot(
            rows.withColumn("position", position)
            .filter(col("position") <= n)
            .drop("position")
        ).rows

    if not can_broadcast(over_limit_keys):
        return table.narrowed(limit_per_key(table.rows))
    over_limit_df, within_limit_df = (
        table.rows.join(
            broadcast(over_limit_keys.rows), key_hash == col("key_hash"), how
        )
        for how in ("semi", "anti")
    )
    return table.narrowed(within_limit_df.unionByName(limit_per_key(over_limit_df)))


def _with_buckets(
    rows: DataFrame,
    hashing: CrossPolytopeHash,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    buckets_per_row: int,
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(_ROW_BATCH_SIZE, _INDEX_BATCH_SIZE // buckets_per_row)
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, batch.num_rows, step)
        ):
            buckets = bucket_fn(_to_matrix(chunk, hashing.dimensions)).reshape(
                chunk.num_rows, buckets_per_row
            )
            yield chunk.append_column("buckets", _to_list_array(buckets))

    return map_batches(
        rows, add_buckets, f"{rows.schema.toDDL()}, buckets array<bigint>"
    )


def _explode_buckets(rows: DataFrame) -> DataFrame:
    """Explode the `buckets` array into one row per `bucket`."""
    return rows.withColumn("bucket", explode("buckets")).drop("buckets")


def _parts_per_bucket(queries: DataFrame, vectors: DataFrame) -> Snapshot:
    """Compute the number of query and vector parts for each bucket that has rows on both sides."""
    sides = [
        side.select("bucket", lit(name).alias("side"))
        for side, name in zip((queries, vectors), _TILE_KEYS[1:])
    ]
    n_parts = [
        ceil(count_if(col("side") == name) / TILE_ROWS).alias(f"n_{name}s")
        for name in _TILE_KEYS[1:]
    ]
    part_counts = sides[0].union(sides[1]).groupBy("bucket").agg(*n_parts)
    return snapshot(part_counts.filter("n_query_parts > 0 AND n_vector_parts > 0"))


def _search_tiles(
    queries: DataFrame, vectors: DataFrame, part_counts: Snapshot, k: int
) -> DataFrame:
    """Return each query's top `k` hits per tile. Each query-vector pair in a bucket is in exactly one tile."""

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        part_ids = {
            salt_col: pmod(xxhash64("vec_id"), col(f"n_{salt_col}s")),
            replica_col: explode(
                sequence(lit(0).cast("long"), col(f"n_{replica_col}s") - 1)
            ),
        }
        joined = lookup_join(df, part_counts, ["bucket"], "inner")
        return joined.select(
            *df.columns, *[part_ids[name].alias(name) for name in _TILE_KEYS[1:]]
        ).groupBy(*_TILE_KEYS)

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        width = max(
            pc.max(pc.list_value_length(side["embedding"])).as_py() or 0
            for side in (query_table, vector_table)
        )
        query_ids = query_table["vec_id"].to_numpy()
        thresholds = query_table["floor"].to_numpy()
        ids = vector_table["vec_id"].to_numpy()
        pairs = _top_k_pairs(
            query_ids,
            _to_matrix(query_table, width),
            ids,
            _to_matrix(vector_table, width),
            k,
            thresholds,
        )
        hits = [
            pa.record_batch([query_ids[i], ids[j], scores], _HITS_ARROW_SCHEMA)
            for i, j, scores in pairs
        ]
        return pa.Table.from_batches(hits, _HITS_ARROW_SCHEMA)

    cogrouped = group_by_tile(queries, "query_part", "vector_part").cogroup(
        group_by_tile(vectors, "vector_part", "query_part")
    )
    return cogrouped.applyInArrow(search_tile, _HITS_SCHEMA)


def _select_top_hits(hits: DataFrame, k: int) -> DataFrame:
    return _rank_hits(hits, k).select("query_id", "rank", "vec_id", "score").distinct()


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Rank hits per query and keep the top `k` ranks.

    Duplicate pairs from different hash tables share a rank. Spark also applies the limit before the shuffle.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, vector indices, scores) for each query's top `k` vectors, excluding self-matches.

    Candidates are selected by matrix multiplication. Its rounding error depends on row position, so final
    scores are summed one component at a time to give a pair the same score in every tile.
    Vectors guaranteed to score below a query's threshold are pruned; NaN means no threshold.
    """
    if not len(ids):
        return
    components = np.ascontiguousarray(vectors.T)
    max_abs = np.abs(vectors).max(axis=0)
    for start in range(0, len(query_ids), _ROW_BATCH_SIZE):
        block = queries[start : start + _ROW_BATCH_SIZE]
        not_self = query_ids[start : start + len(block), None] != ids
        approx_scores = np.where(not_self, block @ components, -np.inf)
        tolerance = (
            4 * len(components) * np.finfo(float).eps * (np.abs(block) @ max_abs)
        )
        kth = max(len(ids) - k, 0)
        min_scores = np.fmax(
            np.partition(approx_scores, kth, axis=1)[:, kth],
            thresholds[start : start + len(block)],
        )
        query_idx, vec_idx = np.nonzero(
            not_self & (approx_scores >= (min_scores - tolerance)[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(
            np.ascontiguousarray(block.T), components
        ):
            scores += query_component[query_idx] * vector_component[vec_idx]
        top_k = np.lexsort((ids[vec_idx], -scores, query_idx))[
            local_indices(np.bincount(query_idx)) < k
        ]
        if len(top_k):
            yield start + query_idx[top_k], vec_idx[top_k], scores[top_k]


def _to_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
