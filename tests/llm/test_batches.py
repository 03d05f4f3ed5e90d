"""Tests for caching objects in Python workers across tasks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import col

from kerbstone.llm import batches
from tests.comparing import values


def test_worker_cache_persists_until_non_caching_udf_runs(spark):
    def is_cache_hit(texts):
        build_calls = []
        batches.get_or_build_cached(b"model", build_calls.append)
        return pa.array([not build_calls] * len(texts))

    def collect_cache_hits(uses_cache):
        n_tasks = 8 * spark.sparkContext.defaultParallelism
        cache_hit_udf = batches.make_batched_udf(
            spark, is_cache_hit, "boolean", uses_resident=uses_cache
        )
        return values(
            spark.range(n_tasks, numPartitions=n_tasks),
            cache_hit_udf(col("id").cast("string")),
        )

    assert any(collect_cache_hits(uses_cache=True))
    assert not any(collect_cache_hits(uses_cache=False))
