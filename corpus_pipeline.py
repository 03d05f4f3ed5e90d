"""Pipeline that converts raw documents into packed training sequences.

Filters documents with the quality classifier and quality rules, keeps one document per near-duplicate
cluster, then tokenises and packs the remaining documents. See `kerbstone.llm.stages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.llm import stages

STAGES = [
    ("quality_classifier", stages.filter_by_classifier),
    ("quality_rules", stages.filter_by_rules),
    ("near_duplicates", stages.deduplicate),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage is written as Parquet to `output` (default: the shared scratch directory) and read back.
    """
    return stages.run_stages(spark, STAGES, sf_dir, output)
