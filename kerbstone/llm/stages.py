"""Pipeline stages that turn raw documents into training sequences, each a function of (spark, docs, data_dir).

Each stage fits any model it needs on its input documents and the `labels` table in the data directory. All
stages except `pack` return a subset of the input rows with all columns preserved. See the underlying
operators for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from kerbstone.llm.bpe import BpeTokenizer, resolve_tokenizer_path
from kerbstone.llm.expressions import assign_fold
from kerbstone.llm.id_flags import IdBitmap
from kerbstone.llm.packing import pack_documents
from kerbstone.llm.quality_classifier import QualityClassifier
from kerbstone.llm.quality_rules import LikelihoodRatio, filter_by_quality
from kerbstone.llm.simhash import drop_near_duplicates
from kerbstone.runtime.files import require_empty_folder, get_size_bytes
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.snapshots import snapshot
from kerbstone.runtime.writing import write_table
from kerbstone.sources.tables import read_table, table_path

CLASSIFIER_TEST_FOLD = 0
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1

_LEAST_TASK_BYTES = 2**20
_ROW_GROUP_BYTES = 128 * 2**20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`. Text processing is CPU-heavy, so a small table with few files is repartitioned across cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = get_size_bytes(spark, table_path(data_dir, "documents"))
    n_partitions = min(n_cores, n_bytes // _LEAST_TASK_BYTES)
    if n_bytes > _ROW_GROUP_BYTES or len(docs.inputFiles()) >= n_partitions:
        return docs
    return snapshot(docs.repartition(n_partitions)).rows


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output: str | None = None,
) -> DataFrame:
    """Run the named stages on `documents`, writing each result and reading it back.

    Results are written under `output`, which must be new or empty, or to a scratch path by default.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    require_empty_folder(spark, output_dir)
    docs = read_documents(spark, data_dir)
    for name, stage in stages:
        docs, n_rows, _ = write_table(
            stage(spark, docs, data_dir), f"{output_dir}/{name}"
        )
        log.info("%s gave %d rows", name, n_rows)
    return docs


def fit_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier, excluding the labels in the test fold."""
    labels = read_table(spark, data_dir, "labels")
    return QualityClassifier.fit(
        docs, labels.filter(assign_fold(col("doc_id")) != CLASSIFIER_TEST_FOLD)
    )


def fit_likelihood_ratio(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> LikelihoodRatio:
    """Fit the likelihood ratio of the documents labelled good to the full corpus."""
    positive_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND doc_id IS NOT NULL"
    )
    flagged_docs = IdBitmap.of(positive_labels, trusted=lit(True)).added_to(
        docs.select("doc_id", "text")
    )
    return LikelihoodRatio.fit(flagged_docs, col("trusted"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the documents that the quality classifier accepts, or all documents if there are no labels."""
    return fit_classifier(spark, docs, data_dir).keep_good(docs)


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that meet the length, repetition and likelihood ratio thresholds."""
    return filter_by_quality(docs, fit_likelihood_ratio(spark, docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group."""
    return drop_near_duplicates(docs)


def pack(
    spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack the documents into 2048-token sequences, and return each chunk with its token ids and their CRC-32."""
    tokenizer = BpeTokenizer.load(
        spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )
