"""An attention-based document quality classifier over passage features.

Labels are per document. Attention pooling lets a few low-quality passages determine the score, whereas
mean pooling would dilute them. The network is trained on a bounded sample and has about ten thousand
parameters, so scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from kerbstone.functions.columns import column
from kerbstone.llm.attention import AttentionNetwork, train_network
from kerbstone.llm.batches import (
    to_binary_array,
    make_batched_udf,
    map_texts,
    sizes_to_offsets,
    raw_bytes,
)
from kerbstone.llm.expressions import null_to_empty
from kerbstone.llm.id_flags import IdBitmap
from kerbstone.llm.passages import N_FEATURES, PassageBags, extract_passage_features
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime.files import read_json, write_json
from kerbstone.runtime.snapshots import create_local_table

# Minimum score for a document to be classified as high quality. Set low to favour recall.
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from 0 to 1 using only the text."""

    network: AttentionNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 4_000,
        max_text_bytes: int = 16 * 2**20,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the documents whose `doc_id` is labelled 0 or 1 in `labels[label_col]`.

        Examples are sampled in seeded hash order, up to `max_examples` distinct examples and
        `max_text_bytes` in total; texts are never truncated. Other label values are ignored, and a document
        with both labels is treated as 0. With no training examples, every text scores 0.5.
        """
        sample = _sample_training_examples(
            docs, labels, label_col, max_examples, max_text_bytes, seed
        )
        feature_table = map_texts(
            sample, _featurize_batch, "place bigint, label int, features binary"
        ).toArrow()
        feature_table = feature_table.sort_by("place")
        content, n_bytes = raw_bytes(feature_table["features"].combine_chunks())
        features = content.view(np.float16).reshape(-1, N_FEATURES)
        bags = PassageBags(features, n_bytes // (N_FEATURES * features.itemsize))
        return cls(train_network(bags, feature_table["label"].to_numpy(), seed))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by `save`."""
        params = read_json(spark, path)
        if params is None:
            raise FileNotFoundError(f"{path} holds no classifier")
        return cls(
            AttentionNetwork(
                **{name: np.array(weights) for name, weights in params.items()}
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network's parameters as JSON."""
        write_json(
            spark,
            path,
            {
                name: weights.tolist()
                for name, weights in self.network._asdict().items()
            },
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id`, `score`, `predicted`, `n_passages` and `top_passage` for each input row.

        `predicted` is 1 if the score is at least `threshold`. `top_passage` is the index of the passage
        with the highest attention weight; ties go to the first. Null and empty texts are scored as one empty
        passage, and long texts are not truncated. Null ids and duplicate rows are preserved, and
        other columns are ignored.
        """
        scored = docs.select(
            "doc_id", self._assessment(docs).alias("assessment")
        ).select("doc_id", "assessment.*")
        predicted = (col("score") >= threshold).cast("int").alias("predicted")
        return scored.select("doc_id", "score", predicted, "n_passages", "top_passage")

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least `threshold`, preserving all columns."""
        return docs.filter(self._assessment(docs)["score"] >= threshold)

    def _assessment(self, docs: DataFrame) -> Column:
        network = self.network

        def score_batch(texts: pa.Array) -> pa.Array:
            bags = extract_passage_features(texts)
            result = network.forward(bags)
            top_passages = [
                weights.argmax()
                for weights in np.split(result.attention, np.cumsum(bags.sizes)[:-1])
            ]
            # Round so that identical texts tie: floating-point error in a matrix product varies by batch.
            fields = [
                result.probability.round(10),
                bags.sizes,
                np.array(top_passages, np.int64),
            ]
            return pa.StructArray.from_arrays(
                fields, ["score", "n_passages", "top_passage"]
            )

        result_type = "struct<score: double, n_passages: bigint, top_passage: bigint>"
        return make_batched_udf(docs.sparkSession, score_batch, result_type)(
            col("text")
        )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_text_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample (place, label, text) rows. Selection uses ids and sizes, so only the sampled texts are shuffled."""
    valid_labels = labels.filter(
        column(label_col).isin(0, 1) & col("doc_id").isNotNull()
    )
    flags = IdBitmap.of(valid_labels, labelled=lit(True), bad=column(label_col) == 0)
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    texts = texts.withColumn("place", xxhash64(lit(seed), "doc_id", "text"))
    text_sizes = texts.select("doc_id", "place", octet_length("text").alias("n_bytes"))
    candidates = flags.added_to(text_sizes).filter("labelled").distinct()

    sampled_rows, n_bytes = [], 0
    for example in candidates.orderBy("place").take(max_examples):
        if n_bytes + example["n_bytes"] <= max_text_bytes:
            sampled_rows.append(
                (example["doc_id"], example["place"], int(not example["bad"]))
            )
            n_bytes += example["n_bytes"]
    sample_keys = create_local_table(
        docs.sparkSession, sampled_rows, "doc_id bigint, place bigint, label int"
    )
    return (
        lookup_join(texts, sample_keys, ["doc_id", "place"], "inner")
        .select("place", "label", "text")
        .distinct()
    )


def _featurize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    bags = extract_passage_features(batch["text"])
    features = np.ascontiguousarray(bags.features, np.float16)
    serialized = to_binary_array(
        features.ravel(), sizes_to_offsets(bags.sizes) * N_FEATURES * features.itemsize
    )
    yield batch.select(["place", "label"]).append_column(
        "features", serialized.cast(pa.binary())
    )
