"""Train, save and apply MLlib tree classifiers reproducibly.

Duplicate training rows are merged into one weighted example, which shrinks a large table of
low-cardinality features by orders of magnitude. Examples are partitioned and sorted by value and their
weights sum exactly, so the model does not depend on the input's row order or partitioning.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from kerbstone.functions.columns import columns
from kerbstone.models.inputs import ENCODING_FOLD_COLUMN, InputCoding
from kerbstone.runtime.files import read_json, write_json
from kerbstone.runtime.session import run_concurrently
from kerbstone.runtime.snapshots import snapshot

_EXAMPLES_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8
_WEIGHT_STEP = 2.0**-10
_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        DecisionTreeClassificationModel,
        RandomForestClassificationModel,
    )
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted classifier with its feature encoder and per-class training row counts."""

    classifier: DecisionTreeClassificationModel | RandomForestClassificationModel
    coding: InputCoding
    class_rows: Sequence[int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by `save`."""
        metadata = read_json(spark, f"{path}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"no complete model at {path}")
        folder = f"{path}/{metadata['version']}"
        classifier = _MODEL_CLASSES[metadata["kind"]].load(f"{folder}/classifier")
        return cls(classifier, InputCoding.load(spark, folder), metadata["class_rows"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier and encoder to a new version folder, then point `model.json` at it.

        Previous versions are never deleted, so they survive a failed save and stay valid for active readers.
        """
        version = f"version-{uuid.uuid4().hex[:12]}"
        folder = f"{path}/{version}"
        run_concurrently(
            spark,
            lambda: self.classifier.save(f"{folder}/classifier"),
            lambda: self.coding.save(folder),
        )
        metadata = {
            "version": version,
            "kind": type(self.classifier).__name__,
            "class_rows": self.class_rows,
        }
        write_json(spark, f"{path}/model.json", metadata)

    @property
    def split_shares(self) -> dict[str, float]:
        """Feature importances in input order, as each feature's share of the total impurity decrease."""
        return dict(
            zip(
                self.coding.neutral,
                self.classifier.featureImportances.toArray().tolist(),
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted`, the class index, and `chances`, an array of class probabilities."""
        return self.predict_coded(self.coding.with_inputs(df))

    def predict_coded(self, df: DataFrame) -> DataFrame:
        """Like `predict`, for a DataFrame that already has the encoded `inputs` column."""
        predictions = self.classifier.transform(
            df.withColumn("features", array_to_vector("inputs"))
        )
        return predictions.select(
            *columns(name for name in df.columns if name != "inputs"),
            col("prediction").cast("int").alias("predicted"),
            vector_to_array("probability").alias("chances"),
        )


def build_training_examples(
    df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Return (features..., coding_fold, target, n_rows) for rows with a non-null `target`, a zero-based class index.

    `df` must have a `coding_fold` column. `weight` is an integer frequency weight and defaults to 1.
    """
    n_rows = lit(1) if weight is None else weight
    labelled_df = df.filter(target.isNotNull())
    return labelled_df.select(
        *columns(feature_cols),
        ENCODING_FOLD_COLUMN,
        target.alias("target"),
        n_rows.alias("n_rows"),
    )


def merge_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Merge duplicate examples by summing `n_rows`, and materialise the result."""
    group_cols = columns(examples.drop("n_rows").columns)
    return snapshot(
        examples.groupBy(*group_cols).agg(F.sum("n_rows").alias("n_rows"))
    ).rows


def train(
    estimator: DecisionTreeClassifier | RandomForestClassifier,
    examples: DataFrame,
    n_classes: int,
    *,
    equal_class_weights: bool = False,
) -> TreeModel | None:
    """Fit `estimator` on `examples`, or return None if there are no examples.

    `examples` is scanned several times, so it should be materialised first.
    """
    feature_cols = examples.drop(ENCODING_FOLD_COLUMN, "target", "n_rows").columns
    class_size_exprs = [
        expr(f"sum(IF(target = {class_index}, n_rows, 0))")
        for class_index in range(n_classes)
    ]
    encoder, (n_examples, *class_sizes) = run_concurrently(
        examples.sparkSession,
        lambda: InputCoding.fit(examples, feature_cols),
        examples.agg(count("*"), *class_size_exprs).first,
    )
    if not n_examples:
        return None
    class_weights = [
        _balanced_class_weight(size, max(class_sizes)) if equal_class_weights else 1.0
        for size in class_sizes
    ]

    n_partitions = max(math.ceil(n_examples / _EXAMPLES_PER_PARTITION), _MIN_PARTITIONS)
    train_df = (
        encoder.with_inputs(examples, training=True)
        # Different categories can share an encoding, so merge duplicates again to avoid partition skew.
        .groupBy("inputs", "target")
        .agg(F.sum("n_rows").alias("n_rows"))
        .repartition(n_partitions, "inputs")
        .sortWithinPartitions("inputs", "target")
        .select(
            array_to_vector("inputs").alias(
                "features", metadata={"ml_attr": {"num_attrs": len(feature_cols)}}
            ),
            col("target").alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}},
            ),
            (col("n_rows") * get(lit(class_weights), "target")).alias("weight"),
        )
    )
    # MLlib plans its input several times. Caching avoids repeating the shuffle and preserves lineage.
    train_df.persist()
    try:
        classifier = estimator.fit(train_df, {estimator.weightCol: "weight"})
    finally:
        train_df.unpersist()
    # Copying drops the training summary, which references the session and cannot be sent to executors.
    return TreeModel(classifier.copy(), encoder, class_sizes)


def _balanced_class_weight(class_size: int, majority_size: int) -> float:
    return round(majority_size / max(class_size, 1) / _WEIGHT_STEP) * _WEIGHT_STEP
