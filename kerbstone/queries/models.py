"""Jobs that train, evaluate and apply accident severity models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.models.cross_validation import compare_balancing
from kerbstone.models.severity import (
    rank_columns,
    score_reports,
    train_and_test_tree,
    train_risk_model,
)
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.writing import write_table
from kerbstone.sources.tables import read_table


def severity_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a decision tree on accidents before 2018, and predict the severity of those from 2018 onwards.

    Saves the `model` and its `predictions`, and reports per-class recall.
    """
    output = output or new_scratch_path(spark, "severity_tree")
    return train_and_test_tree(
        read_table(spark, data_dir, "accidents"), output
    ).reported(output)


def severity_risk_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, *, refit: bool = True
) -> DataFrame:
    """Train a model of the probability that an accident is serious or fatal, and score every feed report.

    Saves the `model` and the `scores`. Scores are null if the training data lacks either slight or severe
    accidents. With `refit=False`, the model saved by a previous run is reused.
    """
    output = output or new_scratch_path(spark, "severity_risk_scores")
    model_path = f"{output}/model"
    has_model = not refit or train_risk_model(
        read_table(spark, data_dir, "accidents"), model_path
    )
    scores_df = score_reports(
        read_table(spark, data_dir, "accident_feed"), model_path if has_model else None
    )
    return write_table(scores_df, f"{output}/scores").rows


def severity_feature_importance(
    spark: SparkSession, data_dir: str, max_training_rows: int = 5_000_000
) -> DataFrame:
    """Rank the retained, engineered and dropped columns by feature importance in a severity model.

    Revisit the feature selection if a dropped column ranks highly or a retained one has zero importance. If there
    are more than `max_training_rows` labelled rows, the model is trained on a seeded sample of about that size.
    """
    return rank_columns(read_table(spark, data_dir, "accidents"), max_training_rows)


def balance_cross_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare trees trained on all rows, class-weighted rows and the balanced sample by 5-fold cross-validation.

    Saves the three `predictions` per record, and reports confusion counts, accuracy and recall for each strategy.
    """
    output = output or new_scratch_path(spark, "balance_cross_validation")
    return compare_balancing(read_table(spark, data_dir, "accidents"), output).reported(
        output
    )
