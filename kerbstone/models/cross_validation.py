"""Compare class balancing strategies for the severity tree using cross-validation."""

from __future__ import annotations

from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, pmod

from kerbstone.accidents import SEVERITY_CLASSES, SEVERITY
from kerbstone.models.severity import (
    INPUTS,
    class_number,
    classed_accidents,
    predicted_class,
    severity_learner,
)
from kerbstone.models.trees import (
    TreeModel,
    build_training_examples,
    merge_duplicate_examples,
    train,
)
from kerbstone.operators.sampling import plan_balance
from kerbstone.plans.outcome import JobResult
from kerbstone.runtime.session import run_concurrently
from kerbstone.runtime.writing import write_table

N_FOLDS = 5
# plain: train on all rows. weighted: train on all rows with balanced class weights.
# balanced: undersample to equal class sizes, keeping the earliest-loaded rows.
BALANCING_STRATEGIES = ("plain", "weighted", "balanced")


def compare_balancing(raw: DataFrame, output: str) -> JobResult:
    """Cross-validate a severity tree with each of the `BALANCING_STRATEGIES`.

    Writes `<output>/predictions` and reports the confusion matrix, accuracy and per-class recall for
    each strategy. Only training rows are balanced, so every record gets a prediction.
    """
    spark = raw.sparkSession
    rows = classed_accidents(raw).rows.withColumn(
        "fold", pmod("record_id", lit(N_FOLDS)).cast("int")
    )
    fold_predictions = run_concurrently(
        spark, *[partial(_predict_fold, rows, fold) for fold in range(N_FOLDS)]
    )
    confusion_exprs = {
        strategy: _confusion_counts(col(f"predicted_{strategy}"))
        for strategy in BALANCING_STRATEGIES
    }
    written = write_table(
        reduce(DataFrame.union, fold_predictions),
        f"{output}/predictions",
        confusion_exprs,
    )
    return JobResult(
        written.rows,
        {
            strategy: _compute_metrics(written.figures[strategy])
            for strategy in BALANCING_STRATEGIES
        },
    )


def _predict_fold(rows: DataFrame, fold: int) -> DataFrame:
    train_df = rows.filter(col("fold") != fold)
    test_df = rows.filter(col("fold") == fold)
    for strategy, model in zip(BALANCING_STRATEGIES, _train_per_strategy(train_df)):
        test_df = predicted_class(model, test_df, f"predicted_{strategy}")
    return test_df.select(
        "record_id",
        SEVERITY,
        "fold",
        *[f"predicted_{strategy}" for strategy in BALANCING_STRATEGIES],
    )


def _train_per_strategy(train_df: DataFrame) -> list[TreeModel | None]:
    balanced_df = train_df.filter(
        plan_balance(train_df, SEVERITY, SEVERITY_CLASSES, col("record_id")).keeps
    )
    all_examples, balanced_examples = (
        merge_duplicate_examples(build_training_examples(df, INPUTS, class_number()))
        for df in (train_df, balanced_df)
    )
    return [
        train(severity_learner(), all_examples, len(SEVERITY_CLASSES)),
        train(
            severity_learner(),
            all_examples,
            len(SEVERITY_CLASSES),
            equal_class_weights=True,
        ),
        train(severity_learner(), balanced_examples, len(SEVERITY_CLASSES)),
    ]


def _confusion_counts(prediction: Column) -> Column:
    return array(
        *[
            array(
                *[
                    count_if((col(SEVERITY) == actual) & (prediction == predicted))
                    for predicted in SEVERITY_CLASSES
                ]
            )
            for actual in SEVERITY_CLASSES
        ]
    )


def _compute_metrics(counts: list[list[int]]) -> dict[str, Any]:
    confusion = {
        actual: dict(zip(SEVERITY_CLASSES, row))
        for actual, row in zip(SEVERITY_CLASSES, counts)
    }
    class_sizes = {actual: sum(row.values()) for actual, row in confusion.items()}
    n_rows = sum(class_sizes.values())
    return {
        "confusion": confusion,
        "accuracy": (
            sum(confusion[label][label] for label in SEVERITY_CLASSES) / n_rows
            if n_rows
            else None
        ),
        "recall": {
            label: confusion[label][label] / size if size else None
            for label, size in class_sizes.items()
        },
    }
