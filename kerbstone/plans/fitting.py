"""Fit and persist preprocessing parameters so that new data can be prepared consistently."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.encoding import CategoryDictionary, fit_dictionary
from kerbstone.operators.outliers import Fence, load_fences, save_fences
from kerbstone.plans.cleaning import (
    CleaningRules,
    capped,
    clean_with_counts,
    standardise_rows,
    get_uncapped_rows,
)
from kerbstone.plans.outcome import JobResult
from kerbstone.plans.preparation import PipelineConfig
from kerbstone.plans.reduction import reduce_columns
from kerbstone.plans.transformation import run_transformation


@dataclass(frozen=True)
class FittedParams:
    """Outlier fences and category dictionaries."""

    fences: Mapping[str, Fence]
    dictionary: CategoryDictionary

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedParams:
        """Load the parameters written by `save`."""
        return cls(
            load_fences(spark, path),
            CategoryDictionary.load(spark, f"{path}/dictionary"),
        )

    def save(self, path: str) -> None:
        """Save the fences and dictionaries to a directory, overwriting existing ones."""
        self.dictionary.save(f"{path}/dictionary")
        save_fences(self.dictionary.entries.sparkSession, self.fences, path)

    def apply(self, raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
        """Standardise, cap and encode each raw row independently; unseen categories get a null index."""
        return self.dictionary.encode(
            capped(standardise_rows(raw_df, rules), self.fences, rules)
        )


def fit(raw_df: DataFrame, config: PipelineConfig) -> FittedParams:
    """Fit fences and dictionaries on all valid, deduplicated rows."""
    cleaning_rules = config.cleaning
    category_cols = config.transformation.categories
    counts_df, fences = clean_with_counts(
        raw_df, cleaning_rules, [*cleaning_rules.capped, *category_cols]
    )
    return FittedParams(fences, fit_dictionary(counts_df, category_cols))


def prepare_unbalanced(
    raw_df: DataFrame, config: PipelineConfig, output: str
) -> JobResult:
    """Clean, reduce and transform all rows, without sampling, and write `<output>/features`."""
    params = fit(raw_df, config)
    cleaned_df = capped(
        get_uncapped_rows(raw_df, config.cleaning), params.fences, config.cleaning
    )
    reduced_df = reduce_columns(cleaned_df, config.reduction).rows
    return run_transformation(
        reduced_df, config.transformation, params.dictionary, f"{output}/features"
    )
