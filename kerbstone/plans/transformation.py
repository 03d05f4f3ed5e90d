"""Transformation stage: cast numbers, derive the hour of day, encode categories and add features.

Columns and features are skipped if their source columns are missing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, isnull, struct

from kerbstone.functions.columns import column, existing_columns, quoted
from kerbstone.operators.conversion import cast_numbers
from kerbstone.operators.derivation import Feature, add_features
from kerbstone.operators.encoding import CategoryDictionary
from kerbstone.plans.outcome import JobResult
from kerbstone.runtime.writing import write_table

_HOURS = (None, *range(24))


@dataclass(frozen=True)
class TransformationRules:
    """Configuration for the transformation steps, applied in the order listed.

    Attributes:
        types: The target types of numeric columns.
        hour: The hour-of-day feature, whose distribution is reported.
        categories: String columns to encode as numeric indexes.
        features: The engineered features to add.
    """

    types: Mapping[str, str]
    hour: Feature
    categories: tuple[str, ...]
    features: tuple[Feature, ...]

    def basic(self) -> TransformationRules:
        """Return a copy of the rules without category indexes or engineered features."""
        return replace(self, categories=(), features=())


def transform(
    df: DataFrame, rules: TransformationRules, dictionary: CategoryDictionary
) -> DataFrame:
    """Apply the rules, taking category indexes from `dictionary`. No rows are added or dropped."""
    with_hour_df = add_features(cast_numbers(df, rules.types), [rules.hour])
    return add_features(dictionary.encode(with_hour_df), rules.features)


def run_transformation(
    df: DataFrame, rules: TransformationRules, dictionary: CategoryDictionary, path: str
) -> JobResult:
    """Write the transformed table to `path`; report null, hourly and category counts and the added columns."""
    transformed_df = transform(df, rules, dictionary)
    hour_col = rules.hour.name
    monitored_cols = existing_columns(transformed_df, [*rules.types, hour_col])
    metrics = {
        "nulls": struct(*[count_if(isnull(column(name))) for name in monitored_cols])
    }
    if hour_col in monitored_cols:
        counts_sql = ", ".join(
            f"count_if({quoted(hour_col)} <=> {'NULL' if hour is None else hour})"
            for hour in _HOURS
        )
        metrics["hours"] = expr(f"struct({counts_sql})")
    written = write_table(transformed_df, path, metrics)
    return JobResult(
        written.rows,
        {
            "n_rows": written.n_rows,
            "nulls": dict(zip(monitored_cols, written.figures["nulls"])),
            "rows_per_hour": [
                {hour_col: hour, "n_rows": n_rows}
                for hour, n_rows in zip(_HOURS, written.figures.get("hours", ()))
                if n_rows
            ],
            "n_categories": dict(dictionary.n_values),
            "added_columns": [
                name for name in transformed_df.columns if name not in df.columns
            ],
        },
    )
