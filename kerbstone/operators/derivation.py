"""Derived features, declared together with their source columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from kerbstone.functions.columns import all_of, columns


@dataclass(frozen=True)
class Feature:
    """A derived column called `name`, computed by passing the `sources` columns to `build` in order."""

    name: str
    sources: tuple[str, ...]
    build: Callable[..., Column] = field(repr=False)


def add_features(
    df: DataFrame, features: Iterable[Feature], *, propagate_nulls: bool = False
) -> DataFrame:
    """Add each feature whose source columns exist, in one projection, replacing any column of the same name.

    Flags, scores and bands fall back to a default when a source is null. With `propagate_nulls`,
    they are null instead.
    """
    available_cols = set(df.columns)
    derived_cols = {}
    for feature in features:
        if available_cols.issuperset(feature.sources):
            sources = columns(feature.sources)
            feature_expr = feature.build(*sources)
            if propagate_nulls:
                feature_expr = when(
                    all_of(source.isNotNull() for source in sources), feature_expr
                )
            derived_cols[feature.name] = feature_expr
    return df.withColumns(derived_cols)
