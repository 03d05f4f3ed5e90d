"""Deduplication and duplicate analysis. Rows are selected by a total order, so results are deterministic.

The `record_id` column must be non-null, and rows with the same ID must be exact duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, min_by, when, xxhash64

from kerbstone.functions.columns import any_of, column, columns, variable_width_columns
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.reshaping import repeat_rows
from kerbstone.runtime.snapshots import snapshot


def first_per_key(
    rows: DataFrame, keys: Sequence[Column], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`. Null keys are treated as equal.

    Spark plans this filter as a window group limit on both sides of the shuffle, so even a hot key
    shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def first_values(
    rows: DataFrame, keys: Sequence[Column], record_id: str, names: Sequence[str]
) -> DataFrame:
    """Return the given columns from the row with the lowest `record_id` for each key.

    If all of them are fixed-width, a hash aggregation is used to avoid a sort.
    """
    id_col = column(record_id)
    if set(names) & set(variable_width_columns(rows)):
        # Natural keys often share a prefix; sorting by their hash first avoids most full key comparisons.
        return first_per_key(rows, [xxhash64(*keys), *keys], [id_col]).select(
            *columns(names)
        )
    agg_exprs = [
        min_by(column(name), id_col).alias(name) for name in names if name != record_id
    ]
    grouped = rows.groupBy(
        *[key.alias(name) for name, key in _alias_keys(keys).items()]
    )
    return grouped.agg(F.min(id_col).alias(record_id), *agg_exprs).select(
        *columns(names)
    )


def build_keys_with_fallback(key: Column, fallback_key: Column) -> list[Column]:
    """Build a composite key so that rows with a null `key` match only if they have the same `fallback_key`."""
    return [key, when(key.isNull(), fallback_key)]


def deduplicate_with_counts(
    rows: DataFrame, record_id: str, count_col: str
) -> DataFrame:
    """Deduplicate on all columns except `record_id`, keeping each group's lowest ID and adding its row count."""
    dedup_cols = [name for name in rows.columns if name != record_id]
    return (
        rows.groupBy(*columns(dedup_cols))
        .agg(F.min(column(record_id)).alias(record_id), count("*").alias(count_col))
        .select(*columns([*rows.columns, count_col]))
    )


def get_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that `distinct` would remove: all but one from each group of identical rows."""
    duplicate_counts_df = rows.groupBy(*columns(rows.columns)).agg(
        (count("*") - 1).alias("_n_surplus")
    )
    return repeat_rows(duplicate_counts_df, "_n_surplus")


def with_first_record_id(
    rows: DataFrame, keys: Sequence[Column], record_id: str, *, among: Column, name: str
) -> DataFrame:
    """Add a column `name` containing the lowest `record_id` for each duplicated key.

    Only rows matching `among` are considered. The column is null for all other rows and for unique keys.
    """
    aliased_keys = _alias_keys([among, *keys])
    keyed_df = rows.withColumns(aliased_keys)
    duplicate_keys = snapshot(
        keyed_df.filter(among)
        .groupBy(*aliased_keys)
        .agg(F.min(column(record_id)).alias(name), count("*").alias("_n_rows"))
        .filter("_n_rows > 1")
        .drop("_n_rows")
    )
    return lookup_join(keyed_df, duplicate_keys, list(aliased_keys)).drop(*aliased_keys)


def find_key_conflicts(
    rows: DataFrame, key: str, record_id: str, compare_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row per key shared by multiple records, flagging whether those records conflict.

    `compare_cols` maps each output column name to the column whose distinct values it counts.
    Duplicate keys are found first, so the expensive distinct counts run only on their rows.
    """
    id_col = column(record_id)
    duplicate_keys = snapshot(
        rows.groupBy(column(key))
        .agg((F.min(id_col) < F.max(id_col)).alias("_shared"))
        .filter("_shared")
        .drop("_shared")
    )
    return (
        lookup_join(rows, duplicate_keys, [key], "inner")
        .groupBy(column(key))
        .agg(
            count("*").alias("n_rows"),
            count_distinct(id_col).alias("n_records"),
            F.min(id_col).alias(f"first_{record_id}"),
            F.max(id_col).alias(f"last_{record_id}"),
            *[
                count_distinct(column(name)).alias(count_col)
                for count_col, name in compare_cols.items()
            ],
        )
        .withColumn(
            "conflicting", any_of(column(count_col) > 1 for count_col in compare_cols)
        )
    )


def _alias_keys(keys: Sequence[Column]) -> dict[str, Column]:
    return {f"_key_{i}": key for i, key in enumerate(keys)}
