"""Index encoding: map each string value to its 0-based index in code point order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    try_element_at,
)

from kerbstone.functions.columns import column, existing_columns
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.summaries import value_counts
from kerbstone.runtime.files import read_json, write_json
from kerbstone.runtime.snapshots import (
    Snapshot,
    collect_if_small,
    create_local_table,
    snapshot,
)
from kerbstone.runtime.writing import get_overwrite_writer

INDEX_SUFFIX = "_idx"
# Up to this many values, a literal lookup in the query plan is faster than a join.
SMALL_DICTIONARY_MAX_VALUES = 64

_ENTRIES_SCHEMA = "column_name string, value string, category_index bigint"
_ENTRY_BYTES = 24
_METADATA_FILE = "_overview.json"


@dataclass(frozen=True)
class CategoryDictionary:
    """Value-to-index mappings for categorical columns.

    Attributes:
        entries: The mappings, as (column_name, value, category_index) rows.
        n_values: The number of distinct values per column.
        n_bytes: The total size of those values per column, in bytes.
        short_lists: The values of each low-cardinality column, in index order.
    """

    entries: DataFrame
    n_values: Mapping[str, int]
    n_bytes: Mapping[str, int]
    short_lists: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def of(
        cls, spark: SparkSession, values_by_column: Mapping[str, Sequence[str]]
    ) -> CategoryDictionary:
        """Create a dictionary that indexes each column's values in the order given."""
        entries = [
            (name, value, index)
            for name, values in values_by_column.items()
            for index, value in enumerate(values)
        ]
        return cls(
            create_local_table(spark, entries, _ENTRIES_SCHEMA).rows.coalesce(1),
            {name: len(values) for name, values in values_by_column.items()},
            {
                name: sum(len(value.encode()) for value in values)
                for name, values in values_by_column.items()
            },
            {
                name: list(values)
                for name, values in values_by_column.items()
                if len(values) <= SMALL_DICTIONARY_MAX_VALUES
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryDictionary:
        """Load a dictionary written by `save`."""
        metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
        if metadata is None:
            raise FileNotFoundError(f"no complete dictionary at {path}")
        return cls(spark.read.schema(_ENTRIES_SCHEMA).parquet(path), **metadata)

    def save(self, path: str) -> None:
        """Save the dictionary as a Parquet table, overwriting any existing one."""
        get_overwrite_writer(self.entries, path).parquet(path)
        metadata = {
            "n_values": self.n_values,
            "n_bytes": self.n_bytes,
            "short_lists": self.short_lists,
        }
        write_json(self.entries.sparkSession, f"{path}/{_METADATA_FILE}", metadata)

    def encode(self, df: DataFrame, index_type: str = "int") -> DataFrame:
        """Add `<column>_idx` for each dictionary column in `df`. Null and unseen values encode to null."""
        encoded_df = df
        for name in existing_columns(df, self.n_values):
            index_col = name + INDEX_SUFFIX
            if name in self.short_lists:
                encoded_df = encoded_df.withColumn(
                    index_col,
                    _lookup_category_index(
                        self.short_lists[name], column(name), index_type
                    ),
                )
            else:
                encoded_df = lookup_join(
                    encoded_df.drop(index_col),
                    self._table_of(name, index_type),
                    [name],
                    keys_from=df,
                )
        return encoded_df

    def _table_of(self, name: str, index_type: str) -> Snapshot:
        lookup_df = self.entries.filter(col("column_name") == name).select(
            col("value").alias(name),
            col("category_index").cast(index_type).alias(name + INDEX_SUFFIX),
        )
        return Snapshot(
            lookup_df,
            self.n_values[name],
            self.n_bytes[name] + self.n_values[name] * _ENTRY_BYTES,
        )


def fit_dictionary(
    df: DataFrame, column_names: Sequence[str], *, many_values: bool = False
) -> CategoryDictionary:
    """Index the distinct non-null values of the given columns, skipping columns missing from `df`.

    There is no cardinality limit. `many_values` only skips the attempt to collect the values to the driver.
    """
    column_names = existing_columns(df, column_names)
    if not column_names:
        return CategoryDictionary.of(df.sparkSession, {})
    values_df = (
        value_counts(df, column_names).filter("value IS NOT NULL").drop("n_rows")
    )
    collected_values = None if many_values else collect_if_small(values_df)
    if collected_values is None:
        return _index_by_range_partition(values_df, column_names)
    return CategoryDictionary.of(
        df.sparkSession, _get_sorted_values_by_column(collected_values, column_names)
    )


def _lookup_category_index(
    values: Sequence[str], category_col: Column, index_type: str
) -> Column:
    index_map = create_map(
        *[lit(item) for index, value in enumerate(values) for item in (value, index)]
    )
    return try_element_at(index_map.cast(f"map<string, {index_type}>"), category_col)


def _get_sorted_values_by_column(
    values: pa.Table, column_names: Sequence[str]
) -> dict[str, list[str]]:
    values_by_column = {name: [] for name in column_names}
    for entry in values.sort_by("value").to_pylist():
        values_by_column[entry["column_name"]].append(entry["value"])
    return values_by_column


def _index_by_range_partition(
    values_df: DataFrame, column_names: Sequence[str]
) -> CategoryDictionary:
    """Range-partition and sort the values, index them within each partition, and add the partition offsets."""
    partitioned_df = snapshot(
        values_df.repartitionByRange("column_name", "value")
        .sortWithinPartitions("column_name", "value")
        .withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    ).rows
    # One row per column and shuffle partition.
    partition_stats = (
        partitioned_df.groupBy("column_name", "range_no")
        .agg(F.min("serial"), count("*"), F.sum(octet_length("value")))
        .collect()
    )
    offsets = []
    n_values = Counter()
    n_bytes = Counter()
    for name, partition_id, first_row_id, n_rows, value_bytes in sorted(
        partition_stats
    ):
        offsets.append((name, partition_id, n_values[name] - first_row_id))
        n_values[name] += n_rows
        n_bytes[name] += value_bytes

    offset_table = create_local_table(
        values_df.sparkSession,
        offsets,
        "column_name string, range_no int, shift bigint",
    )
    entries_df = lookup_join(
        partitioned_df, offset_table, ["column_name", "range_no"], "inner"
    ).selectExpr("column_name", "value", "serial + shift AS category_index")
    return CategoryDictionary(
        entries_df,
        {name: n_values[name] for name in column_names},
        {name: n_bytes[name] for name in column_names},
    )
