"""DataFrame reshaping: unpivoting, unions, row replication and schema comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
)

from kerbstone.functions.columns import column, columns
from kerbstone.runtime.session import get_compute_partition_count
from kerbstone.runtime.snapshots import create_local_table

# Maximum number of copies of a row that a task generates per chunk.
REPEAT_CHUNK_ROWS = 50_000


def melt(
    rows: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row (`keep`..., column_name, value) per input row and entry in `values`."""
    projected_df = rows.select(
        *columns(keep), *[value.alias(name) for name, value in values.items()]
    )
    return projected_df.unpivot(columns(keep), None, "column_name", "value")


def compute_column_metrics(
    rows: DataFrame, metrics_by_col: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute each column's named aggregates in a single pass.

    The result has one row per column, keyed by `column_name`, even if the input is empty.
    """
    metric_names = list(next(iter(metrics_by_col.values())))
    metric_arrays = [
        array(*[metrics[name] for metrics in metrics_by_col.values()])
        for name in metric_names
    ]
    zipped_df = rows.agg(
        arrays_zip(lit(list(metrics_by_col)), *metric_arrays).alias("records")
    )
    return zipped_df.select(inline("records")).toDF("column_name", *metric_names)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, keeping duplicates and recording each row's table name in `source`.

    Columns are matched by name, and missing columns are filled with null.
    """
    tagged_dfs = [
        df.select(lit(name).alias("source"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Replicate each row by the value of its `count` column, distributing large counts across tasks."""
    n_copies = column(count)
    chunks_df = rows.filter(n_copies > 0).withColumn(
        "_done", explode(sequence(lit(0), n_copies - 1, lit(REPEAT_CHUNK_ROWS)))
    )
    chunk_size = least(n_copies - col("_done"), lit(REPEAT_CHUNK_ROWS))
    return (
        chunks_df.repartition(get_compute_partition_count(rows.sparkSession))
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count, "_done", "_copy")
    )


def compare_schemas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per column in either schema, with its status: added, dropped, retyped or kept.

    Names are compared in lower case because Spark resolves them case-insensitively.
    """
    old_types = {name.lower(): data_type for name, data_type in before.dtypes}
    new_types = {name.lower(): data_type for name, data_type in after.dtypes}

    def get_status(name: str) -> str:
        if name not in old_types:
            return "added"
        if name not in new_types:
            return "dropped"
        return "kept" if old_types[name] == new_types[name] else "retyped"

    return create_local_table(
        before.sparkSession,
        [
            (name, get_status(name), old_types.get(name), new_types.get(name))
            for name in old_types | new_types
        ],
        "column_name string, status string, type_before string, type_after string",
    ).rows
