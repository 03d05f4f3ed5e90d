"""Materialise DataFrames so that they survive executor loss, and track their size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.functions.columns import quoted, variable_width_columns
from kerbstone.runtime.scratch import new_scratch_path
from kerbstone.runtime.writing import write_table

# A DataFrame of unknown size is collected to the driver only if it is within both of these
# limits: the row count and the size of each row in bytes.
FETCH_ROWS = 20_000
FETCH_ROW_BYTES = 2048

_SLOT_BYTES = 8


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame with truncated lineage, plus upper bounds on its row count and in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    def narrowed(self, rows: DataFrame) -> Snapshot:
        """Wrap a filtered, projected or renamed view of this snapshot, reusing its size bounds."""
        return replace(self, rows=rows)

    def fetched(self) -> pa.Table | None:
        """Collect the rows as an Arrow table, or return None if they exceed the collection limits."""
        return collect_if_small(self.rows) if self.n_rows <= FETCH_ROWS else None


def snapshot(rows: DataFrame, metrics: Mapping[str, Column] | None = None) -> Snapshot:
    """Truncate the lineage of a DataFrame of any size by writing it to shared scratch storage."""
    all_metrics = {
        **(metrics or {}),
        "_n_bytes": expr(f"coalesce(sum({_row_size_sql(rows)}), 0)"),
    }
    result = write_table(
        rows, new_scratch_path(rows.sparkSession, "snapshot"), all_metrics
    )
    return Snapshot(
        result.rows, result.n_rows, result.figures.pop("_n_bytes"), result.figures
    )


def snapshot_small_table(rows: DataFrame) -> Snapshot:
    """Snapshot a DataFrame and hold it in driver memory if it is small enough. The input is read once."""
    stored = snapshot(rows)
    arrow_table = stored.fetched()
    return (
        stored
        if arrow_table is None
        else _snapshot_from_arrow(rows.sparkSession, arrow_table, stored.rows.schema)
    )


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect all rows as an Arrow table, or return None if they exceed `FETCH_ROWS` or `FETCH_ROW_BYTES`."""
    # Null out oversized rows so that the size check itself sends little data to the driver.
    masked_exprs = [
        f"IF(_fits, {quoted(name)}, NULL) AS {quoted(name)}"
        for name in [*rows.columns, "_fits"]
    ]
    flagged_df = rows.selectExpr(
        "*", f"{_row_size_sql(rows)} <= {FETCH_ROW_BYTES} AS _fits"
    )
    arrow_table = flagged_df.selectExpr(*masked_exprs).limit(FETCH_ROWS + 1).toArrow()
    if arrow_table.num_rows > FETCH_ROWS or arrow_table["_fits"].null_count:
        return None
    return arrow_table.drop_columns("_fits")


def create_local_table(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: str
) -> Snapshot:
    """Create a snapshot from a few tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return _snapshot_from_arrow(
        spark,
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)),
        struct_type,
    )


def _snapshot_from_arrow(
    spark: SparkSession, table: pa.Table, schema: StructType
) -> Snapshot:
    n_bytes = table.nbytes + table.num_rows * _SLOT_BYTES * len(schema)
    return Snapshot(spark.createDataFrame(table, schema), table.num_rows, n_bytes)


def _row_size_sql(rows: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    length_exprs = [
        f"coalesce(octet_length(string({quoted(name)})), 0)"
        for name in variable_width_columns(rows)
    ]
    return " + ".join([f"{_SLOT_BYTES * (len(rows.columns) + 1)}L", *length_exprs])
