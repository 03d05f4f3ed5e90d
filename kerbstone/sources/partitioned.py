"""A Parquet table partitioned by a single column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.runtime.writing import get_overwrite_writer


@dataclass(frozen=True)
class PartitionedTable:
    """A table at `path` with one partition per value of the `by` column, including null."""

    path: str
    schema: StructType
    by: str

    def publish(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "STATIC")

    def replace_divisions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions untouched."""
        self._write(df, "DYNAMIC")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Filters on the `by` column benefit from partition pruning."""
        return spark.read.schema(self.schema).parquet(self.path)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Write without repartitioning so that a skewed partition stays spread across tasks.
        writer = get_overwrite_writer(df, self.path).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.by).parquet(self.path)
