"""Global running totals that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from kerbstone.functions.columns import column, columns
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime.session import get_compute_partition_count
from kerbstone.runtime.snapshots import create_local_table, snapshot


def with_exclusive_running_total(
    df: DataFrame,
    n_rows: int,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of the integer column `value_col` over all preceding rows by `order_cols`.

    The ordering must have no ties, and `df` should be materialised; `n_rows` is its approximate row count.
    Rows are range-partitioned, and each partition's running total is offset by the totals of earlier partitions.
    """
    spark = df.sparkSession
    # Range boundaries are sampled, so materialise the result to keep the partitioning stable.
    partitioned_df = snapshot(
        df.repartitionByRange(
            get_compute_partition_count(spark, n_rows), *columns(order_cols)
        ).withColumn("_range", spark_partition_id())
    ).rows
    totals = sorted(
        partitioned_df.groupBy("_range").agg(F.sum(column(value_col))).collect()
    )
    offsets = zip(
        [partition_id for partition_id, _ in totals],
        accumulate([total for _, total in totals], initial=0),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*columns(order_cols))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(
            partitioned_df,
            create_local_table(spark, offsets, "_range int, _range_start bigint"),
            ["_range"],
            "inner",
        )
        .withColumn(
            output_col,
            col("_range_start")
            + F.sum(column(value_col)).over(running_window)
            - column(value_col),
        )
        .drop("_range", "_range_start")
    )
