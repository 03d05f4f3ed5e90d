"""Ingest CSV exports from a landing directory, processing each file exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kerbstone.accidents import LAYOUT, SEVERITY
from kerbstone.runtime.files import list_names
from kerbstone.runtime.snapshots import snapshot_small_table
from kerbstone.runtime.writing import get_overwrite_writer
from kerbstone.sources.csv_exports import parse_records
from kerbstone.sources.text_lines import first_lines, scan_lines
from kerbstone.streaming.jobs import StreamJob, create_file_stream_reader

_SCHEMA = ", ".join(
    [
        "file_path string",
        *(f"{field.name} {field.data_type}" for field in LAYOUT),
        "batch bigint",
    ]
)


def load_arriving_files(
    spark: SparkSession, input_dir: str, output: str, files_per_batch: int | None = None
) -> StreamJob:
    """Parse each new file against its own header and append the typed records to `<output>/table`.

    Files must be moved into `input_dir` atomically. Each record includes its `file_path` and `batch`.
    """
    table_path = f"{output}/table"

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        records = parse_records(
            batch_df.drop("split_start"),
            snapshot_small_table(first_lines(batch_df)),
            LAYOUT,
            "file_path",
        )
        # The write is idempotent: a batch replayed after a restart has the same files and overwrites its own directory.
        batch_dir = f"{table_path}/batch={batch_no}"
        get_overwrite_writer(records, batch_dir).parquet(batch_dir)

    def read_output() -> DataFrame:
        return spark.read.schema(_SCHEMA).parquet(
            *([table_path] if list_names(spark, table_path) else [])
        )

    lines = scan_lines(create_file_stream_reader(spark, files_per_batch), input_dir)
    return StreamJob(
        spark, lines.writeStream.foreachBatch(write_batch), output, read_output
    )


def summarize_ingested_files(records: DataFrame, file_col: Column) -> DataFrame:
    """Return the record count, labelled record count and total casualties for each file."""
    return records.groupBy(file_col).agg(
        count("*").alias("n_records"),
        count(SEVERITY).alias("n_labelled"),
        F.sum("number_of_casualties").alias("total_casualties"),
    )
