"""Streaming sources, sinks, and jobs that can be stopped and resumed from a checkpoint."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from kerbstone.plans.outcome import JobResult
from kerbstone.runtime.files import is_file, list_names, read_json, write_json
from kerbstone.runtime.session import configured
from kerbstone.sources.appended_table import AppendOnlyTable
from kerbstone.sources.merged_table import MergedTable

# Default limit on micro-batch input size, per cluster core.
BATCH_BYTES_PER_CORE = 256 * 2**20

_STREAM_METADATA_FILE = "_stream.json"
_PROGRESS_INTERVAL_SECONDS = 5
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark reads these settings from the session when a query starts, so queries must start one at a time.
_start_lock = threading.Lock()


class CheckpointMismatchError(FileExistsError):
    """Raised when an output table does not match its checkpoint, so resuming would lose or duplicate rows."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start. It checkpoints to `<output>/checkpoint` and writes to
    `<output>/table`, so a job rebuilt with the same `output` resumes where the previous run stopped.

    `totals` returns the table's cumulative metrics across all runs.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    read: Callable[[], DataFrame]
    totals: Callable[[], Mapping[str, int]] = dict

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the stream with a trigger, such as `processingTime="1 minute"`.

        Raises:
            CheckpointMismatchError: If the table or the checkpoint was removed or replaced without the other.
        """
        self._require_matching_output()
        writer = self.writer.option(
            "checkpointLocation", f"{self.output}/checkpoint"
        ).trigger(**trigger)
        with _start_lock, configured(self.spark, _ROCKSDB_STATE_STORE_CONF):
            query = writer.start()
        write_json(
            self.spark, f"{self.output}/table/{_STREAM_METADATA_FILE}", {"id": query.id}
        )
        return query

    def catch_up(self) -> JobResult:
        """Process all available data and stop. Return the table, its totals, and this run's non-empty batch count."""
        query = self.start(availableNow=True)
        batch_ids, finished = set(), False
        try:
            while not finished:
                finished = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
                batch_ids |= {
                    progress.batchId
                    for progress in query.recentProgress
                    if progress.numInputRows
                }
        finally:
            query.stop()
        return JobResult(
            self.read(), {"n_new_batches": len(batch_ids), **self.totals()}
        )

    def _require_matching_output(self) -> None:
        """Check that the table matches the checkpoint, since sinks detect replays by checkpoint-specific batch IDs."""
        spark = self.spark
        table = f"{self.output}/table"
        checkpoint = f"{self.output}/checkpoint"
        checkpoint_meta = read_json(spark, f"{checkpoint}/metadata")
        table_meta = read_json(spark, f"{table}/{_STREAM_METADATA_FILE}")
        if not list_names(spark, table):
            matches = not list_names(spark, f"{checkpoint}/commits")
        else:
            matches = checkpoint_meta is not None and (
                table_meta is None or table_meta["id"] == checkpoint_meta["id"]
            )
        if not matches:
            raise CheckpointMismatchError(
                f"{table} was not written under the checkpoint {checkpoint}; restore the pair, "
                "or choose a new output folder to process everything again"
            )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches by file count if given, otherwise by bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    n_cores = spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * n_cores)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a single Parquet file, or the files arriving in a directory, as a streaming DataFrame."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        escaped_path = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
        path = re.sub(r"[^/]+$", r"{\g<0>}", escaped_path)
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each non-null numeric ID. IDs stay in the on-disk state store indefinitely.

    Streaming deduplication has no map-side combine, and there is no stateless built-in that provides one.
    Each task therefore deduplicates within its Arrow batches first, which reduces shuffle skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def build_append_job(stream_df: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that appends each row of the stream to `<output_dir>/table` exactly once."""
    spark = stream_df.sparkSession
    path = f"{output_dir}/table"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: spark.read.schema(stream_df.schema).parquet(path),
    )


def build_append_job_with_counts(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    count_exprs: Sequence[Column],
    output_dir: str,
) -> StreamJob:
    """Build a job that appends each transformed micro-batch exactly once and sums `count_exprs` over its input.

    The stream must be stateless, and `transform` must operate row by row.
    """
    table = AppendOnlyTable(
        stream_df.sparkSession, f"{output_dir}/table", transform(stream_df).schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        table.append(
            transform(batch_df.observe(observation, *count_exprs)),
            batch_id,
            lambda: observation.get,
        )

    writer = stream_df.writeStream.foreachBatch(append_batch)
    return StreamJob(
        stream_df.sparkSession, writer, output_dir, table.read, table.counts
    )


def build_merge_job(
    stream_df: DataFrame,
    merge_keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    output_dir: str,
    read_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that merges each micro-batch into the `MergedTable` at `<output_dir>/table` exactly once.

    `read_transform` is applied to the stored rows when the table is read.
    """
    table = MergedTable(
        stream_df.sparkSession,
        f"{output_dir}/table",
        stream_df.schema,
        merge_keys,
        combine,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(batch_df, batch_id):
            # Upstream stateful operators must process every batch, even a replay that was already merged.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.foreachBatch(merge_batch)
    return StreamJob(
        stream_df.sparkSession, writer, output_dir, lambda: read_transform(table.read())
    )
