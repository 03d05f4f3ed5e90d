"""Write WARC archives and read them through an offset index.

While a task writes its WARC files, it emits the file, offset, length, URL and digest of each record.
Readers select rows from that index with ordinary filters and joins. The selected records are then
sorted by offset and coalesced into byte ranges, so a small selection reads little of the archive
and a large one uses long sequential reads.

Tasks access the files through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lag,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.functions.columns import columns
from kerbstone.llm.batches import SLICE_BYTES, map_batches, slice_by_bytes
from kerbstone.llm.expressions import null_to_empty
from kerbstone.llm.warc_records import (
    RESPONSE,
    DamagedRecordError,
    build_record,
    parse_record,
    serialise_record,
)
from kerbstone.operators.dedup import first_per_key
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime.files import get_qualified_uri, require_empty_folder
from kerbstone.runtime.snapshots import snapshot

# A task rolls over to a new file once the current one reaches this size.
FILE_BYTES = 2**30
# Records are coalesced into one read if the gap between them is at most this many bytes ...
MAX_GAP_BYTES = 64 * 2**10
# ... and they start in the same block of this size, which bounds the size of a read.
READ_RANGE_BYTES = 4 * 2**20

_BYTES_PER_TASK = 64 * 2**20
_METADATA_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset bigint, length bigint"
_RECORDS_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row (page_id, url, html) to a new folder and return the archive's index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id
    becomes a response record and the others become revisit records that refer to it. Payloads are
    shuffled only if there are too many duplicated payloads to broadcast their digests.

    Null html is written as an empty payload, and pages are never split across records. The index
    preserves each URL unchanged, including nulls. Null ids sort lowest, duplicate rows are each written
    with the same record type, extra columns are ignored, and empty input produces an empty index.

    Each task attempt writes its own files, and only the index determines which files belong to the
    archive. Executor loss can therefore leave orphaned files, but cannot corrupt the archive.
    """
    spark = pages.sparkSession
    require_empty_folder(spark, folder)
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256: the WARC digest is SHA-1, which is vulnerable to crafted collisions.
    hashed = payloads.withColumn("content", unhex(sha2("payload", 256)))
    duplicate_digests = snapshot(
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    pages_to_write = lookup_join(hashed, duplicate_digests, ["content"]).select(
        "page_id", "url", "payload", refers_to.alias("refers_to")
    )

    files_uri = get_qualified_uri(spark, f"{folder}/records")
    schema = _arrow_schema(_INDEX_SCHEMA)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    file_bytes = FILE_BYTES

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_RollingFileWriter(files_uri, file_bytes)) as writer:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_by_bytes(batch["payload"], SLICE_BYTES)
            ):
                records = [build_record(**page) for page in chunk.to_pylist()]
                index_entries = [
                    record._asdict() | writer.append(serialise_record(record, date))
                    for record in records
                ]
                yield pa.RecordBatch.from_pylist(index_entries, schema)

    map_batches(pages_to_write, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index (page_id, url, record_type, refers_to, payload_bytes, payload_digest, file, offset, length)."""
    files_uri = get_qualified_uri(spark, f"{folder}/records")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    return index.withColumn("file", concat(lit(f"{files_uri}/"), "file"))


def plan_reads(selected: DataFrame) -> DataFrame:
    """Coalesce the selected index rows into byte ranges (file, start, stop, members)."""
    offset_window = Window.partitionBy("file", "stretch").orderBy("offset")
    gap = col("offset") - lag(col("offset") + col("length")).over(offset_window)
    return (
        selected.select("file", "offset", "length", "url")
        .distinct()
        .withColumn("stretch", floor(col("offset") / READ_RANGE_BYTES))
        .withColumn("opens_read", gap > MAX_GAP_BYTES)
        .withColumn("read", count_if("opens_read").over(offset_window))
        .groupBy("file", "stretch", "read")
        .agg(
            F.min("offset").alias("start"),
            F.max(col("offset") + col("length")).alias("stop"),
            sort_array(collect_list(struct("offset", "length", "url"))).alias(
                "members"
            ),
        )
        .drop("stretch", "read")
    )


def read_records(selected: DataFrame) -> DataFrame:
    """Read each distinct record in the selected index rows, returning its metadata and, for responses, `payload`.

    The URL comes from the index; all other fields come from the archive. A corrupt record fails the
    job with an error that reports its file and offset.
    """
    schema = _arrow_schema(_RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_ranges = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for records in _batch_records(
            record for byte_range in byte_ranges for record in _read_range(**byte_range)
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    read_plan = snapshot(
        plan_reads(selected), {"n_bytes": F.sum(col("stop") - col("start"))}
    )
    # Partition by the bytes to read. Spark would otherwise size tasks by the much smaller read plan.
    n_cores = selected.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(n_cores, read_plan.n_rows),
        (read_plan.figures["n_bytes"] or 0) // _BYTES_PER_TASK,
    )
    return map_batches(
        read_plan.rows.repartition(n_tasks), read_partition, _RECORDS_SCHEMA
    )


def read_pages(index: DataFrame, selected: DataFrame) -> DataFrame:
    """Return (page_id, url, html) for the selected rows of `index`, resolving revisits to their response's html."""
    source_id = coalesce("refers_to", "page_id").alias("source")
    requested_pages = selected.select("page_id", "url", source_id, "payload_digest")
    join_keys = ["source", "payload_digest"]
    responses = index.where(col("record_type") == RESPONSE).withColumn(
        "source", col("page_id")
    )
    required_responses = lookup_join(
        responses,
        snapshot(requested_pages.select(*join_keys).distinct()),
        join_keys,
        "inner",
    )
    records = read_records(
        first_per_key(
            required_responses, columns(join_keys), columns(["file", "offset"])
        )
    )
    payloads = snapshot(
        records.select(
            source_id, "payload_digest", col("payload").cast("string").alias("html")
        )
    )
    return lookup_join(requested_pages, payloads, join_keys).select(
        "page_id", "url", "html"
    )


class _RollingFileWriter:
    """Appends records to files that roll over by size, using unique names so task attempts never collide."""

    def __init__(self, folder_uri: str, file_bytes: int) -> None:
        self._system, self._folder = FileSystem.from_uri(folder_uri)
        self._file_bytes = file_bytes
        self._stream: pa.NativeFile | None = None
        self._name, self._size = "", 0

    def append(self, member: bytes) -> dict[str, object]:
        if self._stream is None or self._size >= self._file_bytes:
            self.close()
            self._system.create_dir(self._folder)
            self._name, self._size = f"{uuid.uuid4().hex}.warc.gz", 0
            path = f"{self._folder}/{self._name}"
            self._stream = self._system.open_output_stream(
                path, compression=None, buffer_size=SLICE_BYTES
            )
        self._stream.write(member)
        self._size += len(member)
        return {
            "file": self._name,
            "offset": self._size - len(member),
            "length": len(member),
        }

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def _read_range(
    file: str, start: int, stop: int, members: list[dict]
) -> Iterator[dict]:
    filesystem, path = FileSystem.from_uri(file)
    with filesystem.open_input_file(path) as stream:
        content = stream.read_at(stop - start, start)
    for member in members:
        relative_offset = member["offset"] - start
        try:
            record = parse_record(
                content[relative_offset : relative_offset + member["length"]]
            )
        except DamagedRecordError as exc:
            raise DamagedRecordError(
                f"{file} at offset {member['offset']}: {exc}"
            ) from exc
        yield record._replace(url=member["url"])._asdict()


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield batches of records with about `SLICE_BYTES` of uncompressed payload each."""
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record["payload"] or b"") + len(record["payload_digest"])
        if n_bytes >= SLICE_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
