"""The current-state accidents table, maintained by upserting new, late-arriving and corrected reports.

Each accident is represented by its latest report, or by its first-loaded record if it has no
report. The merge is a max aggregation, so it is idempotent and independent of batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, lit, max_by, struct, when
from pyspark.sql.types import StructType

from kerbstone.accidents import (
    ROW_CHECKS,
    DISTRICT,
    KEY_COLUMN,
    LAYOUT,
    MEASURE_COLUMNS,
    SEVERITY,
)
from kerbstone.operators.conversion import normalize_text
from kerbstone.operators.validation import keep_valid
from kerbstone.runtime.files import read_json, write_json
from kerbstone.sources.merged_table import MergedTable
from kerbstone.sources.tables import files_fingerprint

_VALUE_COLUMNS = (
    SEVERITY,
    "accident_date",
    DISTRICT,
    "road_type",
    "weather_conditions",
    *MEASURE_COLUMNS,
)
_COLUMN_TYPES = {field.name: field.data_type for field in LAYOUT}
_SCHEMA = ", ".join(
    [
        f"{KEY_COLUMN} string, record_id bigint, report_id bigint, reported_at timestamp_ntz",
        *(f"{name} {_COLUMN_TYPES[name]}" for name in _VALUE_COLUMNS),
    ]
)


class CurrentAccidents:
    """One row per accident key, stored at `path`. Invalid rows and rows without a key are ignored."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(_SCHEMA)
        self._table = MergedTable(
            spark, path, self._schema, [KEY_COLUMN], _get_latest_versions
        )

    def merge_extract(self, source_path: str) -> bool:
        """Merge the Parquet extract at `source_path`, or return False if its files match the last merged extract."""
        fingerprint_path = f"{self._path}/_extract.json"
        fingerprint = files_fingerprint(self._spark, source_path)
        if read_json(self._spark, fingerprint_path) == fingerprint:
            return False
        self.merge_records(self._spark.read.parquet(source_path))
        write_json(self._spark, fingerprint_path, fingerprint)
        return True

    def merge_records(self, records_df: DataFrame) -> None:
        """Merge raw extract rows, which have a `record_id`."""
        self._table.merge(self._versions(records_df, "record_id"))

    def merge_reports(self, reports_df: DataFrame) -> None:
        """Merge raw feed rows, which have a `report_id` and a `reported_at`."""
        self._table.merge(self._versions(reports_df, "report_id", "reported_at"))

    def read(self) -> DataFrame:
        """Return the current rows; `status` marks each as inserted, updated or unchanged by reports."""
        status = (
            when(isnull("report_id"), "unchanged")
            .when(isnull("record_id"), "inserted")
            .otherwise("updated")
        )
        return self._table.read().select(
            KEY_COLUMN,
            status.alias("status"),
            "report_id",
            "reported_at",
            *_VALUE_COLUMNS,
        )

    def _versions(self, raw_df: DataFrame, *version_cols: str) -> DataFrame:
        valid_df = normalize_text(
            keep_valid(raw_df, ROW_CHECKS).select(
                KEY_COLUMN, *version_cols, *_VALUE_COLUMNS
            )
        )
        return valid_df.filter(col(KEY_COLUMN) != "").to(self._schema)


def split_by_report_time(reports_df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split reports into equal `reported_at` intervals, using filters that allow predicate pushdown."""
    reported_at = col("reported_at")
    min_ts, max_ts = reports_df.agg(F.min(reported_at), F.max(reported_at)).first()
    if min_ts is None:
        return []
    batches, remaining_df = [], reports_df
    for batch_no in range(1, n_batches):
        # Pass the boundary as a string to avoid time zone conversion.
        boundary = lit(
            (min_ts + (max_ts - min_ts) * batch_no / n_batches).isoformat()
        ).cast("timestamp_ntz")
        batches.append(remaining_df.filter(reported_at < boundary))
        remaining_df = reports_df.filter(reported_at >= boundary)
    return [*batches, remaining_df]


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, along with the key's lowest `record_id`, if any."""
    # Nulls sort first, so reports take precedence over records; bitwise NOT ranks lower record ids higher.
    precedence = struct("reported_at", "report_id", bitwise_not("record_id"))
    latest_version = max_by(
        struct("report_id", "reported_at", *_VALUE_COLUMNS), precedence
    )
    return (
        versions.groupBy(KEY_COLUMN)
        .agg(F.min("record_id").alias("record_id"), latest_version.alias("winner"))
        .select(KEY_COLUMN, "record_id", "winner.*")
    )
