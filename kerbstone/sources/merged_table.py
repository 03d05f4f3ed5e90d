"""A merge-on-read Parquet table with one row per key, updated by batch upserts.

Each merge writes one new directory and modifies no others: either a `base` with the whole table or a
`delta` with just the batch. The directory is visible only once its commit marker exists, so a failed
merge leaves the table unchanged. Reads combine the latest base with the subsequent deltas;
base rows whose keys appear in no delta pass through without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbstone.functions.columns import columns
from kerbstone.operators.joins import can_broadcast, lookup_join
from kerbstone.runtime.files import list_names, read_json, get_size_bytes, write_json
from kerbstone.runtime.snapshots import snapshot
from kerbstone.runtime.writing import get_overwrite_writer

# Compaction thresholds. A merge rewrites the table if the base is small enough to rewrite cheaply, or if the
# deltas reach the maximum count or fraction of the base size. Otherwise it writes only the batch.
SMALL_BASE_BYTES = 2**20
MAX_DELTAS = 64
MAX_DELTA_SHARE = 0.5

_PART_DIR_PATTERN = re.compile(r"(\d{12})-(base|delta)")
_COMMIT_MARKER_FILE = "_complete.json"


class _TablePart(NamedTuple):
    batch_no: int
    path: str
    n_bytes: int


class MergedTable:
    """A merge-on-read table at `path`. Supports concurrent readers, but only one writer at a time.

    `combine` reduces rows of `schema` to one row per value of `keys`, preserving the schema. It must be
    commutative and associative, because rows may be combined in any order and in any number of steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._combine = combine
        self._parts = self._find_parts()

    def merge(self, rows: DataFrame, batch_no: int | None = None) -> bool:
        """Upsert a batch, or return False if it is a replay (`batch_no` is at most the last committed one)."""
        last_batch_no = self._parts[-1].batch_no if self._parts else -1
        batch_no = last_batch_no + 1 if batch_no is None else batch_no
        if batch_no <= last_batch_no:
            return False
        if self._rewrite_is_due():
            changes = rows.unionByName(self._scan(rows.sparkSession, self._parts[1:]))
            self._parts = [
                self._write(
                    self._with_changes(self._parts[:1], changes), batch_no, "base"
                )
            ]
        else:
            self._parts.append(self._write(self._combine(rows), batch_no, "delta"))
        return True

    def read(self) -> DataFrame:
        """Read the current version of the table. Later merges do not affect the returned DataFrame."""
        parts = self._find_parts()
        if len(parts) <= 1:
            return self._scan(self._spark, parts)
        return self._with_changes(parts[:1], self._scan(self._spark, parts[1:]))

    def superseded(self) -> list[str]:
        """List the directories older than the latest base, which can be deleted once no reader uses them."""
        parts = self._find_parts()
        part_dirs = [f"{self._path}/{name}" for name in self._folder_names()]
        return [
            part_dir for part_dir in part_dirs if parts and part_dir < parts[0].path
        ]

    def _rewrite_is_due(self) -> bool:
        if not self._parts:
            return True
        base, *deltas = self._parts
        return (
            base.n_bytes <= SMALL_BASE_BYTES
            or len(deltas) >= MAX_DELTAS
            or sum(delta.n_bytes for delta in deltas) >= MAX_DELTA_SHARE * base.n_bytes
        )

    def _with_changes(
        self, base_parts: list[_TablePart], changes: DataFrame
    ) -> DataFrame:
        """Combine `changes` with the base, if there is one."""
        base_df = self._scan(changes.sparkSession, base_parts)
        if base_parts and base_parts[0].n_bytes > SMALL_BASE_BYTES:
            changes = snapshot(self._combine(changes)).rows
            changed_keys = snapshot(
                changes.select(*columns(self._keys), lit(True).alias("_touched"))
            )
            if can_broadcast(changed_keys):
                flagged_df = lookup_join(base_df, changed_keys, self._keys)
                upserted_df = self._combine(
                    flagged_df.filter("_touched").drop("_touched").unionByName(changes)
                )
                return (
                    flagged_df.filter("_touched IS NULL")
                    .drop("_touched")
                    .unionByName(upserted_df)
                )
        return self._combine(base_df.unionByName(changes))

    def _write(self, rows: DataFrame, batch_no: int, kind: str) -> _TablePart:
        part_dir = f"{self._path}/{batch_no:012d}-{kind}"
        get_overwrite_writer(rows, part_dir).parquet(part_dir)
        n_bytes = get_size_bytes(self._spark, part_dir)
        write_json(
            self._spark, f"{part_dir}/{_COMMIT_MARKER_FILE}", {"n_bytes": n_bytes}
        )
        return _TablePart(batch_no, part_dir, n_bytes)

    def _scan(self, spark: SparkSession, parts: list[_TablePart]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(*[part.path for part in parts])

    def _folder_names(self) -> list[str]:
        return [
            name
            for name in list_names(self._spark, self._path)
            if _PART_DIR_PATTERN.fullmatch(name)
        ]

    def _find_parts(self) -> list[_TablePart]:
        """Return the latest committed base and the committed deltas after it."""
        parts = []
        for name in reversed(self._folder_names()):
            marker = read_json(
                self._spark, f"{self._path}/{name}/{_COMMIT_MARKER_FILE}"
            )
            if marker is None:
                continue
            batch_no, kind = _PART_DIR_PATTERN.fullmatch(name).groups()
            parts.insert(
                0, _TablePart(int(batch_no), f"{self._path}/{name}", marker["n_bytes"])
            )
            if kind == "base":
                break
        return parts
