"""An append-only Parquet table written in numbered batches, with cumulative counts.

Each batch has its own directory, which a retry overwrites, and is visible only once its commit marker exists.
The marker stores the cumulative counts through that batch, so restarts and replays cannot lose or duplicate them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from kerbstone.runtime.files import list_names, read_json, write_json
from kerbstone.runtime.writing import get_overwrite_writer

_BATCH_COLUMN = "batch"
_COMMIT_MARKER_FILE = "_complete.json"


class AppendOnlyTable:
    """An append-only table at `path` with the given `schema`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._last_batch, self._counts = self._find_last()

    def append(
        self,
        df: DataFrame,
        batch_no: int,
        get_batch_counts: Callable[[], Mapping[str, int]],
    ) -> None:
        """Append a batch unless it is already committed. `get_batch_counts` is called after the data is written."""
        if batch_no <= self._last_batch:
            return
        batch_dir = f"{self._path}/{_BATCH_COLUMN}={batch_no}"
        get_overwrite_writer(df, batch_dir).parquet(batch_dir)
        counts = Counter(self._counts)
        counts.update({"n_batches": 1, **get_batch_counts()})
        write_json(self._spark, f"{batch_dir}/{_COMMIT_MARKER_FILE}", counts)
        self._last_batch, self._counts = batch_no, counts

    def read(self) -> DataFrame:
        """Read all committed batches."""
        last_batch, _ = self._find_last()
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add(_BATCH_COLUMN, LongType())
        )
        df = reader.parquet(*([self._path] if last_batch >= 0 else []))
        return df.filter(col(_BATCH_COLUMN) <= last_batch).drop(_BATCH_COLUMN)

    def counts(self) -> dict[str, int]:
        """Return the cumulative counts of all committed batches, with the batch count under `n_batches`."""
        return self._find_last()[1]

    def _find_last(self) -> tuple[int, dict[str, int]]:
        dir_names = [
            name
            for name in list_names(self._spark, self._path)
            if name.startswith(f"{_BATCH_COLUMN}=")
        ]
        for batch_no in sorted(
            (int(name.partition("=")[2]) for name in dir_names), reverse=True
        ):
            if (
                counts := read_json(
                    self._spark,
                    f"{self._path}/{_BATCH_COLUMN}={batch_no}/{_COMMIT_MARKER_FILE}",
                )
            ) is not None:
                return batch_no, counts
        return -1, {"n_batches": 0}
