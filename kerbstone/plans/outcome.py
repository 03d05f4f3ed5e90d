"""Job results: the output DataFrame and its metrics report."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from kerbstone.runtime.files import write_json
from kerbstone.runtime.writing import write_table

REPORT_FILE = "report.json"
RESULT_TABLE = "result"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and its JSON-serialisable report."""

    rows: DataFrame
    report: dict[str, Any]

    def reported(self, output: str | None) -> DataFrame:
        """Log the report, save it to the `output` directory if given, and return the rows."""
        _log.info("report: %s", json.dumps(self.report, indent=2, default=str))
        if output:
            write_json(self.rows.sparkSession, f"{output}/{REPORT_FILE}", self.report)
        return self.rows

    def delivered(self, output: str | None) -> DataFrame:
        """Like `reported`, but first write the rows to `output` if given. Use for rows not yet written."""
        df = (
            write_table(self.rows, f"{output}/{RESULT_TABLE}").rows
            if output
            else self.rows
        )
        return JobResult(df, self.report).reported(output)


def preview(df: DataFrame, n_rows: int = 10) -> list[dict[str, Any]]:
    """Return the first `n_rows` rows as dicts for a report, without truncating values."""
    return [row.asDict() for row in df.take(n_rows)]
