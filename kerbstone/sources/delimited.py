"""Read and write comma-separated text in two formats: lossless quoted CSV and plain unquoted lines.

Both are written as a directory of UTF-8 files, each with a header row, overwriting previous output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count, ifnull, lit, replace
from pyspark.sql.types import StructType

from kerbstone.functions.columns import column, quoted, variable_width_columns
from kerbstone.runtime.writing import get_overwrite_writer

# Multiline CSV is not splittable, so each file is read by a single task.
CSV_ROWS_PER_FILE = 500_000

_COMMON_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default `charToEscapeQuoteEscaping`, the reader would drop a NUL adjacent to a quote.
_QUOTED_CSV_OPTIONS = {
    **_COMMON_CSV_OPTIONS,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# Plain-text values never contain CR, so using it here disables quoting, escaping and comments.
_UNQUOTED_CSV_OPTIONS = {
    **_COMMON_CSV_OPTIONS,
    "quote": "\r",
    "escape": "\r",
    "comment": "\r",
}

# In plain text a comma becomes a semicolon, and LF and CR become spaces.
_REPLACEMENTS = {",": ";", "\n": " ", "\r": " "}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with RFC 4180 quoting. Nulls and empty strings both become empty fields."""
    options = {
        **_QUOTED_CSV_OPTIONS,
        "emptyValue": "",
        "maxRecordsPerFile": CSV_ROWS_PER_FILE,
    }
    get_overwrite_writer(rows, path).options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed, quoted CSV files that share one header, failing on malformed input.

    Without a `schema`, types are inferred in an additional pass. For files with different
    schemas or malformed lines, see `kerbstone.sources.csv_exports`.
    """
    reader = spark.read.options(
        **_QUOTED_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_plain_text(rows: DataFrame, path: str) -> int:
    """Write each row as a line that is safe to split on commas, and return the row count.

    Nothing is quoted or escaped, and nulls become empty fields. Commas and line breaks within
    values are replaced.
    """
    variable_width_cols = variable_width_columns(rows)
    fields = []
    for name in rows.columns:
        field = ifnull(column(name).cast("string"), lit(""))
        fields.append(
            _replace_characters(",", field) if name in variable_width_cols else field
        )
    header = ",".join(
        name.translate(str.maketrans(_REPLACEMENTS)) for name in rows.columns
    )
    observation = Observation()
    lines = rows.select(
        _replace_characters("\n\r", concat_ws(",", *fields)).alias(header)
    )
    # The text writer adds no header, so write the lines as a single CSV column. Use a
    # separator that cannot occur in a line so that nothing gets quoted.
    writer = get_overwrite_writer(
        lines.observe(observation, count("*").alias("n_rows")), path
    )
    writer.options(**_UNQUOTED_CSV_OPTIONS, sep="\n\n", emptyValue="").csv(path)
    return observation.get["n_rows"]


def read_plain_text(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_plain_text`. Empty fields become null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = ", ".join(f"{quoted(name)} string" for name in struct_type.names)
    raw_df = spark.read.options(**_UNQUOTED_CSV_OPTIONS, mode="FAILFAST").csv(
        path, schema=string_schema
    )
    # Values were serialised by casting to string, so cast them back to restore their types.
    return raw_df.select(
        *[column(field.name).cast(field.dataType) for field in struct_type]
    )


def _replace_characters(characters: str, text: Column) -> Column:
    # `translate` would decode and look up every character, while `replace` only scans bytes.
    for character in characters:
        text = replace(text, lit(character), lit(_REPLACEMENTS[character]))
    return text
