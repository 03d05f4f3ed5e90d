"""Parse CSV exports whose files have different schemas and may contain malformed lines.

Spark's CSV source maps fields by position and applies one header to all files. This module instead takes
a DataFrame of lines (line_id, file_id, line_no, raw_line) and joins each line to the header of its
own file. A file never has to be gathered into a single task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    array_position,
    array_remove,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    ifnull,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from kerbstone.functions.columns import MissingColumnsError, columns, quoted
from kerbstone.functions.csv_fields import (
    ends_inside_quotes,
    field_values,
    split_fields,
    split_raw_fields,
)
from kerbstone.functions.numbers import parse_decimal, parse_whole
from kerbstone.functions.text import is_blank
from kerbstone.operators.conversion import cast_numbers
from kerbstone.operators.joins import can_broadcast, lookup_join
from kerbstone.runtime.snapshots import Snapshot, snapshot_small_table, snapshot

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
_INFERRED_TYPES = ["int", "bigint", "double", "string"]
_INT_LIMIT = 2**31
_MAX_HEADERLESS_EXAMPLES = 20
_POSITION_BYTES = 5


class ExportField(NamedTuple):
    """A mapping from a CSV header name and its aliases (`spellings`) to an output column name and type."""

    header: str
    name: str
    data_type: str
    spellings: tuple[str, ...] = ()


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row (file_id, header) for each file that has a first line."""
    return lines.filter("line_no = 1").select(
        "file_id", col("raw_line").alias("header")
    )


def read_records(lines: DataFrame, layout: Sequence[ExportField]) -> DataFrame:
    """Parse each data line into a typed row, with line_id and file_id as the leading columns."""
    return parse_records(
        lines.select("line_id", "file_id", "raw_line"),
        snapshot_small_table(extract_headers(lines)),
        layout,
    )


def parse_records(
    lines: DataFrame,
    headers: Snapshot,
    layout: Sequence[ExportField],
    file_key: str = "file_id",
) -> DataFrame:
    """Replace `raw_line` with the typed columns of `layout`, parsing each line against its file's `header`.

    Blank lines, repeated headers and files without a header produce no rows. Unknown columns and
    extra fields are ignored. Missing, empty and unparseable values become null.
    """
    data_lines = _get_data_lines(
        lines, _resolve_field_positions(headers, layout), file_key
    )
    return _parse_fields(
        data_lines, layout, [name for name in lines.columns if name != "raw_line"]
    )


def parse_lines(
    lines: DataFrame, headers: Snapshot, layout: Sequence[ExportField], file_key: str
) -> DataFrame:
    """Like `parse_records`, but keep every line of files with a header and flag data lines with `is_record`."""
    joined_df = _join_headers(
        lines, _resolve_field_positions(headers, layout), file_key, "inner"
    )
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    return _parse_fields(
        joined_df.withColumn("is_record", _is_data_line()),
        layout,
        [*passthrough_cols, "is_record"],
    )


def require_headers(headers: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise `MissingColumnsError` listing any `required_cols` that appear in none of the headers."""
    parsed_headers = headers.select(split_fields(col("header")).alias("names"))
    found = parsed_headers.agg(
        *[bool_or(array_contains("names", name)) for name in required_cols]
    ).first()
    if missing_cols := [
        name for name, is_found in zip(required_cols, found) if not is_found
    ]:
        raise MissingColumnsError(
            f"no file of the delivery has the needed columns {', '.join(missing_cols)}"
        )


def headerless_files(
    headers: DataFrame, layout: Sequence[ExportField], file_key: str = "file_id"
) -> dict[str, Any]:
    """Count files whose first line has no known column name, and list the first few. Their fields cannot be mapped."""
    headerless_files = headers.filter(
        ~_is_header(split_fields(col("header")), layout)
    ).select(file_key)
    examples = [
        file
        for (file,) in headerless_files.orderBy(file_key).take(_MAX_HEADERLESS_EXAMPLES)
    ]
    return {
        "n_files": (
            headerless_files.count()
            if len(examples) == _MAX_HEADERLESS_EXAMPLES
            else len(examples)
        ),
        "first": examples,
    }


def check_headers(
    lines: DataFrame, expected_cols: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Report each file's line and column counts, missing and extra columns, and whether it has all `required_cols`."""
    line_counts = lines.groupBy("file_id").agg(count("*").alias("n_lines"))
    header_names = col("names")
    expected_names = lit(list(expected_cols))
    return (
        line_counts.unionByName(extract_headers(lines), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            ifnull(F.max("header"), lit("")).alias("header"),
        )
        .withColumn("names", split_fields(col("header")))
        .select(
            "file_id",
            "n_lines",
            size(header_names).alias("n_columns"),
            sort_array(array_except(expected_names, header_names)).alias(
                "missing_columns"
            ),
            sort_array(array_except(header_names, expected_names)).alias(
                "extra_columns"
            ),
            (size(array_except(lit(list(required_cols)), header_names)) == 0).alias(
                "has_needed"
            ),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header position."""
    headers = snapshot_small_table(extract_headers(lines))
    value_stats = (
        _get_data_lines(lines, headers, "file_id")
        .select(
            "file_id",
            posexplode(split_fields(col("raw_line"))).alias("offset", "value"),
        )
        .filter("value != ''")
        .groupBy("file_id", "offset")
        .agg(
            F.max(_infer_type_index(col("value"))).alias("type_number"),
            count("*").alias("n_values"),
        )
    )
    column_names_df = headers.rows.select(
        "file_id",
        posexplode(split_fields(col("header"))).alias("offset", "column_name"),
    )
    inferred_type = ifnull(
        get(lit(_INFERRED_TYPES), F.max("type_number")), lit("string")
    )
    return (
        column_names_df.unionByName(value_stats, allowMissingColumns=True)
        .groupBy("file_id", (col("offset") + 1).alias("position"))
        .agg(
            F.max("column_name").alias("column_name"),
            inferred_type.alias("inferred_type"),
            zeroifnull(F.sum("n_values")).alias("n_values"),
        )
        .filter("column_name IS NOT NULL")
    )


def infer_extra_fields(
    lines: DataFrame,
    headers: DataFrame,
    layout: Sequence[ExportField],
    file_key: str = "file_id",
) -> list[ExportField]:
    """Infer a field for each header name not in `layout`, using the narrowest type that fits all files.

    The header `Junction.Layout` maps to the column `extra_junction_layout`. Names that differ only in case
    share a column. Blank names are ignored. So are first lines with no known column name, since these are
    data rows from headerless files.
    """
    header_names = col("names")
    known_names = lit([field.header for field in layout])
    extras = transform(
        F.filter(array_except(header_names, known_names), lambda name: ~is_blank(name)),
        lambda name: struct(
            name.alias("name"),
            (array_position(header_names, name) - 1).cast("int").alias("at"),
        ),
    )
    valid_headers = headers.withColumn("names", split_fields(col("header"))).filter(
        _is_header(header_names, layout)
    )
    headers_with_extras = snapshot_small_table(
        valid_headers.withColumn("extras", extras)
        .filter("size(extras) > 0")
        .drop("names")
    )
    value_types_df = (
        _get_data_lines(lines, headers_with_extras, file_key)
        .withColumn("fields", field_values(col("raw_line")))
        .select(
            inline(
                transform(
                    "extras",
                    lambda extra: extra.withField("value", get("fields", extra["at"])),
                )
            )
        )
        .filter("value IS NOT NULL")
        .select("name", _infer_type_index(col("value")).alias("type_number"))
    )
    extra_names_df = headers_with_extras.rows.select(
        explode("extras.name").alias("name")
    )
    type_index_by_header = dict(
        value_types_df.unionByName(extra_names_df, allowMissingColumns=True)
        .groupBy("name")
        .max("type_number")
        .collect()
    )

    case_variants = defaultdict(list)
    for header in sorted(type_index_by_header):
        case_variants[header.casefold()].append(header)
    fields: dict[str, ExportField] = {}
    for header, *aliases in case_variants.values():
        name = "extra_" + "_".join(re.findall(r"[^\W_]+", header.lower()))
        while name in fields:
            name += "_"
        type_indices = [
            type_index_by_header[variant]
            for variant in (header, *aliases)
            if type_index_by_header[variant] is not None
        ]
        fields[name] = ExportField(
            header, name, _INFERRED_TYPES[max(type_indices, default=-1)], tuple(aliases)
        )
    return list(fields.values())


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that a permissive read would skip, pad or truncate, each with the first matching `reason`."""
    line = col("raw_line")
    header = col("header")
    fields = col("fields")
    headers = extract_headers(lines).withColumn(
        "n_columns", size(split_raw_fields(header))
    )
    error_conditions: Mapping[str, Column] = {
        "no_header": header.isNull(),
        "empty": is_blank(line),
        "repeated_header": line == header,
        "open_quote": ends_inside_quotes(fields),
        "too_few_fields": size(fields) < col("n_columns"),
        "too_many_fields": size(fields) > col("n_columns"),
    }
    reason = coalesce(
        *[when(condition, name) for name, condition in error_conditions.items()]
    )
    return (
        _join_headers(
            lines.filter("line_no != 1"),
            snapshot_small_table(headers),
            "file_id",
            "left",
        )
        # The explode blocks predicate pushdown, which would otherwise split each line three times.
        .withColumn("fields", explode(array(split_raw_fields(line))))
        .select("line_id", "file_id", "line_no", reason.alias("reason"), "raw_line")
        .filter("reason IS NOT NULL")
    )


def _resolve_field_positions(
    headers: Snapshot, layout: Sequence[ExportField]
) -> Snapshot:
    """Add a `positions` array with the first index of each layout field in the header, or null if it is missing."""

    def find_position(names: Column, aliases: Column) -> Column:
        matches = transform(aliases, lambda alias: array_position(names, alias))
        return (array_min(array_remove(matches, lit(0).cast("bigint"))) - 1).cast("int")

    field_aliases = lit([[field.header, *field.spellings] for field in layout])
    # Bind the split header to a lambda variable so that it is split once rather than once per field.
    wrapped_names = array(split_fields(col("header")))
    positions = transform(
        wrapped_names,
        lambda names: transform(
            field_aliases, lambda aliases: find_position(names, aliases)
        ),
    )[0]
    n_bytes = headers.n_bytes + headers.n_rows * len(layout) * _POSITION_BYTES
    return Snapshot(
        headers.rows.withColumn("positions", positions), headers.n_rows, n_bytes
    )


def _parse_fields(
    lines: DataFrame, layout: Sequence[ExportField], passthrough_cols: Sequence[str]
) -> DataFrame:
    split_df = lines.withColumn("fields", field_values(col("raw_line")))
    field_exprs = [
        expr(f"get(fields, get(positions, {index})) AS {quoted(field.name)}")
        for index, field in enumerate(layout)
    ]
    return cast_numbers(
        split_df.select(*columns(passthrough_cols), *field_exprs),
        {field.name: field.data_type for field in layout},
    )


def _is_header(names: Column, layout: Sequence[ExportField]) -> Column:
    return arrays_overlap(names, lit([field.header for field in layout]))


def _is_data_line() -> Column:
    return ~is_blank(col("raw_line")) & (col("raw_line") != col("header"))


def _get_data_lines(lines: DataFrame, headers: Snapshot, file_key: str) -> DataFrame:
    return _join_headers(lines, headers, file_key, "inner").filter(_is_data_line())


def _join_headers(
    lines: DataFrame, headers: Snapshot, file_key: str, how: str
) -> DataFrame:
    """Join each line to its file's `header` and the other columns of `headers`, which must be derived from it."""
    if can_broadcast(headers):
        return lookup_join(lines, headers, [file_key], how)
    # Many files share a few distinct headers. Splitting into deduplicated headers and a
    # file-to-header mapping keeps both tables small enough to avoid shuffling the lines.
    file_headers = headers.rows
    distinct_headers = snapshot_small_table(
        file_headers.groupBy(file_headers.drop(file_key).columns).agg(
            F.min(file_key).alias("_kind")
        )
    )
    file_header_ids = snapshot(
        lookup_join(
            file_headers.select(file_key, "header"), distinct_headers, ["header"]
        ).select(file_key, "_kind")
    )
    return lookup_join(
        lookup_join(lines, file_header_ids, [file_key], how),
        distinct_headers,
        ["_kind"],
        how,
    ).drop("_kind")


def _infer_type_index(text: Column) -> Column:
    """Return the index in `_INFERRED_TYPES` of the narrowest type that fits `text`."""
    overflows_int = ~parse_whole(text).between(-_INT_LIMIT, _INT_LIMIT - 1)
    # Numbers start with a character that sorts before ":", so one comparison rules out words without parsing.
    is_non_numeric = (text >= ":") | parse_decimal(text).isNull()
    return when(is_non_numeric, 3).otherwise(ifnull(overflows_int.cast("int"), lit(2)))
