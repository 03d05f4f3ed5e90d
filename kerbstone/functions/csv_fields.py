"""Column expressions for parsing a single CSV line into fields.

Fields are comma-delimited. A field that starts with a quote is quoted up to the next unescaped quote,
or to the end of the line if there is none. Inside quotes, commas are literal and a doubled quote is an
escaped quote. Text after the closing quote is appended. Other quotes, backslashes and spaces are literal.
These expressions are needed because Spark's CSV parser handles malformed quoting differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    try_element_at,
    when,
)

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA_PATTERN = f',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
_UNCLOSED_QUOTE_PATTERN = rf'\A"{_QUOTED_CONTENT_PATTERN}\z'
# Matches lines where every quote either opens a field or closes the preceding quote.
_SIMPLE_QUOTED_LINE_PATTERN = r'\A(?!\z)(?:[^"]*+(?<![^,])"[^"]*+")*+[^"]*+\z'


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields. An empty line yields an empty array."""
    unquoted_fields = transform(split_raw_fields(line), _unquote)
    return when(
        line.rlike(_SIMPLE_QUOTED_LINE_PATTERN), _split_simple_quoted_line(line)
    ).otherwise(unquoted_fields)


def field_values(line: Column) -> Column:
    """Split a line like `split_fields`, converting empty fields (quoted or not) to null."""
    return transform(split_fields(line), lambda field: when(field != "", field))


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. An empty line yields an empty array."""
    comma_prefixed = when(line != "", concat(lit(","), line)).otherwise(line)
    return regexp_extract_all(comma_prefixed, lit(_FIELD_AFTER_COMMA_PATTERN), 1)


def ends_inside_quotes(raw_fields: Column) -> Column:
    """Return whether the last raw field has an unclosed quote."""
    return try_element_at(raw_fields, lit(-1)).rlike(_UNCLOSED_QUOTE_PATTERN)


def _split_simple_quoted_line(line: Column) -> Column:
    """Split a line with simple quoting. This fast path costs a third as much as per-field matching.

    Splitting on quotes yields alternating unquoted and quoted segments. No segment contains a
    quote, so the quote character can safely replace the unquoted commas as the delimiter.
    """
    segments = transform(
        split(line, '"'),
        lambda segment, i: when(i % 2 == 1, segment).otherwise(
            replace(segment, lit(","), lit('"'))
        ),
    )
    return split(array_join(segments, ""), '"')


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
