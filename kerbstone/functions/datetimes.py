"""Date and time parsing for fixed-width strings.

Fields are extracted by position, reassembled as an ISO string and cast. Unlike `to_date` with a
pattern, this is independent of the session time zone and parser policy, and it avoids an
internal exception for every row that uses one of the other accepted formats.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, trim, when

_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_TIME_FIELDS = {"HH": "(?:[01][0-9]|2[0-3])", "mm": "[0-5][0-9]"}
_SECONDS_FIELD = {"ss": "[0-5][0-9]"}


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date with the first format that fully matches the trimmed text, or return null.

    Formats consist of yyyy, MM, dd and separators. Invalid dates do not roll over.
    """
    trimmed = trim(text)
    return coalesce(
        *[
            _to_iso_format(trimmed, fmt, _DATE_FIELDS, "-").try_cast("date")
            for fmt in formats
        ]
    )


def parse_time(text: Column, formats: Sequence[str]) -> Column:
    """Parse a time of day as a `timestamp_ntz` on 1970-01-01, or return null if no format matches.

    Formats consist of HH, mm, optionally ss, and separators.
    """
    trimmed = trim(text)
    iso_times = [
        _to_iso_format(
            trimmed, fmt, _TIME_FIELDS | (_SECONDS_FIELD if "ss" in fmt else {}), ":"
        )
        for fmt in formats
    ]
    return concat(lit("1970-01-01 "), coalesce(*iso_times)).try_cast("timestamp_ntz")


def _to_iso_format(
    text: Column, fmt: str, fields: Mapping[str, str], separator: str
) -> Column:
    """Extract `fields` and join them with `separator`, or return null if the text does not match `fmt`."""
    tokens = re.split(f"({'|'.join(fields)})", fmt)
    literals, names = tokens[0::2], tokens[1::2]
    if sorted(names) != sorted(fields) or re.search("[A-Za-z]", "".join(literals)):
        raise ValueError(
            f"format {fmt!r} must consist of {', '.join(fields)} and separators"
        )
    pattern = "".join(fields.get(token, re.escape(token)) for token in tokens)
    is_match = text.rlike(rf"\A{pattern}\z")
    if fmt == separator.join(fields):
        return when(is_match, text)
    components = [text.substr(fmt.index(name) + 1, len(name)) for name in fields]
    return when(is_match, concat_ws(separator, *components))
