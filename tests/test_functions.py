"""Test column expressions against hand-computed values. The malformed strings are synthetic."""

from __future__ import annotations

import itertools
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from kerbstone.accidents import DATE_FORMATS, TIME_FORMATS, TIME_PERIODS
from kerbstone.functions.columns import MissingColumnsError, column, require_columns
from kerbstone.functions.csv_fields import (
    ends_inside_quotes,
    split_fields,
    split_raw_fields,
)
from kerbstone.functions.datetimes import parse_date, parse_time
from kerbstone.functions.features import (
    bucketize,
    guarded_ratio,
    contains_any,
    ordinal_score,
    weekend_flag,
)
from kerbstone.functions.geo import EARTH_RADIUS_METRES, chord_to_arc, arc_to_chord
from kerbstone.functions.numbers import clamp, parse_decimal, parse_whole
from kerbstone.functions.text import standardize
from tests.comparing import values


@pytest.fixture
def assert_maps(table):
    """Return a helper that asserts a single-column expression maps each input to its expected value."""

    def assert_mapping(transform, expected, input_type="string"):
        results = values(table(f"x {input_type}", list(expected)), transform(col("x")))
        assert dict(zip(expected, results)) == expected

    return assert_mapping


def test_parse_decimal_accepts_only_finite_decimals(assert_maps):
    valid = {
        "30": 30.0,
        " -3.5 ": -3.5,
        "+40": 40.0,
        "060": 60.0,
        "4.1E+05": 410_000.0,
        "5.": 5.0,
        ".5": 0.5,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "46,5",
        "30 mph",
        "1d",
        "0x1p3",
        "\t4",
        "4\n",
        "٣",
    ]
    assert_maps(parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_whole_accepts_only_64_bit_integers(assert_maps):
    assert_maps(
        parse_whole,
        {" +7 ": 7, str(-(2**63)): -(2**63), str(2**63): None, "7.0": None, "": None},
    )


def test_parse_date_requires_valid_zero_padded_dates(assert_maps):
    valid = {
        "17/05/2010": date(2010, 5, 17),
        " 2016-02-29 ": date(2016, 2, 29),
        "30/12/2011": date(2011, 12, 30),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        None,
        "7/5/2010",
        "31/02/2014",
        "2015-02-29",
        "2010/05/17",
        "2010-05-17 10:00",
        "2010-05",
    ]
    assert_maps(
        lambda text: parse_date(text, DATE_FORMATS), valid | dict.fromkeys(invalid)
    )


def test_parse_date_uses_first_matching_format(assert_maps):
    expected = {
        "01.02.2010": date(2010, 2, 1),
        "12.31.2010": date(2010, 12, 31),
        "01x02x2010": None,
    }
    assert_maps(lambda text: parse_date(text, ["dd.MM.yyyy", "MM.dd.yyyy"]), expected)


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("layout", ["dd/MM", "dd MMM yyyy", "d/M/yyyy"])
def test_parse_date_rejects_unsupported_formats(layout):
    with pytest.raises(ValueError, match="must consist of"):
        parse_date(col("x"), [layout])


def test_parse_time_requires_valid_24_hour_times(assert_maps):
    valid = {
        "00:00": datetime(1970, 1, 1),
        " 23:59:59": datetime(1970, 1, 1, 23, 59, 59),
    }
    invalid = [None, "9:05", "17.42", "1742", "24:00", "12:60", "23:59:60"]
    assert_maps(
        lambda text: parse_time(text, TIME_FORMATS), valid | dict.fromkeys(invalid)
    )


def test_standardize_trims_only_spaces_and_is_locale_independent(assert_maps):
    expected = {
        None: "unknown",
        "  ": "",
        " ÉCLUSE I ": "écluse i",
        "A\t": "a\t",
        "A\xa0": "a\xa0",
        "ΟΔΟΣ": "οδος",
    }
    assert_maps(lambda text: standardize(text, "Unknown"), expected)


def test_clamp_preserves_null_and_maps_nan_to_upper_bound(assert_maps):
    expected = {None: None, -math.inf: 1.0, 1.0: 1.0, 2.5: 2.5, 9.0: 3.5, math.nan: 3.5}
    assert_maps(lambda number: clamp(number, 1.0, 3.5), expected, "double")


def test_time_period_bounds_are_inclusive(assert_maps):
    hours_by_period = {
        "night": [None, 0, 4, 21],
        "morning": [5, 11],
        "afternoon": [12, 16],
        "evening": [17, 20],
    }
    expected = {
        hour: period for period, hours in hours_by_period.items() for hour in hours
    }
    assert_maps(lambda hour: bucketize(hour, TIME_PERIODS, "night"), expected, "int")


def test_weekend_flag_is_set_for_saturday_and_sunday(assert_maps):
    friday_to_monday = [date(2019, 3, day) for day in (1, 2, 3, 4)]
    assert_maps(
        weekend_flag, dict(zip([*friday_to_monday, None], [0, 1, 1, 0, 0])), "date"
    )


def test_ordinal_score_uses_default_for_unmapped_labels(assert_maps):
    assert_maps(
        lambda label: ordinal_score(label, {"low": 1, "high": 5}),
        {"high": 5, "High": 0, None: 0},
    )


def test_contains_any_matches_substrings(assert_maps):
    assert_maps(
        lambda text: contains_any(text, ["rain", "fog"]),
        {"terrain": True, "fog": True, "dry": False, None: None},
    )


def test_guarded_ratio_rounds_half_away_from_zero(table):
    expected = {(1, 8): 0.13, (-1, 8): -0.13, (29, 200): 0.15}
    expected |= {(3, 0): 3.0, (3, -1): 3.0, (3, None): 3.0, (None, 2): None}
    ratios = values(
        table("a int, b int", list(expected)), guarded_ratio(col("a"), col("b"))
    )
    assert ratios == list(expected.values())


def test_arc_to_chord_conversion_round_trips(table):
    arcs = [0.0, 250.0, math.pi * EARTH_RADIUS_METRES / 2]
    chords_df = table("x double", [arc_to_chord(arc) for arc in arcs])
    assert values(chords_df, chord_to_arc(col("x"))) == pytest.approx(arcs)


def test_column_names_with_special_characters_resolve_literally(table):
    names = ["Junction.Layout", "Area_(Old)", "back`tick"]
    df = table("a int, b int, c int", [(1, 2, 3)]).toDF(*names)
    assert values(df, array(*map(column, names))) == [[1, 2, 3]]
    with pytest.raises(MissingColumnsError, match="lacks the needed columns x, y"):
        require_columns(df, ["x", "Area_(Old)", "y"])


def _reference_split_line(line):
    fields, state = [""] if line else [], "start"
    for character in line:
        if character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            fields.append("")
            state = "start"
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "plain"
    return fields, state == "quoted"


def test_split_fields_matches_reference_parser(table):
    lines = [
        "".join(chars)
        for size in range(9)
        for chars in itertools.product('a,"', repeat=size)
    ]
    lines += ['"' + 'x""' * 20_000 + '",end', '"a",' * 20_000, ' "a,b",\\"c\r,🚧']
    line = col("line")
    rows = (
        table("line string", lines)
        .select(split_fields(line), ends_inside_quotes(split_raw_fields(line)))
        .collect()
    )
    for text, (fields, has_unclosed_quote) in zip(lines, rows, strict=True):
        assert (fields, bool(has_unclosed_quote)) == _reference_split_line(text), text
