"""DuckDB expressions and CTEs shared by the `_sql` modules.

The SQL deliberately reimplements each rule instead of importing it, so that it is an independent check.
It expects each table in the data directory to be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

CATEGORIES = (
    "road_type",
    "weather_conditions",
    "road_surface_conditions",
    "light_conditions",
    "urban_or_rural_area",
)
MEASURES = ("speed_limit", "number_of_vehicles", "number_of_casualties")
COORDINATES = ("latitude", "longitude")
GRID = ("location_easting_osgr", "location_northing_osgr")
ADMINISTRATIVE = (
    "police_force",
    "local_authority_district",
    "local_authority_highway",
    "lsoa_of_accident_location",
)
TEXT_COLUMNS = (
    "accident_index",
    "accident_severity",
    "accident_date",
    "accident_time",
    "day_of_week",
    *ADMINISTRATIVE,
    *CATEGORIES,
    "officer_notes",
)


def select_list(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a SELECT list that applies `build_expr` to each column, preserving its name."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def filled(text: str) -> str:
    return f"trim(coalesce({text}, 'Unknown'), ' ')"


def folded(text: str) -> str:
    return f"lower(trim({text}, ' '))"


def standardised(text: str) -> str:
    return f"lower({filled(text)})"


def plain(text: str) -> str:
    """Return SQL for the value of `text` after a round trip through a plain text export."""
    return (
        f"nullif(regexp_replace(replace({text}, ',', ';'), '[\\r\\n]', ' ', 'g'), '')"
    )


def decimal(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def truncate_to_int(expr: str) -> str:
    return f"try_cast(trunc({expr}) AS INTEGER)"


def round_half_up(expr: str) -> str:
    """Return SQL that rounds half up to two decimal places, based on the value's shortest decimal representation."""
    return f"round(({expr})::DOUBLE::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def date(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return rf"""CASE
        WHEN contains({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '\d\d/\d\d/\d\d\d\d') THEN try_strptime({trimmed}, '%d/%m/%Y')
        WHEN regexp_full_match({trimmed}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({trimmed}, '%Y-%m-%d')
    END::DATE"""


def time(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        THEN DATE '1970-01-01' + try_cast({trimmed} AS TIME) END"""


def clamp_to_fences(expr: str, q1: str, q3: str) -> str:
    lower = f"{q1} - 1.5 * ({q3} - {q1})"
    upper = f"{q3} + 1.5 * ({q3} - {q1})"
    return f"CASE WHEN {expr} < {lower} THEN {lower} WHEN {expr} > {upper} THEN {upper} ELSE {expr} END"


def quantile(expr: str, percentile: int | str) -> str:
    """Return a SQL aggregate for the nearest-rank quantile of the finite values, at rank ceil(percentile * n / 100)."""
    finite_filter = f"FILTER (WHERE isfinite({expr}::DOUBLE))"
    return f"list_sort(list({expr}::DOUBLE) {finite_filter})[(count(*) {finite_filter} * {percentile} + 99) // 100]"


def measure_quartiles(table: str) -> str:
    quartiles = (
        f"{quantile(name, 25)} AS {name}_q1, {quantile(name, 75)} AS {name}_q3"
        for name in MEASURES
    )
    return f"SELECT {', '.join(quartiles)} FROM {table}"


def capped(name: str) -> str:
    """Return SQL that clamps a measure to the IQR bounds from the `quartiles` CTE and truncates it to an integer."""
    return truncate_to_int(
        clamp_to_fences(
            name,
            f"(SELECT {name}_q1 FROM quartiles)",
            f"(SELECT {name}_q3 FROM quartiles)",
        )
    )


def category_index(table: str, name: str) -> str:
    """Return SQL for the zero-based index of `own.<name>` among that column's sorted distinct values in `table`."""
    distinct_values = (
        f"SELECT DISTINCT {name} AS entry FROM {table} WHERE {name} IS NOT NULL"
    )
    indexed_values = f"SELECT entry, row_number() OVER (ORDER BY entry) - 1 AS place FROM ({distinct_values})"
    return f"(SELECT place FROM ({indexed_values}) WHERE entry = own.{name})"


def category_indexes(table: str) -> str:
    return ", ".join(
        f"{category_index(table, name)}::INTEGER AS {name}_idx" for name in CATEGORIES
    )


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


RANGE_VIOLATION = f"""CASE
    WHEN abs({decimal("latitude")}) > 90 THEN 'latitude'
    WHEN abs({decimal("longitude")}) > 180 THEN 'longitude'
    WHEN isnan(speed_limit) OR speed_limit < 0 OR speed_limit > 150 THEN 'speed_limit'
    WHEN number_of_vehicles < 0 THEN 'number_of_vehicles'
    WHEN number_of_casualties < 0 THEN 'number_of_casualties'
END"""
INVALID = f"({RANGE_VIOLATION} IS NOT NULL)"
VALID = f"(accident_severity IS NOT NULL AND NOT {INVALID})"
SEVERE = "accident_severity IN ('serious', 'fatal')"

DAY_OF_WEEK = "(dayofweek(date_std) + 1)::INTEGER"
IS_WEEKEND = "CASE WHEN dayname(date_std) IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END"
TIME_PERIOD = """CASE
    WHEN hour(time_std) < 5 OR hour(time_std) > 20 OR time_std IS NULL THEN 'night'
    WHEN hour(time_std) < 12 THEN 'morning'
    WHEN hour(time_std) < 17 THEN 'afternoon'
    ELSE 'evening'
END"""
RISK_COLUMNS = f"""
    CASE WHEN number_of_casualties > 0 THEN {round_half_up("number_of_vehicles / number_of_casualties")}
         ELSE number_of_vehicles END AS vehicles_per_casualty,
    coalesce(list_position(['slight', 'serious', 'fatal'], accident_severity), 0) AS severity_score,
    coalesce(regexp_matches(weather_conditions, 'rain|snow|fog')
             AND regexp_matches(road_surface_conditions, 'wet|snow|ice')
             AND regexp_matches(light_conditions, 'dark|night'), false)::INTEGER AS high_risk_conditions"""
ROUNDED_MEANS = f"""
    {round_half_up("avg(number_of_casualties)")} AS avg_casualties,
    {round_half_up("avg(speed_limit)")} AS avg_speed_limit"""
PARSED_DATE_TIME = (
    f"{date('accident_date')} AS date_std, {time('accident_time')} AS time_std"
)


def build_cleaned_ctes(table: str) -> str:
    """Build the `survivors` (valid, deduplicated rows), `quartiles` and `cleaned` CTEs."""
    return f"""
survivors AS (
    SELECT * FROM {table} WHERE {VALID}
    QUALIFY row_number() OVER (PARTITION BY {filled("accident_index")} ORDER BY record_id) = 1
),
quartiles AS ({measure_quartiles("survivors")}),
cleaned AS (
    SELECT * REPLACE ({select_list(TEXT_COLUMNS, standardised)}, {select_list(COORDINATES, decimal)}, {select_list(MEASURES, capped)}),
           {PARSED_DATE_TIME}
    FROM survivors
)"""


def build_balanced_ctes(table: str) -> str:
    """Build the CTEs from `build_cleaned_ctes` plus the `balanced` CTE."""
    return f"""{build_cleaned_ctes(table)},
balanced AS (
    SELECT * FROM cleaned WHERE accident_severity IN ('slight', 'serious', 'fatal')
    QUALIFY row_number() OVER (PARTITION BY accident_severity ORDER BY record_id)
            <= (SELECT min(n) FROM (SELECT count(*) AS n FROM cleaned GROUP BY accident_severity))
)"""


CLEANED_CTES = build_cleaned_ctes("accidents")
BALANCED_CTES = build_balanced_ctes("accidents")

HEADERS = {
    "accident_index": "Accident_Index",
    "accident_severity": "Accident_Severity",
    "accident_date": "Date",
    "accident_time": "Time",
    "accident_year": "Year",
    "day_of_week": "Day_of_Week",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "location_easting_osgr": "Location_Easting_OSGR",
    "location_northing_osgr": "Location_Northing_OSGR",
    "police_force": "Police_Force",
    "local_authority_district": "Local_Authority_(District)",
    "local_authority_highway": "Local_Authority_(Highway)",
    "lsoa_of_accident_location": "LSOA_of_Accident_Location",
    "road_type": "Road_Type",
    "speed_limit": "Speed_limit",
    "weather_conditions": "Weather_Conditions",
    "road_surface_conditions": "Road_Surface_Conditions",
    "light_conditions": "Light_Conditions",
    "urban_or_rural_area": "Urban_or_Rural_Area",
    "number_of_vehicles": "Number_of_Vehicles",
    "number_of_casualties": "Number_of_Casualties",
    "officer_notes": "Officer_Notes",
}

CSV_LINES_CTES = """
split_lines AS (
    SELECT *, list_transform(written, lambda field: CASE WHEN starts_with(field, '"')
        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
             || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
        ELSE field END) AS fields
    FROM (
        SELECT *, CASE WHEN raw_line = '' THEN []
            ELSE regexp_extract_all(',' || raw_line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1) END AS written
        FROM accident_lines
    )
),
headers AS (SELECT file_id, raw_line AS header_line, fields AS header_names FROM split_lines WHERE line_no = 1),
data_lines AS (
    SELECT * FROM split_lines JOIN headers USING (file_id)
    WHERE trim(raw_line, ' ') != '' AND raw_line != header_line
)"""


def _csv_value(name: str) -> str:
    text = f"nullif(fields[list_position(header_names, '{HEADERS[name]}')], '')"
    if name in ("accident_year", "number_of_vehicles", "number_of_casualties"):
        return truncate_to_int(decimal(text))
    return decimal(text) if name in (*GRID, "speed_limit") else text


CSV_RECORDS_CTES = f"{CSV_LINES_CTES},\ncsv_records AS (SELECT line_id, file_id, {select_list(HEADERS, _csv_value)} FROM data_lines)"
