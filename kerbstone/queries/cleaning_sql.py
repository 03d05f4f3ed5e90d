"""DuckDB reference SQL for the queries in `kerbstone.queries.cleaning`."""

from kerbstone.queries import shared_sql as sql

_ARCHIVE_TEXT_COLUMNS = (
    "police_force",
    "accident_severity",
    "accident_date",
    "road_type",
    "weather_conditions",
)
_ARCHIVE_NUMERIC_COLUMNS = ("accident_year", *sql.GRID, *sql.MEASURES)
_DISTRICT_MEASURES = (*sql.GRID, "number_of_casualties")


def _parse_archive_number(name: str) -> str:
    return (
        sql.decimal(name)
        if name in sql.GRID
        else sql.truncate_to_int(sql.decimal(name))
    )


def _cast_failure_flag(name: str) -> str:
    return f"({name} IS NOT NULL AND {_parse_archive_number(name)} IS NULL)::INTEGER"


def _cap_by_group_iqr(name: str) -> str:
    q1 = f"quartiles.{name}[1]"
    q3 = f"quartiles.{name}[2]"
    return f"CASE WHEN {q1} < {q3} THEN {sql.clamp_to_fences(f'own.{name}', q1, q3)} ELSE own.{name} END"


def _quartile_pair_sql(name: str) -> str:
    return f"[{sql.quantile(name, 25)}, {sql.quantile(name, 75)}]"


def _fill_blank_with_unknown(name: str) -> str:
    return f"coalesce(nullif({sql.folded(name)}, ''), 'unknown')"


def _cap_if_nonzero_iqr(name: str) -> str:
    has_nonzero_iqr = f"(SELECT {name}_q1 < {name}_q3 FROM quartiles)"
    return f"CASE WHEN {has_nonzero_iqr} THEN {sql.capped(name)} ELSE {sql.truncate_to_int(name)} END"


CLEANED_ACCIDENTS = f"WITH {sql.CLEANED_CTES} SELECT * FROM cleaned"

LENIENTLY_CLEANED_ACCIDENTS = f"""
WITH survivors AS (
    SELECT * FROM accidents WHERE {sql.VALID}
    QUALIFY row_number() OVER (
        PARTITION BY CASE
            WHEN NOT regexp_full_match({sql.folded("accident_index")}, '|unknown|[0-9]([.][0-9]+)?e[+][0-9]+')
            THEN 'key ' || {sql.folded("accident_index")} ELSE 'id ' || record_id
        END
        ORDER BY record_id
    ) = 1
),
quartiles AS ({sql.measure_quartiles("survivors")})
SELECT * REPLACE (
           {sql.select_list(sql.TEXT_COLUMNS, _fill_blank_with_unknown)},
           {sql.select_list(sql.COORDINATES, sql.decimal)},
           {sql.select_list(sql.MEASURES, _cap_if_nonzero_iqr)}
       ),
       {sql.PARSED_DATE_TIME}
FROM survivors
"""

CLEANED_ARCHIVE = f"""
WITH typed AS (
    SELECT {sql.select_list(_ARCHIVE_TEXT_COLUMNS, sql.filled)}, {sql.select_list(_ARCHIVE_NUMERIC_COLUMNS, sql.decimal)}
    FROM (SELECT * FROM accident_archive WHERE accident_severity IS NOT NULL)
),
survivors AS (
    SELECT DISTINCT * FROM typed
    WHERE (speed_limit < 0 OR speed_limit > 150 OR number_of_vehicles < 0 OR number_of_casualties < 0) IS NOT TRUE
),
quartiles AS ({sql.measure_quartiles("survivors")})
SELECT * REPLACE ({sql.select_list(_ARCHIVE_TEXT_COLUMNS, sql.folded)}, {sql.select_list(sql.MEASURES, sql.capped)},
                  {sql.truncate_to_int("accident_year")} AS accident_year),
       {sql.date("accident_date")} AS date_std
FROM survivors
"""

STANDARDIZED_TEXT = f"""
SELECT * REPLACE ({sql.select_list([*sql.TEXT_COLUMNS, *sql.COORDINATES], sql.standardised)}) FROM accidents
"""

VALID_ROWS = f"SELECT * FROM accidents WHERE {sql.VALID}"

ARCHIVE_NUMBERS = f"""
SELECT police_force, accident_date, {sql.select_list(_ARCHIVE_NUMERIC_COLUMNS, _parse_archive_number)},
       {" + ".join(map(_cast_failure_flag, _ARCHIVE_NUMERIC_COLUMNS))} AS n_failed
FROM accident_archive
"""

DATES_AND_TIMES = f"SELECT record_id, accident_date, accident_time, {sql.PARSED_DATE_TIME} FROM accidents"

FIRST_RECORD_PER_KEY = f"""
SELECT * FROM (SELECT DISTINCT * FROM accidents)
QUALIFY coalesce({sql.folded("accident_index")}, '') = ''
     OR row_number() OVER (PARTITION BY {sql.folded("accident_index")} ORDER BY record_id) = 1
"""

DEDUPLICATED_WITH_COUNTS = """
SELECT min(record_id) AS record_id, * EXCLUDE (record_id), count(*) AS n_copies FROM accidents GROUP BY ALL
"""

CAPPED_EVENTS = f"""
WITH quartiles AS (SELECT {sql.quantile("value", 25)} AS q1, {sql.quantile("value", 75)} AS q3 FROM events)
SELECT event_id, value,
       {sql.clamp_to_fences("value", "(SELECT q1 FROM quartiles)", "(SELECT q3 FROM quartiles)")} AS capped_value
FROM events
"""

CAPPED_BY_DISTRICT = f"""
WITH own AS (SELECT * REPLACE ({sql.select_list(["local_authority_district"], sql.standardised)}) FROM accidents),
quartiles AS (
    SELECT local_authority_district, {sql.select_list(_DISTRICT_MEASURES, _quartile_pair_sql)}
    FROM own GROUP BY local_authority_district
)
SELECT record_id, local_authority_district, {sql.select_list(_DISTRICT_MEASURES, _cap_by_group_iqr)}
FROM own JOIN quartiles USING (local_authority_district)
"""
