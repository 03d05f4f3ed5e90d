"""DuckDB reference SQL for the queries in `kerbstone.queries.files`."""

from kerbstone.queries import shared_sql as sql

_ALL_TEXT_COLUMNS = (*sql.TEXT_COLUMNS, *sql.COORDINATES)
_KNOWN_HEADERS = list(sql.HEADERS.values())
_REQUIRED_HEADERS = [
    "Accident_Severity",
    "Latitude",
    "Longitude",
    "Speed_limit",
    "Number_of_Casualties",
    "Time",
    "Road_Type",
    "Weather_Conditions",
]
_SHARED_COLUMNS = f"""{sql.select_list(["accident_severity"], sql.folded)}, {sql.date("accident_date")} AS date_std,
    {sql.select_list(["police_force", "road_type", "weather_conditions"], sql.folded)}"""
_MERGED_TEXT_COLUMNS = (
    "accident_severity",
    "accident_date",
    "local_authority_district",
    "road_type",
    "weather_conditions",
)

LOADED_RECORDS = f"WITH {sql.CSV_RECORDS_CTES} SELECT * FROM csv_records"

INFERRED_TYPES = f"""
WITH {sql.CSV_LINES_CTES},
cells AS (SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS cell FROM data_lines),
numbers AS (
    SELECT file_id, position, {sql.decimal("cell")} AS as_double,
           CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN try_cast(cell AS BIGINT) END AS as_bigint
    FROM cells WHERE cell != ''
),
types AS (
    SELECT file_id, position, count(*) AS n_values,
           CASE count(*) WHEN count(try_cast(as_bigint AS INTEGER)) THEN 'int' WHEN count(as_bigint) THEN 'bigint'
                         WHEN count(as_double) THEN 'double' END AS inferred_type
    FROM numbers GROUP BY file_id, position
)
SELECT file_id, position::INTEGER AS position, column_name, coalesce(inferred_type, 'string') AS inferred_type,
       coalesce(n_values, 0) AS n_values
FROM (
    SELECT file_id, generate_subscripts(header_names, 1) AS position, unnest(header_names) AS column_name FROM headers
)
LEFT JOIN types USING (file_id, position)
"""

HEADER_FINDINGS = f"""
WITH {sql.CSV_LINES_CTES},
files AS (
    SELECT file_id, n_lines, coalesce(header_names, []) AS found
    FROM (SELECT file_id, count(*) AS n_lines FROM accident_lines GROUP BY file_id) LEFT JOIN headers USING (file_id)
)
SELECT file_id, n_lines, len(found)::INTEGER AS n_columns,
       list_sort(list_filter({_KNOWN_HEADERS}, lambda name: name NOT IN found)) AS missing_columns,
       list_sort(list_distinct(list_filter(found, lambda name: name NOT IN {_KNOWN_HEADERS}))) AS extra_columns,
       list_has_all(found, {_REQUIRED_HEADERS}) AS has_needed
FROM files
"""

MALFORMED_LINES = f"""
WITH {sql.CSV_LINES_CTES}
SELECT line_id, file_id, line_no,
       CASE WHEN header_line IS NULL THEN 'no_header'
            WHEN trim(raw_line, ' ') = '' THEN 'empty'
            WHEN raw_line = header_line THEN 'repeated_header'
            WHEN regexp_full_match(written[-1], '"([^"]|"")*') THEN 'open_quote'
            WHEN len(fields) < len(header_names) THEN 'too_few_fields'
            WHEN len(fields) > len(header_names) THEN 'too_many_fields' END AS reason,
       raw_line
FROM split_lines LEFT JOIN headers USING (file_id)
WHERE line_no != 1 AND reason IS NOT NULL
"""

ACCIDENTS_AFTER_CSV = f"""
SELECT * REPLACE ({sql.select_list(_ALL_TEXT_COLUMNS, "nullif({}, '')".format)}) FROM accidents
"""

ACCIDENTS_AFTER_PLAIN_TEXT = (
    f"SELECT * REPLACE ({sql.select_list(_ALL_TEXT_COLUMNS, sql.plain)}) FROM accidents"
)

PUBLISHED_YEARS = f"""
WITH {sql.CLEANED_CTES}
SELECT year(date_std)::INTEGER AS date_year, count(*) AS n_rows,
       count(*) FILTER (accident_severity = 'fatal') AS n_fatal, min(date_std) AS first_date, max(date_std) AS last_date
FROM cleaned GROUP BY date_year
"""

SEVERE_FROM_BOTH_EXTRACTS = f"""
SELECT * FROM (
    SELECT 'accidents' AS source, record_id, {sql.select_list(["accident_index"], sql.folded)}, {_SHARED_COLUMNS},
           {sql.select_list(["light_conditions"], sql.folded)}
    FROM accidents
    UNION ALL
    SELECT 'accident_archive', NULL, NULL, {_SHARED_COLUMNS}, NULL FROM accident_archive
)
WHERE {sql.SEVERE}
"""

CURRENT_ACCIDENTS = f"""
WITH versions AS (
    SELECT * REPLACE ({sql.select_list(["accident_index", *_MERGED_TEXT_COLUMNS], sql.folded)})
    FROM (SELECT * FROM accidents UNION ALL BY NAME SELECT * FROM accident_feed)
    WHERE {sql.VALID}
)
SELECT accident_index,
       CASE WHEN count(record_id) OVER same_key = 0 THEN 'inserted'
            WHEN count(report_id) OVER same_key > 0 THEN 'updated' ELSE 'unchanged' END AS status,
       report_id, reported_at, {", ".join([*_MERGED_TEXT_COLUMNS, *sql.MEASURES])}
FROM versions WHERE accident_index != ''
WINDOW same_key AS (PARTITION BY accident_index)
QUALIFY row_number() OVER (same_key ORDER BY reported_at DESC NULLS LAST, report_id DESC, record_id) = 1
"""
