"""DuckDB reference queries for `kerbstone.queries.audits`."""

from kerbstone.queries import shared_sql as sql

_RAW_COLUMNS = ("record_id", *sql.HEADERS)
_PARSERS = {
    "latitude": sql.decimal,
    "longitude": sql.decimal,
    "accident_date": sql.date,
    "accident_time": sql.time,
}


def _null_audit_sql(name: str) -> str:
    null_count_sql = f"SELECT count(*) FROM accidents WHERE {name} IS NULL"
    nulls_before = f"({null_count_sql})" if name in _RAW_COLUMNS else "0"
    nulls_filled = (
        f"({null_count_sql} AND accident_severity IS NOT NULL)"
        if name in sql.TEXT_COLUMNS
        else "0"
    )
    return f"""SELECT '{name}' AS column_name, {nulls_before} AS nulls_before, {nulls_filled} AS nulls_filled,
        (SELECT count(*) FROM cleaned WHERE {name} IS NULL) AS nulls_after"""


def _parse_failures_sql(name: str) -> str:
    parsed = _PARSERS[name](name)
    top_failure_sql = f"""FROM accidents WHERE {name} IS NOT NULL AND {parsed} IS NULL
        GROUP BY trim({name}, ' ') ORDER BY count(*) DESC, trim({name}, ' ') LIMIT 1"""
    return f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null, count({parsed}) AS n_converted,
        count({name}) - count({parsed}) AS n_failed, (SELECT trim({name}, ' ') {top_failure_sql}) AS top_failure,
        coalesce((SELECT count(*) {top_failure_sql}), 0) AS top_failure_count
    FROM accidents"""


ROWS_PER_STEP = f"""
WITH counts AS (
    SELECT count(*) AS loaded, count(accident_severity) AS labelled, count(*) FILTER ({sql.VALID}) AS usable,
           count(DISTINCT {sql.filled("accident_index")}) FILTER ({sql.VALID}) AS kept
    FROM accidents
)
SELECT step_no, step, rows_in, rows_in - rows_out AS rows_removed, rows_out
FROM (
    SELECT 1 AS step_no, 'missing_label' AS step, loaded AS rows_in, labelled AS rows_out FROM counts
    UNION ALL SELECT 2, 'invalid_values', labelled, usable FROM counts
    UNION ALL SELECT 3, 'duplicates', usable, kept FROM counts
    UNION ALL SELECT 4, 'overall', loaded, kept FROM counts
)
"""

NULLS_PER_COLUMN = f"""
WITH {sql.CLEANED_CTES},
counts AS ({sql.union_all(map(_null_audit_sql, [*_RAW_COLUMNS, "date_std", "time_std"]))})
SELECT *, nulls_before - nulls_after AS nulls_handled
FROM (
    SELECT * FROM counts
    UNION ALL
    SELECT '(all)', sum(nulls_before)::BIGINT, sum(nulls_filled)::BIGINT, sum(nulls_after)::BIGINT FROM counts
)
"""

REJECTED_ROWS = f"""
SELECT record_id, accident_index,
       CASE WHEN accident_severity IS NULL THEN 'missing_label' ELSE {sql.RANGE_VIOLATION} END AS reason,
       NULL::BIGINT AS kept_record_id
FROM accidents WHERE NOT {sql.VALID}
UNION ALL
SELECT record_id, accident_index, 'duplicate', min(record_id) OVER same_key
FROM accidents WHERE {sql.VALID}
WINDOW same_key AS (PARTITION BY {sql.filled("accident_index")} ORDER BY record_id)
QUALIFY row_number() OVER same_key > 1
"""

VIOLATIONS_PER_FORCE = f"""
SELECT police_force, count(*) AS n_rows, count(*) FILTER (no_label) AS n_missing_label,
       count(*) FILTER (no_key) AS n_missing_index, count(*) FILTER (invalid) AS n_invalid,
       count(*) FILTER (no_date) AS n_no_date, count(*) FILTER (no_time) AS n_no_time,
       count(*) FILTER (NOT (no_label OR no_key OR invalid OR no_date OR no_time)) / count(*) AS faultless_share
FROM (
    SELECT {sql.standardised("police_force")} AS police_force, accident_severity IS NULL AS no_label,
           coalesce(trim(accident_index, ' '), '') = '' AS no_key, {sql.INVALID} AS invalid,
           {sql.date("accident_date")} IS NULL AS no_date, {sql.time("accident_time")} IS NULL AS no_time
    FROM accidents
)
GROUP BY police_force
"""

DUPLICATE_KEYS = f"""
SELECT accident_index, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       count(DISTINCT accident_severity) AS n_severities, count(DISTINCT local_authority_district) AS n_districts,
       n_severities > 1 OR n_districts > 1 AS conflicting
FROM (SELECT * REPLACE ({sql.select_list(sql.TEXT_COLUMNS, sql.standardised)}) FROM accidents)
GROUP BY accident_index HAVING n_records > 1
"""

PARSE_FAILURES = sql.union_all(map(_parse_failures_sql, _PARSERS))

CALENDAR_CONFLICTS = f"""
SELECT police_force, count(*) AS n_rows, count(date_std) AS n_checked, count(*) FILTER (wrong_year) AS n_wrong_year,
       count(*) FILTER (wrong_weekday) AS n_wrong_weekday,
       count(date_std) FILTER (wrong_year IS NOT true AND wrong_weekday IS NOT true)
           / nullif(n_checked, 0) AS faultless_share
FROM (
    SELECT {sql.standardised("police_force")} AS police_force, {sql.date("accident_date")} AS date_std,
           accident_year != year(date_std) AS wrong_year,
           {sql.folded("day_of_week")} NOT IN ('', lower(dayname(date_std))) AS wrong_weekday
    FROM accidents
)
GROUP BY police_force
"""
