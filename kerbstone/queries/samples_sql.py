"""DuckDB reference SQL for `kerbstone.queries.samples`."""

from kerbstone.queries import shared_sql as sql

BALANCED_ACCIDENTS = f"WITH {sql.BALANCED_CTES} SELECT * FROM balanced"

CLASS_SIZES = f"""
WITH {sql.CLEANED_CTES}
SELECT *, rows_before = min_class_count AS sets_minimum,
       CASE WHEN accident_severity IN ('slight', 'serious', 'fatal') THEN min_class_count ELSE 0 END AS rows_after
FROM (
    SELECT accident_severity, count(*) AS rows_before, count(*) / sum(count(*)) OVER () AS share_before,
           min(count(*)) OVER () AS min_class_count
    FROM cleaned GROUP BY accident_severity
)
"""

BALANCED_PER_DISTRICT = f"""
WITH records AS (
    SELECT DISTINCT record_id, {sql.select_list(["local_authority_district", "accident_severity"], sql.standardised)}
    FROM accidents
),
ranked AS (
    SELECT *, count(*) OVER same_class AS class_rows, row_number() OVER (same_class ORDER BY record_id) AS place
    FROM records WHERE accident_severity IN ('slight', 'serious', 'fatal')
    WINDOW same_class AS (PARTITION BY local_authority_district, accident_severity)
)
SELECT record_id, local_authority_district, accident_severity,
       min(class_rows) OVER (PARTITION BY local_authority_district) AS sample_rows
FROM ranked QUALIFY place <= sample_rows
"""

SAMPLE_PER_YEAR = f"""
WITH {sql.BALANCED_CTES}
SELECT *, rows_before / sum(rows_before) OVER same_class AS share_before,
       rows_after / sum(rows_after) OVER same_class AS share_after
FROM (
    SELECT accident_severity, year(date_std)::INTEGER AS date_year, count(*) AS rows_before,
           count(*) FILTER (record_id IN (SELECT record_id FROM balanced)) AS rows_after
    FROM cleaned WHERE accident_severity IN ('slight', 'serious', 'fatal') GROUP BY 1, 2
)
WINDOW same_class AS (PARTITION BY accident_severity)
"""
