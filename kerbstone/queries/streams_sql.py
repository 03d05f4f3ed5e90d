"""DuckDB reference SQL for the output tables of `kerbstone.queries.streams` after the entire feed is processed."""

from kerbstone.queries import shared_sql as sql

CLEANED_REPORTS = f"""
SELECT * REPLACE ({sql.select_list(sql.TEXT_COLUMNS, sql.standardised)}, {sql.select_list(sql.COORDINATES, sql.decimal)},
                  {sql.truncate_to_int("speed_limit")} AS speed_limit),
       {sql.PARSED_DATE_TIME}
FROM accident_feed WHERE {sql.VALID}
"""

DISTINCT_REPORTS = "SELECT DISTINCT * FROM accident_feed"

LATEST_REPORTS = f"""
SELECT accident_index, first(reported_at) OVER history AS first_reported_at,
       first(accident_severity) OVER history AS first_severity,
       report_id, reported_at, accident_severity, number_of_vehicles, number_of_casualties,
       first_severity != accident_severity AS severity_changed
FROM (SELECT * REPLACE ({sql.select_list(["accident_index", "accident_severity"], sql.folded)}) FROM accident_feed)
WHERE accident_severity IS NOT NULL AND accident_index != ''
WINDOW history AS (PARTITION BY accident_index ORDER BY reported_at, report_id)
QUALIFY lead(report_id) OVER history IS NULL
"""

REPORTS_PER_ROAD_WEATHER = f"""
SELECT road_type, weather_conditions, count(*) AS total_reports, {sql.ROUNDED_MEANS}
FROM (SELECT DISTINCT * FROM ({CLEANED_REPORTS}))
GROUP BY road_type, weather_conditions
"""

QUALITY_PER_DAY = f"""
SELECT reported_at::DATE AS report_day, count(*) AS n_rows, count(*) - count(accident_severity) AS n_missing_label,
       count(accident_severity) FILTER ({sql.INVALID}) AS n_invalid, count(*) FILTER ({sql.VALID}) AS n_valid
FROM accident_feed GROUP BY report_day
"""
