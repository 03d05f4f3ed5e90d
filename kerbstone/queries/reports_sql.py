"""DuckDB reference SQL for `kerbstone.queries.reports`."""

from kerbstone.queries import shared_sql as sql


def _severity_breakdown_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS total_accidents,
        count(*) FILTER (accident_severity = 'slight') AS n_slight,
        count(*) FILTER (accident_severity = 'serious') AS n_serious,
        count(*) FILTER (accident_severity = 'fatal') AS n_fatal,
        (n_serious + n_fatal) / total_accidents AS severe_share
    FROM cleaned GROUP BY {name}"""


TOP_CONDITIONS = f"""
WITH {sql.CLEANED_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, road_type, weather_conditions)::INTEGER AS position,
       road_type, weather_conditions, count(*) AS total_accidents, {sql.ROUNDED_MEANS},
       count(*) OVER () AS total_groups
FROM cleaned GROUP BY road_type, weather_conditions QUALIFY position <= 10
"""

TOP_CONDITIONS_PER_DISTRICT = f"""
WITH {sql.CLEANED_CTES}
SELECT local_authority_district,
       row_number() OVER (district ORDER BY count(*) DESC, road_type, weather_conditions)::INTEGER AS position,
       road_type, weather_conditions, count(*) AS total_accidents, {sql.ROUNDED_MEANS},
       count(*) / sum(count(*)) OVER district AS district_share
FROM cleaned GROUP BY local_authority_district, road_type, weather_conditions
WINDOW district AS (PARTITION BY local_authority_district)
QUALIFY position <= 10
"""

SEVERITY_PER_CATEGORY = f"WITH {sql.CLEANED_CTES} {sql.union_all(map(_severity_breakdown_sql, sql.CATEGORIES))}"

OUTCOMES_PER_RISK = f"""
WITH {sql.CLEANED_CTES}
SELECT high_risk_conditions, urban_or_rural_area, speed_limit, count(*) AS total_accidents,
       avg(severity_score) AS avg_severity_score, avg(number_of_casualties) AS avg_casualties,
       avg(vehicles_per_casualty) AS avg_vehicles_per_casualty
FROM (SELECT *, {sql.RISK_COLUMNS} FROM cleaned)
GROUP BY high_risk_conditions, urban_or_rural_area, speed_limit
"""

ACCIDENTS_PER_TIME_SLOT = f"""
WITH {sql.CLEANED_CTES}
SELECT quarter(date_std)::INTEGER AS quarter, {sql.DAY_OF_WEEK} AS day_of_week, {sql.TIME_PERIOD} AS time_period,
       {sql.IS_WEEKEND} AS is_weekend, count(*) AS total_accidents, count(*) - count(time_std) AS n_no_time,
       count(*) FILTER ({sql.SEVERE}) AS n_severe, count(*) / sum(count(*)) OVER () AS share
FROM cleaned GROUP BY 1, 2, 3, 4
"""

MONTHLY_TREND = f"""
WITH {sql.CLEANED_CTES},
months AS (
    SELECT local_authority_district, date_trunc('month', date_std)::DATE AS month_start,
           count(*) AS total_accidents, count(*) FILTER ({sql.SEVERE}) AS n_severe
    FROM cleaned WHERE date_std IS NOT NULL GROUP BY 1, 2
)
SELECT own.*, coalesce(earlier.total_accidents, 0) AS year_before,
       (own.total_accidents - earlier.total_accidents) / earlier.total_accidents AS change_share
FROM months AS own LEFT JOIN months AS earlier
  ON earlier.local_authority_district = own.local_authority_district
 AND earlier.month_start = own.month_start - INTERVAL 1 YEAR
"""
