"""DuckDB reference SQL for the queries in `kerbstone.queries.features`."""

from kerbstone.queries import shared_sql as sql

_NORMALISED_CTE = f"folded AS (SELECT * REPLACE ({sql.select_list(sql.TEXT_COLUMNS, sql.folded)}) FROM accidents)"


def _category_entries_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, {name} AS value,
        (row_number() OVER (ORDER BY {name}) - 1)::INTEGER AS category_index
    FROM folded WHERE {name} IS NOT NULL GROUP BY {name}"""


CATEGORY_ENTRIES = f"WITH {_NORMALISED_CTE} {sql.union_all(map(_category_entries_sql, sql.CATEGORIES))}"

ENCODED_CATEGORIES = f"""
WITH {_NORMALISED_CTE}
SELECT record_id, {", ".join(sql.CATEGORIES)}, {sql.category_indexes("folded")} FROM folded AS own
"""

ENCODED_CODES = f"""
WITH {_NORMALISED_CTE}
SELECT record_id, lsoa_of_accident_location, accident_index,
       {sql.category_index("folded", "lsoa_of_accident_location")} AS area_idx,
       {sql.category_index("folded", "accident_index")} AS accident_idx
FROM folded AS own
"""

TIME_FEATURES = f"""
SELECT record_id, {sql.DAY_OF_WEEK} AS day_of_week, {sql.IS_WEEKEND} AS is_weekend,
       month(date_std)::INTEGER AS month, quarter(date_std)::INTEGER AS quarter,
       hour(time_std)::INTEGER AS hour_of_day, {sql.TIME_PERIOD} AS time_period
FROM (SELECT record_id, {sql.PARSED_DATE_TIME} FROM accidents)
"""

RISK_FEATURES = (
    f"WITH {_NORMALISED_CTE} SELECT record_id, {sql.RISK_COLUMNS} FROM folded"
)

CORRELATIONS = f"""
WITH {sql.CLEANED_CTES},
numbers AS (
    SELECT record_id, COLUMNS(* EXCLUDE (record_id))::DOUBLE FROM (
        SELECT record_id, {", ".join([*sql.COORDINATES, *sql.GRID, *sql.MEASURES])}, accident_year,
               hour(time_std) AS hour_of_day, {sql.DAY_OF_WEEK} AS day_of_week, {sql.IS_WEEKEND} AS is_weekend,
               month(date_std) AS month, quarter(date_std) AS quarter, {sql.RISK_COLUMNS}
        FROM cleaned
    )
),
ranked AS (
    SELECT *, value / greatest(max(abs(value)) OVER (PARTITION BY name) / 1e144, 1) AS scaled,
           rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS place
    FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (record_id))) WHERE isfinite(value)
),
names AS (SELECT name FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (record_id))) FROM numbers) ON COLUMNS(*))),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows,
           count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 AS both_vary,
           corr(a.scaled, b.scaled) AS of_values, corr(a.place, b.place) AS of_ranks
    FROM ranked AS a JOIN ranked AS b ON a.record_id = b.record_id AND a.name < b.name GROUP BY 1, 2
)
SELECT column_a, column_b, coalesce(n_rows, 0) AS n_rows, CASE WHEN both_vary THEN of_values END AS correlation,
       CASE WHEN both_vary THEN of_ranks END AS rank_correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a JOIN names AS b ON a.name < b.name)
LEFT JOIN measured USING (column_a, column_b)
"""
