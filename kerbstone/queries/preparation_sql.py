"""DuckDB reference SQL for `kerbstone.queries.preparation`."""

from kerbstone.queries import audits_sql, samples_sql
from kerbstone.queries import shared_sql as sql


def _select_reduced(table: str) -> str:
    dropped_columns = ", ".join(
        [*sql.GRID, *sql.ADMINISTRATIVE, "accident_date", "accident_time"]
    )
    return f"SELECT * EXCLUDE ({dropped_columns}), hour(time_std)::INTEGER AS hour_of_day FROM {table}"


def _select_with_features(table: str) -> str:
    return f"""
SELECT * REPLACE ({sql.DAY_OF_WEEK} AS day_of_week), {sql.category_indexes(table)},
       {sql.IS_WEEKEND} AS is_weekend, month(date_std)::INTEGER AS month,
       quarter(date_std)::INTEGER AS quarter, {sql.TIME_PERIOD} AS time_period, {sql.RISK_COLUMNS}
FROM ({_select_reduced(table)}) AS own
"""


def _select_metrics(
    stage: str,
    table: str,
    measures: dict[str, str],
    item: str = "NULL",
    subitem: str = "NULL",
) -> str:
    return sql.union_all(
        f"""SELECT '{stage}' AS stage, '{measure}' AS measure, {item}::VARCHAR AS item, {subitem}::VARCHAR AS subitem,
            ({expr})::DOUBLE AS value FROM {table}"""
        for measure, expr in measures.items()
    )


def _identity_mapping(*measures: str) -> dict[str, str]:
    return dict(zip(measures, measures))


PREPARED_ACCIDENTS = f"WITH {sql.BALANCED_CTES} {_select_reduced('balanced')}"

BALANCED_FEATURES = f"WITH {sql.BALANCED_CTES} {_select_with_features('balanced')}"

ALL_FEATURES = f"WITH {sql.CLEANED_CTES} {_select_with_features('cleaned')}"

_RETAINED_TEXT_COLUMNS = (
    "accident_index",
    "accident_severity",
    *sql.CATEGORIES,
    "officer_notes",
)
_BALANCED_EXPORTS_CTES = f"""{sql.CSV_RECORDS_CTES},
exported AS (SELECT line_id AS record_id, * EXCLUDE (line_id, file_id) FROM csv_records),
{sql.build_balanced_ctes("exported")}"""

PREPARED_EXPORTS = f"""
WITH {_BALANCED_EXPORTS_CTES}
SELECT * REPLACE ({sql.select_list([*_RETAINED_TEXT_COLUMNS, "day_of_week"], sql.plain)}) FROM ({_select_reduced("balanced")})
"""

# Excludes extra columns in the exports, because their names and types depend on the data.
EXPORTED_FEATURES = f"""
WITH {_BALANCED_EXPORTS_CTES}
SELECT * REPLACE ({sql.select_list(_RETAINED_TEXT_COLUMNS, sql.plain)}) FROM ({_select_with_features("balanced")})
"""

RANKED_ROAD_WEATHER_SUMMARY = f"""
WITH {sql.BALANCED_CTES}
SELECT road_type, weather_conditions, count(*) AS total_accidents, {sql.ROUNDED_MEANS},
       rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM balanced GROUP BY road_type, weather_conditions
"""

PREPARED_REPORTS = f"""
WITH {sql.CLEANED_CTES}
SELECT *, {sql.category_indexes("cleaned")}
FROM (
    SELECT DISTINCT report_id, {sql.select_list(sql.MEASURES, sql.capped)}, {sql.select_list(sql.CATEGORIES, sql.standardised)}
    FROM (SELECT * FROM accident_feed WHERE {sql.VALID})
) AS own
"""

_TYPE_NAME = """CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END"""

SCHEMA_CHANGES = f"""
SELECT column_name,
       CASE WHEN type_before IS NULL THEN 'added' WHEN type_after IS NULL THEN 'dropped'
            WHEN type_before = type_after THEN 'kept' ELSE 'retyped' END AS status,
       type_before, type_after
FROM (SELECT column_name, {_TYPE_NAME} AS type_before FROM (DESCRIBE accidents))
FULL JOIN (SELECT column_name, {_TYPE_NAME} AS type_after FROM (DESCRIBE {BALANCED_FEATURES})) USING (column_name)
"""

_STAGE_TABLES = {
    "clean": ("kept", 26),
    "balance": ("final", 26),
    "reduce": ("final", 18),
    "transform": ("final", 31),
}
_SUMMARY_MEASURES = _identity_mapping(
    "total_accidents", "avg_casualties", "avg_speed_limit"
)
_METRIC_QUERIES = [
    *[
        _select_metrics(stage, table, {"rows": "count(*)"})
        for stage, (table, _) in _STAGE_TABLES.items()
    ],
    *[
        _select_metrics(stage, "range(1)", {"columns": str(n_cols)})
        for stage, (_, n_cols) in _STAGE_TABLES.items()
    ],
    _select_metrics(
        "clean", "steps", _identity_mapping("rows_in", "rows_removed"), "step"
    ),
    _select_metrics(
        "clean",
        "gaps",
        _identity_mapping("nulls_before", "nulls_filled", "nulls_after"),
        "column_name",
    ),
    _select_metrics(
        "balance",
        "classes",
        _identity_mapping("rows_before", "rows_after"),
        "accident_severity",
    ),
    _select_metrics(
        "reduce", "summary", _SUMMARY_MEASURES, "road_type", "weather_conditions"
    ),
    *[
        _select_metrics(
            "transform", "final", {"nulls": f"count(*) - count({name})"}, f"'{name}'"
        )
        for name in (*sql.COORDINATES, "hour_of_day")
    ],
    *[
        _select_metrics(
            "transform", "final", {"categories": f"count(DISTINCT {name})"}, f"'{name}'"
        )
        for name in sql.CATEGORIES
    ],
    _select_metrics("transform", "per_hour", {"hour_rows": "n_rows"}, "hour_of_day"),
]

RUN_METRICS = f"""
WITH kept AS MATERIALIZED (WITH {sql.CLEANED_CTES} SELECT record_id FROM cleaned),
final AS MATERIALIZED ({BALANCED_FEATURES}),
steps AS MATERIALIZED ({audits_sql.ROWS_PER_STEP}),
gaps AS MATERIALIZED ({audits_sql.NULLS_PER_COLUMN}),
classes AS MATERIALIZED ({samples_sql.CLASS_SIZES}),
summary AS MATERIALIZED ({RANKED_ROAD_WEATHER_SUMMARY}),
per_hour AS (SELECT hour_of_day, count(*) AS n_rows FROM final WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day)
{sql.union_all(_METRIC_QUERIES)}
"""
