"""DuckDB reference SQL for `kerbstone.queries.profiles`."""

from kerbstone.queries import shared_sql as sql

_COLUMNS = ("record_id", *sql.HEADERS)


def _missing_values_sql(name: str) -> str:
    is_blank = (
        f"trim({name}, ' ') = ''"
        if name in (*sql.TEXT_COLUMNS, *sql.COORDINATES)
        else "false"
    )
    return f"""SELECT '{name}' AS column_name, count(*) AS n_cells, count(*) - count({name}) AS n_null,
        count(*) FILTER ({is_blank}) AS n_blank FROM accidents"""


def _histogram_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, {sql.folded(name)} AS value, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM accidents) AS share, count(DISTINCT {name}) AS n_spellings
    FROM accidents GROUP BY value"""


def _drift_sql(name: str) -> str:
    return f"""SELECT *, share_after - share_before AS share_change,
        CASE WHEN rows_before = 0 THEN 'new' WHEN rows_after = 0 THEN 'gone' ELSE 'shared' END AS status
    FROM (
        SELECT '{name}' AS column_name, {sql.folded(name)} AS value,
               count(record_id) AS rows_before, count(report_id) AS rows_after,
               rows_before / greatest((SELECT count(*) FROM accidents), 1) AS share_before,
               rows_after / greatest((SELECT count(*) FROM accident_feed), 1) AS share_after
        FROM (FROM accidents UNION ALL BY NAME FROM accident_feed) GROUP BY value
    )"""


def _cardinality_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, count({name}) AS n_values, count(DISTINCT {name}) AS n_distinct
    FROM accidents"""


def _quartiles_sql(name: str) -> str:
    return sql.union_all(
        f"""SELECT '{name}' AS column_name, {percentile} AS percent, count(*) FILTER (isfinite({name})) AS n_values,
            {sql.quantile(name, percentile)} AS value FROM lineitem"""
        for percentile in (25, 50, 75)
    )


def _outlier_bounds_sql(name: str) -> str:
    from_finite_rows = f"FROM accidents WHERE isfinite({name}::DOUBLE)"
    return f"""SELECT *, (SELECT count(*) {from_finite_rows} AND {name} < lower_bound) AS n_below,
        (SELECT count(*) {from_finite_rows} AND {name} > upper_bound) AS n_above
    FROM (
        SELECT '{name}' AS column_name, count(*) AS n_values, {sql.quantile(name, 25)} AS q1,
               {sql.quantile(name, 75)} AS q3, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_bound,
               q3 + 1.5 * iqr AS upper_bound
        {from_finite_rows}
    )"""


MISSING_VALUES = f"""
WITH counts AS ({sql.union_all(map(_missing_values_sql, _COLUMNS))})
SELECT *, n_null / nullif(n_cells, 0) AS null_share
FROM (
    SELECT * FROM counts
    UNION ALL SELECT '(all)', sum(n_cells)::BIGINT, sum(n_null)::BIGINT, sum(n_blank)::BIGINT FROM counts
)
"""

VALUE_HISTOGRAMS = sql.union_all(
    map(_histogram_sql, ["accident_severity", *sql.CATEGORIES])
)

HISTOGRAM_CHANGES = sql.union_all(
    map(_drift_sql, ["accident_severity", *sql.CATEGORIES])
)

CARDINALITIES = f"""
{sql.union_all(map(_cardinality_sql, _COLUMNS))}
UNION ALL
SELECT 'road_type+weather_conditions', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT road_type, weather_conditions FROM accidents))
FROM accidents
"""

LINEITEM_QUARTILES = sql.union_all(
    map(_quartiles_sql, ["l_quantity", "l_extendedprice", "l_discount", "l_tax"])
)

OUTLIER_BOUNDS = sql.union_all(map(_outlier_bounds_sql, [*sql.GRID, *sql.MEASURES]))

ROWS_PER_HOUR = f"""
SELECT hour({sql.time("accident_time")})::INTEGER AS hour_of_day, count(*) AS n_rows
FROM accidents GROUP BY hour_of_day ORDER BY hour_of_day NULLS FIRST
"""
