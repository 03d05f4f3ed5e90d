"""Brute-force DuckDB reference SQL for the queries in `kerbstone.queries.places`."""

from kerbstone.queries import shared_sql as sql

_LOCATED_CTES = f"""{sql.CLEANED_CTES},
located AS (
    SELECT record_id, accident_severity, latitude, longitude FROM cleaned
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)"""

# The latitude range join misses no neighbours, because 250 metres is less than 0.003 degrees of latitude.
FATAL_NEIGHBOURHOODS = f"""
WITH {_LOCATED_CTES},
fatal AS (SELECT * FROM located WHERE accident_severity = 'fatal'),
pairs AS (
    SELECT own.record_id, other.accident_severity,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(other.latitude - own.latitude) / 2) ** 2
               + cos(radians(own.latitude)) * cos(radians(other.latitude))
                 * sin(radians(other.longitude - own.longitude) / 2) ** 2))) AS metres
    FROM fatal AS own JOIN located AS other
      ON other.latitude BETWEEN own.latitude - 0.003 AND own.latitude + 0.003
    WHERE other.record_id != own.record_id
)
SELECT record_id, count(metres) AS n_neighbours, count(*) FILTER (near.{sql.SEVERE}) AS n_severe,
       min(metres) AS nearest_metres
FROM fatal LEFT JOIN (SELECT * FROM pairs WHERE metres <= 250) AS near USING (record_id)
GROUP BY record_id
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {_LOCATED_CTES},
occupied AS (
    SELECT floor(64 * latitude)::INTEGER AS cell_y, floor(64 * longitude)::INTEGER AS cell_x, count(*) AS n_accidents
    FROM located GROUP BY 1, 2
),
dense AS (SELECT * FROM occupied WHERE n_accidents > (SELECT avg(n_accidents) FROM occupied)),
steps AS (
    SELECT origin.cell_y AS from_y, origin.cell_x AS from_x, target.cell_y, target.cell_x
    FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM dense) AS origin JOIN dense AS target
      ON target.cell_y = origin.cell_y + dy AND abs(target.cell_x - origin.cell_x) <= 1
),
reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS start FROM dense
    UNION
    SELECT steps.cell_y, steps.cell_x, start
    FROM reached JOIN steps ON from_y = reached.cell_y AND from_x = reached.cell_x
)
SELECT cell_y, cell_x, n_accidents, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       sum(n_accidents) OVER (PARTITION BY region)::BIGINT AS region_accidents
FROM dense JOIN (SELECT cell_y, cell_x, min(start) AS region FROM reached GROUP BY 1, 2) USING (cell_y, cell_x)
"""
