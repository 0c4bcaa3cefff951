"""DuckDB SQL equivalents of the :mod:`citydesk.plans.territory` queries that use no randomness."""

from citydesk.plans.demand_sql import RANKED_TYPES

TERRITORY_VOLUMES = """
    SELECT territory_level, territory, count(*) AS n_requests,
           row_number() OVER (PARTITION BY territory_level ORDER BY count(*) DESC, territory)::INT AS volume_rank
    FROM (SELECT district, admin_region, planning_area FROM requests JOIN districts USING (district_id))
    UNPIVOT (territory FOR territory_level IN (district, admin_region, planning_area))
    GROUP BY territory_level, territory"""

TERRITORY_CONCENTRATION = f"""
    SELECT territory_level, count(*) AS n_territories, max(territory) FILTER (volume_rank = 1) AS top_territory,
           sum(n_requests) FILTER (volume_rank <= 20) / sum(n_requests) AS top_share,
           max(n_requests) / min(n_requests) FILTER (volume_rank <= 20) AS concentration_ratio
    FROM ({TERRITORY_VOLUMES}) GROUP BY ALL"""

AREA_DENSITY = """
    SELECT planning_area, 'AP ' || planning_area AS area_label, n_requests, area_km2,
           n_requests / nullif(area_km2, 0) AS requests_per_km2
    FROM (SELECT planning_area, count(*) AS n_requests FROM requests JOIN districts USING (district_id) GROUP BY ALL)
    JOIN (SELECT planning_area, sum(area_m2) / 1e6 AS area_km2 FROM districts GROUP BY ALL) USING (planning_area)"""

TYPE_MIX_BY_AREA = f"""
    WITH top_types AS (SELECT request_type FROM {RANKED_TYPES} WHERE type_rank <= 5),
    counted AS (
        SELECT planning_area, request_type, count(*) AS n
        FROM requests JOIN districts USING (district_id) SEMI JOIN top_types USING (request_type)
        WHERE planning_area IS NOT NULL GROUP BY ALL),
    cells AS (
        SELECT planning_area, unnest((SELECT list(request_type) FROM top_types)) AS request_type
        FROM (SELECT DISTINCT planning_area FROM counted))
    SELECT planning_area, request_type, coalesce(n, 0) AS n_requests
    FROM cells LEFT JOIN counted USING (planning_area, request_type)"""

DISTRICT_VALUE_CLASSES = """
    WITH named AS (
        SELECT district, count(request_id) AS n_requests, min(count(request_id)) OVER () AS lo,
               max(count(request_id)) OVER () AS hi
        FROM districts LEFT JOIN requests USING (district_id) WHERE district IS NOT NULL GROUP BY district)
    SELECT district, n_requests, if(hi = lo, 3, least(6 * (n_requests - lo) // (hi - lo), 5))::INT AS class_index,
           lo + class_index * (hi - lo) / 6 AS class_low, class_low + (hi - lo) / 6 AS class_high
    FROM named"""

GEO_DENSITY_GRID = """
    SELECT floor(latitude * 100)::BIGINT AS cell_lat, floor(longitude * 100)::BIGINT AS cell_lon,
           count(*) AS n_requests, sum(count(*)) OVER () / (SELECT count(*) FROM requests) AS kept_share
    FROM requests WHERE latitude BETWEEN -23.2 AND -22.6 AND longitude BETWEEN -43.9 AND -43.0
    GROUP BY cell_lat, cell_lon"""

OPEN_ADDRESS_HISTORY = """
    SELECT latitude, longitude, count(*) AS n_requests, count(*) - count(closed_at) AS n_open,
           count(*) FILTER (closed_at > opened_at + INTERVAL 168 HOUR) AS n_delayed,
           min(opened_at) FILTER (closed_at IS NULL) AS waiting_since
    FROM (SELECT DISTINCT * FROM requests) WHERE latitude BETWEEN -23.2 AND -22.6 AND longitude BETWEEN -43.9 AND -43.0
    GROUP BY latitude, longitude HAVING n_open > 0"""
