"""DuckDB SQL equivalents of the ``network`` plans.

Shortest paths, critical links and flow ranks are tested against textbook algorithms instead.
"""

from milepost.plans.common_sql import LEGS_CTE

CLOSED_EXITS_BY_HIGHWAY = """
SELECT highway_num, count(exit_num) AS exit_count,
    count(*) FILTER (NOT is_exit_open) AS closed_count,
    count(exit_num) FILTER (is_exit_open IS NULL) AS unknown_count,
    coalesce(list(exit_num ORDER BY exit_num) FILTER (NOT is_exit_open), []) AS closed_exit_nums
FROM highways LEFT JOIN exits USING (highway_num) GROUP BY ALL
"""

CLOSED_EXIT_DETOURS = """
SELECT c.highway_num, c.exit_num, c.mile_marker, o.exit_num AS detour_exit_num,
    abs(o.mile_marker - c.mile_marker)::DECIMAL(5, 1) AS detour_miles
FROM exits c
LEFT JOIN exits o ON o.highway_num = c.highway_num AND o.is_exit_open
    AND o.mile_marker - c.mile_marker IS NOT NULL
WHERE NOT c.is_exit_open
QUALIFY row_number() OVER (
    PARTITION BY c.highway_num, c.exit_num ORDER BY detour_miles, o.exit_num) = 1
"""

CLOSED_EXIT_STRETCHES = """
SELECT highway_num, first(exit_num ORDER BY mile_marker, exit_num) AS first_exit_num,
    last(exit_num ORDER BY mile_marker, exit_num) AS last_exit_num, count(*) AS exit_count,
    min(mile_marker) AS start_marker, max(mile_marker) AS end_marker
FROM (
    SELECT *, row_number() OVER (PARTITION BY highway_num ORDER BY mile_marker, exit_num)
        - row_number() OVER (PARTITION BY highway_num, is_exit_open ORDER BY mile_marker, exit_num)
        AS stretch
    FROM exits WHERE mile_marker IS NOT NULL)
WHERE NOT is_exit_open
GROUP BY highway_num, stretch HAVING exit_count >= 2
"""

TRAFFIC_PAST_CLOSED_EXITS = f"""
WITH {LEGS_CTE}
SELECT e.highway_num, exit_num, count(l.highway_num) AS passing_legs,
    count(DISTINCT (vehicle_state, vehicle_license_plate)) FILTER (l.highway_num IS NOT NULL)
        AS vehicle_count
FROM exits e
LEFT JOIN legs l ON l.highway_num = e.highway_num AND low < e.mile_marker AND e.mile_marker < high
WHERE NOT is_exit_open GROUP BY ALL
"""

HIGHWAY_COMPONENTS = """
WITH RECURSIVE usable_exits AS (
    SELECT highway_num, exit_num FROM exits JOIN highways USING (highway_num)
    WHERE is_exit_open IS NOT FALSE),
usable AS (
    SELECT highway_num1, highway_num2 FROM interchanges
    JOIN usable_exits a ON a.highway_num = highway_num1 AND a.exit_num = exit_num1
    JOIN usable_exits b ON b.highway_num = highway_num2 AND b.exit_num = exit_num2),
links(here, there) AS MATERIALIZED (
    FROM usable UNION SELECT highway_num2, highway_num1 FROM usable),
reach(highway_num, here) AS (
    SELECT highway_num, highway_num FROM highways
    UNION
    SELECT highway_num, there FROM reach JOIN links USING (here))
SELECT highway_num, min(here) AS component_id, count(*) AS component_size FROM reach GROUP BY ALL
"""
