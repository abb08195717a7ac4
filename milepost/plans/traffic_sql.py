"""DuckDB SQL equivalents of the ``traffic`` plans."""

from milepost.plans.common_sql import LEGS_CTE, steps

VEHICLE_TRIPS = f"""
WITH {steps()}
SELECT vehicle_state, vehicle_license_plate, trip_no::INT AS trip_no,
    min(photo_timestamp) AS start_time, max(photo_timestamp) AS end_time,
    first(camera_id ORDER BY photo_timestamp, camera_id) AS first_camera_id,
    last(camera_id ORDER BY photo_timestamp, camera_id) AS last_camera_id,
    count(*) AS photo_count,
    coalesce(sum(abs(mile_marker - from_marker))
        FILTER (highway_num = from_highway_num AND micros <= 3600000000), 0)::DECIMAL(18, 1)
        AS observed_miles
FROM (
    SELECT *, sum(if(micros <= 3600000000, 0, 1)) OVER (
        PARTITION BY vehicle_state, vehicle_license_plate ORDER BY photo_timestamp, camera_id)
        AS trip_no
    FROM steps)
GROUP BY ALL
"""

ORIGIN_DESTINATION_MATRIX = f"""
SELECT first_camera_id AS origin_camera_id, last_camera_id AS destination_camera_id,
    count(*) AS trip_count, count(DISTINCT (vehicle_state, vehicle_license_plate)) AS vehicle_count,
    avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS mean_seconds
FROM ({VEHICLE_TRIPS}) WHERE photo_count > 1 GROUP BY ALL
"""

HIGHWAY_TRANSFERS = f"""
WITH {steps("photos JOIN (FROM cameras WHERE highway_num IS NOT NULL) USING (camera_id)")}
SELECT *, EXISTS (
    FROM interchanges
    WHERE least(highway_num1, highway_num2) = least(from_highway_num, to_highway_num)
        AND greatest(highway_num1, highway_num2) = greatest(from_highway_num, to_highway_num))
    AS has_interchange
FROM (
    SELECT from_highway_num, highway_num AS to_highway_num, count(*) AS transfers,
        count(DISTINCT (vehicle_state, vehicle_license_plate)) AS vehicle_count
    FROM steps WHERE highway_num != from_highway_num AND micros <= 3600000000 GROUP BY ALL)
"""

FREQUENT_CAMERA_ROUTES = f"""
WITH {steps()},
recent AS (
    SELECT vehicle_state, vehicle_license_plate, list(camera_id) OVER w AS cameras,
        list(micros) OVER w AS gaps
    FROM steps
    WINDOW w AS (PARTITION BY vehicle_state, vehicle_license_plate
        ORDER BY photo_timestamp, camera_id ROWS 4 PRECEDING))
SELECT array_to_string(cameras[-route_length:], '>') AS route, route_length,
    count(DISTINCT (vehicle_state, vehicle_license_plate)) AS vehicle_count,
    count(*) AS occurrences
FROM recent, (VALUES (3), (4), (5)) lengths(route_length)
WHERE len(cameras) >= route_length AND list_max(gaps[1 - route_length:]) <= 3600000000
GROUP BY ALL HAVING vehicle_count >= 5
"""

TRAFFIC_ROLLUP = """
SELECT CASE grouping(highway_num, camera_id, photo_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'camera' WHEN 3 THEN 'highway' ELSE 'all' END AS grain,
    highway_num, camera_id, photo_date, count(*) AS photo_count,
    count(*) FILTER (is_unread) AS unread_count,
    count(DISTINCT (vehicle_state, vehicle_license_plate)) FILTER (NOT is_unread) AS vehicle_count
FROM (
    SELECT *, photo_timestamp::DATE AS photo_date,
        vehicle_state IS NULL OR vehicle_license_plate IS NULL AS is_unread
    FROM photos JOIN cameras USING (camera_id) WHERE highway_num IS NOT NULL)
GROUP BY ROLLUP (highway_num, camera_id, photo_date)
"""

SEGMENT_SPEED_PERCENTILES = f"""
WITH {LEGS_CTE}
SELECT from_camera_id, camera_id AS to_camera_id, highway_num, count(*) AS leg_count,
    list(mph ORDER BY mph)[ceil(50 * count(*) / 100)::BIGINT] AS median_mph,
    list(mph ORDER BY mph)[ceil(85 * count(*) / 100)::BIGINT] AS p85_mph
FROM legs GROUP BY ALL
"""

CONGESTION_EPISODES = f"""
WITH {LEGS_CTE},
slow AS (
    SELECT highway_num, date_trunc('hour', photo_timestamp) AS hour, count(*) AS n,
        sum(miles) AS all_miles, sum(micros) AS all_micros
    FROM legs JOIN highways USING (highway_num)
    GROUP BY highway_num, hour, speed_limit
    HAVING n >= 3 AND (all_miles * 10)::HUGEINT * 3600000000 < 6 * all_micros * speed_limit)
SELECT highway_num, min(hour) AS start_hour, max(hour) + INTERVAL 1 HOUR AS end_hour,
    sum(n)::BIGINT AS leg_count, sum(all_miles)::DOUBLE / (sum(all_micros) / 3600e6) AS mean_mph
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY highway_num ORDER BY hour)) AS episode
    FROM slow)
GROUP BY highway_num, episode
"""
