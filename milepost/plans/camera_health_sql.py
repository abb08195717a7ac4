"""DuckDB reference queries for the ``camera_health`` jobs."""

from milepost.plans.common_sql import LEGS_CTE

CAMERA_PEAK_HOUR = """
SELECT camera_id, first(photo_timestamp ORDER BY n DESC, photo_timestamp) AS peak_start,
    max(n) AS peak_photos, count(*) AS photo_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY camera_id ORDER BY epoch_us(photo_timestamp)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n
    FROM photos)
GROUP BY ALL
"""

CAMERA_OUTAGES = """
WITH marks AS (
    SELECT camera_id, photo_timestamp AS mark FROM photos
    UNION SELECT camera_id, (SELECT min(photo_timestamp) FROM photos) FROM cameras
    UNION SELECT camera_id, (SELECT max(photo_timestamp) FROM photos) FROM cameras),
silences AS (
    SELECT camera_id, mark AS silent_from,
        lead(mark) OVER (PARTITION BY camera_id ORDER BY mark) AS silent_until
    FROM marks QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 86400000000)
SELECT s.camera_id, silent_from, silent_until, c.highway_num, count(*) AS other_photos,
    c.is_camera_working
FROM silences s JOIN cameras c USING (camera_id)
JOIN cameras other ON other.highway_num = c.highway_num AND other.camera_id != c.camera_id
JOIN photos p ON p.camera_id = other.camera_id
WHERE photo_timestamp > silent_from AND photo_timestamp < silent_until
GROUP BY ALL HAVING other_photos >= 100
"""

CAMERA_MISS_RATES = f"""
WITH {LEGS_CTE}
SELECT *, missed_legs / nullif(missed_legs + plates_read, 0) AS miss_rate
FROM (
    SELECT camera_id, is_camera_working,
        (SELECT count(*) FROM steps s WHERE s.camera_id = c.camera_id) AS plates_read,
        (SELECT count(*) FROM legs l
            WHERE l.highway_num = c.highway_num AND low < c.mile_marker AND c.mile_marker < high)
            AS missed_legs
    FROM cameras c WHERE highway_num IS NOT NULL AND mile_marker IS NOT NULL)
"""

CAMERA_VOLUME_ANOMALIES = """
WITH counts AS (
    SELECT camera_id, photo_timestamp::DATE AS photo_date, count(*) AS n FROM photos GROUP BY ALL),
days AS (
    SELECT camera_id, photo_date, coalesce(n, 0) AS photo_count,
        median(coalesce(n, 0)) OVER (PARTITION BY camera_id, isodow(photo_date) > 5) AS usual_count
    FROM (SELECT DISTINCT camera_id FROM counts)
    CROSS JOIN (SELECT DISTINCT photo_date FROM counts)
    LEFT JOIN counts USING (camera_id, photo_date))
SELECT *,
    median(abs(photo_count - usual_count)) OVER (PARTITION BY camera_id, isodow(photo_date) > 5)
        AS spread,
    if(photo_count > usual_count, 'high', 'low') AS direction
FROM days
QUALIFY abs(photo_count - usual_count) >= 5 AND abs(photo_count - usual_count) > 4 * spread
"""

CAMERA_COVERAGE_GAPS = """
WITH roads AS (SELECT * FROM highways WHERE length > 0),
watching AS (
    SELECT highway_num, mile_marker FROM cameras JOIN roads USING (highway_num)
    WHERE is_camera_working AND mile_marker BETWEEN 0 AND length),
gaps AS (
    SELECT highway_num, mile_marker AS gap_start,
        lead(mile_marker) OVER (PARTITION BY highway_num ORDER BY mile_marker) AS gap_end
    FROM (
        FROM watching UNION SELECT highway_num, 0.0 FROM roads
        UNION SELECT highway_num, length FROM roads))
SELECT highway_num,
    (SELECT count(*) FROM watching w WHERE w.highway_num = g.highway_num) AS working_cameras,
    gap_start, gap_end, (gap_end - gap_start)::DECIMAL(5, 1) AS gap_miles
FROM gaps g
QUALIFY row_number() OVER (
    PARTITION BY highway_num ORDER BY gap_end - gap_start DESC NULLS LAST, gap_start) = 1
"""
