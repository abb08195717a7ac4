"""DuckDB SQL reference queries for ``investigations``."""

EXPIRED_LICENSE_SIGHTINGS = """
SELECT owner_state, owner_license_id, expiration_date, count(*) AS photo_count,
    count(DISTINCT (vehicle_state, vehicle_license_plate)) AS vehicle_count,
    min(photo_timestamp) AS first_seen, max(photo_timestamp) AS last_seen
FROM photos
JOIN vehicles USING (vehicle_state, vehicle_license_plate)
JOIN owners USING (owner_state, owner_license_id)
WHERE photo_timestamp::DATE > expiration_date GROUP BY ALL
"""

MATCH_MISREAD_PLATES = """
WITH seen AS (
    SELECT vehicle_state, vehicle_license_plate, count(*) AS photo_count FROM photos
    WHERE vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL GROUP BY ALL),
unknown AS (SELECT * FROM seen ANTI JOIN vehicles USING (vehicle_state, vehicle_license_plate)),
cuts AS (
    SELECT *, vehicle_license_plate[:cut] AS head, vehicle_license_plate[cut + 2:] AS tail
    FROM (
        SELECT *, unnest(range(length(vehicle_license_plate))) AS cut
        FROM (
            SELECT *, false AS is_registered FROM unknown
            UNION ALL
            SELECT vehicle_state, vehicle_license_plate, coalesce(photo_count, 0), true
            FROM vehicles LEFT JOIN seen USING (vehicle_state, vehicle_license_plate)))),
candidates AS (
    SELECT vehicle_state, u.vehicle_license_plate, r.vehicle_license_plate AS plate,
        r.photo_count AS own_photos
    FROM (FROM cuts WHERE NOT is_registered) u
    JOIN (FROM cuts WHERE is_registered) r USING (vehicle_state, head, tail))
SELECT vehicle_state, vehicle_license_plate, photo_count, count(plate) AS candidate_count,
    first(plate ORDER BY own_photos DESC, plate) AS best_plate
FROM unknown LEFT JOIN candidates USING (vehicle_state, vehicle_license_plate) GROUP BY ALL
"""

CONVOY_PAIRS = """
WITH seen AS (
    SELECT *, epoch_us(photo_timestamp) AS micros, micros // 10000000 AS slot FROM photos
    WHERE vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL)
SELECT a.vehicle_state AS state_a, a.vehicle_license_plate AS plate_a,
    b.vehicle_state AS state_b, b.vehicle_license_plate AS plate_b,
    count(*) AS meetings, count(DISTINCT camera_id) AS camera_count
FROM seen a
JOIN (SELECT * REPLACE (unnest([slot - 1, slot, slot + 1]) AS slot) FROM seen) b
    USING (camera_id, slot)
WHERE abs(a.micros - b.micros) <= 5000000
    AND [a.vehicle_state, a.vehicle_license_plate] < [b.vehicle_state, b.vehicle_license_plate]
GROUP BY ALL HAVING camera_count >= 3
"""
