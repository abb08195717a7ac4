"""DuckDB SQL equivalents of the final tables produced by ``detection``."""

from milepost.plans.common_sql import OFFENDERS_CTE, UPLOADS_CTE, VIOLATIONS_CTE

STREAM_SPEEDING_ALERTS = f"""
WITH {UPLOADS_CTE},
uploaded AS (
    SELECT DISTINCT camera_id, vehicle_state, vehicle_license_plate, photo_timestamp FROM uploads),
{VIOLATIONS_CTE.replace("FROM photos", "FROM uploaded")}
SELECT vehicle_state, vehicle_license_plate, first_camera_id, first_timestamp, second_camera_id,
    second_timestamp, highway_num, average_mph
FROM violations
"""

STREAM_OWNER_FINES = f"""
WITH {OFFENDERS_CTE}
SELECT owner_state, owner_license_id, coalesce(n, speeding_violations) AS speeding_violations,
    coalesce(due, fine) AS fine
FROM owners LEFT JOIN offenders USING (owner_state, owner_license_id)
"""
