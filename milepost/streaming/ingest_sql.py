"""DuckDB SQL equivalents of the final tables produced by ``ingest``."""

from milepost.plans.common_sql import UPLOADS_CTE

STREAM_PHOTO_INGEST = f"""
WITH {UPLOADS_CTE}
SELECT camera_id, photo_timestamp, vehicle_state, vehicle_license_plate, upload_id, received_at
FROM uploads SEMI JOIN cameras USING (camera_id)
WHERE photo_timestamp IS NOT NULL AND coalesce(length(vehicle_state), 0) <= 2
    AND coalesce(length(vehicle_license_plate), 0) <= 7
QUALIFY upload_id = min(upload_id) OVER (PARTITION BY camera_id, photo_timestamp)
"""

STREAM_EXIT_REOPENINGS = """
SELECT highway_num, exit_num, min(call_id) AS opened_by_call_id,
    arg_min(called_at, call_id) AS opened_at
FROM exits JOIN highways USING (highway_num) JOIN service_calls USING (highway_num)
WHERE NOT is_exit_open AND call_kind = 'open_exits' GROUP BY ALL
"""
