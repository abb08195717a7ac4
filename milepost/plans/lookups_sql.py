"""DuckDB SQL reference queries for ``lookups``."""

from milepost.plans.common_sql import capped_totals_cte

_CAMERA_IS_REQUESTED = """
camera_id IN (SELECT camera_id FROM service_calls WHERE call_kind = 'camera_report')"""

_HIGHWAY_IS_REQUESTED = """
highway_num IN (SELECT highway_num FROM service_calls WHERE call_kind = 'open_exits')"""

PHOTOS_BY_CAMERA = f"SELECT * FROM photos WHERE {_CAMERA_IS_REQUESTED}"

CAMERA_BY_ID = f"SELECT * FROM cameras WHERE {_CAMERA_IS_REQUESTED}"

PHOTO_COUNTS = "SELECT camera_id, count(*) AS photo_count FROM photos GROUP BY ALL"

HIGHWAY_BY_NUMBER = f"SELECT * FROM highways WHERE {_HIGHWAY_IS_REQUESTED}"

CLOSED_EXITS = f"SELECT * FROM exits WHERE NOT is_exit_open AND {_HIGHWAY_IS_REQUESTED}"

CLOSED_EXIT_COUNTS = """
SELECT highway_num, count(*) AS closed_count FROM exits WHERE NOT is_exit_open GROUP BY ALL
"""

CAPPED_FINE_TOTAL = f"""
WITH RECURSIVE {capped_totals_cte("owners")} SELECT max_fine_total, total_fines FROM totals
"""
