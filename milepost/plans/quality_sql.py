"""DuckDB SQL equivalents of the ``quality`` plans that check the stored tables."""

from milepost.plans.common_sql import fine_amount_sql

CHECK_FOREIGN_KEYS = """
SELECT constraint_name, key_1, key_2, count(*) AS row_count
FROM (
    SELECT 'exits_highway' AS constraint_name, highway_num::VARCHAR AS key_1, '' AS key_2
    FROM exits ANTI JOIN highways USING (highway_num)
    UNION ALL SELECT 'cameras_highway', highway_num::VARCHAR, ''
    FROM cameras ANTI JOIN highways USING (highway_num)
    UNION ALL SELECT 'interchanges_exit1', highway_num1::VARCHAR, exit_num1::VARCHAR
    FROM interchanges ANTI JOIN exits ON highway_num = highway_num1 AND exit_num = exit_num1
    UNION ALL SELECT 'interchanges_exit2', highway_num2::VARCHAR, exit_num2::VARCHAR
    FROM interchanges ANTI JOIN exits ON highway_num = highway_num2 AND exit_num = exit_num2
    UNION ALL SELECT 'vehicles_owner', owner_state, owner_license_id
    FROM vehicles ANTI JOIN owners USING (owner_state, owner_license_id)
    UNION ALL SELECT 'photos_camera', camera_id::VARCHAR, ''
    FROM photos ANTI JOIN cameras USING (camera_id)
    UNION ALL SELECT 'photos_vehicle', vehicle_state, vehicle_license_plate
    FROM photos ANTI JOIN vehicles USING (vehicle_state, vehicle_license_plate))
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
"""

_OFF_HIGHWAY = "(mile_marker < 0)::INT + (mile_marker > length)::INT > 0"
_RULES = {
    "limit_not_positive": ("highways", "speed_limit <= 0"),
    "exit_off_highway": ("exits LEFT JOIN highways USING (highway_num)", _OFF_HIGHWAY),
    "camera_off_highway": (
        "cameras LEFT JOIN highways USING (highway_num)",
        _OFF_HIGHWAY,
    ),
    "expires_before_start": ("owners", "expiration_date < start_date"),
    "negative_fine": ("owners", "fine < 0"),
    "fine_off_tier": (
        "owners",
        f"fine != {fine_amount_sql('speeding_violations::BIGINT')}",
    ),
    "impossible_year": ("vehicles", "year < 1900 OR year > 2025"),
}

AUDIT_IMPLAUSIBLE_VALUES = " UNION ALL ".join(f"""
SELECT '{rule_name}' AS rule_name, count({is_failure}) AS rows_checked,
    count(*) FILTER ({is_failure}) AS rows_failed, count(*) - count({is_failure}) AS rows_skipped
FROM {from_clause}""" for rule_name, (from_clause, is_failure) in _RULES.items())
