"""Common table expressions (CTEs) shared by the DuckDB reference queries.

These are brute-force implementations that enumerate all pairs, so they only suit test-sized tables.
"""

PAIRS_CTE = """
sightings AS MATERIALIZED (SELECT * FROM photos JOIN cameras USING (camera_id)),
pairs AS (
    SELECT highway_num, vehicle_state, vehicle_license_plate,
        a.camera_id AS first_camera_id, a.photo_timestamp AS first_timestamp,
        a.mile_marker AS first_mile_marker,
        b.camera_id AS second_camera_id, b.photo_timestamp AS second_timestamp,
        b.mile_marker AS second_mile_marker,
        abs(b.mile_marker - a.mile_marker)::DECIMAL(5, 1) AS miles,
        epoch_us(b.photo_timestamp) - epoch_us(a.photo_timestamp) AS micros,
        micros / 3600e6 AS elapsed_hours,
        coalesce(a.is_camera_working AND b.is_camera_working, false) AS is_sound
    FROM sightings a JOIN sightings b USING (highway_num, vehicle_state, vehicle_license_plate)
    WHERE b.photo_timestamp > a.photo_timestamp)"""

VIOLATIONS_CTE = f"""{PAIRS_CTE},
violations AS MATERIALIZED (
    SELECT *, miles::DOUBLE / elapsed_hours AS average_mph
    FROM pairs JOIN highways USING (highway_num)
    WHERE (miles * 10)::HUGEINT * 360000000 > speed_limit::HUGEINT * micros)"""

OWNER_VIOLATIONS_CTE = f"""{VIOLATIONS_CTE},
owned AS (
    SELECT * FROM violations JOIN vehicles USING (vehicle_state, vehicle_license_plate)
    SEMI JOIN owners USING (owner_state, owner_license_id))"""


def fine_amount_sql(count_sql: str) -> str:
    return f"(CASE {count_sql} WHEN 1 THEN 10 WHEN 2 THEN 40 ELSE 50 * {count_sql} END)::BIGINT"


OFFENDERS_CTE = f"""{OWNER_VIOLATIONS_CTE},
offenders AS (
    SELECT owner_state, owner_license_id, count(*) AS n, {fine_amount_sql("count(*)")} AS due
    FROM owned GROUP BY ALL)"""

FINED_OWNERS_CTE = f"""{OFFENDERS_CTE},
fined_owners AS (
    SELECT owners.* REPLACE (
        coalesce(n, speeding_violations)::INT AS speeding_violations,
        coalesce(due, fine)::INT AS fine)
    FROM owners LEFT JOIN offenders USING (owner_state, owner_license_id))"""


def capped_totals_cte(owners_table: str, group_sql: str = "''") -> str:
    """Build the ``totals`` CTE of fines per ``grp`` and requested cap. Requires WITH RECURSIVE."""
    count_within_cap_sql = """CASE WHEN total >= cap THEN 0 WHEN fine < 0 THEN n
        ELSE least(n, (cap - total) // fine) END"""
    return f"""
amounts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY fine DESC) AS place
    FROM (SELECT {group_sql} AS grp, fine, count(*) AS n FROM {owners_table} WHERE fine != 0 GROUP BY ALL)),
walk(grp, cap, place, total, counted) AS (
    SELECT grp, max_fine_total, 0::BIGINT, 0::BIGINT, 0::BIGINT
    FROM (SELECT DISTINCT {group_sql} AS grp {"" if group_sql == "''" else f"FROM {owners_table}"}),
        (SELECT DISTINCT max_fine_total FROM service_calls WHERE call_kind = 'assess_fines')
    UNION ALL
    SELECT walk.grp, cap, amounts.place, total + fine * {count_within_cap_sql},
        counted + if(fine > 0, {count_within_cap_sql}, 0)
    FROM walk JOIN amounts ON amounts.grp = walk.grp AND amounts.place = walk.place + 1
    WHERE cap > 0),
totals AS (
    SELECT grp, cap AS max_fine_total, if(cap <= 0, -1, arg_max(total, place)) AS total_fines,
        max(counted) AS fines_counted
    FROM walk GROUP BY grp, cap)"""


def steps(source_sql: str = "photos LEFT JOIN cameras USING (camera_id)") -> str:
    """Build the ``steps`` CTE, pairing each readable photo with the same vehicle's previous one."""
    return f"""
steps AS MATERIALIZED (
    SELECT *, lag(camera_id) OVER w AS from_camera_id,
        lag(photo_timestamp) OVER w AS from_timestamp,
        lag(highway_num) OVER w AS from_highway_num, lag(mile_marker) OVER w AS from_marker,
        epoch_us(photo_timestamp) - epoch_us(lag(photo_timestamp) OVER w) AS micros
    FROM {source_sql}
    WHERE vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL
    WINDOW w AS (
        PARTITION BY vehicle_state, vehicle_license_plate ORDER BY photo_timestamp, camera_id))"""


LEGS_CTE = f"""{steps()},
legs AS MATERIALIZED (
    SELECT *, abs(mile_marker - from_marker) AS miles, miles::DOUBLE / (micros / 3600e6) AS mph,
        least(mile_marker, from_marker) AS low, greatest(mile_marker, from_marker) AS high
    FROM steps
    WHERE highway_num = from_highway_num AND mile_marker != from_marker
        AND micros BETWEEN 1 AND 3600000000)"""

UPLOADS_CTE = """
uploads AS (
    SELECT DISTINCT * REPLACE (
        rtrim(vehicle_state, ' ') AS vehicle_state,
        rtrim(vehicle_license_plate, ' ') AS vehicle_license_plate)
    FROM photo_feed)"""

VALID_CHANGES_CTE = """
usable AS (
    SELECT DISTINCT * FROM vehicle_changes
    WHERE change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL
        AND vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL)"""
