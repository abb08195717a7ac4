"""DuckDB SQL equivalents of the ``service`` plans."""

from milepost.plans.common_sql import FINED_OWNERS_CTE, capped_totals_cte

CAMERA_PHOTO_REPORT = """
SELECT r.camera_id, highway_num, mile_marker,
    CASE WHEN c.camera_id IS NOT NULL
        THEN (SELECT count(*) FROM photos p WHERE p.camera_id = r.camera_id) END AS photo_count,
    if(c.camera_id IS NULL, -1, 0) AS status,
    CASE WHEN c.camera_id IS NULL THEN concat('No camera exists whose id is ', r.camera_id)
        ELSE concat('Camera ', r.camera_id, ', on ', highway_num, ' at ', mile_marker,
            ' has taken ', (SELECT count(*) FROM photos p WHERE p.camera_id = r.camera_id),
            ' photos.') END AS message
FROM (
    SELECT DISTINCT camera_id FROM service_calls
    WHERE call_kind = 'camera_report' AND camera_id IS NOT NULL) r
LEFT JOIN cameras c ON c.camera_id = r.camera_id
"""

OPEN_ALL_EXITS = """
WITH answers AS (
    SELECT DISTINCT highway_num,
        CASE WHEN highway_num IN (SELECT highway_num FROM highways)
            THEN (SELECT count(*) FROM exits e
                WHERE e.highway_num = s.highway_num AND NOT is_exit_open)
            ELSE -1 END AS exits_opened
    FROM service_calls s WHERE call_kind = 'open_exits' AND highway_num IS NOT NULL)
SELECT *, if(exits_opened < 0, 'There is no highway whose number is ' || highway_num,
    exits_opened || ' exits were opened by openAllExits') AS message
FROM answers
"""

OPEN_EXITS_SNAPSHOT = """
SELECT * REPLACE (
    CASE WHEN NOT is_exit_open AND highway_num IN (
        SELECT highway_num FROM service_calls JOIN highways USING (highway_num)
        WHERE call_kind = 'open_exits')
    THEN true ELSE is_exit_open END AS is_exit_open)
FROM exits
"""

ASSESS_SPEEDING_FINES = f"""
WITH RECURSIVE {FINED_OWNERS_CTE}, {capped_totals_cte("fined_owners")}
SELECT max_fine_total, total_fines,
    if(total_fines < 0, 'error in stored Function for maxtotalfine ' || max_fine_total,
        'Total fines for maxFineTotal ' || max_fine_total || ' is ' || total_fines) AS message
FROM totals
"""

CAPPED_FINE_TOTAL_SQL = f"""
WITH RECURSIVE {capped_totals_cte("owners")}
SELECT DISTINCT call_id, s.max_fine_total, total_fines
FROM service_calls s JOIN totals t ON s.max_fine_total IS NOT DISTINCT FROM t.max_fine_total
WHERE call_kind = 'assess_fines'
"""

RUN_SERVICE_CALLS = f"""
SELECT call_id, call_kind,
    CASE call_kind
        WHEN 'camera_report' THEN coalesce(photo_count, status)
        WHEN 'assess_fines' THEN total_fines
        WHEN 'open_exits' THEN CASE
            WHEN exits_opened > 0
                AND call_id > min(call_id) OVER (PARTITION BY call_kind, s.highway_num) THEN 0
            ELSE exits_opened END
    END AS result
FROM (SELECT DISTINCT * FROM service_calls) s
LEFT JOIN ({CAMERA_PHOTO_REPORT}) c ON c.camera_id = s.camera_id
LEFT JOIN ({OPEN_ALL_EXITS}) e ON e.highway_num = s.highway_num
LEFT JOIN ({ASSESS_SPEEDING_FINES}) f ON f.max_fine_total IS NOT DISTINCT FROM s.max_fine_total
"""
