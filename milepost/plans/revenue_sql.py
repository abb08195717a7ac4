"""DuckDB SQL equivalents of the ``revenue`` plans."""

from milepost.plans.common_sql import (
    OFFENDERS_CTE,
    OWNER_VIOLATIONS_CTE,
    capped_totals_cte,
    fine_amount_sql,
)

FINES_DESCENDING = """
SELECT row_number() OVER (ORDER BY fine DESC NULLS FIRST) AS sort_position, fine FROM owners
"""

FINES_WITHIN_CAP = """
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY fine DESC, owner_state, owner_license_id) AS place
    FROM owners WHERE fine != 0),
walk(place, cap, is_counted, total) AS (
    SELECT 0::BIGINT, (coalesce(sum(fine), 0) // 2)::BIGINT, false, 0::BIGINT
    FROM owners WHERE fine > 0
    UNION ALL
    SELECT queue.place, cap, total != cap AND total + fine <= cap,
        total + if(total != cap AND total + fine <= cap, fine, 0)
    FROM walk JOIN queue ON queue.place = walk.place + 1)
SELECT owner_state, owner_license_id, fine, cap AS max_fine_total, is_counted,
    total AS running_total
FROM walk JOIN queue USING (place)
"""

CAPPED_FINES_BY_STATE = f"""
WITH RECURSIVE {capped_totals_cte("owners", "owner_state")}
SELECT grp AS owner_state, max_fine_total, total_fines, fines_counted,
    (SELECT count(*) FROM owners o WHERE o.owner_state = grp AND fine > 0) - fines_counted
        AS fines_passed_over
FROM totals WHERE max_fine_total > 0
"""

STALE_FINES_AUDIT = f"""
WITH {OFFENDERS_CTE}
SELECT owner_state, owner_license_id, speeding_violations AS stored_violations,
    fine AS stored_fine, coalesce(n, 0) AS due_violations, coalesce(due, 0) AS due_fine,
    CASE WHEN n IS NULL THEN 'stale'
        WHEN coalesce(speeding_violations, 0) = 0 AND coalesce(fine, 0) = 0 THEN 'new'
        ELSE 'changed' END AS finding
FROM owners LEFT JOIN offenders USING (owner_state, owner_license_id)
WHERE coalesce(speeding_violations, 0) != due_violations OR coalesce(fine, 0) != due_fine
"""

FINE_REVENUE_CUBE = f"""
WITH {OFFENDERS_CTE}
SELECT ['state_tier', 'state', 'tier', 'all'][grouping(owner_state, tier) + 1] AS grain,
    owner_state, tier, count(*) AS offenders, coalesce(sum(n), 0)::BIGINT AS violations,
    coalesce(sum(due), 0)::BIGINT AS total_fines
FROM (SELECT *, least(n, 3)::INT AS tier FROM offenders)
GROUP BY CUBE (owner_state, tier)
"""

SPEED_MARGIN_WHAT_IF = f"""
WITH {OWNER_VIOLATIONS_CTE},
margins AS (SELECT unnest([0, 5, 10, 15, 20]) AS margin_mph),
offenders AS (
    SELECT margin_mph, owner_state, owner_license_id, count(*) AS n FROM owned, margins
    WHERE (miles * 10)::HUGEINT * 360000000 > (speed_limit::HUGEINT + margin_mph) * micros
    GROUP BY ALL)
SELECT margin_mph, coalesce(sum(n), 0)::BIGINT AS violations, count(n) AS offenders,
    coalesce(sum({fine_amount_sql("n")}), 0)::BIGINT AS total_fines
FROM margins LEFT JOIN offenders USING (margin_mph) GROUP BY ALL
"""

FINES_WITHOUT_BROKEN_CAMERAS = f"""
WITH {OWNER_VIOLATIONS_CTE}
SELECT *, {fine_amount_sql("all_violations")} AS all_fine, {fine_amount_sql("sound_violations")} AS sound_fine
FROM (
    SELECT owner_state, owner_license_id, count(*) AS all_violations,
        count(*) FILTER (is_sound) AS sound_violations
    FROM owned GROUP BY ALL)
WHERE sound_violations < all_violations
"""

TOP_OFFENDERS_PER_STATE = f"""
WITH {OWNER_VIOLATIONS_CTE}
SELECT owner_state,
    (row_number() OVER (PARTITION BY owner_state ORDER BY n DESC, owner_license_id))::INT
        AS state_rank,
    owner_license_id, name, n AS speeding_violations, vehicle_count,
    n / sum(n) OVER (PARTITION BY owner_state) AS state_share
FROM (
    SELECT owner_state, owner_license_id, count(*) AS n,
        count(DISTINCT (vehicle_state, vehicle_license_plate)) AS vehicle_count
    FROM owned GROUP BY ALL)
JOIN owners USING (owner_state, owner_license_id)
QUALIFY state_rank <= 10
"""

REPEAT_OFFENDER_STREAKS = f"""
WITH {OWNER_VIOLATIONS_CTE},
dated AS (
    SELECT owner_state, owner_license_id, second_timestamp::DATE AS day,
        day - (dense_rank() OVER (PARTITION BY owner_state, owner_license_id ORDER BY day))::INT
            AS streak
    FROM owned)
SELECT owner_state, owner_license_id, min(day) AS first_date, max(day) AS last_date,
    count(DISTINCT day)::INT AS streak_days, count(*) AS violations
FROM dated GROUP BY owner_state, owner_license_id, streak HAVING streak_days >= 2
"""

OWNER_FINE_STATEMENTS = f"""
WITH {OFFENDERS_CTE},
by_vehicle AS (
    SELECT owner_state, owner_license_id, vehicle_state, vehicle_license_plate,
        count(*) AS violations, max(second_timestamp)::DATE AS last_violation_date
    FROM owned GROUP BY ALL)
SELECT owner_state, owner_license_id, name, address, n AS speeding_violations, due AS fine,
    list(struct_pack(vehicle_state, vehicle_license_plate, violations, last_violation_date)
        ORDER BY vehicle_state, vehicle_license_plate) AS vehicle_lines
FROM by_vehicle
JOIN offenders USING (owner_state, owner_license_id)
JOIN owners USING (owner_state, owner_license_id)
GROUP BY ALL
"""
