-- uses: positions_clean
WITH timed AS (
    SELECT vehicle_id, id > min(id) OVER (PARTITION BY vehicle_id, "timestamp") AS is_stale,
        max("timestamp") OVER (PARTITION BY vehicle_id ORDER BY id) - "timestamp" AS lateness
    FROM (SELECT DISTINCT id, vehicle_id, "timestamp" FROM positions_clean WHERE datetime IS NOT NULL)
), faults AS (
    SELECT vehicle_id, count(*) FILTER (is_stale) AS stale, count(*) FILTER (NOT is_stale AND lateness > 0) AS late,
        max(lateness) FILTER (NOT is_stale) AS lateness
    FROM timed GROUP BY vehicle_id
)
SELECT vehicle_id, count(*) AS row_count, count(DISTINCT id) AS ping_count,
    count(DISTINCT id) FILTER (datetime IS NULL) AS untimed_pings, coalesce(stale, 0) AS stale_pings,
    coalesce(late, 0) AS late_pings, coalesce(lateness, 0) AS max_lateness_seconds
FROM positions_clean LEFT JOIN faults USING (vehicle_id)
WHERE vehicle_id IS NOT NULL
GROUP BY ALL
