-- uses: service_day_pings, timetable_prepare
WITH lost_runs AS (
    SELECT trip_id, service_date, count(DISTINCT id) AS ping_count
    FROM service_day_pings LEFT JOIN timetable_prepare USING (trip_id, stop_id)
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY trip_id, service_date
    HAVING coalesce(min(abs(observed_seconds - arrival_time_seconds)), 7200) > 3600
), savings AS (
    SELECT p.trip_id, p.service_date, p.id, t.trip_id AS best_trip_id,
        7200 - min(abs(observed_seconds - arrival_time_seconds)) AS saving
    FROM service_day_pings p
    JOIN lost_runs USING (trip_id, service_date)
    JOIN timetable_prepare t ON t.stop_id = p.stop_id
    WHERE t.trip_id IS NOT NULL AND abs(observed_seconds - arrival_time_seconds) < 7200
    GROUP BY ALL
), best AS (
    SELECT trip_id, service_date, best_trip_id, sum(saving)::BIGINT AS total_saving
    FROM savings
    GROUP BY trip_id, service_date, best_trip_id
    QUALIFY row_number() OVER (PARTITION BY trip_id, service_date ORDER BY total_saving DESC, best_trip_id) = 1
)
SELECT trip_id, service_date, ping_count, best_trip_id, 7200 * ping_count - total_saving AS total_cost_seconds
FROM lost_runs LEFT JOIN best USING (trip_id, service_date)
