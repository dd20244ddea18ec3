-- uses: schedule_match
WITH pings AS (
    SELECT *, coalesce(datetime < TIMESTAMP '2025-11-04', false) AS is_old FROM schedule_match
), starts AS (
    SELECT trip_id, min(arrival_time_seconds) AS trip_start_scheduled_seconds,
        min(actual_time_seconds) AS trip_start_actual_seconds,
        min(actual_time_seconds) FILTER (is_old) - min(arrival_time_seconds) FILTER (is_old) AS old_offset
    FROM pings GROUP BY trip_id
)
SELECT id, line_no, trip_id, trip_start_scheduled_seconds, trip_start_actual_seconds,
    (actual_time_seconds - trip_start_actual_seconds) - (arrival_time_seconds - trip_start_scheduled_seconds)
        AS arrival_delay_seconds,
    if(is_old, actual_time_seconds - arrival_time_seconds - old_offset, NULL) AS previous_delay_seconds,
    CASE
        WHEN NOT is_old THEN 'new'
        WHEN previous_delay_seconds IS DISTINCT FROM arrival_delay_seconds THEN 'revised'
        ELSE 'same'
    END AS change_type
FROM pings LEFT JOIN starts USING (trip_id)
