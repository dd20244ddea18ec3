-- uses: schedule_match
WITH starts AS (
    SELECT trip_id, min(arrival_time_seconds) AS trip_start_scheduled_seconds,
        min(actual_time_seconds) AS trip_start_actual_seconds
    FROM schedule_match GROUP BY trip_id
)
SELECT id, line_no, trip_id,
    trip_start_scheduled_seconds, arrival_time_seconds - trip_start_scheduled_seconds AS scheduled_elapsed_seconds,
    trip_start_actual_seconds, actual_time_seconds - trip_start_actual_seconds AS actual_elapsed_seconds,
    actual_elapsed_seconds - scheduled_elapsed_seconds AS arrival_delay_seconds,
    arrival_delay_seconds / 60 AS arrival_delay_minutes,
    coalesce(arrival_delay_seconds > 0, false) AS is_delayed,
    coalesce(arrival_delay_seconds < 0, false) AS is_early,
    coalesce(abs(arrival_delay_seconds) <= 60, false) AS is_on_time,
    departure_time_seconds - trip_start_scheduled_seconds AS departure_scheduled_elapsed_seconds,
    actual_elapsed_seconds - departure_scheduled_elapsed_seconds AS departure_delay_seconds,
    departure_delay_seconds / 60 AS departure_delay_minutes
FROM schedule_match LEFT JOIN starts USING (trip_id)
