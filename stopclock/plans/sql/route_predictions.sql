-- uses: schedule_match
SELECT id, line_no, route_id, trip_id, stop_id, current_status, datetime, hour(datetime)::INT AS hour, arrival_time,
    delay / 60 AS predicted_delay_minutes,
    if(arrival_time_seconds < 86400, datetime::DATE + to_seconds(arrival_time_seconds), NULL) AS scheduled_arrival,
    scheduled_arrival + to_seconds(delay) AS expected_arrival
FROM (
    SELECT *, (actual_time_seconds - min(actual_time_seconds) OVER trip)
        - (arrival_time_seconds - min(arrival_time_seconds) OVER trip) AS delay
    FROM schedule_match
    WHERE route_id IS NOT NULL
    WINDOW trip AS (PARTITION BY route_id, trip_id)
)
