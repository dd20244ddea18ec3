-- uses: service_day_delay
WITH last_pings AS (
    FROM service_day_delay
    WHERE stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, service_date ORDER BY observed_seconds DESC, id DESC) = 1
)
SELECT service_date, t.line_no, trip_id, route_id, id AS last_ping_id, t.stop_id, t.stop_sequence, delay_seconds,
    service_date + to_seconds(t.arrival_time_seconds) AS scheduled_arrival,
    scheduled_arrival + to_seconds(delay_seconds) AS expected_arrival
FROM last_pings p JOIN timetable_prepare t USING (trip_id)
WHERE t.stop_sequence > p.stop_sequence AND t.arrival_time_seconds IS NOT NULL
