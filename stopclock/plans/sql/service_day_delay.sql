-- uses: service_day_pings, timetable_prepare
WITH chosen AS (
    SELECT p.id, p.trip_id, p.route_id, p.vehicle_id, p.current_status, p."timestamp", p.service_date,
        p.observed_seconds, t.line_no, t.stop_id, t.stop_sequence, t.arrival_time_seconds,
        if(t.stop_id = p.stop_id, 'trip_stop', 'sequence') AS match_method,
        p.observed_seconds - t.arrival_time_seconds AS delay_seconds
    FROM service_day_pings p JOIN timetable_prepare t USING (trip_id)
    WHERE t.arrival_time_seconds IS NOT NULL AND (t.stop_id = p.stop_id OR t.stop_sequence = p.current_stop_sequence)
    QUALIFY row_number() OVER (
        PARTITION BY p.id ORDER BY match_method = 'sequence', abs(delay_seconds), t.arrival_time_seconds, t.line_no
    ) = 1
)
SELECT *,
    (observed_seconds - min(observed_seconds) OVER run) - (arrival_time_seconds - min(arrival_time_seconds) OVER run)
    AS relative_delay_seconds
FROM chosen
WINDOW run AS (PARTITION BY trip_id, service_date)
