-- uses: service_day_delay
SELECT trip_id, service_date, stop_sequence, route_id, vehicle_id, stop_id, arrival_time_seconds,
    observed_seconds AS arrived_seconds, delay_seconds,
    max(observed_seconds) OVER visit - observed_seconds AS dwell_seconds, count(*) OVER visit AS ping_count
FROM service_day_delay
WHERE current_status = 'STOPPED_AT' AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
WINDOW visit AS (PARTITION BY trip_id, service_date, stop_sequence)
QUALIFY row_number() OVER (visit ORDER BY observed_seconds, id) = 1
