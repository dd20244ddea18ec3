-- uses: stop_events
SELECT trip_id, service_date, stop_sequence AS from_sequence, stop_id AS from_stop_id,
    lead(stop_id) OVER run AS to_stop_id,
    lead(arrival_time_seconds) OVER run - arrival_time_seconds AS scheduled_seconds,
    lead(arrived_seconds) OVER run - arrived_seconds AS travel_seconds
FROM stop_events
WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence)
QUALIFY travel_seconds > 0
