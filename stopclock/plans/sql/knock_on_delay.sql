-- uses: stop_events, timetable_prepare
WITH runs AS (
    SELECT vehicle_id, service_date, trip_id,
        first(stop_events ORDER BY arrived_seconds, stop_sequence) AS first_event,
        last(stop_events ORDER BY arrived_seconds, stop_sequence) AS last_event
    FROM stop_events
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id, service_date, trip_id
), chained AS (
    SELECT *, lag(last_event) OVER duty AS handover
    FROM runs
    WINDOW duty AS (PARTITION BY vehicle_id, service_date ORDER BY first_event.arrived_seconds, trip_id)
), termini AS (
    SELECT trip_id AS timed_trip_id,
        first(coalesce(departure_time_seconds, arrival_time_seconds) ORDER BY stop_sequence, line_no) AS departs,
        first(coalesce(arrival_time_seconds, departure_time_seconds) ORDER BY stop_sequence DESC, line_no) AS arrives
    FROM timetable_prepare
    WHERE stop_sequence IS NOT NULL AND coalesce(arrival_time_seconds, departure_time_seconds) IS NOT NULL
    GROUP BY trip_id
)
SELECT vehicle_id, service_date, trip_id, first_event.route_id, handover.trip_id AS previous_trip_id,
    later.departs - earlier.arrives AS layover_seconds,
    handover.stop_id AS incoming_stop_id, handover.delay_seconds AS incoming_delay_seconds,
    first_event.stop_id AS outgoing_stop_id, first_event.delay_seconds AS outgoing_delay_seconds
FROM chained
LEFT JOIN termini later ON later.timed_trip_id = trip_id
LEFT JOIN termini earlier ON earlier.timed_trip_id = handover.trip_id
WHERE handover IS NOT NULL
