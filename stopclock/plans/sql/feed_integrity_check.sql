-- uses: timetable_prepare
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id, stop_sequence) AS listed FROM timetable_prepare
)
SELECT 'stops_key' AS rule_name, count(*) AS checked_rows, count(*) FILTER (listed <> 1) AS violations
FROM (SELECT count(stop_id) OVER (PARTITION BY stop_id) AS listed FROM stops)
UNION ALL SELECT 'routes_key', count(*), count(*) FILTER (listed <> 1)
FROM (SELECT count(route_id) OVER (PARTITION BY route_id) AS listed FROM routes)
UNION ALL SELECT 'trips_key', count(*), count(*) FILTER (listed <> 1)
FROM (SELECT count(trip_id) OVER (PARTITION BY trip_id) AS listed FROM trips)
UNION ALL SELECT 'calendar_key', count(*), count(*) FILTER (listed <> 1)
FROM (SELECT count(service_id) OVER (PARTITION BY service_id) AS listed FROM service_calendar)
UNION ALL SELECT 'stop_times_key', count(*), count(*) FILTER (trip_id IS NULL OR stop_sequence IS NULL OR listed > 1)
FROM visits
UNION ALL SELECT 'stop_times_trip', count(*), count(*) FILTER ((trip_id IN (SELECT trip_id FROM trips)) IS NOT TRUE)
FROM stop_times
UNION ALL SELECT 'stop_times_stop', count(*), count(*) FILTER ((stop_id IN (SELECT stop_id FROM stops)) IS NOT TRUE)
FROM stop_times
UNION ALL SELECT 'trips_route', count(*), count(*) FILTER ((route_id IN (SELECT route_id FROM routes)) IS NOT TRUE)
FROM trips
UNION ALL SELECT 'trips_service', count(*),
    count(*) FILTER ((service_id IN (SELECT service_id FROM service_calendar)) IS NOT TRUE)
FROM trips
UNION ALL SELECT 'stop_times_time', count(*), count(*) FILTER (
    list_count([arrival_time, departure_time]) > list_count([arrival_time_seconds, departure_time_seconds])
)
FROM visits
UNION ALL SELECT 'stop_times_order', count(*), count(*) FILTER (EXISTS (
    FROM visits earlier
    WHERE earlier.trip_id = v.trip_id AND earlier.stop_sequence < v.stop_sequence
        AND earlier.arrival_time_seconds > v.arrival_time_seconds
))
FROM visits v
