WITH pings AS (
    SELECT count(DISTINCT trip_id) AS ping_trips, count(DISTINCT stop_id) AS ping_stops,
        count(DISTINCT trip_id) FILTER (trip_id IN (SELECT trip_id FROM stop_times)) AS trip_overlap,
        count(DISTINCT stop_id) FILTER (stop_id IN (SELECT stop_id FROM stop_times)) AS stop_overlap
    FROM vehicle_positions
)
SELECT ping_trips, (SELECT count(DISTINCT trip_id) FROM stop_times) AS timetable_trips, trip_overlap,
    ping_stops, (SELECT count(DISTINCT stop_id) FROM stop_times) AS timetable_stops, stop_overlap,
    trip_overlap = 0 OR stop_overlap = 0 AS warning
FROM pings
