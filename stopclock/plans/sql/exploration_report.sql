-- uses: delay_features
SELECT *
FROM (
    SELECT count(*) AS total_pings, count(DISTINCT route_id) AS unique_routes, count(DISTINCT trip_id) AS unique_trips,
        count(DISTINCT vehicle_id) AS unique_vehicles, count(DISTINCT stop_id) AS unique_stops,
        min(datetime) AS first_datetime, max(datetime) AS last_datetime
    FROM positions_clean
) POSITIONAL JOIN (
    SELECT count(*) AS timetable_rows, count(DISTINCT trip_id) AS timetable_trips,
        count(DISTINCT stop_id) AS timetable_stops
    FROM stop_times
) POSITIONAL JOIN (
    SELECT count(*) AS merged_rows, 100 * avg((arrival_time IS NOT NULL)::INT) AS match_percentage FROM schedule_match
) POSITIONAL JOIN (
    SELECT count(delay) AS known_delays, avg(delay) AS avg_delay_minutes, median(delay) AS median_delay_minutes,
        stddev_samp(delay) AS std_delay_minutes, min(delay) AS min_delay_minutes, max(delay) AS max_delay_minutes,
        100 * avg((abs(delay) <= 1)::INT) AS on_time_percentage
    FROM (SELECT arrival_delay_minutes AS delay FROM delay_features)
)
