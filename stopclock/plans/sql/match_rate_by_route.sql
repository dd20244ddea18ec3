-- uses: schedule_match
SELECT route_id, ping_count, count(*) AS merged_rows,
    count(*) FILTER (match_method = 'trip_stop') AS trip_stop_rows,
    count(*) FILTER (match_method = 'nearest_time') AS nearest_time_rows,
    count(*) FILTER (match_method = 'none') AS unmatched_rows,
    count(*) FILTER ((trip_id IN (SELECT trip_id FROM stop_times)) IS NOT TRUE) AS unknown_trip_rows,
    count(arrival_time_seq) AS recoverable_rows, 100 * count(arrival_time) / count(*) AS match_percentage
FROM schedule_match
JOIN (SELECT route_id, count(*) AS ping_count FROM vehicle_positions GROUP BY route_id) USING (route_id)
GROUP BY route_id, ping_count
