-- uses: time_features, traffic_features, delay_features
SELECT m.* EXCLUDE (stop_sequence), m.stop_sequence AS scheduled_stop_sequence,
    t.* EXCLUDE (id, datetime), r.* EXCLUDE (id), d.* EXCLUDE (id, line_no, trip_id),
    nullif(count(route_id) OVER (PARTITION BY route_id), 0) AS route_frequency,
    nullif(count(vehicle_id) OVER (PARTITION BY vehicle_id), 0) AS vehicle_frequency,
    coalesce(current_stop_sequence = r.stop_sequence, false) AS sequence_match,
    current_stop_sequence - r.stop_sequence AS sequence_diff
FROM schedule_match m
JOIN (SELECT DISTINCT * FROM time_features) t ON t.id = m.id
JOIN (SELECT DISTINCT * FROM traffic_features) r ON r.id = m.id
JOIN (SELECT DISTINCT * FROM delay_features) d ON d.id = m.id AND d.line_no IS NOT DISTINCT FROM m.line_no
