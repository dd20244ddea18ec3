-- uses: route_summary, stop_arrivals
WITH upcoming AS (
    SELECT request_id,
        list(strftime(expected_arrival, '%Y-%m-%d %H:%M:%S') ORDER BY datetime DESC, expected_arrival)[:3] AS arrivals
    FROM arrival_requests JOIN route_predictions USING (route_id, stop_id)
    WHERE expected_arrival > asked_at
    GROUP BY request_id
)
SELECT q.request_id,
    CASE
        WHEN q.route_id IS NULL THEN 'usage' WHEN r.route_id IS NULL THEN 'unknown_route'
        WHEN q.stop_id IS NULL THEN 'route' WHEN s.stop_id IS NULL THEN 'unknown_stop' ELSE 'stop'
    END AS outcome,
    if(outcome = 'route', r.total_observations, s.observations) AS observations,
    if(outcome = 'route', r.avg_delay_minutes, s.avg_delay_minutes) AS avg_delay_minutes,
    if(outcome = 'route', r.median_delay_minutes, NULL) AS median_delay_minutes,
    if(outcome = 'route', r.on_time_percentage, NULL) AS on_time_percentage,
    if(outcome = 'route', r.worst_stops[:3], NULL) AS worst_stops,
    if(outcome = 'stop', coalesce(u.arrivals, []), NULL) AS next_expected_arrivals
FROM arrival_requests q
LEFT JOIN route_summary r ON r.route_id = q.route_id
LEFT JOIN stop_arrivals s ON s.route_id = q.route_id AND s.stop_id = q.stop_id
LEFT JOIN upcoming u ON u.request_id = q.request_id
