-- uses: stop_events
WITH gaps AS (
    SELECT route_id, direction_id, stop_id, arrived_seconds - lag(arrived_seconds) OVER (
        PARTITION BY route_id, direction_id, stop_id, service_date ORDER BY arrived_seconds
    ) AS gap
    FROM stop_events
    JOIN (SELECT trip_id, min(direction_id) AS direction_id FROM trips GROUP BY trip_id) USING (trip_id)
    WHERE route_id IS NOT NULL AND direction_id IS NOT NULL
)
SELECT route_id, direction_id, stop_id, count(*) AS headway_count, avg(gap) AS avg_headway_seconds,
    stddev_samp(gap) AS std_headway_seconds, min(gap) AS min_headway_seconds, max(gap) AS max_headway_seconds,
    sum(gap::HUGEINT * gap) / nullif(2 * sum(gap), 0) AS expected_wait_seconds
FROM gaps
WHERE gap IS NOT NULL
GROUP BY route_id, direction_id, stop_id
