-- uses: route_predictions
WITH arrivals AS (
    SELECT route_id, stop_id, trip_id, scheduled_arrival, arg_max(expected_arrival, datetime) AS expected_arrival
    FROM route_predictions
    WHERE expected_arrival IS NOT NULL
    GROUP BY ALL
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY expected_arrival, trip_id, scheduled_arrival)::INT
        AS arrival_rank,
    trip_id, scheduled_arrival, expected_arrival, epoch(expected_arrival - asked_at) / 60 AS wait_minutes
FROM arrival_requests JOIN arrivals USING (route_id, stop_id)
WHERE expected_arrival > asked_at
QUALIFY arrival_rank <= 3
