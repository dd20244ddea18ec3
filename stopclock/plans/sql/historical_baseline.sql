-- uses: train_test_split
WITH examples AS (
    SELECT split, arrival_delay_minutes AS label, route_id, stop_id, hour(datetime) AS hour,
        CASE WHEN split = 'train' THEN arrival_delay_minutes END AS known,
        CASE WHEN route_id IS NOT NULL THEN known END AS known_on_route
    FROM train_test_split JOIN (SELECT DISTINCT id, route_id, stop_id, datetime FROM positions_clean) USING (id)
), means AS (
    SELECT split, label, avg(known_on_route) OVER (PARTITION BY route_id, stop_id, hour) AS by_stop,
        avg(known_on_route) OVER (PARTITION BY route_id, hour) AS by_hour,
        avg(known_on_route) OVER (PARTITION BY route_id) AS by_route, avg(known) OVER () AS overall
    FROM examples
), errors AS (
    SELECT label - coalesce(by_stop, by_hour, by_route, overall) AS miss,
        unnest(['all', CASE
            WHEN by_stop IS NOT NULL THEN 'route_stop_hour' WHEN by_hour IS NOT NULL THEN 'route_hour'
            WHEN by_route IS NOT NULL THEN 'route' ELSE 'network'
        END]) AS level
    FROM means
    WHERE split = 'test' AND overall IS NOT NULL
)
SELECT level, count(*) AS test_rows, avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse
FROM errors
GROUP BY level
