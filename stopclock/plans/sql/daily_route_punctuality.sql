-- uses: service_day_delay
WITH figures AS (
    SELECT route_id, service_date, count(*) AS observations, count(DISTINCT trip_id) AS unique_trips,
        avg(delay_seconds) / 60 AS avg_delay_minutes, quantile_cont(delay_seconds, 0.9) / 60 AS p90_delay_minutes,
        100 * avg((delay_seconds < -60)::INT) AS early_percentage,
        100 * avg((abs(delay_seconds) <= 60)::INT) AS on_time_percentage,
        100 * avg((delay_seconds > 60)::INT) AS late_percentage
    FROM service_day_delay
    WHERE route_id IS NOT NULL
    GROUP BY route_id, service_date
)
SELECT today.*, yesterday.on_time_percentage AS previous_on_time_percentage
FROM figures today
LEFT JOIN figures yesterday ON yesterday.route_id = today.route_id AND yesterday.service_date = today.service_date - 1
