-- uses: service_day_delay
SELECT stop_id, stop_name, stop_lat, stop_lon, count(*) AS observations, count(DISTINCT route_id) AS route_count,
    avg(delay_seconds) / 60 AS avg_delay_minutes, median(delay_seconds) / 60 AS median_delay_minutes,
    100 * avg((abs(delay_seconds) <= 60)::INT) AS on_time_percentage
FROM service_day_delay
LEFT JOIN (
    FROM stops QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY stop_lat, stop_lon, stop_name) = 1
) USING (stop_id)
WHERE stop_id IS NOT NULL
GROUP BY stop_id, stop_name, stop_lat, stop_lon
