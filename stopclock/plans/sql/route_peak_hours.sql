-- uses: route_predictions
SELECT route_id,
    row_number()
        OVER (PARTITION BY route_id ORDER BY avg(round(predicted_delay_minutes * 60)) DESC NULLS LAST, hour)::INT
        AS hour_rank,
    hour, count(predicted_delay_minutes) AS known_delays, avg(predicted_delay_minutes) AS avg_delay_minutes
FROM route_predictions
WHERE hour IS NOT NULL
GROUP BY route_id, hour
QUALIFY hour_rank <= 3
