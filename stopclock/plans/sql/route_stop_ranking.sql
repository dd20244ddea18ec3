-- uses: route_predictions
SELECT route_id, stop_id,
    row_number() OVER (
        PARTITION BY route_id ORDER BY avg(round(predicted_delay_minutes * 60)) DESC NULLS LAST, stop_id
    )::INT AS stop_rank,
    count(predicted_delay_minutes) AS known_delays, avg(predicted_delay_minutes) AS avg_delay_minutes,
    stop_rank <= 5 AS is_worst, stop_rank > count(*) OVER (PARTITION BY route_id) - 5 AS is_best
FROM route_predictions
WHERE stop_id IS NOT NULL
GROUP BY route_id, stop_id
