-- uses: route_predictions
SELECT route_id, stop_id, TIMESTAMP '2025-11-04 08:00:00' AS as_of, count(*) AS observations,
    avg(round(predicted_delay_minutes * 60)) / 60 AS avg_delay_minutes,
    printf('%.1f minutes', floor(avg_delay_minutes * 10 + 0.5) / 10) AS avg_delay_formatted,
    coalesce(
        (list(strftime(expected_arrival, '%Y-%m-%d %H:%M:%S') ORDER BY datetime DESC, expected_arrival)
            FILTER (expected_arrival > TIMESTAMP '2025-11-04 08:00:00'))[:3],
        []
    ) AS next_expected_arrivals,
    list_sort(list_distinct(list(arrival_time)))[:5] AS scheduled_arrival_times
FROM route_predictions
WHERE stop_id IS NOT NULL
GROUP BY route_id, stop_id
