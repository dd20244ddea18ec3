-- uses: route_peak_hours, route_stop_ranking
WITH figures AS (
    SELECT route_id, count(*) AS total_observations, count(DISTINCT trip_id) AS unique_trips,
        count(DISTINCT stop_id) AS unique_stops, avg(predicted_delay_minutes) AS avg_delay_minutes,
        median(predicted_delay_minutes) AS median_delay_minutes,
        stddev_samp(predicted_delay_minutes) AS std_delay_minutes,
        min(predicted_delay_minutes) AS min_delay_minutes, max(predicted_delay_minutes) AS max_delay_minutes,
        100 * count(*) FILTER (abs(predicted_delay_minutes) <= 1) / count(*) AS on_time_percentage
    FROM route_predictions GROUP BY route_id
), statuses AS (
    SELECT route_id, list({'status': current_status, 'count': pings} ORDER BY pings DESC, current_status) AS statuses
    FROM (SELECT route_id, current_status, count(*) AS pings FROM route_predictions GROUP BY ALL)
    WHERE current_status IS NOT NULL GROUP BY route_id
), peaks AS (
    SELECT route_id, list(hour ORDER BY hour_rank) AS peaks FROM route_peak_hours GROUP BY route_id
), extremes AS (
    SELECT route_id, list(stop_id ORDER BY stop_rank) FILTER (is_worst) AS worst,
        list(stop_id ORDER BY stop_rank) FILTER (is_best) AS best
    FROM route_stop_ranking GROUP BY route_id
)
SELECT figures.*, coalesce(statuses.statuses, []) AS status_breakdown, coalesce(peaks.peaks, []) AS peak_delay_hours,
    coalesce(worst, []) AS worst_stops, coalesce(best, []) AS best_stops
FROM figures LEFT JOIN statuses USING (route_id) LEFT JOIN peaks USING (route_id) LEFT JOIN extremes USING (route_id)
