-- uses: stop_events, timetable_by_sequence
WITH visits AS (
    SELECT trip_id, stop_sequence, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS stop_no
    FROM timetable_by_sequence
), numbered AS (
    SELECT * FROM stop_events JOIN visits USING (trip_id, stop_sequence)
), pairs AS (
    SELECT (later.stop_no - now.stop_no)::INT AS stops_ahead, later.delay_seconds AS later_delay,
        later.delay_seconds - now.delay_seconds AS miss
    FROM numbered now JOIN numbered later USING (trip_id, service_date)
)
SELECT stops_ahead, count(*) AS forecasts, avg(miss) AS bias_seconds, avg(abs(miss)) AS mae_seconds,
    avg(abs(later_delay)) AS timetable_mae_seconds, 100 * avg((abs(miss) <= 60)::INT) AS within_minute_percentage
FROM pairs
WHERE stops_ahead BETWEEN 1 AND 20
GROUP BY stops_ahead
