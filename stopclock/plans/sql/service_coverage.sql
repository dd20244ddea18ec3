WITH dates AS (
    SELECT strftime(day, '%Y%m%d') AS date_text, day::DATE AS service_date
    FROM range(DATE '1970-01-01', DATE '2038-01-01', INTERVAL 1 DAY) days(day)
), planned AS (
    SELECT DISTINCT route_id, trip_id, date_text, service_date
    FROM trips
    JOIN service_calendar USING (service_id)
    JOIN dates ON date_text BETWEEN start_date AND end_date
    WHERE trip_id IS NOT NULL AND route_id IS NOT NULL
        AND date_text IN (SELECT start_date FROM vehicle_positions)
        AND start_date IN (SELECT date_text FROM dates) AND end_date IN (SELECT date_text FROM dates)
        AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
)
SELECT route_id, service_date, route_short_name, count(*) AS planned_trips, count(seen) AS observed_trips,
    100 * count(seen) / count(*) AS coverage_percentage
FROM planned
LEFT JOIN (SELECT DISTINCT trip_id, start_date AS date_text, true AS seen FROM vehicle_positions)
    USING (trip_id, date_text)
LEFT JOIN (SELECT route_id, min(route_short_name) AS route_short_name FROM routes GROUP BY route_id) USING (route_id)
GROUP BY route_id, service_date, route_short_name
