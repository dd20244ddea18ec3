-- uses: positions_clean
WITH checked AS (
    SELECT id, v.trip_id, v.stop_id, v."timestamp",
        list_filter([
            if(datetime IS NULL, 'bad_time', NULL),
            if(
                list_count([v.latitude, v.longitude, v.bearing, v.speed, v.current_stop_sequence])
                    > list_count([p.latitude, p.longitude, p.bearing, p.speed, p.current_stop_sequence]),
                'bad_number', NULL
            ),
            if(v.trip_id IS NULL, 'no_trip', if(v.trip_id IN (SELECT trip_id FROM stop_times), NULL, 'unknown_trip')),
            if(v.stop_id IS NULL, 'no_stop', if(v.stop_id IN (SELECT stop_id FROM stop_times), NULL, 'unknown_stop'))
        ], lambda fault: fault IS NOT NULL) AS faults,
        copies
    FROM (SELECT *, count(*) AS copies FROM vehicle_positions GROUP BY ALL) v
    JOIN (SELECT DISTINCT * FROM positions_clean) p USING (id)
)
SELECT * FROM checked WHERE len(faults) > 0
