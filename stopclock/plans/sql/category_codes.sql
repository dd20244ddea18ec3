-- uses: positions_clean
WITH vocabulary AS (
    SELECT DISTINCT name, value, dense_rank() OVER (PARTITION BY name ORDER BY value) - 1 AS code
    FROM (UNPIVOT positions_clean ON trip_id, route_id, vehicle_label, current_status)
    WHERE datetime < TIMESTAMP '2025-11-04'
)
SELECT id,
    coalesce((SELECT code FROM vocabulary WHERE name = 'trip_id' AND value = trip_id), -1) AS trip_id_code,
    coalesce((SELECT code FROM vocabulary WHERE name = 'route_id' AND value = route_id), -1) AS route_id_code,
    coalesce((SELECT code FROM vocabulary WHERE name = 'vehicle_label' AND value = vehicle_label), -1)
        AS vehicle_label_code,
    coalesce((SELECT code FROM vocabulary WHERE name = 'current_status' AND value = current_status), -1)
        AS current_status_code
FROM positions_clean
