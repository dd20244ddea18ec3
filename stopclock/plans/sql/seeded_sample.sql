SELECT row_number() OVER (ORDER BY md5('42:' || id), id) AS sample_rank,
    id, trip_id, route_id, vehicle_id, stop_id, "timestamp"
FROM vehicle_positions
QUALIFY sample_rank <= 10000
