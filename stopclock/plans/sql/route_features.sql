SELECT id, route_id, trip_id, vehicle_id,
    string_split(route_id, '-')[1] AS route_prefix, string_split(route_id, '-')[2] AS route_suffix,
    nullif(count(route_id) OVER (PARTITION BY route_id), 0) AS route_frequency,
    string_split(trip_id, '-')[1] AS trip_id_numeric, string_split(trip_id, '-')[2] AS trip_date_suffix,
    nullif(count(vehicle_id) OVER (PARTITION BY vehicle_id), 0) AS vehicle_frequency
FROM vehicle_positions
