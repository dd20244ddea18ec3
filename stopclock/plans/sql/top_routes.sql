SELECT route_id, row_number() OVER (ORDER BY count(*) DESC, route_id)::INT AS route_rank, count(*) AS ping_count
FROM vehicle_positions
WHERE route_id IS NOT NULL
GROUP BY route_id
QUALIFY route_rank <= 10
