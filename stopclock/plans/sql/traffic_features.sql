-- uses: positions_clean
SELECT id, pace AS speed, p.speed IS NOT NULL AS has_speed, pace > 0 AS is_moving,
    CASE
        WHEN pace > 30 THEN 'fast' WHEN pace > 15 THEN 'moderate' WHEN pace > 5 THEN 'slow'
        WHEN pace > 0 THEN 'very_slow' ELSE 'stopped'
    END AS speed_category,
    heading AS bearing, p.bearing IS NOT NULL AS has_bearing,
    CASE WHEN heading > -1 AND heading <= 360
        THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][1 + ceil((heading - 22.5) / 45)::INT]
    END AS bearing_direction,
    coalesce(p.latitude, 0) AS latitude, coalesce(p.longitude, 0) AS longitude,
    p.latitude IS NOT NULL AND p.longitude IS NOT NULL AS has_location,
    status = 'STOPPED_AT' AS status_stopped, status = 'IN_TRANSIT_TO' AS status_in_transit,
    status = 'INCOMING_AT' AS status_incoming, status = 'INCOMING_AT' AS "status_INCOMING_AT",
    status = 'IN_TRANSIT_TO' AS "status_IN_TRANSIT_TO", status = 'STOPPED_AT' AS "status_STOPPED_AT",
    coalesce(current_stop_sequence, 0) AS stop_sequence, current_stop_sequence IS NOT NULL AS is_at_stop
FROM (
    SELECT *, coalesce(speed, 0) AS pace, coalesce(bearing, 0) AS heading, coalesce(current_status, '') AS status
    FROM positions_clean
) p
