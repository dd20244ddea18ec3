WITH numbers AS (
    SELECT * EXCLUDE (latitude, longitude, bearing, speed, current_stop_sequence),
        list_transform(
            [latitude, longitude, bearing, speed, current_stop_sequence],
            lambda cell: CASE
                WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(TRY_CAST(cell AS DOUBLE))
                THEN TRY_CAST(cell AS DOUBLE)
            END
        ) AS parsed,
        CASE WHEN "timestamp" BETWEEN 1 AND 2147483647
            THEN timezone('America/New_York', to_timestamp("timestamp"))
        END AS datetime
    FROM vehicle_positions
)
SELECT id, trip_id, route_id, start_date, schedule_relationship, vehicle_id, vehicle_label,
    parsed[1] AS latitude, parsed[2] AS longitude, parsed[3] AS bearing, parsed[4] AS speed,
    if(parsed[5] = floor(parsed[5]) AND abs(parsed[5]) < 1e15, parsed[5]::BIGINT, NULL) AS current_stop_sequence,
    current_status, stop_id, "timestamp", datetime,
    hour(datetime) * 3600 + minute(datetime) * 60 + second(datetime) AS actual_time_seconds
FROM numbers
