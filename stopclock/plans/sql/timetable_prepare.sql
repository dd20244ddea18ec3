WITH fields AS (
    SELECT *,
        CASE WHEN regexp_full_match(stop_sequence, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(stop_sequence AS DOUBLE)
        END AS number,
        CASE WHEN regexp_full_match(arrival_time, ' *[0-9]{1,4}(:[0-9]{1,4}){1,2} *')
            THEN string_split(arrival_time, ':')::BIGINT[]
        END AS arrival,
        CASE WHEN regexp_full_match(departure_time, ' *[0-9]{1,4}(:[0-9]{1,4}){1,2} *')
            THEN string_split(departure_time, ':')::BIGINT[]
        END AS departure
    FROM stop_times
)
SELECT line_no, trip_id, stop_id,
    CASE WHEN number = floor(number) AND abs(number) < 1e15 THEN number::BIGINT END AS stop_sequence,
    arrival_time, departure_time,
    arrival[1] * 3600 + arrival[2] * 60 + coalesce(arrival[3], 0) AS arrival_time_seconds,
    departure[1] * 3600 + departure[2] * 60 + coalesce(departure[3], 0) AS departure_time_seconds,
    stop_headsign, pickup_type, drop_off_type, route_code, timepoint
FROM fields
