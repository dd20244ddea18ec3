-- uses: feature_table_build
FROM (
    SELECT datetime, COLUMNS([
        'latitude', 'longitude', 'bearing', 'speed', 'current_stop_sequence', 'stop_sequence', 'route_code',
        'timepoint', 'arrival_time_seconds', 'departure_time_seconds', 'time_of_day', 'route_frequency',
        'vehicle_frequency', 'trip_start_scheduled_seconds', 'scheduled_elapsed_seconds',
        'departure_scheduled_elapsed_seconds', 'sequence_diff', 'arrival_delay_minutes'
    ])::DOUBLE
    -- The extra row of nulls lists every feature even when there are no pings.
    FROM (FROM feature_table_build UNION ALL BY NAME SELECT NULL AS id)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (datetime))))
