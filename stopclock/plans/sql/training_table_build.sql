-- uses: feature_table_build
SELECT id, line_no, coalesce(COLUMNS(* EXCLUDE (id, line_no))::DOUBLE, 0)
FROM (
    SELECT id, line_no, latitude, longitude, bearing, speed, current_stop_sequence, stop_sequence, route_code,
        timepoint, arrival_time_seconds, departure_time_seconds, is_weekend, is_rush_hour, is_morning_rush,
        is_evening_rush, time_of_day, route_frequency, vehicle_frequency, has_speed, is_moving,
        list_position(['stopped', 'very_slow', 'slow', 'moderate', 'fast'], speed_category) - 1 AS speed_category,
        has_bearing,
        coalesce(list_position(['E', 'N', 'NE', 'NW', 'S', 'SE', 'SW', 'W'], bearing_direction), 0) - 1
            AS bearing_direction,
        has_location, status_stopped, status_in_transit, status_incoming, "status_IN_TRANSIT_TO",
        "status_STOPPED_AT", is_at_stop, trip_start_scheduled_seconds, scheduled_elapsed_seconds, is_delayed,
        is_early, is_on_time, departure_scheduled_elapsed_seconds, sequence_match, sequence_diff,
        arrival_delay_minutes
    FROM feature_table_build
    WHERE arrival_delay_minutes IS NOT NULL
)
