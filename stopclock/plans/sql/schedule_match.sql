-- uses: timetable_by_sequence, suspect_match_review
SELECT p.id, p.trip_id, p.route_id, p.vehicle_id, p.stop_id, p.current_stop_sequence, p.current_status,
    p.datetime, p.actual_time_seconds, partner.line_no,
    times.stop_sequence, times.arrival_time, times.departure_time,
    times.arrival_time_seconds, times.departure_time_seconds,
    partner.route_code, partner.timepoint,
    CASE WHEN partner.arrival_time IS NULL THEN fallback.arrival_time END AS arrival_time_seq,
    CASE
        WHEN moved.id IS NOT NULL THEN 'nearest_time'
        WHEN partner.arrival_time IS NULL THEN 'none'
        ELSE 'trip_stop'
    END AS match_method
FROM positions_clean p
LEFT JOIN timetable_prepare partner ON partner.trip_id = p.trip_id AND partner.stop_id = p.stop_id
LEFT JOIN (SELECT DISTINCT id, line_no, candidate_line_no FROM suspect_match_review WHERE rematched) moved
    ON moved.id = p.id AND moved.line_no = partner.line_no
LEFT JOIN timetable_prepare times ON times.line_no = coalesce(moved.candidate_line_no, partner.line_no)
LEFT JOIN timetable_by_sequence fallback
    ON fallback.trip_id = p.trip_id AND fallback.stop_sequence = p.current_stop_sequence
