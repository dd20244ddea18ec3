-- uses: schedule_match
SELECT m.id, m.line_no, m.trip_id, m.stop_id, m.current_stop_sequence, f.stop_id AS stop_id_seq,
    f.arrival_time AS arrival_time_seq, f.departure_time AS departure_time_seq,
    f.arrival_time_seconds AS arrival_time_seconds_seq, f.departure_time_seconds AS departure_time_seconds_seq,
    f.arrival_time IS NOT NULL AS recovered
FROM schedule_match m
LEFT JOIN timetable_by_sequence f ON f.trip_id = m.trip_id AND f.stop_sequence = m.current_stop_sequence
WHERE m.match_method = 'none'
