-- uses: timetable_prepare
SELECT trip_id, stop_sequence, count(*) AS line_count,
    any_value(COLUMNS(* EXCLUDE (line_no, trip_id, stop_sequence)) ORDER BY line_no)
FROM timetable_prepare
WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
GROUP BY trip_id, stop_sequence
