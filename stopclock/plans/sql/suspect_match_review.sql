-- uses: positions_clean, timetable_prepare
WITH suspects AS (
    SELECT id, line_no, trip_id, stop_id, actual_time_seconds,
        abs(actual_time_seconds - arrival_time_seconds) AS gap_seconds
    FROM positions_clean JOIN timetable_prepare USING (trip_id, stop_id)
    WHERE gap_seconds > 3600
), candidates AS (
    SELECT stop_id, actual_time_seconds, line_no AS candidate_line_no, trip_id AS candidate_trip_id,
        arrival_time_seconds AS candidate_arrival_seconds,
        abs(actual_time_seconds - arrival_time_seconds) AS candidate_gap_seconds
    FROM (SELECT DISTINCT stop_id, actual_time_seconds FROM suspects) JOIN timetable_prepare USING (stop_id)
    WHERE candidate_gap_seconds < 7200
    QUALIFY row_number() OVER (
        PARTITION BY stop_id, actual_time_seconds
        ORDER BY candidate_gap_seconds, arrival_time_seconds, trip_id, stop_sequence, line_no
    ) = 1
)
SELECT *, coalesce(candidate_gap_seconds < gap_seconds, false) AS rematched
FROM suspects LEFT JOIN candidates USING (stop_id, actual_time_seconds)
