-- uses: schedule_match
SELECT id, line_no, actual_time_seconds - arrival_time_seconds AS arrival_delay_seconds,
    actual_time_seconds - departure_time_seconds AS departure_delay_seconds,
    coalesce(abs(arrival_delay_seconds) <= 60, false) AS is_on_time,
    current_stop_sequence - stop_sequence AS sequence_diff, coalesce(sequence_diff = 0, false) AS sequence_match
FROM schedule_match
